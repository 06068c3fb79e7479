WITH pieces AS (
  SELECT nullif(lower(trim(region)), '') AS region, trim(video_id) AS video, nullif(lower(trim(channel_title)), '') AS channel,
         unnest(string_split(tags, '|')) AS piece
  FROM raw_trending_csv WHERE trim(video_id) <> '' AND trim(tags) <> '[none]'
)
SELECT region, lower(trim(piece, ' "')) AS tag, count(DISTINCT video) AS videos, count(DISTINCT channel) AS channels
FROM pieces WHERE trim(piece, ' "') <> '' GROUP BY 1, 2
