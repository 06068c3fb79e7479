WITH c AS (
  SELECT channel_title, region, CAST(sum(view_count) AS BIGINT) AS total_views, count(DISTINCT video_id) AS total_videos
  FROM {unified_silver} u
  GROUP BY channel_title, region
), best AS (
  SELECT region, channel_title AS top_channel, total_views AS top_channel_views, total_videos AS top_channel_videos
  FROM (SELECT *, row_number() OVER (PARTITION BY region ORDER BY total_views DESC NULLS LAST, channel_title NULLS LAST) AS rk
        FROM c) r
  WHERE rk = 1
)
SELECT *, row_number() OVER (ORDER BY top_channel_views DESC NULLS LAST, region NULLS LAST) AS rank_no
FROM best
