SELECT region, unique_channels, total_rows,
       row_number() OVER (ORDER BY unique_channels DESC, total_rows DESC, region NULLS LAST) AS rank_no
FROM (SELECT count(*) AS total_rows, count(DISTINCT video_id) AS unique_videos, count(DISTINCT channel_title) AS unique_channels, region
FROM {unified_silver} u GROUP BY region) t
