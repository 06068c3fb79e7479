SELECT trending_date, region, count(*) AS total_rows, count(DISTINCT video_id) AS unique_videos,
       CAST(sum(view_count) AS BIGINT) AS total_views, max(view_count) AS max_views
FROM {unified_silver} u
GROUP BY trending_date, region
