SELECT grouping(source_format) = 1 AS all_sources, grouping(region) = 1 AS all_regions, grouping(month) = 1 AS all_months,
       source_format, region, month, count(*) AS total_rows, count(DISTINCT video_id) AS unique_videos
FROM (SELECT source_format, region, CAST(date_trunc('month', trending_date) AS DATE) AS month, video_id FROM {unified_silver} u) m
GROUP BY CUBE (source_format, region, month)
