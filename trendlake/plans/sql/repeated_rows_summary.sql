SELECT source_format, region, count(*) AS total_rows, count(DISTINCT video_id) AS unique_videos,
       count(*) - count(DISTINCT video_id) AS repeated_rows
FROM {unified_silver} u
GROUP BY source_format, region
ORDER BY source_format NULLS LAST, region NULLS LAST
