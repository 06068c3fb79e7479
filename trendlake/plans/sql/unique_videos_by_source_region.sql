SELECT source_format, region, count(DISTINCT video_id) AS unique_videos
FROM {unified_silver} u
GROUP BY source_format, region
ORDER BY source_format NULLS LAST, region NULLS LAST
