SELECT count(*) AS total_rows, count(DISTINCT video_id) AS unique_videos,
       count(DISTINCT region) AS regions, count(DISTINCT source_format) AS source_types
FROM {unified_silver} u
