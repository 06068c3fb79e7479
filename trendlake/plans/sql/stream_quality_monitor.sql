SELECT source_format, count(*) AS row_count,
       count(*) FILTER (WHERE video_id IS NULL) AS null_video_ids,
       count(*) FILTER (WHERE title IS NULL) AS null_titles,
       count(*) FILTER (WHERE region IS NULL) AS null_regions,
       count(*) FILTER (WHERE view_count < 0) AS negative_views,
       count(*) FILTER (WHERE view_count > 50000000000) AS extreme_views
FROM {unified_silver} u
GROUP BY source_format
