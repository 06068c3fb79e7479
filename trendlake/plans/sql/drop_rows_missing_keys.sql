SELECT * FROM {unified_silver} u
WHERE video_id IS NOT NULL AND region IS NOT NULL AND view_count IS NOT NULL
