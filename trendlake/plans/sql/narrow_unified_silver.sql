SELECT video_id, title, channel_title, category_id, view_count, region, source_format
FROM {unified_silver} u
