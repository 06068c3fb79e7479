SELECT count(DISTINCT video_id) AS unique_videos FROM {unified_silver} u
