SELECT CAST(count(*) AS BIGINT) AS null_video_ids FROM {unified_silver} u WHERE video_id IS NULL
