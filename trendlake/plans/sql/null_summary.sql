SELECT count(*) AS total_rows,
       CAST(sum(CASE WHEN video_id IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_video_ids,
       CAST(sum(CASE WHEN title IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_titles,
       CAST(sum(CASE WHEN region IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS null_regions
FROM {unified_silver} u
