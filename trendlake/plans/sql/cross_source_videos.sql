SELECT video_id, count(DISTINCT source_format) AS sources,
       string_agg(DISTINCT source_format, ',' ORDER BY source_format) AS source_list,
       count(*) AS row_count
FROM {unified_silver} u
WHERE video_id IS NOT NULL
GROUP BY video_id
HAVING count(DISTINCT source_format) >= 2
