SELECT source_format, count(*) AS row_count
FROM {unified_silver} u
GROUP BY source_format
ORDER BY source_format
