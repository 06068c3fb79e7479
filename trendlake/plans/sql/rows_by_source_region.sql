SELECT source_format, region, count(*) AS row_count
FROM {unified_silver} u
GROUP BY source_format, region
ORDER BY source_format NULLS LAST, region NULLS LAST
