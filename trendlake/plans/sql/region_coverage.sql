SELECT region, count(*) AS row_count
FROM {unified_silver} u
GROUP BY region
ORDER BY region NULLS LAST
