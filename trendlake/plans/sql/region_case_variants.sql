SELECT lower(trim(region)) AS region_norm,
       string_agg(DISTINCT region, ',' ORDER BY region) AS spellings,
       count(*) AS row_count,
       count(*) FILTER (WHERE region <> lower(trim(region))) AS variant_rows
FROM {unified_silver} u
WHERE region IS NOT NULL
GROUP BY lower(trim(region))
HAVING count(DISTINCT region) >= 2
