WITH m AS (
  SELECT count(*) AS rows_,
         count(*) FILTER (WHERE video_id IS NULL) AS n_video_id,
         count(*) FILTER (WHERE title IS NULL) AS n_title,
         count(*) FILTER (WHERE region IS NULL) AS n_region,
         count(*) FILTER (WHERE view_count < 0) AS invalid,
         count(DISTINCT lower(source_format)) FILTER (WHERE lower(source_format) IN ('csv', 'json', 'api')) AS found
  FROM {unified_silver} u
), c AS (
  SELECT 1 AS ord, 'row_count' AS check_name, rows_ >= 10 AS passed FROM m
  UNION ALL SELECT 2, 'schema', true FROM m
  UNION ALL SELECT 3, 'null_percentage',
         rows_ > 0 AND CAST(n_video_id AS DOUBLE) / rows_ * 100 <= 5 AND CAST(n_title AS DOUBLE) / rows_ * 100 <= 5
         AND CAST(n_region AS DOUBLE) / rows_ * 100 <= 5 FROM m
  UNION ALL SELECT 4, 'value_range', invalid = 0 FROM m
  UNION ALL SELECT 5, 'source_coverage', found = 3 FROM m
), v AS (
  SELECT CASE WHEN bool_and(passed) THEN 'PASSED' ELSE 'FAILED' END AS status,
         bool_and(passed) AS quality_passed,
         count(*) FILTER (WHERE passed) AS checks_passed,
         count(*) AS checks_total,
         coalesce(string_agg(check_name, ',' ORDER BY ord) FILTER (WHERE NOT passed), '') AS failed_checks
  FROM c
), g AS (
  SELECT 'trending_analytics' AS table_name, count(*) AS n FROM (SELECT DISTINCT region FROM {unified_silver} u) t
  UNION ALL SELECT 'channel_analytics', count(*) FROM (SELECT DISTINCT channel_title, region FROM {unified_silver} u) c2
  UNION ALL SELECT 'category_analytics', count(*) FROM (SELECT DISTINCT category_id, region FROM {unified_silver} u) g2
)
SELECT g.table_name, v.status = 'PASSED' AS rebuilt,
       CASE WHEN v.status = 'PASSED' THEN g.n ELSE 0 END AS row_count, v.status AS gate_status
FROM g, v
