WITH s AS (SELECT count(*) AS silver_rows, CAST(sum(view_count) AS BIGINT) AS silver_views FROM {unified_silver} u),
t AS (SELECT count(*) AS n, CAST(sum(view_count) AS BIGINT) AS v FROM {unified_silver} u GROUP BY region),
c AS (SELECT count(*) AS n, CAST(sum(view_count) AS BIGINT) AS v FROM {unified_silver} u GROUP BY channel_title, region),
g AS (SELECT count(*) AS n, CAST(sum(view_count) AS BIGINT) AS v FROM {unified_silver} u GROUP BY category_id, region),
gold AS (
  SELECT 'trending_analytics' AS table_name, CAST(sum(n) AS BIGINT) AS gold_rows, CAST(sum(v) AS BIGINT) AS gold_views FROM t
  UNION ALL SELECT 'channel_analytics', CAST(sum(n) AS BIGINT), CAST(sum(v) AS BIGINT) FROM c
  UNION ALL SELECT 'category_analytics', CAST(sum(n) AS BIGINT), CAST(sum(v) AS BIGINT) FROM g
)
SELECT gold.table_name, s.silver_rows, coalesce(gold.gold_rows, 0) AS gold_rows, s.silver_views, gold.gold_views,
       s.silver_rows = coalesce(gold.gold_rows, 0) AS rows_match,
       s.silver_views IS NOT DISTINCT FROM gold.gold_views AS views_match
FROM gold, s
