SELECT 'trending_analytics' AS table_name, count(*) AS row_count
FROM (SELECT DISTINCT region FROM {unified_silver} u) t
UNION ALL
SELECT 'channel_analytics', count(*) FROM (SELECT DISTINCT channel_title, region FROM {unified_silver} u) c
UNION ALL
SELECT 'category_analytics', count(*) FROM (SELECT DISTINCT category_id, region FROM {unified_silver} u) g
