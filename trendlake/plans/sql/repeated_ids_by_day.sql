SELECT video_id, region, count(*) AS row_count,
       count(DISTINCT trending_date) + max(CASE WHEN trending_date IS NULL THEN 1 ELSE 0 END) AS distinct_days,
       count(*) - count(DISTINCT trending_date) - max(CASE WHEN trending_date IS NULL THEN 1 ELSE 0 END) AS same_day_repeats,
       count(DISTINCT source_format) AS sources
FROM {unified_silver} u
WHERE video_id IS NOT NULL
GROUP BY video_id, region
HAVING count(*) > 1
