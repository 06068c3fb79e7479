WITH firsts AS (
  SELECT region, video_id, category_id, min(trending_date) - CAST(any_value(published_at) AS DATE) AS delay
  FROM {clean_silver} c WHERE published_at IS NOT NULL GROUP BY region, video_id, category_id
)
SELECT f.region, f.category_id, n.category_name, count(*) AS videos, median(delay) AS median_days,
       min(delay) AS min_days, max(delay) AS max_days
FROM firsts f LEFT JOIN {category_reference_load} n ON n.category_id = f.category_id
GROUP BY f.region, f.category_id, n.category_name
