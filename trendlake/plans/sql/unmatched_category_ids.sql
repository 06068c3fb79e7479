SELECT category_id, count(*) AS row_count, count(DISTINCT video_id) AS unique_videos
FROM {unified_silver} u
WHERE category_id IS NOT NULL
  AND category_id NOT IN (SELECT category_id FROM category_ref WHERE category_id IS NOT NULL)
GROUP BY category_id
