WITH per_id AS (
  SELECT category_id, count(*) AS total_rows, CAST(sum(view_count) AS BIGINT) AS total_views,
         count(DISTINCT video_id) AS unique_videos
  FROM {unified_silver} u
  GROUP BY category_id
)
SELECT p.category_id, l.category_name, p.total_rows, p.total_views, p.unique_videos,
       row_number() OVER (ORDER BY p.total_views DESC NULLS LAST, p.category_id NULLS LAST) AS rank_no
FROM per_id p
LEFT JOIN (SELECT category_id, name AS category_name FROM (
    SELECT category_id, name, row_number() OVER (PARTITION BY category_id ORDER BY n DESC, name) AS rk
    FROM (SELECT category_id, trim(category_name) AS name, count(*) AS n FROM category_ref GROUP BY 1, 2) v
  ) b WHERE rk = 1) l ON l.category_id = p.category_id
