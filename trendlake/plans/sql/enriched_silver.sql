SELECT u.*, l.category_name
FROM {unified_silver} u
LEFT JOIN (SELECT category_id, name AS category_name FROM (
    SELECT category_id, name, row_number() OVER (PARTITION BY category_id ORDER BY n DESC, name) AS rk
    FROM (SELECT category_id, trim(category_name) AS name, count(*) AS n FROM category_ref GROUP BY 1, 2) v
  ) b WHERE rk = 1) l ON l.category_id = u.category_id
