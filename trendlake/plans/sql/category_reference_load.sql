WITH named AS (
  SELECT category_id, trim(category_name) AS name, region, assignable FROM category_ref
), votes AS (
  SELECT category_id, name, count(*) AS n FROM named GROUP BY category_id, name
), best AS (
  SELECT category_id, name,
         row_number() OVER (PARTITION BY category_id ORDER BY n DESC, name) AS rk
  FROM votes
)
SELECT b.category_id, b.name AS category_name, f.regions, f.assignable
FROM best b
JOIN (SELECT category_id, count(DISTINCT region) AS regions, bool_or(assignable) AS assignable
      FROM category_ref GROUP BY category_id) f ON f.category_id = b.category_id
WHERE b.rk = 1
