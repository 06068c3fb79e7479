SELECT region, count(*) AS total_rows, CAST(sum(view_count) AS BIGINT) AS total_views,
       CAST(sum(like_count) AS BIGINT) AS total_likes, max(view_count) AS max_views
FROM {unified_silver} u
GROUP BY region
