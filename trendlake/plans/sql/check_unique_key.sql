WITH k AS (SELECT video_id, count(*) AS n FROM {unified_silver} u GROUP BY video_id)
SELECT count(*) FILTER (WHERE n > 1) AS repeated_keys,
       CAST(coalesce(sum(n) FILTER (WHERE n > 1), 0) AS BIGINT) AS repeated_rows,
       count(*) FILTER (WHERE n > 1) = 0 AS passed
FROM k
