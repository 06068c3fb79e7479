SELECT count(*) AS row_count, CAST(10 AS BIGINT) AS threshold, count(*) >= 10 AS passed
FROM {unified_silver} u
