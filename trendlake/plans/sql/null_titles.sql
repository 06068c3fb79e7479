SELECT CAST(count(*) AS BIGINT) AS null_titles FROM {unified_silver} u WHERE title IS NULL
