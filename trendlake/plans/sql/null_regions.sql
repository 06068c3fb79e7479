SELECT CAST(count(*) AS BIGINT) AS null_regions FROM {unified_silver} u WHERE region IS NULL
