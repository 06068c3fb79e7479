SELECT count(*) AS total_rows FROM {unified_silver} u
