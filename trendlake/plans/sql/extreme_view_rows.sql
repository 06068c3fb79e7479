SELECT count(*) AS extreme_view_count_rows FROM {unified_silver} u WHERE view_count > 50000000000
