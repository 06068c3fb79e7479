SELECT count(*) AS negative_view_count_rows FROM {unified_silver} u WHERE view_count < 0
