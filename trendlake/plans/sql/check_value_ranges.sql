SELECT count(*) FILTER (WHERE view_count < 0) AS invalid_view_count,
       count(*) FILTER (WHERE view_count < 0) = 0 AS passed
FROM {unified_silver} u
