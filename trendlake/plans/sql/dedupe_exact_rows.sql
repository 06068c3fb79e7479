SELECT DISTINCT * FROM {unified_silver} u
