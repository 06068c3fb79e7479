SELECT video_id, region, source_format, count(*) AS occurrences
FROM {unified_silver} u
GROUP BY video_id, region, source_format
HAVING count(*) > 1
ORDER BY occurrences DESC, video_id NULLS LAST, region NULLS LAST, source_format NULLS LAST
