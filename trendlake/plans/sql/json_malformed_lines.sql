SELECT source_file, line_no, region, landed_at, body
FROM raw_trending_json
WHERE NOT coalesce(CASE WHEN json_valid(body) THEN json_type(body) END = 'OBJECT', false)
