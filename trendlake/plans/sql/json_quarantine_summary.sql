WITH k AS (
  SELECT source_file, lower(trim(region)) AS region,
         CASE WHEN coalesce(CASE WHEN json_valid(body) THEN json_type(body) END = 'OBJECT', false) THEN NULL
              WHEN trim(coalesce(body, '')) = '' THEN 'empty'
              WHEN starts_with(trim(body), '{') OR NOT json_valid(body) THEN 'invalid_json'
              ELSE 'not_object' END AS kind
  FROM raw_trending_json
), f AS (
  SELECT source_file, region, count(*) AS total_lines,
         count(*) FILTER (WHERE kind = 'empty') AS empty_lines,
         count(*) FILTER (WHERE kind = 'invalid_json') AS invalid_json_lines,
         count(*) FILTER (WHERE kind = 'not_object') AS not_object_lines
  FROM k GROUP BY source_file, region
)
SELECT *, empty_lines + invalid_json_lines + not_object_lines AS bad_lines
FROM f
WHERE empty_lines + invalid_json_lines + not_object_lines > 0
