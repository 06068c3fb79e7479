WITH f AS (
  SELECT DISTINCT lower(source_format) AS s FROM {unified_silver} u WHERE source_format IS NOT NULL
), m AS (
  SELECT e.s FROM (VALUES ('api'), ('csv'), ('json')) e(s) WHERE e.s NOT IN (SELECT s FROM f)
)
SELECT coalesce((SELECT string_agg(s, ',' ORDER BY s) FROM f), '') AS sources_found,
       coalesce((SELECT string_agg(s, ',' ORDER BY s) FROM m), '') AS missing_sources,
       (SELECT count(*) FROM m) = 0 AS passed
