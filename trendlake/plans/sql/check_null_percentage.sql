WITH c AS (
  SELECT count(*) AS row_count,
         count(*) FILTER (WHERE video_id IS NULL) AS n_video_id,
         count(*) FILTER (WHERE title IS NULL) AS n_title,
         count(*) FILTER (WHERE region IS NULL) AS n_region
  FROM {unified_silver} u
), s AS (
  SELECT 'video_id' AS column_name, row_count, n_video_id AS null_count FROM c
  UNION ALL SELECT 'title', row_count, n_title FROM c
  UNION ALL SELECT 'region', row_count, n_region FROM c
)
SELECT column_name, null_count,
       CASE WHEN row_count > 0 THEN ((CAST(null_count AS HUGEINT) * 20000 + row_count) // (2 * row_count)) / 100.0 END
         AS null_percentage,
       coalesce(CASE WHEN row_count > 0 THEN CAST(null_count AS DOUBLE) / row_count * 100 <= 5 END, false) AS passed
FROM s
