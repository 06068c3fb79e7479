WITH c AS (
  SELECT source_format, count(*) AS row_count,
         count(*) FILTER (WHERE video_id IS NULL) AS n_video_id,
         count(*) FILTER (WHERE title IS NULL) AS n_title,
         count(*) FILTER (WHERE region IS NULL) AS n_region
  FROM {unified_silver} u
  GROUP BY source_format
), s AS (
  SELECT source_format, 'video_id' AS column_name, row_count, n_video_id AS null_count FROM c
  UNION ALL SELECT source_format, 'title', row_count, n_title FROM c
  UNION ALL SELECT source_format, 'region', row_count, n_region FROM c
)
SELECT source_format, column_name, row_count, null_count,
       ((CAST(null_count AS HUGEINT) * 20000 + row_count) // (2 * row_count)) / 100.0 AS null_percentage,
       CAST(null_count AS DOUBLE) / row_count * 100 <= 5 AS passed
FROM s
