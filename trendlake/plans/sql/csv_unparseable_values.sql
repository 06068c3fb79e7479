WITH v AS (
  SELECT 'category_id' AS field, trim(category_id) AS t,
         regexp_full_match(trim(category_id), '[0-9]+') AND TRY_CAST(trim(category_id) AS INTEGER) IS NOT NULL AS ok
  FROM raw_trending_csv
  UNION ALL SELECT 'views', trim(views),
         regexp_full_match(trim(views), '[0-9]+') AND TRY_CAST(trim(views) AS BIGINT) IS NOT NULL FROM raw_trending_csv
  UNION ALL SELECT 'likes', trim(likes),
         regexp_full_match(trim(likes), '[0-9]+') AND TRY_CAST(trim(likes) AS BIGINT) IS NOT NULL FROM raw_trending_csv
  UNION ALL SELECT 'dislikes', trim(dislikes),
         regexp_full_match(trim(dislikes), '[0-9]+') AND TRY_CAST(trim(dislikes) AS BIGINT) IS NOT NULL
  FROM raw_trending_csv
  UNION ALL SELECT 'comment_count', trim(comment_count),
         regexp_full_match(trim(comment_count), '[0-9]+') AND TRY_CAST(trim(comment_count) AS BIGINT) IS NOT NULL
  FROM raw_trending_csv
  UNION ALL SELECT 'publish_time', trim(publish_time),
         regexp_full_match(trim(publish_time), '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z')
         AND try_strptime(trim(publish_time), '%Y-%m-%dT%H:%M:%S.%gZ') IS NOT NULL
  FROM raw_trending_csv
  UNION ALL SELECT 'trending_date', trim(trending_date),
         regexp_full_match(trim(trending_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
         AND TRY_CAST(trim(trending_date) AS DATE) IS NOT NULL
  FROM raw_trending_csv
)
SELECT field, count(*) FILTER (WHERE coalesce(t, '') = '') AS empty_rows,
       count(*) FILTER (WHERE coalesce(t, '') <> '' AND NOT coalesce(ok, false)) AS bad_rows,
       count(*) AS total_rows
FROM v
GROUP BY field
