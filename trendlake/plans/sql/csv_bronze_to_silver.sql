WITH t AS (
  SELECT nullif(trim(video_id), '') AS video_id, nullif(trim(title), '') AS title,
         nullif(trim(channel_title), '') AS channel_title, trim(category_id) AS category_id,
         trim(views) AS views, trim(likes) AS likes, trim(comment_count) AS comment_count,
         trim(publish_time) AS publish_time, trim(region) AS region, trim(trending_date) AS trending_date
  FROM raw_trending_csv
)
SELECT video_id, title, channel_title,
       CASE WHEN regexp_full_match(category_id, '[0-9]+') THEN TRY_CAST(category_id AS INTEGER) END AS category_id,
       CASE WHEN regexp_full_match(views, '[0-9]+') THEN TRY_CAST(views AS BIGINT) END AS view_count,
       CASE WHEN regexp_full_match(likes, '[0-9]+') THEN TRY_CAST(likes AS BIGINT) END AS like_count,
       CASE WHEN regexp_full_match(comment_count, '[0-9]+') THEN TRY_CAST(comment_count AS BIGINT) END AS comment_count,
       CASE WHEN regexp_full_match(publish_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z')
            THEN try_strptime(publish_time, '%Y-%m-%dT%H:%M:%S.%gZ') END AS published_at,
       CAST(NULL AS VARCHAR) AS duration, lower(region) AS region, 'csv' AS source_format,
       CASE WHEN regexp_full_match(trending_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN TRY_CAST(trending_date AS DATE) END AS trending_date
FROM t
