WITH items AS (
  SELECT lower(trim(region)) AS region, CAST(fetched_at AS DATE) AS trending_date, unnest(items) AS it
  FROM raw_api_responses
), t AS (
  SELECT nullif(trim(it.id), '') AS video_id, nullif(trim(it.info.title), '') AS title,
         nullif(trim(it.info.channel_title), '') AS channel_title, trim(it.info.category_id) AS category_id,
         trim(it.counts.views) AS views, trim(it.counts.likes) AS likes, trim(it.counts.comments) AS comments,
         trim(it.info.published_at) AS published_at, nullif(trim(it.info.duration), '') AS duration,
         region, trending_date
  FROM items
)
SELECT video_id, title, channel_title,
       CASE WHEN regexp_full_match(category_id, '[0-9]+') THEN TRY_CAST(category_id AS INTEGER) END AS category_id,
       CASE WHEN regexp_full_match(views, '[0-9]+') THEN TRY_CAST(views AS BIGINT) END AS view_count,
       CASE WHEN regexp_full_match(likes, '[0-9]+') THEN TRY_CAST(likes AS BIGINT) END AS like_count,
       CASE WHEN regexp_full_match(comments, '[0-9]+') THEN TRY_CAST(comments AS BIGINT) END AS comment_count,
       CASE WHEN regexp_full_match(published_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?Z')
            THEN TRY_CAST(replace(replace(published_at, 'T', ' '), 'Z', '') AS TIMESTAMP) END AS published_at,
       duration, region, 'api' AS source_format, trending_date
FROM t
