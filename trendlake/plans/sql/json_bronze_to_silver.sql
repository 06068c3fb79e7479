WITH valid AS (
  SELECT body, region FROM raw_trending_json
  WHERE CASE WHEN json_valid(body) THEN json_type(body) END = 'OBJECT'
), f AS (
  SELECT
    CASE WHEN json_type(body, '$.video_id') = 'VARCHAR' THEN nullif(trim(body ->> '$.video_id'), '') END AS video_id,
    CASE WHEN json_type(body, '$.title') = 'VARCHAR' THEN nullif(trim(body ->> '$.title'), '') END AS title,
    CASE WHEN json_type(body, '$.channel_title') = 'VARCHAR' THEN nullif(trim(body ->> '$.channel_title'), '') END
      AS channel_title,
    json_type(body, '$.category_id') AS k_cat, trim(body ->> '$.category_id') AS v_cat,
    json_type(body, '$.view_count') AS k_views, trim(body ->> '$.view_count') AS v_views,
    json_type(body, '$.like_count') AS k_likes, trim(body ->> '$.like_count') AS v_likes,
    json_type(body, '$.comment_count') AS k_comments, trim(body ->> '$.comment_count') AS v_comments,
    CASE WHEN json_type(body, '$.published_at') = 'VARCHAR' THEN trim(body ->> '$.published_at') END AS published_at,
    CASE WHEN json_type(body, '$.duration') = 'VARCHAR' THEN nullif(trim(body ->> '$.duration'), '') END AS duration,
    CASE WHEN json_type(body, '$.trending_date') = 'VARCHAR' THEN trim(body ->> '$.trending_date') END AS trending_date,
    lower(trim(region)) AS region
  FROM valid
)
SELECT video_id, title, channel_title,
       CASE WHEN k_cat IN ('UBIGINT', 'BIGINT') OR (k_cat = 'VARCHAR' AND regexp_full_match(v_cat, '[0-9]+'))
            THEN TRY_CAST(v_cat AS INTEGER) END AS category_id,
       CASE WHEN k_views IN ('UBIGINT', 'BIGINT') OR (k_views = 'VARCHAR' AND regexp_full_match(v_views, '[0-9]+'))
            THEN TRY_CAST(v_views AS BIGINT) END AS view_count,
       CASE WHEN k_likes IN ('UBIGINT', 'BIGINT') OR (k_likes = 'VARCHAR' AND regexp_full_match(v_likes, '[0-9]+'))
            THEN TRY_CAST(v_likes AS BIGINT) END AS like_count,
       CASE WHEN k_comments IN ('UBIGINT', 'BIGINT')
                 OR (k_comments = 'VARCHAR' AND regexp_full_match(v_comments, '[0-9]+'))
            THEN TRY_CAST(v_comments AS BIGINT) END AS comment_count,
       CASE WHEN regexp_full_match(published_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?Z')
            THEN TRY_CAST(replace(replace(published_at, 'T', ' '), 'Z', '') AS TIMESTAMP) END AS published_at,
       duration, region, 'json' AS source_format,
       CASE WHEN regexp_full_match(trending_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN TRY_CAST(trending_date AS DATE) END AS trending_date
FROM f
