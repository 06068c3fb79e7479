SELECT video_id, title, channel_title, category_id, view_count, like_count, comment_count,
       published_at, duration, region, 'csv' AS source_format, trending_date
FROM silver_csv
UNION ALL
SELECT video_id, title, channel_title, category_id, view_count, like_count, comment_count,
       published_at, duration, region, 'json' AS source_format, trending_date
FROM silver_json
UNION ALL
SELECT video_id, title, channel_title, category_id, view_count, like_count, comment_count,
       published_at, duration, region, 'api' AS source_format, trending_date
FROM silver_api
