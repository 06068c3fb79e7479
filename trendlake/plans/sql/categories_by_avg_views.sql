SELECT category_id, region, avg_views_per_row, video_count,
       row_number() OVER (ORDER BY avg_views_per_row DESC NULLS LAST, category_id NULLS LAST, region NULLS LAST)
         AS rank_no
FROM (SELECT category_id, count(*) AS video_count, count(DISTINCT video_id) AS unique_videos,
       CAST(sum(view_count) AS BIGINT) AS total_views, CAST(sum(like_count) AS BIGINT) AS total_likes,
       CAST(sum(comment_count) AS BIGINT) AS total_comments,
       CAST(sum(view_count) AS DOUBLE) / count(view_count) AS avg_views_per_row,
       count(DISTINCT channel_title) AS unique_channels, region
FROM {unified_silver} u GROUP BY category_id, region) g
ORDER BY rank_no
LIMIT 20
