SELECT region, avg_views_per_row, total_rows,
       row_number() OVER (ORDER BY avg_views_per_row DESC NULLS LAST, region NULLS LAST) AS rank_no
FROM (SELECT count(*) AS total_rows, count(DISTINCT video_id) AS unique_videos,
       CAST(sum(view_count) AS BIGINT) AS total_views, CAST(sum(like_count) AS BIGINT) AS total_likes,
       CAST(sum(comment_count) AS BIGINT) AS total_comments,
       CAST(sum(view_count) AS DOUBLE) / count(view_count) AS avg_views_per_row,
       max(view_count) AS max_views, count(DISTINCT channel_title) AS unique_channels,
       count(DISTINCT category_id) AS unique_categories, region
FROM {unified_silver} u GROUP BY region) t
