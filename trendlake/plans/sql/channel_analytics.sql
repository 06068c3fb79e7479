SELECT channel_title, count(DISTINCT video_id) AS total_videos, count(*) AS total_rows,
       CAST(sum(view_count) AS BIGINT) AS total_views, CAST(sum(like_count) AS BIGINT) AS total_likes,
       CAST(sum(comment_count) AS BIGINT) AS total_comments,
       CAST(sum(view_count) AS DOUBLE) / count(view_count) AS avg_views_per_row,
       max(view_count) AS peak_views, count(DISTINCT category_id) AS categories, region
FROM {unified_silver} u
GROUP BY channel_title, region
