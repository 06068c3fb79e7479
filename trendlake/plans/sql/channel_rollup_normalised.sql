SELECT lower(trim(channel_title)) AS channel_norm, region,
       count(DISTINCT channel_title) AS spellings, count(*) AS total_rows,
       count(DISTINCT video_id) AS total_videos, CAST(sum(view_count) AS BIGINT) AS total_views,
       max(view_count) AS peak_views
FROM {unified_silver} u
GROUP BY 1, 2
