SELECT lower(trim(channel_title)) AS channel_norm,
       count(DISTINCT channel_title) AS spellings,
       count(*) AS row_count,
       count(DISTINCT video_id) AS unique_videos
FROM {unified_silver} u
WHERE channel_title IS NOT NULL
GROUP BY lower(trim(channel_title))
HAVING count(DISTINCT channel_title) >= 2
