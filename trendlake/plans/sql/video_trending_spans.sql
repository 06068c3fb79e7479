SELECT video_id, region, min(trending_date) AS first_trending_date, max(trending_date) AS last_trending_date,
       count(DISTINCT trending_date) AS trending_days, count(*) AS sightings, max(view_count) AS peak_views,
       count(DISTINCT source_format) AS sources
FROM {unified_silver} u
WHERE video_id IS NOT NULL
GROUP BY video_id, region
