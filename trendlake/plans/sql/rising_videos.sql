WITH steps AS (
  SELECT *, lag(trending_date) OVER w AS previous_date, lag(view_count) OVER w AS previous_views
  FROM {clean_silver} c WHERE view_count IS NOT NULL
  WINDOW w AS (PARTITION BY video_id, region ORDER BY trending_date)
), gains AS (
  SELECT *, (view_count - previous_views) / CAST(trending_date - previous_date AS DOUBLE) AS gain_per_day
  FROM steps WHERE previous_date IS NOT NULL
)
SELECT region, trending_date, row_number() OVER (PARTITION BY region, trending_date ORDER BY gain_per_day DESC, video_id) AS rank_no,
       video_id, title, channel_title, view_count AS views, previous_date, previous_views,
       view_count - previous_views AS views_gained, gain_per_day
FROM gains
