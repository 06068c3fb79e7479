WITH described AS (
  SELECT video_id, nullif(trim(title), '') AS title, nullif(trim(channel_title), '') AS channel_title, category_id, published_at, nullif(trim(duration), '') AS duration
  FROM {unified_silver} u WHERE video_id IS NOT NULL
), title_votes AS (
  SELECT video_id, title, row_number() OVER (PARTITION BY video_id ORDER BY count(*) DESC, title) AS place
  FROM described WHERE title IS NOT NULL GROUP BY video_id, title
),
channel_title_votes AS (
  SELECT video_id, channel_title, row_number() OVER (PARTITION BY video_id ORDER BY count(*) DESC, channel_title) AS place
  FROM described WHERE channel_title IS NOT NULL GROUP BY video_id, channel_title
),
category_id_votes AS (
  SELECT video_id, category_id, row_number() OVER (PARTITION BY video_id ORDER BY count(*) DESC, category_id) AS place
  FROM described WHERE category_id IS NOT NULL GROUP BY video_id, category_id
),
published_at_votes AS (
  SELECT video_id, published_at, row_number() OVER (PARTITION BY video_id ORDER BY count(*) DESC, published_at) AS place
  FROM described WHERE published_at IS NOT NULL GROUP BY video_id, published_at
),
duration_votes AS (
  SELECT video_id, duration, row_number() OVER (PARTITION BY video_id ORDER BY count(*) DESC, duration) AS place
  FROM described WHERE duration IS NOT NULL GROUP BY video_id, duration
), days AS (
  SELECT video_id, lower(trim(region)) AS region, trending_date,
         max(view_count) FILTER (view_count >= 0) AS view_count, max(like_count) FILTER (like_count >= 0) AS like_count,
         max(comment_count) FILTER (comment_count >= 0) AS comment_count,
         string_agg(DISTINCT source_format, ',' ORDER BY source_format) AS sources, count(*) AS row_count
  FROM {unified_silver} u
  WHERE video_id IS NOT NULL AND trending_date IS NOT NULL AND trim(region) <> ''
  GROUP BY 1, 2, 3
)
SELECT d.video_id, d.region, d.trending_date, title, channel_title, category_id, view_count, like_count, comment_count,
       published_at, duration, sources, row_count
FROM days d
LEFT JOIN title_votes ON title_votes.video_id = d.video_id AND title_votes.place = 1
LEFT JOIN channel_title_votes ON channel_title_votes.video_id = d.video_id AND channel_title_votes.place = 1
LEFT JOIN category_id_votes ON category_id_votes.video_id = d.video_id AND category_id_votes.place = 1
LEFT JOIN published_at_votes ON published_at_votes.video_id = d.video_id AND published_at_votes.place = 1
LEFT JOIN duration_votes ON duration_votes.video_id = d.video_id AND duration_votes.place = 1
