WITH seen AS (SELECT source_format AS source, lower(trim(region, ' ' || chr(9) || chr(10) || chr(13))) AS region, video_id,
                     trending_date, max(view_count) AS views
              FROM {unified_silver} s
              WHERE video_id IS NOT NULL AND trending_date IS NOT NULL AND view_count IS NOT NULL GROUP BY ALL)
SELECT a.region, a.source AS source_a, b.source AS source_b, count(*) AS shared_sightings,
       count(*) FILTER (a.views = b.views) AS equal_views, count(*) FILTER (a.views > b.views) AS a_higher,
       count(*) FILTER (a.views < b.views) AS b_higher, CAST(median(abs(a.views - b.views)) AS DOUBLE) AS median_gap,
       max(abs(a.views - b.views)) AS max_gap
FROM seen a JOIN seen b USING (video_id, region, trending_date)
WHERE a.source < b.source AND a.region <> ''
GROUP BY a.region, a.source, b.source
