WITH u AS (SELECT source_format, lower(trim(region, ' ' || chr(9) || chr(10) || chr(13))) AS region, trending_date AS day
           FROM {unified_silver} s WHERE trending_date IS NOT NULL),
     present AS (SELECT DISTINCT * FROM u WHERE region <> ''),
     days AS (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM present),
     missing AS (SELECT source_format, region, day
                 FROM (SELECT unnest(['csv', 'json', 'api']) AS source_format), (SELECT DISTINCT region FROM present), days
                 EXCEPT SELECT source_format, region, day FROM present),
     runs AS (SELECT *, day - CAST(row_number() OVER (PARTITION BY source_format, region ORDER BY day) AS INTEGER) AS run
              FROM missing)
SELECT source_format, region, min(day) AS first_day, max(day) AS last_day, count(*) AS missing_days
FROM runs GROUP BY source_format, region, run
