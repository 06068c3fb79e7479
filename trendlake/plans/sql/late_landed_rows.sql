WITH d AS (
  SELECT 'csv' AS source, lower(trim(region)) AS region,
         CASE WHEN regexp_full_match(trim(trending_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN date_diff('microsecond', CAST(TRY_CAST(trim(trending_date) AS DATE) AS TIMESTAMP), landed_at) END
           AS delay
  FROM raw_trending_csv
  UNION ALL
  SELECT 'api', lower(trim(region)), date_diff('microsecond', fetched_at, stored_at) FROM raw_api_responses
)
SELECT source, region, count(*) AS row_count,
       count(*) FILTER (WHERE delay > 48 * 3600000000) AS late_rows,
       max(CASE WHEN delay > 48 * 3600000000 THEN delay // 3600000000 END) AS max_delay_hours
FROM d
GROUP BY source, region
