SELECT response_id, min(lower(trim(region))) AS region, min(fetched_at) AS fetched_at, count(*) AS copies
FROM raw_api_responses
WHERE items IS NULL OR len(items) = 0
GROUP BY response_id
