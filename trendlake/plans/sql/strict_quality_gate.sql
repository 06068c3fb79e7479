WITH k AS (
  SELECT video_id, count(*) AS n, count(*) FILTER (WHERE view_count < 0) AS neg
  FROM {unified_silver} u GROUP BY video_id
), r AS (
  SELECT coalesce(sum(n), 0) AS rows_, coalesce(sum(n) FILTER (WHERE video_id IS NULL), 0) AS null_keys,
         count(*) FILTER (WHERE n > 1) AS repeated, coalesce(sum(neg), 0) AS negatives
  FROM k
), e AS (
  SELECT rows_, concat_ws(chr(10),
           CASE WHEN rows_ = 0 THEN 'Row count is zero' END,
           CASE WHEN null_keys > 0 THEN 'Null video_id found' END,
           CASE WHEN repeated > 0 THEN 'Duplicate video_id found' END,
           CASE WHEN negatives > 0 THEN 'Negative view_count found' END) AS errors
  FROM r
)
SELECT CASE WHEN errors = '' THEN 'PASSED' ELSE 'FAILED' END AS status, errors,
       CASE WHEN errors = '' THEN CAST(rows_ AS BIGINT) END AS row_count
FROM e
