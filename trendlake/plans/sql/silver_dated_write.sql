SELECT strftime(trending_date, '%Y') AS year, strftime(trending_date, '%m') AS month,
       strftime(trending_date, '%d') AS day, count(*) AS row_count
FROM {unified_silver} u
GROUP BY 1, 2, 3
