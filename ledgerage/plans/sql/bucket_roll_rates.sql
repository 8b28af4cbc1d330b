-- Where each month end's open customer money stood a month later.
WITH o AS ({customer_month_ends}),
pairs AS (
    SELECT a.company_id, a.d, a.bucket AS from_bucket, b.bucket AS to_bucket, a.open, least(a.open, b.open) AS kept
    FROM o a JOIN o b ON b.id = a.id AND b.d = last_day(a.d + INTERVAL 1 DAY) WHERE a.open > 0
),
moved AS (
    SELECT company_id, d, from_bucket, to_bucket, kept AS amount FROM pairs
    UNION ALL SELECT company_id, d, from_bucket, 'paid', open - kept FROM pairs
)
SELECT company_id, d AS month_end, from_bucket, to_bucket, CAST(SUM(amount) AS DECIMAL(38,2)) AS amount,
       CAST(SUM(amount) AS DOUBLE) / CAST(SUM(SUM(amount)) OVER (PARTITION BY company_id, d, from_bucket) AS DOUBLE) AS share
FROM moved WHERE amount > 0 GROUP BY company_id, d, from_bucket, to_bucket
