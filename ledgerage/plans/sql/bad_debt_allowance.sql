-- Money still open a year later counts as lost; past loss rates applied to what is open now.
WITH o AS ({customer_month_ends}),
past AS (
    SELECT a.company_id, a.bucket, SUM(least(a.open, b.open)) AS lost, SUM(a.open) AS seen
    FROM o a JOIN o b ON b.id = a.id AND b.d = last_day(a.d - INTERVAL 15 DAY + INTERVAL 1 YEAR) WHERE a.open > 0 GROUP BY 1, 2
),
now AS (SELECT company_id, bucket, SUM(open) AS open FROM o WHERE d = DATE '2025-12-31' AND open > 0 GROUP BY 1, 2)
SELECT n.company_id, n.bucket, CAST(n.open AS DECIMAL(38,2)) AS open_amount,
       CAST(lost AS DOUBLE) / CAST(seen AS DOUBLE) AS loss_rate,
       CAST(n.open AS DOUBLE) * (CAST(lost AS DOUBLE) / CAST(seen AS DOUBLE)) AS allowance
FROM now n LEFT JOIN past p ON p.company_id = n.company_id AND p.bucket = n.bucket
