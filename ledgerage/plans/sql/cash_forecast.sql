-- What is open today, paid week by week as documents equally overdue at past month ends were.
WITH o AS (
    SELECT id, company_id, side, d, greatest(CASE side WHEN 'receivable' THEN open ELSE -open END, 0) AS open,
           CASE WHEN d - date_maturity < 0 THEN 'intv0' ELSE 'intv' || least(5, greatest(1, (d - date_maturity + 29) // 30)) END AS bucket
    FROM ({open_amounts}) l WHERE date_maturity IS NOT NULL AND CASE side WHEN 'receivable' THEN amount > 0 ELSE amount < 0 END
),
past AS (
    SELECT a.company_id, a.side, a.bucket, k, CAST(SUM(b.open) AS DOUBLE) AS left_open
    FROM o a CROSS JOIN range(0, 14) w(k) JOIN o b ON b.id = a.id AND b.d = a.d + CAST(7 * k AS INTEGER)
    WHERE a.open > 0 AND a.d = last_day(a.d) AND a.d <= DATE '2025-09-30' GROUP BY ALL
),
shares AS (
    SELECT b.company_id, b.side, b.bucket, b.k, (a.left_open - b.left_open) / s.left_open AS share
    FROM past b JOIN past a ON a.k = b.k - 1 AND (a.company_id, a.side, a.bucket) = (b.company_id, b.side, b.bucket)
    JOIN past s ON s.k = 0 AND (s.company_id, s.side, s.bucket) = (b.company_id, b.side, b.bucket)
),
today AS (SELECT company_id, side, bucket, SUM(open) AS due FROM o WHERE d = DATE '2025-12-31' AND open > 0 GROUP BY ALL)
SELECT t.company_id, t.side, CAST(w.k AS INTEGER) AS week, DATE '2025-12-31' + CAST(7 * w.k AS INTEGER) AS week_end,
       COALESCE(SUM(CAST(t.due AS DOUBLE) * s.share), 0) AS expected
FROM today t CROSS JOIN range(1, 14) w(k)
LEFT JOIN shares s ON s.k = w.k AND (s.company_id, s.side, s.bucket) = (t.company_id, t.side, t.bucket)
GROUP BY t.company_id, t.side, w.k
