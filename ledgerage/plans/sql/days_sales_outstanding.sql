-- Receivable balance over the revenue of three months, in days.
WITH lines AS (
    SELECT DISTINCT l.id, l.company_id, l.date, l.debit - l.credit AS amount, m.move_type IN ('out_invoice', 'out_refund') AS sale
    FROM account_move_line l JOIN account_account a ON a.id = l.account_id JOIN account_move m ON m.id = l.move_id
    WHERE m.state = 'posted' AND a.internal_type = 'receivable'
),
months AS (SELECT CAST(m AS DATE) AS month, last_day(m) AS month_end, CAST(m - INTERVAL 2 MONTH AS DATE) AS since
           FROM range(TIMESTAMP '2021-01-01', TIMESTAMP '2026-01-01', INTERVAL 1 MONTH) r(m)),
sums AS (
    SELECT c.id AS company_id, month, COALESCE(SUM(amount), 0) AS balance,
           COALESCE(SUM(amount) FILTER (sale AND l.date >= since), 0) AS revenue, month_end - since + 1 AS days
    FROM res_company c CROSS JOIN months LEFT JOIN lines l ON l.company_id = c.id AND l.date <= month_end
    GROUP BY c.id, month, month_end, since
)
SELECT company_id, month, CAST(balance AS DECIMAL(38,2)) AS balance, CAST(revenue AS DECIMAL(38,2)) AS revenue,
       CASE WHEN revenue > 0 THEN CAST(balance AS DOUBLE) / CAST(revenue AS DOUBLE) * days END AS dso_days
FROM sums
