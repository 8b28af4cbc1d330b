-- Month-end balances as known at each of the next twelve month ends.
WITH lines AS (
    SELECT DISTINCT l.id, l.company_id, l.date, CAST(l.create_date AS DATE) AS recorded, a.internal_type AS side,
           CASE WHEN a.internal_type = 'receivable' THEN l.debit - l.credit ELSE l.credit - l.debit END AS amount
    FROM account_move_line l JOIN account_account a ON a.id = l.account_id JOIN account_move m ON m.id = l.move_id
    WHERE m.state = 'posted' AND a.internal_type IN ('receivable', 'payable')
),
months AS (SELECT last_day(m) AS d, CAST(row_number() OVER (ORDER BY m) AS INTEGER) AS n
           FROM range(TIMESTAMP '2021-01-01', TIMESTAMP '2026-01-01', INTERVAL 1 MONTH) r(m)),
sums AS (
    SELECT c.id AS company_id, s.side, m.d AS month_end, k.d AS known_on, CAST(COALESCE(SUM(l.amount), 0) AS DECIMAL(38,2)) AS balance
    FROM res_company c CROSS JOIN (VALUES ('receivable'), ('payable')) s(side) CROSS JOIN months m
    JOIN months k ON k.n BETWEEN m.n AND m.n + 12
    LEFT JOIN lines l ON l.company_id = c.id AND l.side = s.side AND l.date <= m.d AND l.recorded <= k.d
    GROUP BY c.id, s.side, m.d, k.d
)
SELECT *, CAST(balance - first(balance) OVER (PARTITION BY company_id, side, month_end ORDER BY known_on) AS DECIMAL(38,2)) AS change
FROM sums
