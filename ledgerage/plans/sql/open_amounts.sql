-- Open amounts of posted receivable and payable lines on each of {days}, from lines and allocations alone.
WITH days(d) AS (SELECT CAST(d AS DATE) FROM ({days}) x(d)),
lines AS (
    SELECT DISTINCT l.id, l.company_id, l.partner_id, l.date, l.date_maturity, l.debit - l.credit AS amount,
           a.internal_type AS side, m.move_type, m.name AS ref
    FROM account_move_line l JOIN account_account a ON a.id = l.account_id JOIN account_move m ON m.id = l.move_id
    WHERE m.state = 'posted' AND a.internal_type IN ('receivable', 'payable')
),
settled AS (
    SELECT debit_move_id AS id, max_date, -amount AS change FROM account_partial_reconcile
    UNION ALL SELECT credit_move_id, max_date, amount FROM account_partial_reconcile
),
changes AS (SELECT d, id, SUM(change) AS change FROM days JOIN settled ON max_date <= d GROUP BY d, id)
SELECT days.d, l.*, l.amount + COALESCE(c.change, 0) AS open
FROM days JOIN lines l ON l.date <= days.d LEFT JOIN changes c ON c.id = l.id AND c.d = days.d
