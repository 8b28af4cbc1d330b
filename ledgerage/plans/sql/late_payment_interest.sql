-- Each allocation changes the amount from its day on; money-days follow from the days left until the end.
WITH lines AS (
    SELECT DISTINCT l.id, l.company_id, l.partner_id, greatest(l.date, l.date_maturity) AS since, l.debit - l.credit AS amount, m.name AS ref
    FROM account_move_line l JOIN account_account a ON a.id = l.account_id JOIN account_move m ON m.id = l.move_id
    WHERE m.state = 'posted' AND m.move_type = 'out_invoice' AND a.internal_type = 'receivable' AND l.debit > l.credit
      AND l.date_maturity IS NOT NULL AND l.date <= DATE '2025-12-31'
),
settled AS (
    SELECT debit_move_id AS id, max_date, -amount AS change FROM account_partial_reconcile
    UNION ALL SELECT credit_move_id, max_date, amount FROM account_partial_reconcile
),
steps AS (
    SELECT id, since AS day, amount AS change FROM lines
    UNION ALL SELECT l.id, greatest(s.max_date, l.since), s.change FROM lines l JOIN settled s ON s.id = l.id
    WHERE s.max_date <= DATE '2025-12-31'
),
days AS (SELECT id, day, SUM(change) AS change FROM steps GROUP BY id, day),
levels AS (
    SELECT id, day, SUM(change) OVER w AS open, COALESCE(LEAD(day) OVER w, greatest(day, DATE '2025-12-31')) AS until
    FROM days WINDOW w AS (PARTITION BY id ORDER BY day)
),
counted AS (
    SELECT id, SUM(greatest(open, 0) * greatest(0, least(until, DATE '2025-12-31') - day)) AS money_days,
           greatest(arg_max(open, day), 0) AS open_amount
    FROM levels GROUP BY id
)
SELECT l.id AS line_id, l.company_id, l.partner_id, l.ref, CAST(open_amount AS DECIMAL(38,2)) AS open_amount,
       CAST(money_days AS DECIMAL(38,2)) AS money_days, CAST(money_days AS DOUBLE) * 0.08 / 365 AS interest
FROM counted JOIN lines l ON l.id = counted.id WHERE money_days > 0
