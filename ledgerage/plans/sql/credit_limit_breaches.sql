-- Every customer on every day on which balance or terms change, with the terms that hold then.
WITH lines AS (
    SELECT DISTINCT l.id, l.company_id, l.partner_id, l.date, l.debit - l.credit AS amount
    FROM account_move_line l JOIN account_account a ON a.id = l.account_id JOIN account_move m ON m.id = l.move_id
    WHERE m.state = 'posted' AND a.internal_type = 'receivable' AND l.partner_id IS NOT NULL AND l.date <= DATE '2025-12-31'
),
terms AS (
    SELECT company_id, partner_id, valid_from, max(id) AS id
    FROM res_partner_credit WHERE valid_from <= DATE '2025-12-31' GROUP BY 1, 2, 3
),
days AS (SELECT company_id, partner_id, date AS day FROM lines UNION SELECT company_id, partner_id, valid_from FROM terms),
moves AS (SELECT company_id, partner_id, date AS day, SUM(amount) AS change FROM lines GROUP BY 1, 2, 3),
balances AS (
    SELECT d.*, COALESCE(SUM(m.change) OVER (PARTITION BY d.company_id, d.partner_id ORDER BY d.day), 0) AS balance
    FROM days d LEFT JOIN moves m ON m.company_id = d.company_id AND m.partner_id = d.partner_id AND m.day = d.day
),
states AS (
    SELECT b.*, c.user_id, b.balance - c.credit_limit AS excess, COALESCE(b.balance > c.credit_limit, FALSE) AS breach
    FROM balances b ASOF LEFT JOIN terms t ON t.company_id = b.company_id AND t.partner_id = b.partner_id AND b.day >= t.valid_from
    LEFT JOIN res_partner_credit c ON c.id = t.id
),
runs AS (
    SELECT *, row_number() OVER (PARTITION BY company_id, partner_id ORDER BY day)
              - row_number() OVER (PARTITION BY company_id, partner_id, breach ORDER BY day) AS run,
           LEAD(day) OVER (PARTITION BY company_id, partner_id ORDER BY day) AS next_day
    FROM states
)
SELECT company_id, partner_id, min(day) AS first_day,
       CASE WHEN bool_or(next_day IS NULL) THEN NULL ELSE max(next_day) - 1 END AS last_day,
       CAST(max(excess) AS DECIMAL(38,2)) AS peak_excess, first(user_id ORDER BY day) AS user_id
FROM runs WHERE breach GROUP BY company_id, partner_id, run
