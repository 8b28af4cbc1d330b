-- Open items of the basic payable aging (PB).
WITH lines AS (SELECT DISTINCT * FROM account_move_line),
on_side AS (
    SELECT l.* FROM lines l JOIN account_account a ON a.id = l.account_id
    WHERE a.internal_type = 'payable'
),
paid AS (SELECT id AS line_id, debit AS amount FROM on_side WHERE debit <> 0),
applied AS (
    SELECT debit_move_id AS line_id, -SUM(amount) AS amount
    FROM account_partial_reconcile
    WHERE debit_move_id IN (SELECT id FROM on_side)
    GROUP BY debit_move_id
),
netted AS (
    SELECT line_id, SUM(amount) AS payment_residual
    FROM (SELECT * FROM paid UNION ALL SELECT * FROM applied) u
    GROUP BY line_id
)
SELECT 'payment' AS source, l.id AS line_id, l.partner_id, l.company_id, l.account_id,
       l.date AS item_date, l.ref, -n.payment_residual AS residual,
       CAST(NULL AS BIGINT) AS warehouse_id
FROM netted n JOIN lines l ON l.id = n.line_id JOIN account_move m ON m.id = l.move_id
WHERE abs(n.payment_residual) > 0.01 AND m.state = 'posted'
UNION ALL
SELECT 'document', l.id, l.partner_id, l.company_id, l.account_id, l.date_maturity, m.name, abs(l.amount_residual), m.warehouse_id
FROM on_side l JOIN account_move m ON m.id = l.move_id
WHERE m.state = 'posted' AND l.credit <> 0 AND abs(l.amount_residual) > 0.01
