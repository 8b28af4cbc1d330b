-- Unapplied remainder of every payment line per variant: payment amount plus negated allocations.
WITH lines AS (SELECT DISTINCT * FROM account_move_line),
rec AS (SELECT l.* FROM lines l JOIN account_account a ON a.id = l.account_id WHERE a.internal_type = 'receivable'),
pay AS (SELECT l.* FROM lines l JOIN account_account a ON a.id = l.account_id WHERE a.internal_type = 'payable'),
u AS (
    SELECT 'RB' AS variant, id AS line_id, credit AS amount FROM rec WHERE credit <> 0
    UNION ALL SELECT 'RF', id, credit FROM rec WHERE credit <> 0
    UNION ALL SELECT 'PB', id, debit FROM pay WHERE debit <> 0
    UNION ALL SELECT 'PF', id, debit FROM pay WHERE debit <> 0
    UNION ALL SELECT 'RB', credit_move_id, -amount FROM account_partial_reconcile
        WHERE debit_move_id IN (SELECT id FROM rec WHERE debit <> 0)
    UNION ALL SELECT 'RF', credit_move_id, -amount FROM account_partial_reconcile
        WHERE debit_move_id IN (SELECT id FROM rec WHERE credit = 0)
    UNION ALL SELECT 'PB', debit_move_id, -amount FROM account_partial_reconcile
        WHERE debit_move_id IN (SELECT id FROM pay)
    UNION ALL SELECT 'PF', debit_move_id, -amount FROM account_partial_reconcile
        WHERE credit_move_id IN (SELECT id FROM pay)
)
SELECT variant, line_id, CAST(SUM(amount) AS DECIMAL(38,2)) AS payment_residual FROM u GROUP BY variant, line_id
