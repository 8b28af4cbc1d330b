-- Negated qualifying allocations per payment line, per variant.
WITH lines AS (SELECT DISTINCT * FROM account_move_line),
rec AS (SELECT l.* FROM lines l JOIN account_account a ON a.id = l.account_id WHERE a.internal_type = 'receivable'),
pay AS (SELECT l.* FROM lines l JOIN account_account a ON a.id = l.account_id WHERE a.internal_type = 'payable')
SELECT 'RB' AS variant, credit_move_id AS line_id, CAST(-SUM(amount) AS DECIMAL(38,2)) AS applied
FROM account_partial_reconcile WHERE debit_move_id IN (SELECT id FROM rec WHERE debit <> 0) GROUP BY credit_move_id
UNION ALL
SELECT 'RF', credit_move_id, CAST(-SUM(amount) AS DECIMAL(38,2))
FROM account_partial_reconcile WHERE debit_move_id IN (SELECT id FROM rec WHERE credit = 0) GROUP BY credit_move_id
UNION ALL
SELECT 'PB', debit_move_id, CAST(-SUM(amount) AS DECIMAL(38,2))
FROM account_partial_reconcile WHERE debit_move_id IN (SELECT id FROM pay) GROUP BY debit_move_id
UNION ALL
SELECT 'PF', debit_move_id, CAST(-SUM(amount) AS DECIMAL(38,2))
FROM account_partial_reconcile WHERE credit_move_id IN (SELECT id FROM pay) GROUP BY debit_move_id
