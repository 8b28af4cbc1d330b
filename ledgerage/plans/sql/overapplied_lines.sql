-- Receivable and payable lines with more allocated against them than their amount.
WITH lines AS (SELECT DISTINCT l.* FROM account_move_line l JOIN account_account a ON a.id = l.account_id
               WHERE a.internal_type IN ('receivable', 'payable')),
s AS (SELECT id, SUM(amount) AS allocated FROM (
        SELECT debit_move_id AS id, amount FROM account_partial_reconcile
        UNION ALL SELECT credit_move_id, amount FROM account_partial_reconcile) u GROUP BY id)
SELECT l.id AS line_id, CAST(l.debit + l.credit AS DECIMAL(38,2)) AS line_amount,
       CAST(s.allocated AS DECIMAL(38,2)) AS allocated
FROM lines l JOIN s ON s.id = l.id WHERE s.allocated > l.debit + l.credit
