-- Receivable and payable lines whose stored residual disagrees with amount minus allocations.
WITH lines AS (SELECT DISTINCT l.* FROM account_move_line l JOIN account_account a ON a.id = l.account_id
               WHERE a.internal_type IN ('receivable', 'payable')),
d AS (SELECT debit_move_id AS id, SUM(amount) AS s FROM account_partial_reconcile GROUP BY 1),
c AS (SELECT credit_move_id AS id, SUM(amount) AS s FROM account_partial_reconcile GROUP BY 1),
x AS (
    SELECT l.id, l.amount_residual AS stored,
           l.debit - l.credit - COALESCE(d.s, 0) + COALESCE(c.s, 0) AS computed
    FROM lines l LEFT JOIN d ON d.id = l.id LEFT JOIN c ON c.id = l.id
)
SELECT id AS line_id, CAST(stored AS DECIMAL(38,2)) AS stored, CAST(computed AS DECIMAL(38,2)) AS computed,
       CAST(stored - computed AS DECIMAL(38,2)) AS difference
FROM x WHERE stored <> computed
