-- Allocations naming a line that is not in the line table.
WITH ids AS (SELECT DISTINCT id FROM account_move_line),
x AS (
    SELECT r.id, r.amount,
           r.debit_move_id NOT IN (SELECT id FROM ids) AS d_missing,
           r.credit_move_id NOT IN (SELECT id FROM ids) AS c_missing
    FROM account_partial_reconcile r
)
SELECT id AS allocation_id,
       CASE WHEN d_missing AND c_missing THEN 'both' WHEN d_missing THEN 'debit' ELSE 'credit' END AS missing_side,
       CAST(amount AS DECIMAL(38,2)) AS amount
FROM x WHERE d_missing OR c_missing
