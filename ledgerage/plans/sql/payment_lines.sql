-- Credits on receivable accounts and debits on payable accounts, each line once.
WITH lines AS (SELECT DISTINCT * FROM account_move_line)
SELECT 'receivable' AS side, l.id AS line_id, CAST(l.credit AS DECIMAL(38,2)) AS amount
FROM lines l JOIN account_account a ON a.id = l.account_id
WHERE a.internal_type = 'receivable' AND l.credit <> 0
UNION ALL
SELECT 'payable', l.id, CAST(l.debit AS DECIMAL(38,2))
FROM lines l JOIN account_account a ON a.id = l.account_id
WHERE a.internal_type = 'payable' AND l.debit <> 0
