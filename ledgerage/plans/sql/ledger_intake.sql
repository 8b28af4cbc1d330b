-- The first fault of every entry, and what it does to lines and allocations.
WITH lines AS (SELECT DISTINCT id, move_id, company_id, account_id, debit, credit FROM account_move_line),
entries AS (SELECT id FROM account_move UNION SELECT move_id FROM lines),
judged AS (
    SELECT e.id, CASE
        WHEN e.id NOT IN (SELECT id FROM account_move) THEN 'no_entry'
        WHEN COUNT(l.id) = 0 THEN 'no_lines'
        WHEN bool_or(l.account_id NOT IN (SELECT id FROM account_account)) THEN 'unknown_account'
        WHEN bool_or(l.company_id <> m.company_id) THEN 'other_company'
        WHEN SUM(l.debit) <> SUM(l.credit) THEN 'unbalanced' ELSE 'accepted' END AS reason
    FROM entries e LEFT JOIN lines l ON l.move_id = e.id LEFT JOIN account_move m ON m.id = e.id GROUP BY e.id
),
ends AS (
    SELECT r.id, CASE WHEN d.id IS NULL OR c.id IS NULL THEN 'missing_line'
                      WHEN jd.reason <> 'accepted' OR jc.reason <> 'accepted' THEN 'quarantined_line' ELSE 'accepted' END AS reason
    FROM account_partial_reconcile r LEFT JOIN lines d ON d.id = r.debit_move_id LEFT JOIN lines c ON c.id = r.credit_move_id
    LEFT JOIN judged jd ON jd.id = d.move_id LEFT JOIN judged jc ON jc.id = c.move_id
)
SELECT 'account_move' AS table_name, j.reason, COUNT(DISTINCT m.id) AS rows FROM account_move m JOIN judged j ON j.id = m.id GROUP BY ALL
UNION ALL
SELECT 'account_move_line', j.reason, COUNT(DISTINCT l.id) FROM lines l JOIN judged j ON j.id = l.move_id GROUP BY ALL
UNION ALL
SELECT 'account_partial_reconcile', reason, COUNT(DISTINCT id) FROM ends GROUP BY ALL
