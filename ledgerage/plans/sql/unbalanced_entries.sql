-- Entries whose distinct lines do not balance, or whose entry row is missing.
WITH lines AS (SELECT DISTINCT * FROM account_move_line),
m AS (SELECT move_id, COUNT(*) AS lines, SUM(debit) AS d, SUM(credit) AS c FROM lines GROUP BY move_id)
SELECT m.move_id, CAST(m.lines AS BIGINT) AS lines, CAST(m.d AS DECIMAL(38,2)) AS total_debit,
       CAST(m.c AS DECIMAL(38,2)) AS total_credit, e.id IS NOT NULL AS entry_exists
FROM m LEFT JOIN account_move e ON e.id = m.move_id
WHERE m.d <> m.c OR e.id IS NULL
