-- Debit and credit totals per company and posting day over distinct lines.
WITH lines AS (SELECT DISTINCT * FROM account_move_line)
SELECT company_id, date AS posting_date, CAST(COUNT(*) AS BIGINT) AS lines,
       CAST(SUM(debit) AS DECIMAL(38,2)) AS total_debit, CAST(SUM(credit) AS DECIMAL(38,2)) AS total_credit
FROM lines GROUP BY company_id, date
