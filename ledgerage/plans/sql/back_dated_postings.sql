-- Lines recorded long after their posting date, per company and posting month.
WITH lines AS (SELECT DISTINCT * FROM account_move_line),
x AS (SELECT company_id, CAST(date_trunc('month', date) AS DATE) AS posting_month,
             CAST(CAST(create_date AS DATE) - date AS INTEGER) AS lag FROM lines)
SELECT company_id, posting_month, CAST(COUNT(*) AS BIGINT) AS lines,
       CAST(COUNT(*) FILTER (WHERE lag > 30) AS BIGINT) AS late_lines, CAST(MAX(lag) AS INTEGER) AS max_lag_days
FROM x GROUP BY company_id, posting_month
