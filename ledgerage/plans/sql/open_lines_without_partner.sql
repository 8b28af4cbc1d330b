-- Open receivable and payable amounts on lines without a valid partner.
WITH lines AS (SELECT DISTINCT l.* FROM account_move_line l JOIN account_account a ON a.id = l.account_id
               WHERE a.internal_type IN ('receivable', 'payable') AND l.amount_residual <> 0),
x AS (SELECT l.*, CASE WHEN l.partner_id IS NULL THEN 'null'
                       WHEN NOT EXISTS (SELECT 1 FROM res_partner p WHERE p.id = l.partner_id) THEN 'unknown' END AS reason
      FROM lines l)
SELECT company_id, account_id, reason, CAST(COUNT(*) AS BIGINT) AS lines,
       CAST(SUM(amount_residual) AS DECIMAL(38,2)) AS residual
FROM x WHERE reason IS NOT NULL GROUP BY company_id, account_id, reason
