-- Line ids delivered more than once, and whether all copies agree.
WITH variants AS (
    SELECT id, COUNT(*) AS n FROM account_move_line
    GROUP BY id, move_id, company_id, account_id, partner_id, currency_id, date, date_maturity, ref, name, debit, credit, amount_residual, create_date, write_date
)
SELECT id AS line_id, CAST(SUM(n) AS BIGINT) AS copies, COUNT(*) = 1 AS identical
FROM variants GROUP BY id HAVING SUM(n) > 1
