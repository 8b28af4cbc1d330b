-- Payments applied to open documents of the same partner, oldest first.
-- Both queues become intervals of money; what overlaps is applied.
WITH items AS ({items}),
queued AS (
    SELECT *, SUM(money) OVER (PARTITION BY variant, source, company_id, partner_id
                               ORDER BY item_date ASC NULLS LAST, line_id ROWS UNBOUNDED PRECEDING) AS upto
    FROM (SELECT variant, source, company_id, partner_id, line_id, item_date,
                 CASE WHEN source = 'payment' THEN -residual ELSE residual END AS money FROM items) i
    WHERE money > 0 AND partner_id IS NOT NULL
)
SELECT p.variant, p.company_id, p.partner_id, p.line_id AS payment_line_id, d.line_id AS document_line_id,
       CAST(least(p.upto, d.upto) - greatest(p.upto - p.money, d.upto - d.money) AS DECIMAL(38,2)) AS amount
FROM queued p JOIN queued d ON d.variant = p.variant AND d.company_id = p.company_id AND d.partner_id = p.partner_id
WHERE p.source = 'payment' AND d.source = 'document' AND p.upto - p.money < d.upto AND d.upto - d.money < p.upto
