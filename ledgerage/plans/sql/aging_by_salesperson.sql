-- Customer aging per salesperson of the latest terms.
WITH items AS ({detail_rows}),
terms AS (
    SELECT company_id, partner_id, user_id FROM res_partner_credit WHERE valid_from <= DATE '2025-12-31'
    QUALIFY row_number() OVER (PARTITION BY company_id, partner_id ORDER BY valid_from DESC, id DESC) = 1
)
SELECT t.user_id, u.name AS salesperson, COUNT(*) AS items, COUNT(DISTINCT i.partner_id) AS partners, {sums}
FROM items i LEFT JOIN terms t ON t.company_id = i.company_id AND t.partner_id = i.partner_id
LEFT JOIN res_users u ON u.id = t.user_id
GROUP BY t.user_id, u.name
