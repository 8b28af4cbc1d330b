-- Existing partners linked to tag 1, 10 or 22 (an existing category), each once.
SELECT p.id AS partner_id FROM res_partner p
WHERE EXISTS (
    SELECT 1 FROM res_partner_res_partner_category_rel r JOIN res_partner_category c ON c.id = r.category_id
    WHERE r.partner_id = p.id AND r.category_id IN (1, 10, 22)
)
