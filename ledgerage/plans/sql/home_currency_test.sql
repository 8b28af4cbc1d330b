-- Whether any company keeps its books in each currency.
SELECT c.id AS currency_id, EXISTS (SELECT 1 FROM res_company k WHERE k.currency_id = c.id) AS is_home
FROM res_currency c
