-- Company partners with the printed name (DuckDB upper-cases ß to ẞ; reports print SS).
SELECT id AS partner_id, upper(replace(name, 'ß', 'ss')) AS partner_name
FROM res_partner WHERE is_company
