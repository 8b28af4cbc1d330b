-- Aging at past closing dates.
WITH o AS ({open_amounts}),
items AS (
    SELECT d, side, company_id, partner_id, CASE WHEN side = 'receivable' THEN open ELSE -open END AS open,
           (side = 'receivable') = (amount > 0) AND amount <> 0 AS document,
           d - CASE WHEN (side = 'receivable') = (amount > 0) AND amount <> 0 THEN date_maturity ELSE date END AS days
    FROM o
)
SELECT d AS closing_date, side, i.company_id, i.partner_id, {name} AS partner_name, COUNT(*) AS items,
       CAST(COALESCE(SUM(open) FILTER (days < 0), 0) AS DECIMAL(38,2)) AS intv0,
       CAST(COALESCE(SUM(open) FILTER (days BETWEEN 0 AND 30), 0) AS DECIMAL(38,2)) AS intv1,
       CAST(COALESCE(SUM(open) FILTER (days BETWEEN 31 AND 60), 0) AS DECIMAL(38,2)) AS intv2,
       CAST(COALESCE(SUM(open) FILTER (days BETWEEN 61 AND 90), 0) AS DECIMAL(38,2)) AS intv3,
       CAST(COALESCE(SUM(open) FILTER (days BETWEEN 91 AND 120), 0) AS DECIMAL(38,2)) AS intv4,
       CAST(COALESCE(SUM(open) FILTER (days > 120), 0) AS DECIMAL(38,2)) AS intv5,
       CAST(SUM(open) AS DECIMAL(38,2)) AS balance
FROM items i JOIN res_partner p ON p.id = i.partner_id
WHERE p.is_company AND (abs(open) > 0.01 OR (side = 'receivable' AND document AND open <> 0))
GROUP BY ALL
