-- Summaries in which open documents are laid on their instalments, the latest first.
WITH items AS ({items}),
entries AS (SELECT DISTINCT id, move_id FROM account_move_line),
plan AS (
    SELECT move_id, date_due, greatest(amount, 0) AS part,
           COALESCE(SUM(greatest(amount, 0)) OVER (PARTITION BY move_id ORDER BY date_due DESC, id DESC
                                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS later
    FROM account_move_instalment
),
total AS (SELECT move_id, SUM(part) AS planned FROM plan GROUP BY move_id),
documents AS (
    SELECT i.*, t.move_id, t.planned FROM items i JOIN entries e ON e.id = i.line_id
    LEFT JOIN total t ON t.move_id = e.move_id AND i.source = 'document' AND i.residual > 0
),
parts AS (
    SELECT variant, partner_id, item_date AS date, residual AS amount FROM documents WHERE planned IS NULL
    UNION ALL SELECT variant, partner_id, item_date, greatest(residual - planned, 0) FROM documents WHERE planned IS NOT NULL
    UNION ALL SELECT d.variant, d.partner_id, p.date_due, least(p.part, greatest(d.residual - p.later, 0))
    FROM documents d JOIN plan p ON p.move_id = d.move_id
),
aged AS (SELECT *, DATE '2025-12-31' - date AS days FROM parts)
SELECT variant, a.partner_id, {name} AS partner_name,
       CAST(COALESCE(SUM(amount) FILTER (days < 0), 0) AS DECIMAL(38,2)) AS intv0,
       CAST(COALESCE(SUM(amount) FILTER (days BETWEEN 0 AND 30), 0) AS DECIMAL(38,2)) AS intv1,
       CAST(COALESCE(SUM(amount) FILTER (days BETWEEN 31 AND 60), 0) AS DECIMAL(38,2)) AS intv2,
       CAST(COALESCE(SUM(amount) FILTER (days BETWEEN 61 AND 90), 0) AS DECIMAL(38,2)) AS intv3,
       CAST(COALESCE(SUM(amount) FILTER (days BETWEEN 91 AND 120), 0) AS DECIMAL(38,2)) AS intv4,
       CAST(COALESCE(SUM(amount) FILTER (days > 120), 0) AS DECIMAL(38,2)) AS intv5,
       CAST(SUM(amount) AS DECIMAL(38,2)) AS balance
FROM aged a JOIN res_partner p ON p.id = a.partner_id WHERE p.is_company GROUP BY variant, a.partner_id, p.name
