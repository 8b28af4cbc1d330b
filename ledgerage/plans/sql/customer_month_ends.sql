-- Customer documents at month ends, never below 0, with their overdue bucket.
SELECT id, company_id, partner_id, d, greatest(open, 0) AS open,
       CASE WHEN d - date_maturity < 0 THEN 'intv0' ELSE 'intv' || least(5, greatest(1, (d - date_maturity + 29) // 30)) END AS bucket
FROM ({open_amounts}) o WHERE side = 'receivable' AND amount > 0 AND date_maturity IS NOT NULL
