-- Allocations whose currency columns disagree with their lines' currency (NULL equals NULL).
WITH lines AS (SELECT DISTINCT id, currency_id FROM account_move_line)
SELECT r.id AS allocation_id, r.debit_currency_id, dl.currency_id AS debit_line_currency_id,
       r.credit_currency_id, cl.currency_id AS credit_line_currency_id,
       r.debit_currency_id IS NOT DISTINCT FROM dl.currency_id AS debit_ok,
       r.credit_currency_id IS NOT DISTINCT FROM cl.currency_id AS credit_ok
FROM account_partial_reconcile r
JOIN lines dl ON dl.id = r.debit_move_id
JOIN lines cl ON cl.id = r.credit_move_id
WHERE r.debit_currency_id IS DISTINCT FROM dl.currency_id OR r.credit_currency_id IS DISTINCT FROM cl.currency_id
