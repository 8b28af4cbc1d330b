-- Each line id once: the latest by write_date, then create_date.
SELECT id, move_id, company_id, account_id, partner_id, currency_id, date, date_maturity, ref, name,
       debit, credit, amount_residual, create_date, write_date
FROM account_move_line
QUALIFY row_number() OVER (PARTITION BY id ORDER BY write_date DESC, create_date DESC) = 1
