"""Open-item SQL generated from the variant rules, with optional keys.

``by_company`` nets each company's lines, entries and allocations only with
each other (one ledger per company).  ``per_currency`` evaluates the report
once per currency of ``res_currency``: a row passes currency ``c`` when its
currency is ``c``, or is NULL and some company keeps its books in ``c``.
"""

from __future__ import annotations

# Per variant: side, payment column, allocation group key, qualifying key,
# test on the qualifying line, allocation currency column, whether unapplied
# payments need a posted entry, document test, reported document amount.
RULES = {
    "RB": ("receivable", "credit", "credit_move_id", "debit_move_id", "q.debit <> 0", "credit_currency_id",
           False, "m.move_type = 'out_invoice' AND l.amount_residual <> 0", "l.amount_residual"),
    "RF": ("receivable", "credit", "credit_move_id", "debit_move_id", "q.credit = 0", "credit_currency_id",
           True, "l.amount_residual > 0", "l.amount_residual"),
    "PB": ("payable", "debit", "debit_move_id", "debit_move_id", "TRUE", "debit_currency_id",
           True, "l.credit <> 0 AND abs(l.amount_residual) > 0.01", "abs(l.amount_residual)"),
    "PF": ("payable", "debit", "debit_move_id", "credit_move_id", "TRUE", "debit_currency_id",
           True, "l.credit <> 0 AND abs(l.amount_residual) > 0.01", "abs(l.amount_residual)"),
}


def items(variant: str, by_company: bool = False, per_currency: bool = False) -> str:
    side, pay, group, qual, qual_test, alloc_cur, posted, doc_test, doc_amount = RULES[variant]
    k = "company_id" if by_company else None
    same = (lambda a, b: f" AND {a}.company_id = {b}.company_id") if k else (lambda a, b: "")
    ksel = (lambda a: f"{a}.company_id, ") if k else (lambda a: "")
    kgrp = "company_id, " if k else ""
    # Pairs (currency a row may carry, currency filter it passes); NULL passes home currencies.
    cur_grid = ("cur AS (SELECT id AS match, id AS cid FROM res_currency UNION ALL "
                "SELECT NULL, id FROM res_currency WHERE id IN (SELECT currency_id FROM res_company)),")
    passes = (lambda col: f" AND {col} IS NOT DISTINCT FROM cur.match") if per_currency else (lambda col: "")
    cjoin = ", cur" if per_currency else ""
    csel = "cur.cid AS currency_filter, " if per_currency else ""
    cgrp = "currency_filter, " if per_currency else ""
    cref = (lambda a: f"{a}.currency_filter, ") if per_currency else (lambda a: "")
    if k:
        qualifies = f"EXISTS (SELECT 1 FROM on_side q WHERE q.id = r.{qual} AND q.company_id = r.company_id AND {qual_test})"
    else:
        qualifies = f"r.{qual} IN (SELECT q.id FROM on_side q WHERE {qual_test})"
    return f"""
WITH lines AS (SELECT DISTINCT * FROM account_move_line),
{cur_grid if per_currency else ''}
on_side AS (SELECT l.* FROM lines l JOIN account_account a ON a.id = l.account_id WHERE a.internal_type = '{side}'),
u AS (
    SELECT {ksel('l')}{csel}l.id AS line_id, l.{pay} AS amount FROM on_side l{cjoin}
    WHERE l.{pay} <> 0{passes('l.currency_id')}
    UNION ALL
    SELECT {ksel('r')}{csel}r.{group}, -r.amount FROM account_partial_reconcile r{cjoin}
    WHERE {qualifies}{passes('r.' + alloc_cur)}
),
netted AS (SELECT {kgrp}{cgrp}line_id, SUM(amount) AS payment_residual FROM u GROUP BY {kgrp}{cgrp}line_id)
SELECT {ksel('n')}{cref('n')}'payment' AS source, l.id AS line_id, l.partner_id, l.account_id, l.date AS item_date,
       l.ref, -n.payment_residual AS residual, CAST(NULL AS BIGINT) AS warehouse_id
FROM netted n JOIN lines l ON l.id = n.line_id{same('l', 'n')}
{"JOIN account_move m ON m.id = l.move_id" + same('m', 'l') if posted else ""}
WHERE abs(n.payment_residual) > 0.01 {"AND m.state = 'posted'" if posted else ""}
UNION ALL
SELECT {ksel('l')}{'cur.cid, ' if per_currency else ''}'document', l.id, l.partner_id, l.account_id, l.date_maturity, m.name,
       {doc_amount}, m.warehouse_id
FROM on_side l JOIN account_move m ON m.id = l.move_id{same('m', 'l')}{cjoin}
WHERE m.state = 'posted' AND {doc_test}{passes('l.currency_id')}
"""
