"""A small hand-built ledger whose rows separate the four aging variants.

Each line is its own entry (``move_id = id``); the entry is named ``M<id>``
and the line's reference is ``L<id>``.  Balancing lines are left out: no
report reads them.  Reports run as of 2024-03-31 with width 30.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import SparkSession

from ledgerage.sources.ledger import Ledger
from ledgerage.sources.schemas import TABLE_SCHEMAS

AS_OF = dt.date(2024, 3, 31)
WIDTH = 30

D = dt.date.fromisoformat


def money(x) -> Decimal:
    return Decimal(str(x)).quantize(Decimal("0.01"))


# id, partner, account, state, move_type, warehouse, currency, date, date_maturity, debit, credit, residual
LINES = [
    (1, 1, 10, "posted", "out_invoice", 1, None, "2024-03-02", "2024-04-01", 100, 0, 100),
    (2, 1, 10, "posted", "out_invoice", 1, 1, "2024-02-01", "2024-03-01", 200, 0, 150),
    (3, 1, 10, "posted", "entry", None, 1, "2024-03-31", None, 0, 80, -30),
    (4, 1, 11, "posted", "out_invoice", 2, 2, "2024-01-30", "2024-02-29", 300, 0, 280),
    (5, 2, 10, "draft", "entry", None, 1, "2024-01-31", None, 0, 40, -40),
    (6, 2, 10, "posted", "entry", None, 1, "2024-01-30", "2024-01-30", 60, 0, 60),
    (7, 2, 10, "posted", "out_invoice", 99, 1, "2023-11-02", "2023-12-02", 0.01, 0, 0.01),
    (8, 2, 10, "posted", "out_invoice", 1, 1, "2024-01-15", None, 70, 0, 70),
    (9, 2, 10, "posted", "out_invoice", 1, 1, "2023-12-01", "2023-12-01", 0, 25, -25),
    (10, 3, 10, "posted", "out_invoice", 1, 1, "2024-02-01", "2024-03-01", 500, 0, 500),
    (11, 4, 10, "posted", "out_invoice", 1, 1, "2024-02-01", "2024-03-01", 600, 0, 600),
    (12, 1, 10, "posted", "entry", None, 1, "2024-03-15", None, 0, 0.01, -0.01),
    (13, 1, 10, "posted", "entry", None, 1, "2024-04-10", None, 0, 10, -10),
    (14, 1, 11, "posted", "entry", None, 2, "2024-03-31", None, 0, 20, 0),
    (21, 1, 20, "posted", "in_invoice", 1, 1, "2023-12-02", "2024-01-01", 0, 400, -250),
    (22, 1, 20, "posted", "entry", None, 1, "2023-12-31", None, 200, 0, 50),
    (23, 2, 20, "posted", "in_invoice", 1, 1, "2024-02-01", "2024-03-01", 0, 0.01, -0.01),
    (24, 2, 20, "draft", "entry", None, 1, "2024-03-01", None, 90, 0, 90),
    (25, 2, 20, "posted", "entry", None, 1, "2024-03-31", None, 35, 0, 0),
    (26, 2, 30, "posted", "entry", None, 1, "2024-03-31", None, 0, 35, 0),
    (27, 2, 20, "posted", "in_invoice", 2, 2, "2023-11-01", "2023-12-01", 0, 120, -120),
]

# debit line, credit line, amount, debit currency, credit currency
ALLOCATIONS = [(2, 3, 50, 1, 1), (4, 14, 20, 2, None), (22, 21, 150, 1, 1), (25, 26, 35, 1, 1)]

PARTNERS = [(1, "Acme Ltd", True), (2, "beta Co", True), (3, "Casey Doe", False), (4, "Delta", None)]
ACCOUNTS = [(10, "receivable"), (11, "receivable"), (20, "payable"), (30, "other")]
TAGS = [(1, 7), (1, 8), (2, 9)]
WAREHOUSES = [1, 2]
COMPANIES = [(1, 1)]
CURRENCIES = [1, 2, 3]
CATEGORIES = [7, 8, 9]

# Expected summaries with no filter: partner -> (intv0..intv5, balance)
SUMMARIES = {
    "RB": {1: (90, 120, 280, 0, 0, 0, 490), 2: (0, 0, -40, 0, 0.01, -50, -19.99)},
    "RF": {1: (90, 120, 280, 0, 0, 0, 490), 2: (0, 0, 0, 60, 0.01, -25, 105.01)},
    "PB": {1: (0, 0, 0, 250, -50, 0, 200), 2: (0, 0, 0, 0, 0, 120, 120)},
    "PF": {1: (0, 0, 0, 250, -50, 0, 200), 2: (0, -35, 0, 0, 0, 120, 85)},
}

# (variant, filters) -> detail rows as (line id, balance)
DETAILS = [
    ("RB", {}, [(1, 100), (2, 150), (3, -30), (4, 280), (5, -40), (7, 0.01), (8, 70), (9, -25), (9, -25), (13, -10)]),
    ("RF", {}, [(1, 100), (2, 150), (3, -30), (4, 280), (6, 60), (7, 0.01), (8, 70), (9, -25), (13, -10)]),
    ("PB", {}, [(21, 250), (22, -50), (27, 120)]),
    ("PF", {}, [(21, 250), (22, -50), (25, -35), (27, 120)]),
    ("RB", {"partner_ids": [2]}, [(5, -40), (7, 0.01), (8, 70), (9, -25), (9, -25)]),
    ("RF", {"partner_ids": [0, 2]}, [(6, 60), (7, 0.01), (8, 70), (9, -25)]),
    ("RF", {"tag_ids": [7, 8]}, [(1, 100), (2, 150), (3, -30), (4, 280), (13, -10)]),
    ("RF", {"account_ids": [11]}, [(4, 280)]),
    ("RF", {"depot_ids": [2]}, [(3, -30), (4, 280), (9, -25), (13, -10)]),
    ("RF", {"depot_ids": [99]}, [(3, -30), (9, -25), (13, -10)]),
    ("RF", {"depot_ids": [0, 2]}, [(1, 100), (2, 150), (3, -30), (4, 280), (6, 60), (7, 0.01), (8, 70), (9, -25), (13, -10)]),
    ("RF", {"currency_id": 1}, [(1, 100), (2, 150), (3, -30), (6, 60), (7, 0.01), (8, 70), (9, -25), (13, -10), (14, 20)]),
    ("RF", {"currency_id": 2}, [(4, 280), (14, -20)]),
    ("PF", {"depot_ids": [1]}, [(21, 250), (22, -50), (25, -35)]),
    ("PF", {"currency_id": 2}, [(27, 120)]),
]


def _rows(table: str, values: list[dict]) -> list[tuple]:
    names = [f.name for f in TABLE_SCHEMAS[table].fields]
    return [tuple(v.get(n) for n in names) for v in values]


def build(spark: SparkSession) -> Ledger:
    ts = dt.datetime(2024, 4, 1)
    lines, moves = [], []
    for (i, partner, account, state, mtype, wh, cur, date, due, debit, credit, res) in LINES:
        lines.append({
            "id": i, "move_id": i, "company_id": 1, "account_id": account, "partner_id": partner,
            "currency_id": cur, "date": D(date), "date_maturity": D(due) if due else None,
            "ref": f"L{i}", "name": f"line {i}", "debit": money(debit), "credit": money(credit),
            "amount_residual": money(res), "create_date": ts, "write_date": ts,
        })
        moves.append({
            "id": i, "name": f"M{i}", "move_type": mtype, "state": state, "company_id": 1,
            "partner_id": partner, "date": D(date), "currency_id": cur, "warehouse_id": wh,
            "create_date": ts, "write_date": ts,
        })
    allocs = [{
        "id": n + 1, "debit_move_id": d, "credit_move_id": c, "amount": money(a), "debit_currency_id": dc,
        "credit_currency_id": cc, "company_id": 1, "max_date": AS_OF, "create_date": ts,
    } for n, (d, c, a, dc, cc) in enumerate(ALLOCATIONS)]

    def frame(table, values):
        return spark.createDataFrame(_rows(table, values), TABLE_SCHEMAS[table])

    return Ledger(
        lines=frame("account_move_line", lines),
        moves=frame("account_move", moves),
        allocations=frame("account_partial_reconcile", allocs),
        accounts=frame("account_account", [
            {"id": i, "code": str(i), "name": f"acc {i}", "internal_type": t, "company_id": 1,
             "reconcile": True, "deprecated": False} for i, t in ACCOUNTS]),
        partners=frame("res_partner", [
            {"id": i, "name": n, "is_company": c, "customer_rank": 1, "supplier_rank": 1, "active": True,
             "create_date": ts, "write_date": ts} for i, n, c in PARTNERS]),
        partner_tags=frame("res_partner_res_partner_category_rel",
                           [{"partner_id": p, "category_id": c} for p, c in TAGS]),
        categories=frame("res_partner_category", [{"id": c, "name": f"tag {c}", "active": True} for c in CATEGORIES]),
        warehouses=frame("stock_warehouse", [
            {"id": w, "code": f"W{w}", "name": f"depot {w}", "company_id": 1, "active": True} for w in WAREHOUSES]),
        companies=frame("res_company", [{"id": i, "name": f"company {i}", "currency_id": c} for i, c in COMPANIES]),
        currencies=frame("res_currency", [{"id": c, "name": f"C{c}", "active": True} for c in CURRENCIES]),
    )
