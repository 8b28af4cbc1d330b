"""Small made-up ledgers with the awkward rows: missing partners, NULL names,
zero nets, empty tables, zero-amount qualifying lines."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerage.plans import analytics
from ledgerage.plans import reports as R
from ledgerage.sources.schemas import TABLE_SCHEMAS
from tests.golden import AS_OF, WIDTH, money

TS = dt.datetime(2024, 4, 1)


def _frame(spark, table, rows):
    names = [f.name for f in TABLE_SCHEMAS[table].fields]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], TABLE_SCHEMAS[table])


def _line(i, partner, account, debit, credit, residual, due="2024-03-01", cur=1):
    return {"id": i, "move_id": i, "company_id": 1, "account_id": account, "partner_id": partner,
            "currency_id": cur, "date": dt.date(2024, 2, 1), "date_maturity": dt.date.fromisoformat(due),
            "ref": f"L{i}", "debit": money(debit), "credit": money(credit), "amount_residual": money(residual),
            "create_date": TS, "write_date": TS}


def _move(i, mtype="out_invoice", state="posted"):
    return {"id": i, "name": f"M{i}", "move_type": mtype, "state": state, "company_id": 1,
            "date": dt.date(2024, 2, 1), "create_date": TS, "write_date": TS}


def _with(golden, spark, lines=(), moves=(), allocations=(), partners=()):
    return golden.replace(
        lines=golden.lines.unionByName(_frame(spark, "account_move_line", list(lines))),
        moves=golden.moves.unionByName(_frame(spark, "account_move", list(moves))),
        allocations=golden.allocations.unionByName(_frame(spark, "account_partial_reconcile", list(allocations))),
        partners=golden.partners.unionByName(_frame(spark, "res_partner", list(partners))),
    )


def test_missing_and_unknown_partners_are_dropped_and_counted(spark, golden):
    ledger = _with(golden, spark, lines=[_line(101, None, 10, 40, 0, 40), _line(102, 555, 10, 30, 0, 30)],
                   moves=[_move(101), _move(102)])
    refs = {r.ref for r in R.receivable_detailed(ledger, AS_OF, WIDTH).collect()}
    assert "M101" not in refs and "M102" not in refs
    dropped = {(r.variant, r.reason): (r.items, r.balance)
               for r in analytics.items_dropped_by_partner(ledger, AS_OF, WIDTH).collect()}
    assert dropped[("RB", "null")] == (1, money(40))
    assert dropped[("RB", "unknown")] == (1, money(30))
    # Partners 3 (not a company) and 4 (is_company NULL) in the base ledger.
    assert dropped[("RB", "not_company")] == (2, money(1100))


def test_null_name_sorts_last_and_stays_null(spark, golden):
    partner = {"id": 60, "name": None, "is_company": True, "customer_rank": 1, "supplier_rank": 0,
               "active": True, "create_date": TS, "write_date": TS}
    ledger = _with(golden, spark, lines=[_line(103, 60, 10, 10, 0, 10)], moves=[_move(103)], partners=[partner])
    rows = R.receivable_summary(ledger, AS_OF, WIDTH).collect()
    assert rows[-1].partner_id == 60 and rows[-1].partner_name is None
    detail = R.receivable_detailed(ledger, AS_OF, WIDTH).collect()
    assert detail[-1].partner_id == 60


def test_partner_netting_to_zero_keeps_a_summary_row(spark, golden):
    partner = {"id": 61, "name": "Zero Net", "is_company": True, "customer_rank": 1, "supplier_rank": 0,
               "active": True, "create_date": TS, "write_date": TS}
    ledger = _with(golden, spark, lines=[_line(104, 61, 10, 75, 0, 75), _line(105, 61, 10, 0, 75, -75, due="2024-03-01")],
                   moves=[_move(104), _move(105, "out_refund")], partners=[partner])
    row = [r for r in R.receivable_summary(ledger, AS_OF, WIDTH).collect() if r.partner_id == 61][0]
    assert row.balance == Decimal("0.00")


def test_empty_ledger_gives_empty_reports(spark, golden):
    empty = golden.replace(lines=golden.lines.where(F.lit(False)), allocations=golden.allocations.where(F.lit(False)))
    for report in R.REPORTS.values():
        assert report(empty, AS_OF, WIDTH).count() == 0
    totals = analytics.balance_concentration(empty, AS_OF, WIDTH).collect()
    assert [(r.k, r.top_balance, r.share) for r in totals] == [(1, 0, None), (5, 0, None), (10, 0, None)]


def test_zero_amount_qualifying_line_splits_rb_and_rf(spark, golden):
    # Line 106 is a receivable line with debit 0 and credit 0: it qualifies an
    # allocation under RF (credit = 0) but not under RB (debit <> 0).
    alloc = {"id": 90, "debit_move_id": 106, "credit_move_id": 107, "amount": money(15), "company_id": 1,
             "max_date": AS_OF, "create_date": TS}
    ledger = _with(golden, spark,
                   lines=[_line(106, 1, 10, 0, 0, 0), _line(107, 1, 10, 0, 15, 0)],
                   moves=[_move(106), _move(107, "entry")], allocations=[alloc])
    rb = {r.ref: r.balance for r in R.receivable_detailed(ledger, AS_OF, WIDTH).collect()}
    rf = {r.ref: r.balance for r in R.receivable_with_tag_and_depot(ledger, AS_OF, WIDTH).collect()}
    assert rb.get("L107") == money(-15)
    assert "L107" not in rf


def test_same_rows_twice_in_allocations_both_count(spark, golden):
    # A pair of lines linked by two allocation rows: both amounts apply.
    extra = {"id": 91, "debit_move_id": 2, "credit_move_id": 3, "amount": money(30), "company_id": 1,
             "max_date": AS_OF, "create_date": TS}
    ledger = _with(golden, spark, allocations=[extra])
    rows = {r.ref: r.balance for r in R.receivable_detailed(ledger, AS_OF, WIDTH).collect()}
    assert "L3" not in rows


def test_mistyped_or_missing_column_fails_the_load(spark, scratch):
    import shutil

    import pytest

    from ledgerage import load_ledger
    from ledgerage.sources.ledger import SchemaMismatch, read_table
    from tests.conftest import data_root

    root = str(data_root() / "sf0.001")
    lines = read_table(spark, root, "account_move_line")
    # Made-up damage: amounts stored as doubles, then a column dropped.
    lines.withColumn("debit", F.col("debit").cast("double")).write.parquet(f"{scratch}/bad1/account_move_line.parquet")
    lines.drop("amount_residual").write.parquet(f"{scratch}/bad2/account_move_line.parquet")
    for bad in ("bad1", "bad2"):
        for table in ("account_move", "account_partial_reconcile", "account_account", "res_partner"):
            shutil.copy(f"{root}/{table}.parquet", f"{scratch}/{bad}/{table}.parquet")
        with pytest.raises(SchemaMismatch):
            load_ledger(spark, f"{scratch}/{bad}", tables=())
