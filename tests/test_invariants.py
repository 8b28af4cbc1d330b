"""Laws the reports obey on the shared test ledger and on the odd copy."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ledgerage.functions.buckets import AMOUNT_COLUMNS, BUCKETS
from ledgerage.plans import reports as R
from ledgerage.plans import rollups

AS_OF = dt.date(2025, 12, 31)
PAIRS = [(R.receivable_detailed, R.receivable_summary), (R.payable_detailed, R.payable_summary),
         (R.receivable_with_tag_and_depot, R.receivable_summary_with_tag_and_depot),
         (R.payable_with_tag_and_depot, R.payable_summary_with_tag_and_depot)]


@pytest.fixture(params=["small_ledger", "odd_ledger"])
def ledger(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize("detail,summary", PAIRS, ids=lambda f: f.__name__)
def test_summary_equals_grouped_detail(ledger, detail, summary):
    d = detail(ledger, AS_OF)
    grouped = d.groupBy("partner_id", "partner_name").agg(*[F.sum(c).cast("decimal(38,2)").alias(c) for c in AMOUNT_COLUMNS])
    assert Counter(grouped.collect()) == Counter(summary(ledger, AS_OF).collect())


@pytest.mark.parametrize("detail", [p[0] for p in PAIRS], ids=lambda f: f.__name__)
def test_buckets_add_up_when_dated(ledger, detail):
    rows = detail(ledger, AS_OF).collect()
    for r in rows:
        nonzero = [b for b in BUCKETS if r[b] != 0]
        assert len(nonzero) <= 1
        if r.days is not None:
            assert sum(r[b] for b in BUCKETS) == r.balance
        else:
            assert not nonzero


def test_date_and_width_never_change_balance(ledger):
    base = R.receivable_summary(ledger, AS_OF).select("partner_id", "balance").collect()
    other = R.receivable_summary(ledger, dt.date(2023, 6, 30), 7).select("partner_id", "balance").collect()
    assert Counter(base) == Counter(other)


def test_repeated_delivery_changes_nothing(ledger):
    doubled = ledger.replace(lines=ledger.lines.unionByName(ledger.lines))
    assert Counter(R.receivable_summary(doubled, AS_OF).collect()) == Counter(R.receivable_summary(ledger, AS_OF).collect())
    assert Counter(R.payable_detailed(doubled, AS_OF).collect()) == Counter(R.payable_detailed(ledger, AS_OF).collect())


def test_multi_ledger_matches_per_company_reports(small_ledger):
    multi = rollups.multi_ledger_summary(small_ledger, "RB", AS_OF).collect()
    companies = sorted({r.company_id for r in multi})
    for c in companies:
        one = small_ledger.replace(
            lines=small_ledger.lines.where(F.col("company_id") == c),
            moves=small_ledger.moves.where(F.col("company_id") == c),
            allocations=small_ledger.allocations.where(F.col("company_id") == c),
        )
        want = Counter(tuple(r) for r in R.receivable_summary(one, AS_OF).collect())
        got = Counter(tuple(r)[1:] for r in multi if r.company_id == c)
        assert got == want


def test_same_ledger_twice_doubles_rows(small_ledger):
    once = rollups.multi_ledger_summary(small_ledger, "PB", AS_OF, companies=[1]).collect()
    twice = rollups.multi_ledger_summary(small_ledger, "PB", AS_OF, companies=[1, 1]).collect()
    assert Counter(twice) == Counter({r: 2 * n for r, n in Counter(once).items()})
    # Order holds within each ledger: the first copy comes first.
    assert twice[: len(once)] == once


def test_multi_ledger_order_within_company(small_ledger):
    rows = rollups.multi_ledger_summary(small_ledger, "RB", AS_OF).collect()
    keys = [(r.company_id, r.partner_name) for r in rows]
    assert keys == sorted(keys, key=lambda k: (k[0], k[1] is None, k[1] or ""))


def test_depot_totals_include_every_payment(golden):
    from tests.golden import AS_OF as GOLDEN_DAY

    totals = {(r.variant, r.warehouse_id): r for r in rollups.aging_by_depot(golden, GOLDEN_DAY).collect()}
    two = R.receivable_with_tag_and_depot(golden, GOLDEN_DAY, depot_ids=[2]).collect()
    assert totals[("RF", 2)].items == len(two)
    assert totals[("RF", 2)].balance == sum(r.balance for r in two)


def test_currency_rollup_matches_filtered_reports(golden):
    from tests.golden import AS_OF as GOLDEN_DAY

    totals = {(r.variant, r.currency_id): r for r in rollups.aging_by_currency(golden, GOLDEN_DAY).collect()}
    for c in (1, 2, 3):
        rows = R.receivable_with_tag_and_depot(golden, GOLDEN_DAY, currency_id=c).collect()
        assert totals[("RF", c)].items == len(rows)
        assert totals[("RF", c)].balance == sum((r.balance for r in rows), start=totals[("RF", c)].balance * 0)


def test_tag_and_account_rollups_match_filtered_reports(golden):
    from tests.golden import AS_OF as GOLDEN_DAY

    tags = {(r.variant, r.category_id): r for r in rollups.aging_by_tag(golden, GOLDEN_DAY).collect()}
    accounts = {(r.variant, r.account_id): r for r in rollups.aging_by_account(golden, GOLDEN_DAY).collect()}
    for t in (7, 8, 9):
        rows = R.receivable_with_tag_and_depot(golden, GOLDEN_DAY, tag_ids=[t]).collect()
        assert tags[("RF", t)].items == len(rows)
    for a in (10, 11):
        rows = R.receivable_with_tag_and_depot(golden, GOLDEN_DAY, account_ids=[a]).collect()
        assert accounts[("RF", a)].items == len(rows)
    assert accounts[("PF", 20)].items == len(R.payable_with_tag_and_depot(golden, GOLDEN_DAY, account_ids=[20]).collect())


def test_separate_ledgers_are_appended_in_order(small_ledger, odd_ledger):
    from ledgerage.plans.multi_source import run_each

    rows = run_each([small_ledger, odd_ledger, small_ledger], R.receivable_summary, AS_OF).collect()
    one = R.receivable_summary(small_ledger, AS_OF).collect()
    two = R.receivable_summary(odd_ledger, AS_OF).collect()
    assert [tuple(r)[1:] for r in rows] == [tuple(r) for r in one + two + one]
    assert [r.ledger for r in rows] == [0] * len(one) + [1] * len(two) + [2] * len(one)


def test_catalog_ledger_matches_files(spark, small_ledger, scratch):
    from ledgerage.sources.ledger import ledger_from_catalog
    from ledgerage.sources.schemas import LEDGER_TABLES

    spark.sql("CREATE DATABASE IF NOT EXISTS ledger_catalog_test")
    for attr, table in LEDGER_TABLES.items():
        getattr(small_ledger, attr).write.mode("overwrite").option("path", f"{scratch}/{table}") \
            .saveAsTable(f"ledger_catalog_test.{table}")
    ledger = ledger_from_catalog(spark, "ledger_catalog_test")
    assert Counter(R.payable_summary(ledger, AS_OF).collect()) == Counter(R.payable_summary(small_ledger, AS_OF).collect())
