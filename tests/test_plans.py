"""Plan shape: no Python in the reports, no Cartesian products, no eager work."""

from __future__ import annotations

import datetime as dt

import pytest

from ledgerage.plans import reports as R
from ledgerage.plans import rollups

AS_OF = dt.date(2025, 12, 31)
BUILDERS = [
    lambda l: R.receivable_detailed(l, AS_OF),
    lambda l: R.receivable_summary(l, AS_OF),
    lambda l: R.payable_with_tag_and_depot(l, AS_OF, tag_ids=[1], depot_ids=[1], currency_id=1, account_ids=[1]),
    lambda l: R.payable_summary_with_tag_and_depot(l, AS_OF, currency_id=2),
    lambda l: rollups.multi_ledger_summary(l, "RB", AS_OF),
    lambda l: rollups.aging_by_currency(l, AS_OF),
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("build", BUILDERS)
def test_no_python_and_no_cartesian(small_ledger, build):
    plan = _plan(build(small_ledger))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_building_a_report_runs_no_job(spark, small_ledger):
    tracker = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("plan-only", "building plans")
    try:
        for build in BUILDERS:
            build(small_ledger)
        assert list(tracker.getJobIdsForGroup("plan-only")) == []
    finally:
        spark.sparkContext.setJobGroup("", "")


def test_summary_does_not_sort_its_input(small_ledger):
    plan = _plan(R.receivable_summary(small_ledger, AS_OF))
    # The only sort is the final ordering of the summary rows.
    assert plan.count("Sort [") <= 1


def test_unused_filters_are_left_out(small_ledger):
    plain = _plan(R.receivable_with_tag_and_depot(small_ledger, AS_OF))
    assert "stock_warehouse" not in plain and "res_company" not in plain
    assert "res_partner_res_partner_category_rel" not in plain
    filtered = _plan(R.receivable_with_tag_and_depot(small_ledger, AS_OF, depot_ids=[1], tag_ids=[1]))
    assert "stock_warehouse" in filtered and "res_partner_res_partner_category_rel" in filtered


def test_scans_read_only_needed_columns(small_ledger):
    plan = R.receivable_summary(small_ledger, AS_OF)._jdf.queryExecution().executedPlan().toString()
    assert "narration" not in plan and "write_date" not in plan


def test_bucketed_lines_remove_line_shuffles(spark, small_ledger, scratch):
    from collections import Counter

    from ledgerage.plans.outputs import write_clean_move_lines

    lines = write_clean_move_lines(small_ledger, f"{scratch}/lines", table="bucketed_lines_test", buckets=8)
    bucketed = small_ledger.replace(lines=lines)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plain = _plan(R.receivable_summary(small_ledger, AS_OF)).count("Exchange hashpartitioning")
        fewer = _plan(R.receivable_summary(bucketed, AS_OF)).count("Exchange hashpartitioning")
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert fewer < plain
    assert Counter(R.receivable_summary(bucketed, AS_OF).collect()) == \
        Counter(R.receivable_summary(small_ledger, AS_OF).collect())


def test_variants_share_line_scans(small_ledger):
    one = _plan(R.receivable_summary(small_ledger, AS_OF)).count("account_move_line.parquet")
    four = _plan(rollups.aging_bucket_totals(small_ledger, AS_OF)).count("account_move_line.parquet")
    # Payments, documents and line attributes are read once for all variants;
    # only the qualifying lines are read once per qualifying column.
    assert four <= one + 1


def test_large_line_tables_are_not_shuffled_for_remainders(spark, small_ledger, monkeypatch):
    from collections import Counter

    from ledgerage.operators import lookup
    from ledgerage.operators.open_items import unapplied_payments

    want = Counter(unapplied_payments(small_ledger, ["RB", "PF"]).collect())
    summary = Counter(R.receivable_summary(small_ledger, AS_OF).collect())
    monkeypatch.setattr(lookup, "LARGE_TABLE", 0)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        items = unapplied_payments(small_ledger, ["RB", "PF"])
        assert Counter(items.collect()) == want and want
        assert Counter(R.receivable_summary(small_ledger, AS_OF).collect()) == summary
        # The scan that reads the lines' texts passes the map before any shuffle.
        steps = _plan(unapplied_payments(small_ledger, "RB")).splitlines()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    scan = next(i for i, step in enumerate(steps) if "FileScan" in step and "ref#" in step)
    joined = max(i for i in range(scan) if "BroadcastHashJoin" in steps[i])
    assert "_word" in steps[joined] and not any("Exchange" in step for step in steps[joined:scan])


def test_key_map_loses_no_wanted_row(spark):
    from ledgerage.operators.lookup import rows_that_may_match

    table = spark.range(-50_000, 50_000).selectExpr("id", "id % 7 AS other").unionByName(
        spark.sql("SELECT CAST(NULL AS BIGINT) AS id, 0L AS other"))
    wanted = table.where("id % 100 = 3").unionByName(table.where("id = 103"))
    kept = rows_that_may_match(table, wanted, ["id"])
    assert kept.columns == table.columns
    ids = [r.id for r in kept.collect()]
    assert len(ids) == len(set(ids)) and {r.id for r in wanted.collect()} <= set(ids)
    assert len(ids) < 1.1 * wanted.count()
    assert rows_that_may_match(table, wanted.limit(0), ["id"]).count() == 0
