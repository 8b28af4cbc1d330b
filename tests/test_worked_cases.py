"""Analyses and ledger checks on the hand-built ledger, with results worked out by hand.

Where a fault is needed, the test puts a made-up one into the ledger.
"""

from __future__ import annotations

import datetime as dt
import statistics

import pytest
from pyspark.sql import functions as F

from ledgerage.functions.buckets import AMOUNT_COLUMNS
from ledgerage.operators import quality
from ledgerage.plans import analytics, forecasting, outputs, rollups
from tests.golden import AS_OF, money


def rows(df, *columns):
    return {tuple(r) for r in df.select(*columns).collect()}


def amounts(*values):
    return tuple(money(v) for v in values)


def test_variant_differences(golden):
    got = rows(analytics.variant_differences(golden, "RB", "RF", AS_OF), "ref", "rb_count", "rf_count")
    assert got == {("L5", 1, 0), ("M9", 1, 0), ("M6", 0, 1)}
    assert rows(analytics.variant_differences(golden, "PB", "PF", AS_OF), "ref", "pb_count", "pf_count") == {("L25", 0, 1)}


def test_totals_by_company_and_currency(golden):
    got = rows(rollups.aging_by_company_currency(golden, AS_OF), "company_id", "variant", "currency_id", "items", "balance")
    assert got == {(1, "RF", 1, 9, money(335.01)), (1, "RF", 2, 2, money(260)),
                   (1, "PF", 1, 3, money(165)), (1, "PF", 2, 1, money(120))}


def test_report_pack_totals(golden, scratch):
    assert rows(outputs.run_report_pack(golden, scratch, AS_OF), "report", "rows", "balance") == {
        ("receivable_detailed", 10, money(470.01)), ("receivable_summary", 2, money(470.01)),
        ("receivable_with_tag_and_depot", 9, money(595.01)), ("receivable_summary_with_tag_and_depot", 2, money(595.01)),
        ("payable_detailed", 3, money(320)), ("payable_summary", 2, money(320)),
        ("payable_with_tag_and_depot", 4, money(285)), ("payable_summary_with_tag_and_depot", 2, money(285))}


def test_settlement_delays(golden):
    paid = F.when(F.col("id").isin(2, 4), F.lit(0)).otherwise(F.col("amount_residual")).cast("decimal(18,2)")
    settled = golden.replace(lines=golden.lines.withColumn("amount_residual", paid))
    assert rows(forecasting.settlement_delay_profile(settled), "due_month", "invoices", "late_invoices", "late_share",
                "avg_delay_days", "max_delay_days") == {
        (dt.date(2024, 3, 1), 1, 0, 0.0, 30.0, 30), (dt.date(2024, 2, 1), 1, 1, 1.0, 31.0, 31)}


def test_forecast_is_the_exact_median_of_later_delays(spark, golden, monkeypatch):
    delays = [10] * 1000 + [150, 151, 1500, 1501, 1502]
    history = spark.createDataFrame([(99, 1, d) for d in delays], "partner_id bigint, company_id bigint, delay int")
    monkeypatch.setattr(forecasting, "settled_history", lambda ledger: history)
    got = forecasting.settlement_date_forecast(golden, AS_OF).collect()
    ages = {(AS_OF - r.date_maturity).days: r.expected_delay_days for r in got}
    assert ages == {age: statistics.median_low([d for d in delays if d > age]) for age in ages}
    assert any(10 <= age < 150 for age in ages)


def test_scan_profile_counts_repeats_and_missing_keys(golden):
    lines = golden.lines
    more = [lines.where("id = 1"), lines.where("id = 2").withColumn("ref", F.lit("changed")),
            lines.where("id = 3").withColumn("id", F.lit(None).cast("bigint"))]
    for extra in more:
        lines = lines.unionByName(extra)
    got = rows(quality.ledger_scan_profile(golden.replace(lines=lines)),
               "table_name", "rows", "distinct_rows", "null_keys", "repeated_keys")
    assert {("account_move_line", 24, 23, 1, 2), ("res_partner_res_partner_category_rel", 3, 3, 0, 1)} <= got


def test_bucket_totals(golden):
    got = rows(rollups.aging_bucket_totals(golden, AS_OF), "variant", "items", "partners", *AMOUNT_COLUMNS)
    assert ("RB", 10, 2, *amounts(90, 120, 240, 0, 0.01, -50, 470.01)) in got
    assert ("PF", 4, 2, *amounts(0, -35, 0, 250, -50, 120, 285)) in got and len(got) == 4


def test_totals_by_tag(golden):
    assert rows(rollups.aging_by_tag(golden, AS_OF), "variant", "category_id", "items", "balance") == {
        ("RF", 7, 5, money(490)), ("RF", 8, 5, money(490)), ("RF", 9, 4, money(105.01)),
        ("PF", 7, 2, money(200)), ("PF", 8, 2, money(200)), ("PF", 9, 2, money(85))}


def test_weighted_days_leave_out_undated_items(golden):
    got = {r.partner_id: r for r in analytics.weighted_days_outstanding(golden, AS_OF).collect()}
    assert (got[1]["items"], got[1].balance, got[2]["items"], got[2].balance) == (5, money(490), 4, money(-89.99))
    assert got[1].weighted_days == pytest.approx(13180 / 490)
    assert got[2].weighted_days == pytest.approx(8448.8 / 89.99)


def test_partners_per_bucket(golden):
    got = dict(rows(analytics.approx_partners_per_bucket(golden, AS_OF), "bucket", "partners"))
    assert [got[f"intv{i}"] for i in range(6)] == [1, 1, 2, 0, 1, 1]


def test_month_ends_and_widths(golden):
    series = rows(analytics.month_end_aging_series(golden, 2024), "as_of_date", "items", *AMOUNT_COLUMNS)
    assert (AS_OF, 10, *amounts(90, 120, 240, 0, 0.01, -50, 470.01)) in series and len(series) == 12
    assert rows(analytics.width_comparison(golden, AS_OF, [30]), "variant", *AMOUNT_COLUMNS) == {
        ("RB", *amounts(90, 120, 240, 0, 0.01, -50, 470.01)), ("PB", *amounts(0, 0, 0, 250, -50, 120, 320))}


def test_partner_balances(golden):
    assert rows(analytics.partner_net_position(golden, AS_OF), "partner_id", "net_balance") == {
        (1, money(290)), (2, money(-139.99))}
    assert rows(analytics.credit_balance_partners(golden, AS_OF), "partner_id") == {(2,)}
    assert rows(analytics.top_overdue_partners(golden, AS_OF), "partner_id") == set()
    assert rows(analytics.top_overdue_partners(golden, AS_OF + dt.timedelta(days=150), k=1), "rank", "partner_id") == {(1, 1)}
    assert rows(analytics.balance_concentration(golden, AS_OF, ks=[1]), "top_balance", "share") == {(money(490), 1.0)}
    assert rows(analytics.commercial_entity_aging(golden, AS_OF), "top_partner_id", "items", "balance") == {
        (1, 5, money(490)), (2, 5, money(-19.99))}


def test_statement_runs_by_date(golden):
    got = [(r.ref, r.running_balance) for r in analytics.partner_statement(golden, 1, AS_OF).collect()]
    assert got == [("M4", money(280)), ("M2", money(430)), ("L3", money(400)), ("M1", money(500)), ("L13", money(490))]


def test_control_explains_what_the_report_drops(golden):
    got = rows(analytics.report_to_ledger_control(golden, AS_OF),
               "ledger_residual", "report_balance", "dropped_balance", "difference")
    assert got == {amounts(1695, 470.01, 1100, 124.99)}
    assert rows(analytics.items_dropped_by_partner(golden, AS_OF, variants=["RB"]), "reason", "items", "balance") == {
        ("not_company", 2, money(1100))}


def test_snapshot_rerun_without_rows_clears_its_date(golden, scratch):
    dates = [dt.date(2024, 2, 29), AS_OF]
    assert outputs.write_aging_snapshot(golden, scratch, dates).count() == 8
    nothing = golden.replace(lines=golden.lines.limit(0))
    left = outputs.write_aging_snapshot(nothing, scratch, dates[1:])
    assert rows(left, "as_of_date") == {(dates[0],)} and left.count() == 4


def test_allocation_checks(golden):
    assert rows(quality.residual_mismatches(golden), "line_id") == rows(quality.overapplied_lines(golden), "line_id") == set()
    assert rows(quality.orphan_allocations(golden), "allocation_id") == set()
    first = F.col("id") == 1
    more = golden.replace(allocations=golden.allocations.withColumn(
        "amount", F.when(first, F.lit(90)).otherwise(F.col("amount")).cast("decimal(18,2)")))
    assert rows(quality.residual_mismatches(more), "line_id", "stored", "computed") == {
        (2, *amounts(150, 110)), (3, *amounts(-30, 10))}
    assert rows(quality.overapplied_lines(more), "line_id", "line_amount", "allocated") == {(3, *amounts(80, 90))}
    lost = golden.replace(allocations=golden.allocations.withColumn(
        "debit_move_id", F.when(first, F.lit(999)).otherwise(F.col("debit_move_id"))))
    assert rows(quality.orphan_allocations(lost), "allocation_id", "missing_side") == {(1, "debit")}
    assert rows(quality.allocation_currency_mismatches(golden), "allocation_id", "debit_ok", "credit_ok") == {(2, True, False)}


def test_line_checks(golden):
    lines = golden.lines
    copies = lines.where("id = 1").unionByName(lines.where("id = 2").withColumn("ref", F.lit("changed")))
    assert rows(quality.repeated_move_lines(golden.replace(lines=lines.unionByName(copies))), "line_id", "copies", "identical") == {
        (1, 2, True), (2, 2, False)}
    partner = F.when(F.col("id") == 1, F.lit(None)).when(F.col("id") == 4, F.lit(77)).otherwise(F.col("partner_id"))
    stray = golden.replace(lines=lines.withColumn("partner_id", partner.cast("bigint")))
    assert rows(quality.open_lines_without_partner(stray), "account_id", "reason", "lines", "residual") == {
        (10, "null", 1, money(100)), (11, "unknown", 1, money(280))}
    late = rows(quality.back_dated_postings(golden), "posting_month", "lines", "late_lines", "max_lag_days")
    assert {(dt.date(2024, 3, 1), 7, 1, 31), (dt.date(2024, 4, 1), 1, 0, -9)} <= late
    assert (1, 1, True) in rows(quality.unbalanced_entries(golden), "move_id", "lines", "entry_exists")
