"""Ready-to-run jobs: each takes a session and a ledger folder.

A ledger folder holds one ``{table}.parquet`` per ledger table.  Every job
runs with the reporting defaults below; call the functions in
:mod:`ledgerage.plans` directly for other dates, widths or filters.  Jobs
that write tables put them in a fresh folder under the session's
``spark.checkpoint.dir``.  Loading a ledger here also gives the session the
settings the plans rely on (:data:`ledgerage.session.RECOMMENDED_CONF`).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ledgerage.operators import graph, hierarchy, quality
from ledgerage.plans import analytics, archive, closings, credit, forecasting, intake, matching, outputs, reports, rollups, stages
from ledgerage.plans.reports import ReportParams
from ledgerage.session import configure, run_folder
from ledgerage.sources.ledger import Ledger
from ledgerage.sources.ledger import load_ledger as _load_ledger
from ledgerage.streaming import jobs as streams

# Reporting defaults: as-of date and bucket width in days.
AS_OF = dt.date(2025, 12, 31)
WIDTH = 30
# Tags a marketing segment report would ask for.
DEFAULT_TAGS = (1, 10, 22)
# What a regional controller's detail is narrowed to.
REGION_TAGS = (1, 2, 3, 4, 5)
REGION_DEPOTS = (1, 2, 4, 6, 8, 10)
TRADE_ACCOUNTS = (111, 121, 211, 221, 311, 321, 411, 421, 511, 521)
# Partner of the sample statement.
STATEMENT_PARTNER = 1
SNAPSHOT_YEAR = 2025
# Years whose closing balances are compared, and the first month of all series.
CLOSINGS = tuple(dt.date(year, 12, 31) for year in range(2021, 2026))
SINCE = dt.date(2021, 1, 31)
# Settled business up to this day goes to the archive.
ARCHIVED_UNTIL = dt.date(2023, 12, 31)


def load_ledger(spark: SparkSession, ledger_dir: str, **options) -> Ledger:
    return _load_ledger(configure(spark), ledger_dir, **options)


def receivable_detailed(spark: SparkSession, ledger_dir: str) -> DataFrame:
    return reports.receivable_detailed(load_ledger(spark, ledger_dir), AS_OF, WIDTH)


def receivable_summary(spark: SparkSession, ledger_dir: str) -> DataFrame:
    return reports.receivable_summary(load_ledger(spark, ledger_dir), AS_OF, WIDTH)


def payable_detailed(spark: SparkSession, ledger_dir: str) -> DataFrame:
    return reports.payable_detailed(load_ledger(spark, ledger_dir), AS_OF, WIDTH)


def payable_summary(spark: SparkSession, ledger_dir: str) -> DataFrame:
    return reports.payable_summary(load_ledger(spark, ledger_dir), AS_OF, WIDTH)


def receivable_with_tag_and_depot(spark: SparkSession, ledger_dir: str) -> DataFrame:
    return reports.receivable_with_tag_and_depot(load_ledger(spark, ledger_dir), AS_OF, WIDTH)


def receivable_summary_with_tag_and_depot(spark: SparkSession, ledger_dir: str) -> DataFrame:
    return reports.receivable_summary_with_tag_and_depot(load_ledger(spark, ledger_dir), AS_OF, WIDTH)


def payable_with_tag_and_depot(spark: SparkSession, ledger_dir: str) -> DataFrame:
    return reports.payable_with_tag_and_depot(load_ledger(spark, ledger_dir), AS_OF, WIDTH)


def payable_summary_with_tag_and_depot(spark: SparkSession, ledger_dir: str) -> DataFrame:
    return reports.payable_summary_with_tag_and_depot(load_ledger(spark, ledger_dir), AS_OF, WIDTH)


# --- stages -----------------------------------------------------------------

def payment_lines(spark: SparkSession, ledger_dir: str) -> DataFrame:
    return stages.payment_lines(load_ledger(spark, ledger_dir))


def allocation_totals(spark: SparkSession, ledger_dir: str) -> DataFrame:
    return stages.allocation_totals(load_ledger(spark, ledger_dir))


def payment_netting(spark: SparkSession, ledger_dir: str) -> DataFrame:
    return stages.payment_netting(load_ledger(spark, ledger_dir))


def unapplied_payments(spark: SparkSession, ledger_dir: str) -> DataFrame:
    return stages.unapplied_payments(load_ledger(spark, ledger_dir))


def open_documents(spark: SparkSession, ledger_dir: str) -> DataFrame:
    return stages.open_documents(load_ledger(spark, ledger_dir))


def item_ages_and_buckets(spark: SparkSession, ledger_dir: str) -> DataFrame:
    return stages.item_ages_and_buckets(load_ledger(spark, ledger_dir), AS_OF, WIDTH)


def company_partner_labels(spark: SparkSession, ledger_dir: str) -> DataFrame:
    return stages.company_partner_labels(load_ledger(spark, ledger_dir))


def partners_with_any_tag(spark: SparkSession, ledger_dir: str) -> DataFrame:
    return stages.partners_with_any_tag(load_ledger(spark, ledger_dir), DEFAULT_TAGS)


def home_currency_test(spark: SparkSession, ledger_dir: str) -> DataFrame:
    return stages.home_currency_test(load_ledger(spark, ledger_dir))


# --- several ledgers and roll-ups ---------------------------------------------

def multi_ledger_receivable_summary(spark: SparkSession, ledger_dir: str) -> DataFrame:
    return rollups.multi_ledger_summary(load_ledger(spark, ledger_dir), "RB", AS_OF, WIDTH)


def multi_ledger_payable_summary(spark: SparkSession, ledger_dir: str) -> DataFrame:
    return rollups.multi_ledger_summary(load_ledger(spark, ledger_dir), "PB", AS_OF, WIDTH)


def multi_ledger_receivable_detailed(spark: SparkSession, ledger_dir: str) -> DataFrame:
    return rollups.multi_ledger_detail(load_ledger(spark, ledger_dir), "RB", AS_OF, WIDTH)


def multi_ledger_payable_detailed(spark: SparkSession, ledger_dir: str) -> DataFrame:
    return rollups.multi_ledger_detail(load_ledger(spark, ledger_dir), "PB", AS_OF, WIDTH)


def multi_ledger_filtered_summaries(spark: SparkSession, ledger_dir: str) -> DataFrame:
    return rollups.multi_ledger_filtered_summaries(load_ledger(spark, ledger_dir), AS_OF, WIDTH)


def multi_ledger_filtered_detail(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Filtered customer and vendor detail of every company ledger, all kinds of filters on."""
    filters = ReportParams(
        ["RF", "PF"], AS_OF, WIDTH, tag_ids=REGION_TAGS, account_ids=TRADE_ACCOUNTS, depot_ids=REGION_DEPOTS, currency_id=1
    )
    return reports.detail(load_ledger(spark, ledger_dir).by_company(), filters)


def aging_bucket_totals(spark: SparkSession, ledger_dir: str) -> DataFrame:
    return rollups.aging_bucket_totals(load_ledger(spark, ledger_dir), AS_OF, WIDTH)


def aging_by_depot(spark: SparkSession, ledger_dir: str) -> DataFrame:
    return rollups.aging_by_depot(load_ledger(spark, ledger_dir), AS_OF, WIDTH)


def aging_by_currency(spark: SparkSession, ledger_dir: str) -> DataFrame:
    return rollups.aging_by_currency(load_ledger(spark, ledger_dir), AS_OF, WIDTH)


def aging_by_company_currency(spark: SparkSession, ledger_dir: str) -> DataFrame:
    return rollups.aging_by_company_currency(load_ledger(spark, ledger_dir), AS_OF, WIDTH)


def aging_by_tag(spark: SparkSession, ledger_dir: str) -> DataFrame:
    return rollups.aging_by_tag(load_ledger(spark, ledger_dir), AS_OF, WIDTH)


def aging_by_account(spark: SparkSession, ledger_dir: str) -> DataFrame:
    return rollups.aging_by_account(load_ledger(spark, ledger_dir), AS_OF, WIDTH)


# --- analyses -------------------------------------------------------------------

def receivable_variant_differences(spark: SparkSession, ledger_dir: str) -> DataFrame:
    return analytics.variant_differences(load_ledger(spark, ledger_dir), "RB", "RF", AS_OF, WIDTH)


def payable_variant_differences(spark: SparkSession, ledger_dir: str) -> DataFrame:
    return analytics.variant_differences(load_ledger(spark, ledger_dir), "PB", "PF", AS_OF, WIDTH)


def items_dropped_by_partner(spark: SparkSession, ledger_dir: str) -> DataFrame:
    return analytics.items_dropped_by_partner(load_ledger(spark, ledger_dir), AS_OF, WIDTH)


def partner_net_position(spark: SparkSession, ledger_dir: str) -> DataFrame:
    return analytics.partner_net_position(load_ledger(spark, ledger_dir), AS_OF, WIDTH)


def top_overdue_partners(spark: SparkSession, ledger_dir: str) -> DataFrame:
    return analytics.top_overdue_partners(load_ledger(spark, ledger_dir), AS_OF, WIDTH)


def balance_concentration(spark: SparkSession, ledger_dir: str) -> DataFrame:
    return analytics.balance_concentration(load_ledger(spark, ledger_dir), AS_OF, WIDTH)


def month_end_aging_series(spark: SparkSession, ledger_dir: str) -> DataFrame:
    return analytics.month_end_aging_series(load_ledger(spark, ledger_dir), SNAPSHOT_YEAR, WIDTH)


def width_comparison(spark: SparkSession, ledger_dir: str) -> DataFrame:
    return analytics.width_comparison(load_ledger(spark, ledger_dir), AS_OF)


def weighted_days_outstanding(spark: SparkSession, ledger_dir: str) -> DataFrame:
    return analytics.weighted_days_outstanding(load_ledger(spark, ledger_dir), AS_OF, WIDTH)


def partner_statement(spark: SparkSession, ledger_dir: str) -> DataFrame:
    return analytics.partner_statement(load_ledger(spark, ledger_dir), STATEMENT_PARTNER, AS_OF, WIDTH)


def credit_balance_partners(spark: SparkSession, ledger_dir: str) -> DataFrame:
    return analytics.credit_balance_partners(load_ledger(spark, ledger_dir), AS_OF, WIDTH)


def report_to_ledger_control(spark: SparkSession, ledger_dir: str) -> DataFrame:
    return analytics.report_to_ledger_control(load_ledger(spark, ledger_dir), AS_OF, WIDTH)


def approx_partners_per_bucket(spark: SparkSession, ledger_dir: str) -> DataFrame:
    return analytics.approx_partners_per_bucket(load_ledger(spark, ledger_dir), AS_OF, WIDTH)


def approx_days_quantiles(spark: SparkSession, ledger_dir: str) -> DataFrame:
    return analytics.approx_days_quantiles(load_ledger(spark, ledger_dir), AS_OF, WIDTH)


def partner_hierarchy_closure(spark: SparkSession, ledger_dir: str) -> DataFrame:
    return hierarchy.partner_hierarchy_closure(load_ledger(spark, ledger_dir))


def commercial_entity_aging(spark: SparkSession, ledger_dir: str) -> DataFrame:
    return analytics.commercial_entity_aging(load_ledger(spark, ledger_dir), AS_OF, WIDTH)


def reconcile_groups(spark: SparkSession, ledger_dir: str) -> DataFrame:
    return graph.reconcile_groups(load_ledger(spark, ledger_dir))


def late_payment_risk(spark: SparkSession, ledger_dir: str) -> DataFrame:
    return forecasting.late_payment_risk(load_ledger(spark, ledger_dir), AS_OF)


def settlement_date_forecast(spark: SparkSession, ledger_dir: str) -> DataFrame:
    return forecasting.settlement_date_forecast(load_ledger(spark, ledger_dir), AS_OF)


def settlement_delay_profile(spark: SparkSession, ledger_dir: str) -> DataFrame:
    return forecasting.settlement_delay_profile(load_ledger(spark, ledger_dir))


# --- open amounts over time ----------------------------------------------------------

def closing_date_aging(spark: SparkSession, ledger_dir: str) -> DataFrame:
    return closings.closing_date_aging(load_ledger(spark, ledger_dir), CLOSINGS, WIDTH)


def bucket_roll_rates(spark: SparkSession, ledger_dir: str) -> DataFrame:
    return closings.bucket_roll_rates(load_ledger(spark, ledger_dir), SINCE, AS_OF, WIDTH)


def bad_debt_allowance(spark: SparkSession, ledger_dir: str) -> DataFrame:
    return closings.bad_debt_allowance(load_ledger(spark, ledger_dir), SINCE, AS_OF, WIDTH)


def cash_forecast(spark: SparkSession, ledger_dir: str) -> DataFrame:
    return closings.cash_forecast(load_ledger(spark, ledger_dir), SINCE, AS_OF, WIDTH)


def late_payment_interest(spark: SparkSession, ledger_dir: str) -> DataFrame:
    return closings.late_payment_interest(load_ledger(spark, ledger_dir), AS_OF)


def closing_balance_restatements(spark: SparkSession, ledger_dir: str) -> DataFrame:
    return closings.closing_balance_restatements(load_ledger(spark, ledger_dir), SINCE, AS_OF)


def days_sales_outstanding(spark: SparkSession, ledger_dir: str) -> DataFrame:
    return closings.days_sales_outstanding(load_ledger(spark, ledger_dir), SINCE, AS_OF)


# --- applying money, credit terms ----------------------------------------------------

def payment_application_proposal(spark: SparkSession, ledger_dir: str) -> DataFrame:
    return matching.payment_application_proposal(load_ledger(spark, ledger_dir))


def instalment_aging(spark: SparkSession, ledger_dir: str) -> DataFrame:
    return matching.instalment_aging(load_ledger(spark, ledger_dir, extra=["instalments"]), AS_OF, WIDTH)


def credit_limit_breaches(spark: SparkSession, ledger_dir: str) -> DataFrame:
    return credit.credit_limit_breaches(load_ledger(spark, ledger_dir, extra=["credit_terms"]), AS_OF)


def aging_by_salesperson(spark: SparkSession, ledger_dir: str) -> DataFrame:
    return credit.aging_by_salesperson(load_ledger(spark, ledger_dir, extra=["credit_terms", "users"]), AS_OF, WIDTH)


# --- ledger checks ----------------------------------------------------------------

def ledger_scan_profile(spark: SparkSession, ledger_dir: str) -> DataFrame:
    return quality.ledger_scan_profile(load_ledger(spark, ledger_dir))


def repeated_move_lines(spark: SparkSession, ledger_dir: str) -> DataFrame:
    return quality.repeated_move_lines(load_ledger(spark, ledger_dir))


def residual_mismatches(spark: SparkSession, ledger_dir: str) -> DataFrame:
    return quality.residual_mismatches(load_ledger(spark, ledger_dir))


def orphan_allocations(spark: SparkSession, ledger_dir: str) -> DataFrame:
    return quality.orphan_allocations(load_ledger(spark, ledger_dir))


def unbalanced_entries(spark: SparkSession, ledger_dir: str) -> DataFrame:
    return quality.unbalanced_entries(load_ledger(spark, ledger_dir))


def allocation_currency_mismatches(spark: SparkSession, ledger_dir: str) -> DataFrame:
    return quality.allocation_currency_mismatches(load_ledger(spark, ledger_dir))


def overapplied_lines(spark: SparkSession, ledger_dir: str) -> DataFrame:
    return quality.overapplied_lines(load_ledger(spark, ledger_dir))


def open_lines_without_partner(spark: SparkSession, ledger_dir: str) -> DataFrame:
    return quality.open_lines_without_partner(load_ledger(spark, ledger_dir))


def back_dated_postings(spark: SparkSession, ledger_dir: str) -> DataFrame:
    return quality.back_dated_postings(load_ledger(spark, ledger_dir))


def heavy_hitter_partners(spark: SparkSession, ledger_dir: str) -> DataFrame:
    return quality.heavy_hitter_partners(load_ledger(spark, ledger_dir))


# --- jobs that write ------------------------------------------------------------------

def clean_move_lines(spark: SparkSession, ledger_dir: str) -> DataFrame:
    ledger = load_ledger(spark, ledger_dir, tables=())
    return outputs.write_clean_move_lines(ledger, run_folder(spark, "clean_move_lines"))


def ledger_archive(spark: SparkSession, ledger_dir: str) -> DataFrame:
    return archive.write_archive(load_ledger(spark, ledger_dir, tables=()), run_folder(spark, "ledger_archive"), ARCHIVED_UNTIL)


def ledger_intake(spark: SparkSession, ledger_dir: str) -> DataFrame:
    return intake.take_in(load_ledger(spark, ledger_dir, tables=()), run_folder(spark, "ledger_intake"))


def aging_snapshot_table(spark: SparkSession, ledger_dir: str) -> DataFrame:
    ledger = load_ledger(spark, ledger_dir)
    return outputs.write_aging_snapshot(ledger, run_folder(spark, "aging_snapshot"),
                                        analytics.month_ends(SNAPSHOT_YEAR), WIDTH)


def aging_report_pack(spark: SparkSession, ledger_dir: str) -> DataFrame:
    ledger = load_ledger(spark, ledger_dir)
    return outputs.run_report_pack(ledger, run_folder(spark, "aging_report_pack"), AS_OF, WIDTH)


# --- streams --------------------------------------------------------------------------

def streaming_daily_posting_totals(spark: SparkSession, ledger_dir: str) -> DataFrame:
    work = run_folder(spark, "daily_posting_totals")
    return streams.run_daily_posting_totals(spark, ledger_dir, f"{work}/checkpoint", f"{work}/totals")


def streaming_allocation_totals(spark: SparkSession, ledger_dir: str) -> DataFrame:
    work = run_folder(spark, "allocation_totals")
    ledger = load_ledger(spark, ledger_dir, tables=())
    return streams.run_allocation_totals(spark, ledger, ledger_dir, f"{work}/checkpoint", f"{work}/totals")


def streaming_aging_summaries(spark: SparkSession, ledger_dir: str) -> DataFrame:
    work = run_folder(spark, "aging_summaries")
    ledger = load_ledger(spark, ledger_dir, tables=())
    return streams.run_aging_summaries(spark, ledger, ledger_dir, work, f"{work}/summaries", AS_OF, WIDTH)
