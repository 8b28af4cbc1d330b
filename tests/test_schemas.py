"""Every job returns exactly the columns and types it documents."""

from __future__ import annotations

import pytest

from ledgerage import jobs
from tests.conftest import data_root

SCHEMAS = {
    "closing_balance_restatements": (
        "company_id bigint, side string, month_end date, known_on date, balance decimal(38,2), change decimal(38,2)"
    ),
    "ledger_archive": "entry_id bigint, group_id bigint, archived boolean",
    "payment_application_proposal": (
        "variant string, company_id bigint, partner_id bigint, payment_line_id bigint, "
        "document_line_id bigint, "
        "amount decimal(38,2)"
    ),
    "closing_date_aging": (
        "closing_date date, side string, company_id bigint, partner_id bigint, partner_name string, "
        "items bigint, "
        "intv0 decimal(38,2), intv1 decimal(38,2), intv2 decimal(38,2), intv3 decimal(38,2), "
        "intv4 decimal(38,2), intv5 decimal(38,2), balance decimal(38,2)"
    ),
    "credit_limit_breaches": (
        "company_id bigint, partner_id bigint, first_day date, last_day date, "
        "peak_excess decimal(38,2), user_id bigint"
    ),
    "ledger_intake": (
        "table_name string, reason string, rows bigint"
    ),
    "instalment_aging": (
        "variant string, partner_id bigint, partner_name string, "
        "intv0 decimal(38,2), intv1 decimal(38,2), intv2 decimal(38,2), intv3 decimal(38,2), "
        "intv4 decimal(38,2), intv5 decimal(38,2), balance decimal(38,2)"
    ),
    "bucket_roll_rates": (
        "company_id bigint, month_end date, from_bucket string, to_bucket string, "
        "amount decimal(38,2), share double"
    ),
    "days_sales_outstanding": (
        "company_id bigint, month date, balance decimal(38,2), revenue decimal(38,2), dso_days double"
    ),
    "aging_by_salesperson": (
        "user_id bigint, salesperson string, items bigint, partners bigint, "
        "intv0 decimal(38,2), intv1 decimal(38,2), intv2 decimal(38,2), intv3 decimal(38,2), "
        "intv4 decimal(38,2), intv5 decimal(38,2), balance decimal(38,2)"
    ),
    "cash_forecast": "company_id bigint, side string, week int, week_end date, expected double",
    "bad_debt_allowance": (
        "company_id bigint, bucket string, open_amount decimal(38,2), loss_rate double, allowance double"
    ),
    "late_payment_interest": (
        "line_id bigint, company_id bigint, partner_id bigint, ref string, open_amount decimal(38,2), "
        "money_days decimal(38,2), interest double"
    ),
    "settlement_delay_profile": (
        "company_id bigint, due_month date, invoices bigint, late_invoices bigint, late_share double, "
        "avg_delay_days double, max_delay_days int"
    ),
    "receivable_detailed": (
        "partner_id bigint, partner_name string, days int, date date, ref string, intv0 "
        "decimal(38,2), intv1 decimal(38,2), intv2 decimal(38,2), intv3 decimal(38,2), intv4 "
        "decimal(38,2), intv5 decimal(38,2), balance decimal(38,2)"
    ),
    "receivable_summary": (
        "partner_id bigint, partner_name string, intv0 decimal(38,2), intv1 decimal(38,2), intv2 "
        "decimal(38,2), intv3 decimal(38,2), intv4 decimal(38,2), intv5 decimal(38,2), balance "
        "decimal(38,2)"
    ),
    "payable_detailed": (
        "partner_id bigint, partner_name string, days int, date date, ref string, intv0 "
        "decimal(38,2), intv1 decimal(38,2), intv2 decimal(38,2), intv3 decimal(38,2), intv4 "
        "decimal(38,2), intv5 decimal(38,2), balance decimal(38,2)"
    ),
    "payable_summary": (
        "partner_id bigint, partner_name string, intv0 decimal(38,2), intv1 decimal(38,2), intv2 "
        "decimal(38,2), intv3 decimal(38,2), intv4 decimal(38,2), intv5 decimal(38,2), balance "
        "decimal(38,2)"
    ),
    "receivable_with_tag_and_depot": (
        "partner_id bigint, partner_name string, days int, date date, ref string, intv0 "
        "decimal(38,2), intv1 decimal(38,2), intv2 decimal(38,2), intv3 decimal(38,2), intv4 "
        "decimal(38,2), intv5 decimal(38,2), balance decimal(38,2)"
    ),
    "receivable_summary_with_tag_and_depot": (
        "partner_id bigint, partner_name string, intv0 decimal(38,2), intv1 decimal(38,2), intv2 "
        "decimal(38,2), intv3 decimal(38,2), intv4 decimal(38,2), intv5 decimal(38,2), balance "
        "decimal(38,2)"
    ),
    "payable_with_tag_and_depot": (
        "partner_id bigint, partner_name string, days int, date date, ref string, intv0 "
        "decimal(38,2), intv1 decimal(38,2), intv2 decimal(38,2), intv3 decimal(38,2), intv4 "
        "decimal(38,2), intv5 decimal(38,2), balance decimal(38,2)"
    ),
    "payable_summary_with_tag_and_depot": (
        "partner_id bigint, partner_name string, intv0 decimal(38,2), intv1 decimal(38,2), intv2 "
        "decimal(38,2), intv3 decimal(38,2), intv4 decimal(38,2), intv5 decimal(38,2), balance "
        "decimal(38,2)"
    ),
    "payment_lines": "side string, line_id bigint, amount decimal(38,2)",
    "allocation_totals": "variant string, line_id bigint, applied decimal(38,2)",
    "payment_netting": "variant string, line_id bigint, payment_residual decimal(38,2)",
    "unapplied_payments": (
        "variant string, line_id bigint, partner_id bigint, date date, ref string, residual "
        "decimal(38,2)"
    ),
    "open_documents": (
        "variant string, line_id bigint, partner_id bigint, date date, ref string, residual "
        "decimal(38,2)"
    ),
    "item_ages_and_buckets": (
        "variant string, source string, line_id bigint, partner_id bigint, days int, date date, ref "
        "string, intv0 decimal(38,2), intv1 decimal(38,2), intv2 decimal(38,2), intv3 "
        "decimal(38,2), intv4 decimal(38,2), intv5 decimal(38,2), balance decimal(38,2)"
    ),
    "company_partner_labels": "partner_id bigint, partner_name string",
    "partners_with_any_tag": "partner_id bigint",
    "home_currency_test": "currency_id bigint, is_home boolean",
    "multi_ledger_receivable_summary": (
        "company_id bigint, partner_id bigint, partner_name string, intv0 decimal(38,2), intv1 "
        "decimal(38,2), intv2 decimal(38,2), intv3 decimal(38,2), intv4 decimal(38,2), intv5 "
        "decimal(38,2), balance decimal(38,2)"
    ),
    "multi_ledger_payable_summary": (
        "company_id bigint, partner_id bigint, partner_name string, intv0 decimal(38,2), intv1 "
        "decimal(38,2), intv2 decimal(38,2), intv3 decimal(38,2), intv4 decimal(38,2), intv5 "
        "decimal(38,2), balance decimal(38,2)"
    ),
    "multi_ledger_receivable_detailed": (
        "company_id bigint, partner_id bigint, partner_name string, days int, date date, ref "
        "string, intv0 decimal(38,2), intv1 decimal(38,2), intv2 decimal(38,2), intv3 "
        "decimal(38,2), intv4 decimal(38,2), intv5 decimal(38,2), balance decimal(38,2)"
    ),
    "multi_ledger_payable_detailed": (
        "company_id bigint, partner_id bigint, partner_name string, days int, date date, ref "
        "string, intv0 decimal(38,2), intv1 decimal(38,2), intv2 decimal(38,2), intv3 "
        "decimal(38,2), intv4 decimal(38,2), intv5 decimal(38,2), balance decimal(38,2)"
    ),
    "multi_ledger_filtered_summaries": (
        "company_id bigint, variant string, partner_id bigint, partner_name string, intv0 "
        "decimal(38,2), intv1 decimal(38,2), intv2 decimal(38,2), intv3 decimal(38,2), intv4 "
        "decimal(38,2), intv5 decimal(38,2), balance decimal(38,2)"
    ),
    "aging_bucket_totals": (
        "variant string, items bigint, partners bigint, intv0 decimal(38,2), intv1 decimal(38,2), "
        "intv2 decimal(38,2), intv3 decimal(38,2), intv4 decimal(38,2), intv5 decimal(38,2), "
        "balance decimal(38,2)"
    ),
    "aging_by_depot": (
        "variant string, warehouse_id bigint, items bigint, intv0 decimal(38,2), intv1 "
        "decimal(38,2), intv2 decimal(38,2), intv3 decimal(38,2), intv4 decimal(38,2), intv5 "
        "decimal(38,2), balance decimal(38,2)"
    ),
    "aging_by_currency": (
        "variant string, currency_id bigint, items bigint, intv0 decimal(38,2), intv1 "
        "decimal(38,2), intv2 decimal(38,2), intv3 decimal(38,2), intv4 decimal(38,2), intv5 "
        "decimal(38,2), balance decimal(38,2)"
    ),
    "aging_by_tag": (
        "variant string, category_id bigint, items bigint, intv0 decimal(38,2), intv1 "
        "decimal(38,2), intv2 decimal(38,2), intv3 decimal(38,2), intv4 decimal(38,2), intv5 "
        "decimal(38,2), balance decimal(38,2)"
    ),
    "aging_by_company_currency": (
        "company_id bigint, variant string, currency_id bigint, items bigint, intv0 decimal(38,2), "
        "intv1 decimal(38,2), intv2 decimal(38,2), intv3 decimal(38,2), intv4 decimal(38,2), intv5 "
        "decimal(38,2), balance decimal(38,2)"
    ),
    "aging_by_account": (
        "variant string, account_id bigint, items bigint, intv0 decimal(38,2), intv1 decimal(38,2), "
        "intv2 decimal(38,2), intv3 decimal(38,2), intv4 decimal(38,2), intv5 decimal(38,2), "
        "balance decimal(38,2)"
    ),
    "receivable_variant_differences": (
        "partner_id bigint, date date, ref string, balance decimal(38,2), rb_count bigint, rf_count "
        "bigint"
    ),
    "payable_variant_differences": (
        "partner_id bigint, date date, ref string, balance decimal(38,2), pb_count bigint, pf_count "
        "bigint"
    ),
    "items_dropped_by_partner": "variant string, reason string, items bigint, balance decimal(38,2)",
    "partner_net_position": (
        "partner_id bigint, partner_name string, receivable_balance decimal(38,2), payable_balance "
        "decimal(38,2), net_balance decimal(38,2)"
    ),
    "top_overdue_partners": (
        "rank int, partner_id bigint, partner_name string, intv0 decimal(38,2), intv1 "
        "decimal(38,2), intv2 decimal(38,2), intv3 decimal(38,2), intv4 decimal(38,2), intv5 "
        "decimal(38,2), balance decimal(38,2)"
    ),
    "balance_concentration": "k int, top_balance decimal(38,2), total decimal(38,2), share double",
    "month_end_aging_series": (
        "as_of_date date, items bigint, intv0 decimal(38,2), intv1 decimal(38,2), intv2 "
        "decimal(38,2), intv3 decimal(38,2), intv4 decimal(38,2), intv5 decimal(38,2), balance "
        "decimal(38,2)"
    ),
    "width_comparison": (
        "variant string, width int, intv0 decimal(38,2), intv1 decimal(38,2), intv2 decimal(38,2), "
        "intv3 decimal(38,2), intv4 decimal(38,2), intv5 decimal(38,2), balance decimal(38,2)"
    ),
    "weighted_days_outstanding": (
        "partner_id bigint, partner_name string, items bigint, balance decimal(38,2), weighted_days "
        "double"
    ),
    "partner_statement": (
        "partner_id bigint, partner_name string, days int, date date, ref string, intv0 "
        "decimal(38,2), intv1 decimal(38,2), intv2 decimal(38,2), intv3 decimal(38,2), intv4 "
        "decimal(38,2), intv5 decimal(38,2), balance decimal(38,2), running_balance decimal(38,2)"
    ),
    "credit_balance_partners": (
        "partner_id bigint, partner_name string, intv0 decimal(38,2), intv1 decimal(38,2), intv2 "
        "decimal(38,2), intv3 decimal(38,2), intv4 decimal(38,2), intv5 decimal(38,2), balance "
        "decimal(38,2)"
    ),
    "report_to_ledger_control": (
        "company_id bigint, ledger_residual decimal(38,2), report_balance decimal(38,2), "
        "dropped_balance decimal(38,2), difference decimal(38,2)"
    ),
    "approx_partners_per_bucket": "bucket string, partners bigint",
    "approx_days_quantiles": "variant string, q double, days_q int",
    "partner_hierarchy_closure": "partner_id bigint, top_partner_id bigint, depth int",
    "commercial_entity_aging": (
        "top_partner_id bigint, partner_name string, items bigint, intv0 decimal(38,2), intv1 "
        "decimal(38,2), intv2 decimal(38,2), intv3 decimal(38,2), intv4 decimal(38,2), intv5 "
        "decimal(38,2), balance decimal(38,2)"
    ),
    "reconcile_groups": "line_id bigint, group_id bigint, group_lines bigint, group_balance decimal(38,2)",
    "ledger_scan_profile": (
        "table_name string, rows bigint, distinct_rows bigint, null_keys bigint, repeated_keys "
        "bigint"
    ),
    "repeated_move_lines": "line_id bigint, copies bigint, identical boolean",
    "residual_mismatches": (
        "line_id bigint, stored decimal(38,2), computed decimal(38,2), difference decimal(38,2)"
    ),
    "orphan_allocations": "allocation_id bigint, missing_side string, amount decimal(38,2)",
    "unbalanced_entries": (
        "move_id bigint, lines bigint, total_debit decimal(38,2), total_credit decimal(38,2), "
        "entry_exists boolean"
    ),
    "allocation_currency_mismatches": (
        "allocation_id bigint, debit_currency_id bigint, debit_line_currency_id bigint, "
        "credit_currency_id bigint, credit_line_currency_id bigint, debit_ok boolean, credit_ok "
        "boolean"
    ),
    "overapplied_lines": "line_id bigint, line_amount decimal(38,2), allocated decimal(38,2)",
    "open_lines_without_partner": (
        "company_id bigint, account_id bigint, reason string, lines bigint, residual decimal(38,2)"
    ),
    "back_dated_postings": (
        "company_id bigint, posting_month date, lines bigint, late_lines bigint, max_lag_days int"
    ),
    "heavy_hitter_partners": "partner_id bigint, lines_estimate bigint",
    "clean_move_lines": (
        "id bigint, move_id bigint, company_id bigint, account_id bigint, partner_id bigint, "
        "currency_id bigint, date date, date_maturity date, ref string, name string, debit "
        "decimal(18,2), credit decimal(18,2), amount_residual decimal(18,2), create_date "
        "timestamp_ntz, write_date timestamp_ntz"
    ),
    "aging_snapshot_table": (
        "as_of_date date, variant string, partner_id bigint, partner_name string, intv0 "
        "decimal(38,2), intv1 decimal(38,2), intv2 decimal(38,2), intv3 decimal(38,2), intv4 "
        "decimal(38,2), intv5 decimal(38,2), balance decimal(38,2)"
    ),
    "aging_report_pack": "report string, rows bigint, balance decimal(38,2)",
    "streaming_daily_posting_totals": (
        "company_id bigint, posting_date date, lines bigint, total_debit decimal(38,2), "
        "total_credit decimal(38,2)"
    ),
    "streaming_allocation_totals": "variant string, line_id bigint, applied decimal(38,2)",
    "streaming_aging_summaries": (
        "variant string, partner_id bigint, partner_name string, intv0 decimal(38,2), intv1 "
        "decimal(38,2), intv2 decimal(38,2), intv3 decimal(38,2), intv4 decimal(38,2), intv5 "
        "decimal(38,2), balance decimal(38,2)"
    ),
}


@pytest.mark.parametrize("name", sorted(SCHEMAS))
def test_job_schema(spark, name):
    df = getattr(jobs, name)(spark, str(data_root() / "sf0.001"))
    got = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in df.schema.fields)
    assert got == SCHEMAS[name]
