"""Analyses built on the aging reports.

Totals that every row needs (a grand total, say) are computed as scalar
subqueries, so no row set is funnelled through a single task; top-k lists
use ``orderBy().limit()``, which keeps only k rows per partition.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerage.functions.buckets import AMOUNT_COLUMNS, BUCKETS, age_in_days, bucket_columns, check_date, check_width
from ledgerage.functions.money import MONEY, sum_money, zero_money
from ledgerage.operators.hierarchy import partner_hierarchy_closure
from ledgerage.operators.open_items import on_side_lines, open_items, posted_moves
from ledgerage.operators.partners import company_partner_labels
from ledgerage.plans.reports import (
    DETAIL_COLUMNS,
    SUMMARY_COLUMNS,
    ReportParams,
    detail_rows,
    summary,
    summary_rows,
    totals_per_partner,
)
from ledgerage.sources.ledger import Ledger


def month_ends(year: int) -> list[dt.date]:
    ends = []
    for month in range(1, 13):
        first_next = dt.date(year + (month == 12), month % 12 + 1, 1)
        ends.append(first_next - dt.timedelta(days=1))
    return ends


def variant_differences(ledger: Ledger, basic: str, filtered: str, as_of: dt.date | str,
                        width: int = 30) -> DataFrame:
    """Rows ``(partner_id, date, ref, balance)`` whose counts differ between two variants."""
    names = {v: f"{v.lower()}_count" for v in (basic, filtered)}
    # Grouping treats NULL dates and refs as equal, as a multiset comparison should.
    counts = totals_per_partner(
        ledger, ReportParams([basic, filtered], as_of, width), ["date", "ref", "balance"],
        [F.count_if(F.col("variant") == v).alias(name) for v, name in names.items()],
    )
    return counts.where(F.col(names[basic]) != F.col(names[filtered])).select(
        "partner_id", "date", "ref", "balance", *names.values())


def items_dropped_by_partner(ledger: Ledger, as_of: dt.date | str, width: int = 30,
                             variants: Sequence[str] = ("RB", "RF", "PB", "PF")) -> DataFrame:
    """Open items the reports leave out for their partner, per variant and reason.

    Items are totalled per partner before the partner lookup, so the lookup
    join sees one row per partner and variant.
    """
    check_width(width)
    check_date(as_of)
    items = open_items(ledger, list(variants))
    per_partner = items.groupBy("variant", "partner_id").agg(
        F.count(F.lit(1)).alias("items"), sum_money("residual").alias("balance")
    )
    partners = ledger.partners.select(F.col("id").alias("partner_id"), F.col("is_company").alias("_company"),
                                      F.lit(True).alias("_exists"))
    labelled = per_partner.join(partners, "partner_id", "left").select(
        "variant", "items", "balance",
        F.when(F.col("partner_id").isNull(), "null")
        .when(F.col("_exists").isNull(), "unknown")
        .when(~F.col("_company").eqNullSafe(True), "not_company")
        .alias("reason"),
    )
    return (labelled.where(F.col("reason").isNotNull()).groupBy("variant", "reason")
            .agg(F.sum("items").cast("bigint").alias("items"), sum_money("balance").alias("balance")))


def partner_net_position(ledger: Ledger, as_of: dt.date | str, width: int = 30) -> DataFrame:
    """Receivable against payable balance per partner, from the two basic summaries."""
    rows = summary_rows(ledger, ReportParams(["RB", "PB"], as_of, width))
    both = rows.groupBy("partner_id").agg(
        F.max("partner_name").alias("partner_name"),
        sum_money(F.when(F.col("variant") == "RB", F.col("balance"))).alias("receivable_balance"),
        sum_money(F.when(F.col("variant") == "PB", F.col("balance"))).alias("payable_balance"),
    )
    return both.select(
        "partner_id", "partner_name", "receivable_balance", "payable_balance",
        (F.col("receivable_balance") - F.col("payable_balance")).cast(MONEY).alias("net_balance"),
    )


def top_overdue_partners(ledger: Ledger, as_of: dt.date | str, width: int = 30, k: int = 10) -> DataFrame:
    """The ``k`` customers with most in the oldest bucket, ranked 1..k."""
    rows = summary_rows(ledger, ReportParams("RB", as_of, width)).where(F.col("intv5") > 0)
    top = rows.orderBy(F.col("intv5").desc(), F.col("partner_id").asc()).limit(k)
    # At most k rows reach this window.
    w = Window.orderBy(F.col("intv5").desc(), F.col("partner_id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), *SUMMARY_COLUMNS)


def balance_concentration(ledger: Ledger, as_of: dt.date | str, width: int = 30,
                          ks: Sequence[int] = (1, 5, 10)) -> DataFrame:
    """Share of positive customer balances held by the largest k partners."""
    pos = summary_rows(ledger, ReportParams("RB", as_of, width)).where(F.col("balance") > 0).select("balance")
    kmax = max(ks)
    top = pos.orderBy(F.col("balance").desc()).limit(kmax)
    w = Window.orderBy(F.col("balance").desc())
    ranked = top.select("balance", F.row_number().over(w).alias("r"))
    total = pos.agg(sum_money("balance")).scalar()
    sums = ranked.agg(*[sum_money(F.when(F.col("r") <= k, F.col("balance"))).alias(f"k{k}") for k in ks])
    stacked = sums.select(F.explode(F.array(*[
        F.struct(F.lit(k).cast("int").alias("k"), F.col(f"k{k}").alias("top_balance")) for k in ks
    ])).alias("s")).select("s.*")
    return stacked.select(
        "k", "top_balance", total.cast(MONEY).alias("total"),
        F.when(total == 0, F.lit(None).cast("double"))
        .otherwise(F.col("top_balance").cast("double") / total.cast("double")).alias("share"),
    )


def month_end_aging_series(ledger: Ledger, year: int = 2025, width: int = 30) -> DataFrame:
    """Customer aging totals as of each month end of ``year``.

    The items are totalled by date once; those few rows are then re-aged
    against every month end, which an ``explode`` does without a join.
    """
    width = check_width(width)
    dates = month_ends(year)
    per_day = totals_per_partner(
        ledger, ReportParams("RB", dates[-1], width), ["date"],
        [F.count(F.lit(1)).alias("items"), sum_money("balance").alias("balance")],
    ).groupBy("date").agg(F.sum("items").alias("items"), sum_money("balance").alias("balance"))
    per_date = per_day.withColumn("as_of_date", F.explode(F.array(*[F.lit(d) for d in dates])))
    days = F.datediff(F.col("as_of_date"), F.col("date"))
    aged = per_date.select("as_of_date", "items", *bucket_columns(days, F.col("balance"), width))
    return aged.groupBy("as_of_date").agg(
        F.sum("items").alias("items"), *[sum_money(c).alias(c) for c in AMOUNT_COLUMNS]
    ).orderBy("as_of_date")


def width_comparison(ledger: Ledger, as_of: dt.date | str, widths: Sequence[int] = (7, 15, 30, 45, 60, 90)) -> DataFrame:
    """Basic receivable and payable totals under several bucket widths."""
    widths = [check_width(w) for w in widths]
    per_age = totals_per_partner(
        ledger, ReportParams(["RB", "PB"], as_of, widths[0]), ["variant", "days"], [sum_money("balance").alias("balance")],
    ).groupBy("variant", "days").agg(sum_money("balance").alias("balance"))
    per_width = per_age.withColumn("width", F.explode(F.array(*[F.lit(w) for w in widths])))
    aged = per_width.select("variant", "width", *bucket_columns(F.col("days"), F.col("balance"), F.col("width")))
    return aged.groupBy("variant", "width").agg(*[sum_money(c).alias(c) for c in AMOUNT_COLUMNS]).orderBy("variant", "width")


def weighted_days_outstanding(ledger: Ledger, as_of: dt.date | str, width: int = 30) -> DataFrame:
    """Balance-weighted average age of each customer's dated open items."""
    agg = totals_per_partner(ledger, ReportParams("RB", as_of, width), [], [
        F.count("days").alias("items"),
        sum_money(F.when(F.col("days").isNotNull(), F.col("balance"))).alias("balance"),
        F.sum(F.col("days").cast("decimal(10,0)") * F.col("balance")).alias("_weighted"),
    ]).where(F.col("items") > 0)
    return agg.select(
        "partner_id", "partner_name", "items", "balance",
        F.when(F.col("balance") == 0, F.lit(None).cast("double"))
        .otherwise(F.col("_weighted").cast("double") / F.col("balance").cast("double")).alias("weighted_days"),
    )


def partner_statement(ledger: Ledger, partner_id: int, as_of: dt.date | str, width: int = 30) -> DataFrame:
    """One customer's open items with a running balance by date.

    The running balance is computed over per-date totals, whose number is
    bounded by the calendar, and joined back to the items; no window ever
    holds all of a partner's items.
    """
    rows = detail_rows(ledger, ReportParams("RB", as_of, width, [partner_id])).select(*DETAIL_COLUMNS)
    per_date = rows.groupBy("date").agg(sum_money("balance").alias("_day_total"))
    w = Window.orderBy(F.col("date").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = per_date.select("date", F.sum("_day_total").over(w).cast(MONEY).alias("running_balance"))
    joined = rows.join(running, rows["date"].eqNullSafe(running["date"])).drop(running["date"])
    return joined.orderBy(F.col("date").asc_nulls_first()).select(*DETAIL_COLUMNS, "running_balance")


def credit_balance_partners(ledger: Ledger, as_of: dt.date | str, width: int = 30) -> DataFrame:
    """Customers with a negative aging balance: money we owe them."""
    return summary(ledger, ReportParams("RB", as_of, width)).where(F.col("balance") < 0)


def report_to_ledger_control(ledger: Ledger, as_of: dt.date | str, width: int = 30) -> DataFrame:
    """Per company: receivable ledger residual against the basic receivable report."""
    check_width(width)
    check_date(as_of)
    lines = on_side_lines(ledger, "receivable").select(
        "id", "move_id", "company_id", "amount_residual")
    posted = posted_moves(ledger).select(F.col("id").alias("move_id"))
    ledger_res = (lines.join(posted, "move_id", "left_semi").dropDuplicates(["move_id", "id"])
                  .groupBy("company_id").agg(sum_money("amount_residual").alias("ledger_residual")))
    items = open_items(ledger, "RB")
    per_partner = items.groupBy("company_id", "partner_id").agg(sum_money("residual").alias("b"))
    shown = company_partner_labels(ledger).select("partner_id", F.lit(True).alias("_shown"))
    split = per_partner.join(shown, "partner_id", "left").groupBy("company_id").agg(
        sum_money(F.when(F.col("_shown"), F.col("b"))).alias("report_balance"),
        sum_money(F.when(F.col("_shown").isNull(), F.col("b"))).alias("dropped_balance"),
    )
    both = ledger_res.join(split, "company_id", "full")
    zero = zero_money()
    out = both.select(
        "company_id",
        F.coalesce("ledger_residual", zero).alias("ledger_residual"),
        F.coalesce("report_balance", zero).alias("report_balance"),
        F.coalesce("dropped_balance", zero).alias("dropped_balance"),
    )
    return out.withColumn(
        "difference",
        (F.col("ledger_residual") - F.col("report_balance") - F.col("dropped_balance")).cast(MONEY),
    )


def approx_partners_per_bucket(ledger: Ledger, as_of: dt.date | str, width: int = 30,
                               method: str = "exact", rsd: float = 0.01) -> DataFrame:
    """Distinct customers with a non-zero amount in each bucket.

    ``method="exact"`` first reduces the items to one row per partner that
    tells which buckets it is in; ``method="hll"`` uses HyperLogLog++ with
    relative error ``rsd`` for dashboards that can trade exactness for a
    single aggregation pass.
    """
    p = ReportParams("RB", as_of, width)
    if method == "hll":
        rows = detail_rows(ledger, p)
        counts = rows.agg(*[
            F.approx_count_distinct(F.when(F.col(b) != 0, F.col("partner_id")), rsd).alias(b) for b in BUCKETS
        ])
        return counts.select(F.explode(F.array(*[
            F.struct(F.lit(b).alias("bucket"), F.col(b).cast("bigint").alias("partners")) for b in BUCKETS
        ])).alias("s")).select("s.*")
    if method != "exact":
        raise ValueError(f"unknown method {method!r}")
    partners = totals_per_partner(ledger, p, [], [F.max(F.col(b) != 0).alias(b) for b in BUCKETS])
    pairs = partners.select("partner_id", F.explode(F.array(*[
        F.when(F.col(b), F.lit(b)) for b in BUCKETS])).alias("bucket")).where(F.col("bucket").isNotNull())
    counts = pairs.distinct().groupBy("bucket").agg(F.count(F.lit(1)).cast("bigint").alias("partners"))
    grid = ledger.accounts.sparkSession.createDataFrame([(b,) for b in BUCKETS], "bucket string")
    return grid.join(counts, "bucket", "left").select(
        "bucket", F.coalesce(F.col("partners"), F.lit(0)).cast("bigint").alias("partners"))


def approx_days_quantiles(ledger: Ledger, as_of: dt.date | str, width: int = 30,
                          qs: Sequence[float] = (0.5, 0.9, 0.99), accuracy: int = 10000) -> DataFrame:
    """Approximate percentiles of item age for basic receivable and payable aging."""
    rows = detail_rows(ledger, ReportParams(["RB", "PB"], as_of, width)).select("variant", "days") \
        .where(F.col("days").isNotNull())
    # One global aggregation; a variant without rows still yields NULLs.
    agg = rows.agg(*[
        F.percentile_approx(F.when(F.col("variant") == v, F.col("days")), list(qs), accuracy).alias(v)
        for v in ("RB", "PB")
    ])
    structs = []
    for v in ("RB", "PB"):
        for i, q in enumerate(qs):
            structs.append(F.struct(F.lit(v).alias("variant"), F.lit(float(q)).alias("q"),
                                    F.col(v)[i].cast("int").alias("days_q")))
    return agg.select(F.explode(F.array(*structs)).alias("s")).select("s.*")


def commercial_entity_aging(ledger: Ledger, as_of: dt.date | str, width: int = 30) -> DataFrame:
    """Basic receivable items rolled up to each partner's top commercial entity."""
    p = ReportParams("RB", as_of, width)
    items = open_items(ledger, p.variant)
    days = age_in_days(p.as_of, "date")
    aged = items.select("partner_id", *bucket_columns(days, F.col("residual"), p.width))
    per_partner = aged.groupBy("partner_id").agg(
        F.count(F.lit(1)).alias("items"), *[sum_money(c).alias(c) for c in AMOUNT_COLUMNS])
    closure = partner_hierarchy_closure(ledger).select("partner_id", "top_partner_id")
    tops = company_partner_labels(ledger).withColumnRenamed("partner_id", "top_partner_id")
    rolled = per_partner.join(closure, "partner_id").groupBy("top_partner_id").agg(
        F.sum("items").cast("bigint").alias("items"), *[sum_money(c).alias(c) for c in AMOUNT_COLUMNS])
    return rolled.join(tops, "top_partner_id").select(
        "top_partner_id", "partner_name", "items", *AMOUNT_COLUMNS)


__all__ = [
    "variant_differences", "items_dropped_by_partner", "partner_net_position", "top_overdue_partners",
    "balance_concentration", "month_end_aging_series", "width_comparison", "weighted_days_outstanding",
    "partner_statement", "credit_balance_partners", "report_to_ledger_control",
    "approx_partners_per_bucket", "approx_days_quantiles", "commercial_entity_aging", "month_ends",
]
