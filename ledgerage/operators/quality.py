"""Ledger integrity checks.

The line extract may deliver a line more than once.  Every check here
counts a line once, and removes repeats by *grouping* -- partial
aggregation collapses copies on the map side -- rather than by windowing,
so a line delivered many times never lands in one task as many rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerage.functions.money import MONEY, sum_money
from ledgerage.operators.open_items import on_side_accounts
from ledgerage.sources.ledger import Ledger
from ledgerage.sources.schemas import LEDGER_TABLES, TABLE_SCHEMAS

LINE_COLUMNS = tuple(f.name for f in TABLE_SCHEMAS["account_move_line"].fields)


def profile_table(df: DataFrame, name: str) -> DataFrame:
    """``table_name, rows, distinct_rows, null_keys, repeated_keys`` of one table."""
    key = df.columns[0]
    # Whole-row groups: NULLs compare equal, as DISTINCT does.
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    rows_stats = per_row.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("rows"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_rows"),
        F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("_n"))), F.lit(0)).cast("bigint").alias("null_keys"),
    )
    repeated = (df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
                .where(F.col("_n") > 1).agg(F.count(F.lit(1)).cast("bigint").alias("repeated_keys")))
    return rows_stats.select(
        F.lit(name).alias("table_name"), "rows", "distinct_rows", "null_keys",
        repeated.scalar().alias("repeated_keys"),
    )


def ledger_scan_profile(ledger: Ledger) -> DataFrame:
    """One profile row per ledger table."""
    ledger.require(*LEDGER_TABLES)
    return reduce(DataFrame.unionByName, [profile_table(getattr(ledger, attr), table)
                                          for attr, table in LEDGER_TABLES.items()])


def repeated_move_lines(ledger: Ledger) -> DataFrame:
    """``line_id, copies, identical`` for every line id delivered more than once."""
    lines = ledger.lines
    variants = lines.groupBy(*lines.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_id = variants.groupBy(F.col("id").alias("line_id")).agg(
        F.sum("_n").cast("bigint").alias("copies"), F.count(F.lit(1)).alias("_variants"))
    return per_id.where(F.col("copies") > 1).select(
        "line_id", "copies", (F.col("_variants") == 1).alias("identical"))


def clean_move_lines(lines: DataFrame) -> DataFrame:
    """One row per line id: the latest by ``write_date``, then ``create_date``.

    Copies equal in every column collapse; among differing copies with equal
    timestamps the greatest row wins, so the result does not depend on input
    order.  A ``max`` over a struct is an ordinary partial aggregate.
    """
    cols = [c for c in LINE_COLUMNS if c not in ("id", "write_date", "create_date")]
    best = lines.groupBy("id").agg(F.max(F.struct("write_date", "create_date", *cols)).alias("_row"))
    return best.select("id", *[F.col(f"_row.{c}").alias(c) for c in ("write_date", "create_date", *cols)]) \
        .select(*LINE_COLUMNS)


def _distinct_side_lines(ledger: Ledger, sides=("receivable", "payable")) -> DataFrame:
    accounts = reduce(DataFrame.unionByName, [on_side_accounts(ledger, s) for s in sides])
    return ledger.lines.join(accounts, "account_id", "left_semi")


def residual_mismatches(ledger: Ledger) -> DataFrame:
    """Receivable and payable lines whose stored residual disagrees with their allocations."""
    none = F.lit(None).cast("decimal(18,2)")
    base = _distinct_side_lines(ledger).select(
        F.col("id").alias("line_id"), (F.col("debit") - F.col("credit")).alias("base"),
        F.col("amount_residual").alias("stored"), F.lit(None).cast("decimal(18,2)").alias("alloc"))
    alloc = ledger.allocations
    as_debit = alloc.select(F.col("debit_move_id").alias("line_id"), none.alias("base"), none.alias("stored"),
                            (-F.col("amount")).alias("alloc"))
    as_credit = alloc.select(F.col("credit_move_id").alias("line_id"), none.alias("base"), none.alias("stored"),
                             F.col("amount").alias("alloc"))
    per_line = base.unionByName(as_debit).unionByName(as_credit).groupBy("line_id").agg(
        F.max("base").alias("base"), F.max("stored").alias("stored"), sum_money("alloc").alias("alloc"),
        F.count("stored").alias("_is_line"))
    computed = (F.col("base") + F.col("alloc")).cast(MONEY)
    return per_line.where((F.col("_is_line") > 0) & (F.col("stored") != computed)).select(
        "line_id", F.col("stored").cast(MONEY).alias("stored"), computed.alias("computed"),
        (F.col("stored") - computed).cast(MONEY).alias("difference"))


def overapplied_lines(ledger: Ledger) -> DataFrame:
    """Receivable and payable lines with more allocated against them than their amount."""
    none = F.lit(None).cast("decimal(18,2)")
    base = _distinct_side_lines(ledger).select(
        F.col("id").alias("line_id"), (F.col("debit") + F.col("credit")).alias("line_amount"), none.alias("amount"))
    alloc = ledger.allocations
    sides = [alloc.select(F.col(c).alias("line_id"), none.alias("line_amount"), "amount")
             for c in ("debit_move_id", "credit_move_id")]
    per_line = reduce(DataFrame.unionByName, [base, *sides]).groupBy("line_id").agg(
        F.max("line_amount").alias("line_amount"), sum_money("amount").alias("allocated"))
    return per_line.where(F.col("line_amount").isNotNull() & (F.col("allocated") > F.col("line_amount"))).select(
        "line_id", F.col("line_amount").cast(MONEY).alias("line_amount"), "allocated")


def orphan_allocations(ledger: Ledger) -> DataFrame:
    """Allocations naming a line that is not in the line table."""
    ids = ledger.lines.select("id").distinct()
    d = ids.select(F.col("id").alias("debit_move_id"), F.lit(True).alias("_d"))
    c = ids.select(F.col("id").alias("credit_move_id"), F.lit(True).alias("_c"))
    a = ledger.allocations.select(F.col("id").alias("allocation_id"), "debit_move_id", "credit_move_id", "amount")
    j = a.join(d, "debit_move_id", "left").join(c, "credit_move_id", "left")
    side = (F.when(F.col("_d").isNull() & F.col("_c").isNull(), "both")
            .when(F.col("_d").isNull(), "debit").when(F.col("_c").isNull(), "credit"))
    return j.select("allocation_id", side.alias("missing_side"), F.col("amount").cast(MONEY).alias("amount")) \
        .where(F.col("missing_side").isNotNull())


def unbalanced_entries(ledger: Ledger) -> DataFrame:
    """Entries whose distinct lines do not balance, or lines whose entry is missing."""
    per_line = ledger.lines.groupBy("move_id", "id").agg(F.max("debit").alias("d"), F.max("credit").alias("c"))
    per_move = per_line.groupBy("move_id").agg(
        F.count(F.lit(1)).alias("lines"), sum_money("d").alias("total_debit"), sum_money("c").alias("total_credit"))
    moves = ledger.moves.select(F.col("id").alias("move_id"), F.lit(True).alias("_exists"))
    j = per_move.join(moves, "move_id", "left")
    exists = F.coalesce(F.col("_exists"), F.lit(False))
    return j.where((F.col("total_debit") != F.col("total_credit")) | ~exists).select(
        "move_id", F.col("lines").cast("bigint"), "total_debit", "total_credit", exists.alias("entry_exists"))


def allocation_currency_mismatches(ledger: Ledger) -> DataFrame:
    """Allocations whose currency columns disagree with their lines' currency."""
    cur = ledger.lines.groupBy("id").agg(F.max("currency_id").alias("cur"))
    d = cur.select(F.col("id").alias("debit_move_id"), F.col("cur").alias("debit_line_currency_id"))
    c = cur.select(F.col("id").alias("credit_move_id"), F.col("cur").alias("credit_line_currency_id"))
    a = ledger.allocations.select(F.col("id").alias("allocation_id"), "debit_move_id", "credit_move_id",
                                  "debit_currency_id", "credit_currency_id")
    j = a.join(d, "debit_move_id").join(c, "credit_move_id")
    debit_ok = F.col("debit_currency_id").eqNullSafe(F.col("debit_line_currency_id"))
    credit_ok = F.col("credit_currency_id").eqNullSafe(F.col("credit_line_currency_id"))
    return j.select("allocation_id", "debit_currency_id", "debit_line_currency_id", "credit_currency_id",
                    "credit_line_currency_id", debit_ok.alias("debit_ok"), credit_ok.alias("credit_ok")) \
        .where(~F.col("debit_ok") | ~F.col("credit_ok"))


def open_lines_without_partner(ledger: Ledger) -> DataFrame:
    """Open receivable and payable amounts on lines with no valid partner."""
    lines = _distinct_side_lines(ledger).where(F.col("amount_residual") != 0)
    per_line = lines.groupBy("id").agg(
        F.max("company_id").alias("company_id"), F.max("account_id").alias("account_id"),
        F.max("partner_id").alias("partner_id"), F.max("amount_residual").alias("residual"))
    per_partner = per_line.groupBy("company_id", "account_id", "partner_id").agg(
        F.count(F.lit(1)).alias("lines"), sum_money("residual").alias("residual"))
    known = ledger.partners.select(F.col("id").alias("partner_id"), F.lit(True).alias("_known"))
    j = per_partner.join(known, "partner_id", "left")
    reason = F.when(F.col("partner_id").isNull(), "null").when(F.col("_known").isNull(), "unknown")
    return j.select("company_id", "account_id", reason.alias("reason"), "lines", "residual") \
        .where(F.col("reason").isNotNull()) \
        .groupBy("company_id", "account_id", "reason") \
        .agg(F.sum("lines").cast("bigint").alias("lines"), sum_money("residual").alias("residual"))


def back_dated_postings(ledger: Ledger, late_after_days: int = 30) -> DataFrame:
    """Per company and posting month: lines, lines created over 30 days late, largest lag."""
    per_line = ledger.lines.groupBy("id").agg(
        F.max("company_id").alias("company_id"), F.max("date").alias("date"),
        F.max("create_date").alias("create_date"))
    lag = F.datediff(F.to_date("create_date"), F.col("date"))
    return per_line.select("company_id", F.trunc("date", "month").alias("posting_month"), lag.alias("lag")) \
        .groupBy("company_id", "posting_month").agg(
            F.count(F.lit(1)).cast("bigint").alias("lines"),
            F.count(F.when(F.col("lag") > late_after_days, 1)).cast("bigint").alias("late_lines"),
            F.max("lag").cast("int").alias("max_lag_days"))


def heavy_hitter_partners(ledger: Ledger, min_share: float = 0.01) -> DataFrame:
    """Partners carrying at least ``min_share`` of all distinct lines (exact counts)."""
    per_line = ledger.lines.groupBy("id").agg(F.max("partner_id").alias("partner_id"))
    total = per_line.agg(F.count(F.lit(1))).scalar()
    per_partner = per_line.where(F.col("partner_id").isNotNull()).groupBy("partner_id").agg(
        F.count(F.lit(1)).alias("lines_estimate"))
    return per_partner.where(F.col("lines_estimate") >= F.lit(min_share) * total).select(
        "partner_id", F.col("lines_estimate").cast("bigint"))
