"""Reports over several ledgers and totals per depot, currency, tag or account.

A per-depot (or per-currency, per-tag, per-account) report run once per
value would scan the ledger once per value.  These roll-ups compute the
items once and group them by the filter value instead, which gives the same
totals: depots, tags and accounts filter whole items, and the currency
filter -- which acts before netting -- is carried through netting as a key
(see :func:`ledgerage.operators.filters.currency_scenarios`).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerage.functions.buckets import AMOUNT_COLUMNS
from ledgerage.functions.money import sum_money, zero_money
from ledgerage.operators.rules import PB, PF, RB, RF
from ledgerage.plans.reports import (
    SUMMARY_COLUMNS,
    ReportParams,
    detail,
    detail_rows,
    summary,
    summary_rows,
    totals_per_partner,
)
from ledgerage.sources.ledger import Ledger

TOTAL_COLUMNS = ("items", *AMOUNT_COLUMNS)


def _totals() -> list[Column]:
    return [F.count(F.lit(1)).alias("items"), *[sum_money(c).alias(c) for c in AMOUNT_COLUMNS]]


def _fill(prefix: str = "") -> list[Column]:
    """Zero-filled totals after an outer join from a grid of wanted rows."""
    return [F.coalesce(F.col(f"{prefix}items"), F.lit(0)).cast("bigint").alias("items")] + [
        F.coalesce(F.col(f"{prefix}{c}"), zero_money()).alias(c) for c in AMOUNT_COLUMNS
    ]


def _variants_grid(frame: DataFrame, variants: Sequence[str]) -> DataFrame:
    """Every row of ``frame`` once per variant (an ``explode``, not a join)."""
    return frame.withColumn("variant", F.explode(F.array(*[F.lit(v) for v in variants])))


# --- several ledgers -------------------------------------------------------

def multi_ledger_detail(ledger: Ledger, variant: str, as_of: dt.date | str, width: int = 30,
                        companies: Sequence[int] | None = None) -> DataFrame:
    """A basic detail report per company ledger, appended, labelled by ``company_id``."""
    p = ReportParams(variant, as_of, width)
    return detail(ledger.by_company(companies), p)


def multi_ledger_summary(ledger: Ledger, variant: str, as_of: dt.date | str, width: int = 30,
                         companies: Sequence[int] | None = None) -> DataFrame:
    """A basic summary per company ledger, appended, labelled by ``company_id``."""
    p = ReportParams(variant, as_of, width)
    return summary(ledger.by_company(companies), p)


def multi_ledger_filtered_summaries(ledger: Ledger, as_of: dt.date | str, width: int = 30,
                                    companies: Sequence[int] | None = None) -> DataFrame:
    """Filtered receivable and payable summaries per company ledger, filters off."""
    split = ledger.by_company(companies)
    keys = list(split.keys)
    rows = summary_rows(split, ReportParams(["RF", "PF"], as_of, width))
    return rows.orderBy(*keys, "variant", F.col("partner_name").asc_nulls_last()).select(
        "company_id", "variant", *SUMMARY_COLUMNS
    )


# --- totals per filter value -------------------------------------------------

def aging_bucket_totals(ledger: Ledger, as_of: dt.date | str, width: int = 30) -> DataFrame:
    """Per variant: detail row count, distinct partners and bucket sums."""
    per_partner = totals_per_partner(ledger, ReportParams([RB, RF, PB, PF], as_of, width), ["variant"], _totals())
    totals = per_partner.groupBy("variant").agg(
        F.sum("items").alias("items"), *[sum_money(c).alias(c) for c in AMOUNT_COLUMNS],
        F.countDistinct("partner_id").alias("partners"))
    grid = ledger.accounts.sparkSession.createDataFrame([(v,) for v in ("RB", "RF", "PB", "PF")], "variant string")
    return grid.join(totals, "variant", "left").select(
        "variant", *_fill()[:1], F.coalesce(F.col("partners"), F.lit(0)).cast("bigint").alias("partners"),
        *_fill()[1:],
    )


def _filtered_items(ledger: Ledger, variants, as_of, width, **kw) -> DataFrame:
    return detail_rows(ledger, ReportParams(variants, as_of, width, **kw), with_item_columns=True)


def aging_by_depot(ledger: Ledger, as_of: dt.date | str, width: int = 30) -> DataFrame:
    """Per variant (RF, PF) and warehouse: totals of the report filtered to that depot.

    A depot's report holds its documents plus every unapplied payment, so
    payments are totalled once per variant and added to each depot's row.
    """
    ledger.require("warehouses")
    items = _filtered_items(ledger, ["RF", "PF"], as_of, width).select(
        "variant", "source", "warehouse_id", *AMOUNT_COLUMNS)
    docs = (items.where(F.col("source") == "document").groupBy("variant", "warehouse_id").agg(*_totals()))
    pays = items.where(F.col("source") == "payment").groupBy("variant").agg(
        *[c.alias("p_" + n) for c, n in zip(_totals(), TOTAL_COLUMNS)]
    )
    grid = _variants_grid(ledger.warehouses.select(F.col("id").alias("warehouse_id")), ("RF", "PF"))
    joined = grid.join(docs, ["variant", "warehouse_id"], "left").join(pays, "variant", "left")
    cols = [(F.coalesce(F.col("items"), F.lit(0)) + F.coalesce(F.col("p_items"), F.lit(0))).cast("bigint").alias("items")]
    cols += [
        (F.coalesce(F.col(c), zero_money()) + F.coalesce(F.col("p_" + c), zero_money())).cast("decimal(38,2)").alias(c)
        for c in AMOUNT_COLUMNS
    ]
    return joined.select("variant", "warehouse_id", *cols).orderBy("variant", "warehouse_id")


def aging_by_currency(ledger: Ledger, as_of: dt.date | str, width: int = 30) -> DataFrame:
    """Per variant (RF, PF) and currency: totals of the report filtered to that currency."""
    ledger.require("currencies", "companies")
    rows = detail_rows(ledger, ReportParams(["RF", "PF"], as_of, width, all_currencies=True))
    totals = rows.groupBy("variant", F.col("currency_filter").alias("currency_id")).agg(*_totals())
    grid = _variants_grid(ledger.currencies.select(F.col("id").alias("currency_id")), ("RF", "PF"))
    return grid.join(totals, ["variant", "currency_id"], "left").select(
        "variant", "currency_id", *_fill()
    ).orderBy("variant", "currency_id")


def aging_by_company_currency(ledger: Ledger, as_of: dt.date | str, width: int = 30) -> DataFrame:
    """Per company ledger, variant (RF, PF) and currency filter value: filtered aging totals.

    Company ledgers and currency filter values are both keys of one plan, so
    every combination is computed in a single pass; only combinations with
    at least one item are returned.
    """
    ledger.require("currencies", "companies")
    rows = detail_rows(ledger.by_company(), ReportParams(["RF", "PF"], as_of, width, all_currencies=True))
    return rows.groupBy("company_id", "variant", F.col("currency_filter").alias("currency_id")).agg(
        *_totals()).select("company_id", "variant", "currency_id", F.col("items").cast("bigint"),
                           *AMOUNT_COLUMNS).orderBy("company_id", "variant", "currency_id")


def aging_by_tag(ledger: Ledger, as_of: dt.date | str, width: int = 30) -> DataFrame:
    """Per variant (RF, PF) and partner tag: totals of the report filtered to that tag.

    Items are first totalled per partner, so the join to tag links sees one
    row per partner, however many items a large partner has.
    """
    ledger.require("partner_tags", "categories")
    per_partner = totals_per_partner(ledger, ReportParams(["RF", "PF"], as_of, width), ["variant"], _totals())
    links = ledger.partner_tags.select("partner_id", "category_id").distinct()
    tagged = per_partner.join(links, "partner_id").groupBy("variant", "category_id").agg(
        F.sum("items").alias("items"), *[sum_money(c).alias(c) for c in AMOUNT_COLUMNS]
    )
    grid = _variants_grid(ledger.categories.select(F.col("id").alias("category_id")), ("RF", "PF"))
    return grid.join(tagged, ["variant", "category_id"], "left").select(
        "variant", "category_id", *_fill()
    ).orderBy("variant", "category_id")


def aging_by_account(ledger: Ledger, as_of: dt.date | str, width: int = 30) -> DataFrame:
    """Per receivable account (RF) and payable account (PF): totals of the report filtered to it."""
    items = _filtered_items(ledger, ["RF", "PF"], as_of, width).select("variant", "account_id", *AMOUNT_COLUMNS)
    totals = items.groupBy("variant", "account_id").agg(*_totals())
    grid = ledger.accounts.where(F.col("internal_type").isin("receivable", "payable")).select(
        F.when(F.col("internal_type") == "receivable", F.lit("RF")).otherwise(F.lit("PF")).alias("variant"),
        F.col("id").alias("account_id"),
    )
    return grid.join(totals, ["variant", "account_id"], "left").select(
        "variant", "account_id", *_fill()
    ).orderBy("variant", "account_id")
