"""Report filters: partner, tag, account, depot and currency.

ID lists follow one convention: ``None`` or a list that is exactly ``[0]``
turns a filter off, an empty list matches nothing.  A depot list is off as
soon as it *contains* 0.  Filters that are off are left out of the plan
entirely rather than folded into always-true predicates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerage.sources.ledger import Ledger

IdList = Sequence[int] | None


def _as_ids(ids: IdList, name: str) -> list[int] | None:
    if ids is None:
        return None
    if isinstance(ids, (str, bytes)) or not isinstance(ids, Sequence):
        raise TypeError(f"{name} must be a list of ints or None, got {ids!r}")
    out = []
    for i in ids:
        if isinstance(i, bool) or not isinstance(i, int):
            raise TypeError(f"{name} must hold ints, got {i!r}")
        out.append(int(i))
    return out


def id_filter(ids: IdList, name: str = "ids") -> list[int] | None:
    """Normalise a partner, tag or account list: ``None`` means off."""
    ids = _as_ids(ids, name)
    if ids is None or ids == [0]:
        return None
    return ids


def depot_filter(ids: IdList) -> list[int] | None:
    """Normalise a depot list: any 0 in it turns the filter off."""
    ids = _as_ids(ids, "depot_ids")
    if ids is None or 0 in ids:
        return None
    return ids


def currency_filter(currency_id: int | None) -> int | None:
    if currency_id is None:
        return None
    if isinstance(currency_id, bool) or not isinstance(currency_id, int):
        raise TypeError(f"currency_id must be an int, got {currency_id!r}")
    return None if currency_id == 0 else int(currency_id)


def id_frame(df: DataFrame, column: str, ids: list[int]) -> DataFrame:
    """Rows of ``df`` whose ``column`` is in ``ids`` (an empty list keeps none)."""
    if not ids:
        return df.where(F.lit(False))
    return df.where(F.col(column).isin(ids))


def home_currencies(ledger: Ledger) -> DataFrame:
    """``currency_id`` of every currency some company keeps its books in."""
    ledger.require("companies")
    return ledger.companies.select(F.col("currency_id")).where(F.col("currency_id").isNotNull()).distinct()


def home_currency_test(ledger: Ledger) -> DataFrame:
    """One row per currency with ``is_home``: does any company use it."""
    ledger.require("currencies", "companies")
    homes = home_currencies(ledger).withColumn("is_home", F.lit(True))
    return (
        ledger.currencies.select(F.col("id").alias("currency_id"))
        .join(homes, "currency_id", "left")
        .select("currency_id", F.coalesce(F.col("is_home"), F.lit(False)).alias("is_home"))
    )


def currency_scenarios(ledger: Ledger, currency_id: int | None) -> DataFrame:
    """The rows a currency filter lets through, as a join table.

    Columns ``match_currency`` (a row's currency, NULL included) and
    ``currency_filter`` (the filter value it passes).  A row passes filter
    ``c`` when its currency is ``c``, or when it is NULL and ``c`` is a home
    currency.  With ``currency_id=None`` the table holds every currency of
    ``res_currency`` at once, so one plan computes all filter values.
    """
    spark = ledger.lines.sparkSession
    homes = home_currencies(ledger)
    if currency_id is None:
        ledger.require("currencies")
        values = ledger.currencies.select(F.col("id").alias("currency_filter"))
        home_values = homes.join(values.withColumnRenamed("currency_filter", "currency_id"), "currency_id", "left_semi")
    else:
        values = spark.range(1).select(F.lit(currency_id).cast("bigint").alias("currency_filter"))
        home_values = homes.where(F.col("currency_id") == currency_id)
    exact = values.select(F.col("currency_filter").alias("match_currency"), "currency_filter")
    nulls = home_values.select(F.lit(None).cast(T.LongType()).alias("match_currency"),
                               F.col("currency_id").alias("currency_filter"))
    return exact.unionByName(nulls)


def apply_currency(rows: DataFrame, column: str, scenarios: DataFrame | None) -> DataFrame:
    """Tag each row with every currency filter value it passes."""
    if scenarios is None:
        return rows
    # At most two rows per currency of the fixed currency lookup.
    scen = F.broadcast(scenarios)
    return rows.join(scen, rows[column].eqNullSafe(scen["match_currency"])).drop("match_currency")


def tagged_partners(ledger: Ledger, tag_ids: list[int]) -> DataFrame:
    """``partner_id`` of partners with at least one of ``tag_ids``, each once."""
    ledger.require("partner_tags")
    links = id_frame(ledger.partner_tags, "category_id", tag_ids).select("partner_id")
    return (
        ledger.partners.select(F.col("id").alias("partner_id"))
        .join(links, "partner_id", "left_semi")
    )


def listed_warehouses(ledger: Ledger, depot_ids: list[int]) -> DataFrame:
    """The listed depots that exist; at most one row per listed id, so broadcast."""
    ledger.require("warehouses")
    return F.broadcast(id_frame(ledger.warehouses, "id", depot_ids).select(F.col("id").alias("warehouse_id")))


def listed_accounts(ledger: Ledger, account_ids: list[int]) -> DataFrame:
    """The listed accounts that exist; at most one row per listed id, so broadcast."""
    return F.broadcast(id_frame(ledger.accounts, "id", account_ids).select(F.col("id").alias("account_id")))
