"""The report stages as standalone tables, for inspection and reconciliation.

Each function stacks the four variants (or two sides) with a label column,
so one call shows how the variants differ at that stage.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerage.functions.buckets import AMOUNT_COLUMNS, check_date, check_width
from ledgerage.operators import open_items as oi
from ledgerage.operators.aging import age_items
from ledgerage.operators.filters import home_currency_test as _home_currency_test
from ledgerage.operators.filters import tagged_partners
from ledgerage.operators.partners import company_partner_labels as _labels
from ledgerage.operators.rules import VARIANTS
from ledgerage.sources.ledger import Ledger

ALL = tuple(VARIANTS)


def _stack(frames: Sequence[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def payment_lines(ledger: Ledger) -> DataFrame:
    """``side, line_id, amount``: credits on receivable and debits on payable accounts."""
    return _stack([
        oi.payment_lines(ledger, side).select(F.lit(side).alias("side"), "line_id", "amount")
        for side in ("receivable", "payable")
    ])


def allocation_totals(ledger: Ledger, variants: Sequence[str] = ALL) -> DataFrame:
    """``variant, line_id, applied``: negated qualifying allocations per payment line."""
    return oi.allocation_totals(ledger, variants).select("variant", "line_id", "applied")


def payment_netting(ledger: Ledger, variants: Sequence[str] = ALL) -> DataFrame:
    """``variant, line_id, payment_residual``: unapplied remainder of every payment line."""
    return oi.payment_netting(ledger, variants).select("variant", "line_id", "payment_residual")


def unapplied_payments(ledger: Ledger, variants: Sequence[str] = ALL) -> DataFrame:
    """Remainders over one cent as negative items, per variant."""
    return oi.unapplied_payments(ledger, variants).select(
        "variant", "line_id", "partner_id", "date", "ref", "residual")


def open_documents(ledger: Ledger, variants: Sequence[str] = ALL) -> DataFrame:
    """Posted on-side lines still open, per variant."""
    return oi.open_documents(ledger, variants).select(
        "variant", "line_id", "partner_id", "date", "ref", "residual")


def item_ages_and_buckets(ledger: Ledger, as_of: dt.date | str, width: int = 30,
                          variants: Sequence[str] = ALL) -> DataFrame:
    """Every open item of every variant, aged into six buckets (no partner filter)."""
    width = check_width(width)
    as_of = check_date(as_of)
    items = oi.open_items(ledger, variants)
    aged = age_items(items, as_of, width)
    return aged.select("variant", "source", "line_id", "partner_id", "days", "date", "ref", *AMOUNT_COLUMNS)


def company_partner_labels(ledger: Ledger) -> DataFrame:
    """``partner_id, partner_name`` of the partners the reports show."""
    return _labels(ledger)


def partners_with_any_tag(ledger: Ledger, tag_ids: Sequence[int]) -> DataFrame:
    """``partner_id`` of existing partners linked to any listed, existing tag, each once."""
    ledger.require("partner_tags", "categories")
    known = ledger.categories.select(F.col("id").alias("category_id"))
    links = ledger.partner_tags.join(known, "category_id", "left_semi")
    return tagged_partners(ledger.replace(partner_tags=links), list(tag_ids))


def home_currency_test(ledger: Ledger) -> DataFrame:
    """``currency_id, is_home`` for every currency."""
    return _home_currency_test(ledger)


__all__ = [
    "payment_lines", "allocation_totals", "payment_netting", "unapplied_payments", "open_documents",
    "item_ages_and_buckets", "company_partner_labels", "partners_with_any_tag", "home_currency_test",
]
