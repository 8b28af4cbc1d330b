"""The eight aging reports.

=========================================  ========  =======
report                                     variant   shape
=========================================  ========  =======
:func:`receivable_detailed`                RB        detail
:func:`receivable_summary`                 RB        summary
:func:`receivable_with_tag_and_depot`      RF        detail
:func:`receivable_summary_with_tag_and_depot` RF     summary
:func:`payable_detailed`                   PB        detail
:func:`payable_summary`                    PB        summary
:func:`payable_with_tag_and_depot`         PF        detail
:func:`payable_summary_with_tag_and_depot` PF        summary
=========================================  ========  =======

A detail report has one row per open item of a company partner:
``partner_id, partner_name, days, date, ref, intv0 .. intv5, balance``.
A summary totals the detail per partner.  Arguments are validated before
any plan is built, so a bad width fails before data is read.

Plan shape: the summaries aggregate items per partner *before* joining the
partner table, so a partner holding a large share of the ledger is reduced
map-side instead of landing in one join task; the detail join relies on
adaptive execution to split such a partner.  Detail reports sort globally
(stored name, then date); summaries never sort their input.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerage.functions.buckets import AMOUNT_COLUMNS, check_date, check_width
from ledgerage.functions.money import sum_money
from ledgerage.operators.aging import age_items
from ledgerage.operators.filters import (
    currency_filter,
    currency_scenarios,
    depot_filter,
    id_filter,
    id_frame,
    tagged_partners,
)
from ledgerage.operators.open_items import as_variants, item_keys, open_items
from ledgerage.operators.partners import company_partner_labels
from ledgerage.operators.rules import PB, PF, RB, RF
from ledgerage.sources.ledger import Ledger

DETAIL_COLUMNS = ("partner_id", "partner_name", "days", "date", "ref", *AMOUNT_COLUMNS)
SUMMARY_COLUMNS = ("partner_id", "partner_name", *AMOUNT_COLUMNS)


class ReportParams:
    """Validated report arguments.

    ``v`` is one variant or several; with several, the rows carry a
    ``variant`` key and one plan computes all of them.
    """

    def __init__(self, v, as_of, width: int = 30, partner_ids=None, tag_ids=None,
                 account_ids=None, depot_ids=None, currency_id=None, all_currencies: bool = False):
        self.width = check_width(width)
        self.as_of = check_date(as_of)
        self.variants = as_variants(v)
        self.variant = self.variants[0]
        self.partner_ids = id_filter(partner_ids, "partner_ids")
        self.tag_ids = id_filter(tag_ids, "tag_ids")
        self.account_ids = id_filter(account_ids, "account_ids")
        self.depot_ids = depot_filter(depot_ids)
        self.currency_id = currency_filter(currency_id)
        self.all_currencies = all_currencies
        if not all(x.filtered for x in self.variants):
            used = [n for n, x in (("tag_ids", tag_ids), ("account_ids", account_ids),
                                   ("depot_ids", depot_ids), ("currency_id", currency_id)) if x is not None]
            if used or all_currencies:
                raise TypeError(f"basic variants take no {', '.join(used) or 'currency'} filter")


def _scenarios(ledger: Ledger, p: ReportParams) -> DataFrame | None:
    if p.all_currencies:
        return currency_scenarios(ledger, None)
    if p.currency_id is not None:
        return currency_scenarios(ledger, p.currency_id)
    return None


def aged_items(ledger: Ledger, p: ReportParams) -> DataFrame:
    """Open items of the variant, filtered by account, depot and currency, aged."""
    scen = _scenarios(ledger, p)
    items = open_items(ledger, p.variants, scen, p.account_ids, p.depot_ids)
    return age_items(items, p.as_of, p.width)


def shown_partners(ledger: Ledger, p: ReportParams, with_sort_name: bool = False) -> DataFrame:
    """Company partners passing the partner and tag filters."""
    labels = company_partner_labels(ledger, with_sort_name)
    if p.partner_ids is not None:
        labels = id_frame(labels, "partner_id", p.partner_ids)
    if p.tag_ids is not None:
        labels = labels.join(tagged_partners(ledger, p.tag_ids), "partner_id", "left_semi")
    return labels


def _public_keys(ledger: Ledger, p: ReportParams) -> list[str]:
    keys = [k for k in ledger.keys if k != "ledger_pos"]
    return keys + (["currency_filter"] if p.all_currencies else [])


def _variant_column(p: ReportParams) -> list[str]:
    return ["variant"] if len(p.variants) > 1 else []


def detail_rows(ledger: Ledger, p: ReportParams, with_item_columns: bool = False) -> DataFrame:
    """Unsorted detail rows; ``with_item_columns`` keeps line, account and depot ids."""
    aged = aged_items(ledger, p)
    labels = shown_partners(ledger, p, with_sort_name=True)
    rows = aged.join(labels, "partner_id")
    if with_item_columns:
        return rows
    keys = item_keys(ledger, _scenarios(ledger, p))
    return rows.select(*keys, "variant", "sort_name", *DETAIL_COLUMNS)


def detail(ledger: Ledger, p: ReportParams) -> DataFrame:
    """Detail report ordered by ledger, stored partner name, then date for RB and PB."""
    rows = detail_rows(ledger, p)
    order = [F.col(k).asc() for k in item_keys(ledger, _scenarios(ledger, p))]
    if len(p.variants) > 1:
        order.append(F.col("variant").asc())
    order.append(F.col("sort_name").asc_nulls_last())
    # Beyond the name, the order by date and amount lets the sort cut the rows
    # of one very large partner into several ranges.
    order.append(F.col("date").desc_nulls_first())
    order += [F.col("balance").desc(), F.col("ref").asc()]
    return rows.orderBy(*order).select(*_public_keys(ledger, p), *_variant_column(p), *DETAIL_COLUMNS)


def totals_per_partner(ledger: Ledger, p: ReportParams, by: Sequence[str], totals: Sequence[Column]) -> DataFrame:
    """Items totalled by partner and ``by``, then joined to the partners shown.

    Totalling first leaves the join few rows of even the largest partner.
    """
    grouped = aged_items(ledger, p).groupBy("partner_id", *by).agg(*totals)
    return grouped.join(shown_partners(ledger, p), "partner_id")


def partner_totals(ledger: Ledger, p: ReportParams) -> DataFrame:
    """Per ledger and partner, the sums of the six buckets and the balance (no names)."""
    keys = item_keys(ledger, _scenarios(ledger, p))
    return aged_items(ledger, p).groupBy(*keys, "variant", "partner_id").agg(
        *[sum_money(c).alias(c) for c in AMOUNT_COLUMNS]
    )


def summary_rows(ledger: Ledger, p: ReportParams) -> DataFrame:
    """Unsorted summary rows, keyed by ledger and partner."""
    keys = item_keys(ledger, _scenarios(ledger, p))
    totals = partner_totals(ledger, p)
    return totals.join(shown_partners(ledger, p), "partner_id").select(*keys, "variant", *SUMMARY_COLUMNS)


def summary(ledger: Ledger, p: ReportParams) -> DataFrame:
    keys = item_keys(ledger, _scenarios(ledger, p))
    order = [F.col(k).asc() for k in keys] + [F.col("variant").asc()] * (len(p.variants) > 1)
    order.append(F.col("partner_name").asc_nulls_last())
    return summary_rows(ledger, p).orderBy(*order).select(*_public_keys(ledger, p), *_variant_column(p),
                                                          *SUMMARY_COLUMNS)


IdList = Sequence[int] | None


def receivable_detailed(ledger: Ledger, as_of: dt.date | str, width: int = 30,
                        partner_ids: IdList = None) -> DataFrame:
    """Customer aging detail: open customer invoices and unapplied receipts."""
    return detail(ledger, ReportParams(RB, as_of, width, partner_ids))


def receivable_summary(ledger: Ledger, as_of: dt.date | str, width: int = 30,
                       partner_ids: IdList = None) -> DataFrame:
    """Customer aging detail totalled per partner."""
    return summary(ledger, ReportParams(RB, as_of, width, partner_ids))


def payable_detailed(ledger: Ledger, as_of: dt.date | str, width: int = 30,
                     partner_ids: IdList = None) -> DataFrame:
    """Vendor aging detail: open bills and unapplied vendor payments."""
    return detail(ledger, ReportParams(PB, as_of, width, partner_ids))


def payable_summary(ledger: Ledger, as_of: dt.date | str, width: int = 30,
                    partner_ids: IdList = None) -> DataFrame:
    """Vendor aging detail totalled per partner."""
    return summary(ledger, ReportParams(PB, as_of, width, partner_ids))


def receivable_with_tag_and_depot(ledger: Ledger, as_of: dt.date | str, width: int = 30,
                                  partner_ids: IdList = None, tag_ids: IdList = None,
                                  account_ids: IdList = None, depot_ids: IdList = None,
                                  currency_id: int | None = None) -> DataFrame:
    """Customer aging detail of any posted receivable line, under five filters."""
    return detail(ledger, ReportParams(RF, as_of, width, partner_ids, tag_ids, account_ids,
                                       depot_ids, currency_id))


def receivable_summary_with_tag_and_depot(ledger: Ledger, as_of: dt.date | str, width: int = 30,
                                          partner_ids: IdList = None, tag_ids: IdList = None,
                                          account_ids: IdList = None, depot_ids: IdList = None,
                                          currency_id: int | None = None) -> DataFrame:
    """Filtered customer aging totalled per partner."""
    return summary(ledger, ReportParams(RF, as_of, width, partner_ids, tag_ids, account_ids,
                                        depot_ids, currency_id))


def payable_with_tag_and_depot(ledger: Ledger, as_of: dt.date | str, width: int = 30,
                               partner_ids: IdList = None, tag_ids: IdList = None,
                               account_ids: IdList = None, depot_ids: IdList = None,
                               currency_id: int | None = None) -> DataFrame:
    """Vendor aging detail of open bills and unapplied payments, under five filters."""
    return detail(ledger, ReportParams(PF, as_of, width, partner_ids, tag_ids, account_ids,
                                       depot_ids, currency_id))


def payable_summary_with_tag_and_depot(ledger: Ledger, as_of: dt.date | str, width: int = 30,
                                       partner_ids: IdList = None, tag_ids: IdList = None,
                                       account_ids: IdList = None, depot_ids: IdList = None,
                                       currency_id: int | None = None) -> DataFrame:
    """Filtered vendor aging totalled per partner."""
    return summary(ledger, ReportParams(PF, as_of, width, partner_ids, tag_ids, account_ids,
                                        depot_ids, currency_id))


REPORTS = {
    "receivable_detailed": receivable_detailed,
    "receivable_summary": receivable_summary,
    "receivable_with_tag_and_depot": receivable_with_tag_and_depot,
    "receivable_summary_with_tag_and_depot": receivable_summary_with_tag_and_depot,
    "payable_detailed": payable_detailed,
    "payable_summary": payable_summary,
    "payable_with_tag_and_depot": payable_with_tag_and_depot,
    "payable_summary_with_tag_and_depot": payable_summary_with_tag_and_depot,
}
