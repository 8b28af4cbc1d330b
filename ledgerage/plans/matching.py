"""Money laid on documents: payments applied to them, and balances on their instalments."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerage.functions.buckets import AMOUNT_COLUMNS
from ledgerage.functions.money import money, sum_money, zero_money
from ledgerage.operators.aging import age_items
from ledgerage.operators.open_items import open_documents, open_items, unapplied_payments
from ledgerage.operators.running import running_sums
from ledgerage.plans.reports import SUMMARY_COLUMNS, ReportParams, shown_partners
from ledgerage.sources.ledger import Ledger

# Money only moves between lines that agree in these.
ACCOUNT_OF = ("variant", "company_id", "partner_id")


def _queued(items: DataFrame, side: str) -> DataFrame:
    """Items with money, numbered in their order, with the money queued up to and including each."""
    order = [F.col("date").asc_nulls_last(), F.col("line_id")]
    rows = items.where("partner_id IS NOT NULL AND money > 0").select(
        *ACCOUNT_OF, "date", "line_id", "money", F.lit(1).alias("one"))
    queued = running_sums(rows, ACCOUNT_OF, order, {"end": "money", "number": "one"})
    return queued.select(
        *ACCOUNT_OF, F.col("number").alias(f"{side}_number"), F.col("line_id").alias(f"{side}_line_id"),
        (F.col("end") - F.col("money")).alias(f"{side}_start"), F.col("end").alias(f"{side}_end"))


def payment_application_proposal(ledger: Ledger, variants: Sequence[str] = ("RF", "PF")) -> DataFrame:
    """Which payment should settle which document, oldest first, and with how much.

    ``variant, company_id, partner_id, payment_line_id, document_line_id,
    amount``: every unapplied payment is spent on the open documents of the
    same partner and company, in order of date, until either runs out.
    Documents without a date come last; lines without a partner are left out;
    currencies are not converted.

    Think of both queues as lengths of money laid side by side.  Wherever a
    payment or a document starts, a new stretch starts that belongs to one of
    each, namely the latest of both that have started.  So there are no more
    stretches than items, and no partner's payments are ever compared with all
    its documents.
    """
    payments = _queued(unapplied_payments(ledger, variants).withColumn("money", -F.col("residual")), "payment")
    documents = _queued(open_documents(ledger, variants).withColumn("money", F.col("residual")), "document")
    starts = payments.select(*ACCOUNT_OF, F.col("payment_start").alias("start"), F.lit(1).alias("payment"), F.lit(0).alias("document"))
    starts = starts.unionByName(documents.select(
        *ACCOUNT_OF, F.col("document_start").alias("start"), F.lit(0).alias("payment"), F.lit(1).alias("document")))
    starts = starts.groupBy(*ACCOUNT_OF, "start").agg(F.sum("payment").alias("payment"), F.sum("document").alias("document"))
    stretches = running_sums(starts, ACCOUNT_OF, ["start"], {"payment_number": "payment", "document_number": "document"})
    amount = money(F.least("payment_end", "document_end") - F.col("start"))
    return (
        stretches.select(*ACCOUNT_OF, "start", "payment_number", "document_number")
        .join(payments, [*ACCOUNT_OF, "payment_number"])
        .join(documents, [*ACCOUNT_OF, "document_number"])
        .select(*ACCOUNT_OF, "payment_line_id", "document_line_id", amount.alias("amount"))
        .where("amount > 0")
    )


def instalment_parts(instalments: DataFrame) -> DataFrame:
    """``move_id, date_due, later, part``: how an entry's open balance spreads over its instalments.

    The last instalments are the ones still open, so each takes what the
    balance holds beyond ``later``, the sum of those after it, up to ``part``.
    One more row per entry, without date and part, takes whatever is left.
    """
    due = instalments.select("move_id", "id", "date_due", F.greatest(F.col("amount"), F.lit(0)).alias("part"))
    after = Window.partitionBy("move_id").orderBy(F.desc("date_due"), F.desc("id")).rowsBetween(Window.unboundedPreceding, -1)
    parts = due.select("move_id", "date_due", F.coalesce(F.sum("part").over(after), F.lit(0)).alias("later"), "part")
    rest = due.groupBy("move_id").agg(F.sum("part").alias("later"))
    return parts.unionByName(rest, allowMissingColumns=True)


def by_instalment(items: DataFrame, instalments: DataFrame) -> DataFrame:
    """Split open documents over the instalments of their entry; all other items stay whole."""
    splits = (F.col("source") == "document") & (F.col("residual") > 0)
    parts = instalment_parts(instalments).withColumnRenamed("move_id", "split_id")
    split = items.withColumn("splits", F.when(splits, F.col("move_id"))).join(parts, F.col("splits") == F.col("split_id"), "left")
    beyond = F.greatest(F.col("residual") - F.col("later"), zero_money())
    laid = F.when(F.col("split_id").isNull(), F.col("residual")).otherwise(F.least(beyond, F.coalesce("part", beyond)))
    return split.withColumns({"date": F.coalesce("date_due", "date"), "residual": money(laid)}) \
        .where(F.col("split_id").isNull() | (F.col("residual") != 0)).select(*items.columns)


def instalment_aging(ledger: Ledger, as_of: dt.date | str, width: int = 30) -> DataFrame:
    """Basic customer and vendor summaries in which each instalment ages from its own due date.

    ``variant, partner_id, partner_name, intv0 .. intv5, balance``.  Balances
    equal those of the plain summaries; only the buckets differ.
    """
    ledger.require("instalments")
    p = ReportParams(["RB", "PB"], as_of, width)
    aged = age_items(by_instalment(open_items(ledger, p.variants), ledger.instalments), p.as_of, p.width)
    totals = aged.groupBy("variant", "partner_id").agg(*[sum_money(c).alias(c) for c in AMOUNT_COLUMNS])
    return totals.join(shown_partners(ledger, p), "partner_id").select("variant", *SUMMARY_COLUMNS)
