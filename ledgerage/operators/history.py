"""What was open on past days.

The ledger stores today's open amounts.  Those of an earlier day follow from
the lines posted until then and the allocations made until then.  One pass
over lines and allocations serves any number of days.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerage.functions.money import MONEY, money
from ledgerage.operators.open_items import posted_moves, typed_lines
from ledgerage.sources.ledger import Ledger


def posted_lines(ledger: Ledger, sides: Sequence[str] = ("receivable",)) -> DataFrame:
    """Posted lines of the given account types, each id once.

    ``line_id, move_id, side, company_id, partner_id, date, date_maturity,
    amount, move_type, ref``; ``amount`` is debit less credit and ``ref`` the
    entry's name.
    """
    lines = typed_lines(ledger, set(sides)).select(
        F.col("id").alias("line_id"), "move_id", F.col("internal_type").alias("side"), "company_id", "partner_id",
        "date", "date_maturity", money(F.col("debit") - F.col("credit")).alias("amount"))
    moves = posted_moves(ledger).select(F.col("id").alias("move_id"), "move_type", F.col("name").alias("ref"))
    # Grouping on the join key plus the line id keeps the join's partitioning.
    return lines.join(moves, "move_id").dropDuplicates(["move_id", "line_id"])


def settlements(ledger: Ledger) -> DataFrame:
    """``line_id, settled_on, change``: what each allocation does to the balance of either line."""
    either = F.array(
        F.struct(F.col("debit_move_id").alias("line_id"), money(-F.col("amount")).alias("change")),
        F.struct(F.col("credit_move_id").alias("line_id"), money(F.col("amount")).alias("change")))
    return ledger.allocations.select(F.col("max_date").alias("settled_on"), F.inline(either))


def daily_changes(ledger: Ledger, until: dt.date) -> DataFrame:
    """``line_id, changes``: a line's settlements up to ``until`` by rising day.

    Added up per day, a line has no more changes than there are days.
    """
    return (
        settlements(ledger).where(F.col("settled_on") <= F.lit(until))
        .groupBy("line_id", "settled_on").agg(F.sum("change").cast(MONEY).alias("change"))
        .groupBy("line_id").agg(F.sort_array(F.collect_list(F.struct("settled_on", "change"))).alias("changes"))
    )


def _period(day: str, dates: Sequence[dt.date]) -> Column:
    """The position of the first date that is not before ``day``; NULL after the last."""
    position = F.when(F.col(day) <= dates[0], 0)
    for i, date in enumerate(dates[1:], start=1):
        position = position.when(F.col(day) <= date, i)
    return position


def open_after(period: Column) -> Column:
    """A line's balance at the end of a period: its amount and all changes up to then.

    For lines of :func:`with_history`; 0 before the line was posted.
    """
    done = F.filter("changes", lambda c: c["period"] <= period)
    total = F.aggregate(done, F.col("amount"), lambda sum_, c: (sum_ + c["change"]).cast(MONEY))
    return F.when(period >= F.col("posted_in"), total).otherwise(F.lit(0).cast(MONEY))


def with_history(lines: DataFrame, ledger: Ledger, dates: Sequence[dt.date]) -> DataFrame:
    """One row per line and closing date on which it was open: ``period``, a position in ``dates``.

    ``dates`` ascend.  :func:`open_after` gives the balance at any of them.
    Changes are added up per period first, so a line has no more of them than
    there are dates, and rows arise only while it is open.
    """
    changes = (
        settlements(ledger).withColumn("period", _period("settled_on", dates)).where("period IS NOT NULL")
        .groupBy("line_id", "period").agg(F.sum("change").cast(MONEY).alias("change"))
        .groupBy("line_id").agg(F.collect_list(F.struct("period", "change")).alias("changes"))
    )
    known = lines.withColumn("posted_in", _period("date", dates)).where("posted_in IS NOT NULL").join(changes, "line_id", "left") \
        .withColumn("changes", F.coalesce("changes", F.array().cast("array<struct<period:int,change:decimal(38,2)>>")))
    last = F.lit(len(dates) - 1)
    settled = F.greatest("posted_in", F.array_max(F.transform("changes", lambda c: c["period"])))
    until = F.when(open_after(last) == 0, settled).otherwise(last)
    return known.withColumn("period", F.explode(F.sequence("posted_in", until)))
