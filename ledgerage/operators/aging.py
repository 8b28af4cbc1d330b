"""Age open items and spread them into the six overdue buckets."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerage.functions.buckets import age_in_days, bucket_columns, check_date, check_width


def age_items(items: DataFrame, as_of: dt.date | str, width: int, amount: str = "residual") -> DataFrame:
    """Add ``days``, ``intv0`` .. ``intv5`` and ``balance`` to items.

    Works on any table with a ``date`` and an amount column; the amount
    column is replaced by ``balance``.
    """
    as_of = check_date(as_of)
    width = check_width(width)
    days = age_in_days(as_of, "date")
    others = [c for c in items.columns if c != amount]
    return items.select(*others, days.alias("days"), *bucket_columns(days, F.col(amount), width))
