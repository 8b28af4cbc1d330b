"""Age in days and the six overdue buckets.

For a width ``N`` the buckets are::

    intv0: days < 0           intv3: 2N < days <= 3N
    intv1: 0 <= days <= N     intv4: 3N < days <= 4N
    intv2: N < days <= 2N     intv5: days > 4N

An item with no date has no age: all six buckets are 0 but ``balance``
still holds the amount, so the buckets need not add up to the balance.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerage.functions.money import money, zero_money

BUCKETS = ("intv0", "intv1", "intv2", "intv3", "intv4", "intv5")
AMOUNT_COLUMNS = BUCKETS + ("balance",)


def check_width(width: int) -> int:
    if isinstance(width, bool) or not isinstance(width, int):
        raise TypeError(f"width must be an int, got {width!r}")
    if width < 1:
        raise ValueError(f"width must be at least 1 day, got {width}")
    return width


def check_date(as_of) -> dt.date:
    if isinstance(as_of, dt.datetime):
        return as_of.date()
    if isinstance(as_of, dt.date):
        return as_of
    if isinstance(as_of, str):
        return dt.date.fromisoformat(as_of)
    raise TypeError(f"as-of date must be a date, got {as_of!r}")


def age_in_days(as_of: dt.date | Column, date_col: str | Column = "date") -> Column:
    """Whole days from ``date_col`` to the as-of date; negative for later dates."""
    d = F.col(date_col) if isinstance(date_col, str) else date_col
    ref = as_of if isinstance(as_of, Column) else F.lit(as_of)
    return F.datediff(ref, d)


def bucket_name(days: Column, width: int) -> Column:
    """The name of the bucket that an age belongs to; NULL without an age."""
    names = F.when(days < 0, "intv0")
    for i, bucket in enumerate(BUCKETS[1:-1], start=1):
        names = names.when(days <= i * width, bucket)
    return names.when(days.isNotNull(), BUCKETS[-1])


def bucket_columns(days: Column, amount: Column, width: int | Column) -> list[Column]:
    """The six bucket columns and ``balance`` for one item."""
    n = width if isinstance(width, Column) else F.lit(width)
    tests = [
        days < 0,
        (days >= 0) & (days <= n),
        (days > n) & (days <= n * 2),
        (days > n * 2) & (days <= n * 3),
        (days > n * 3) & (days <= n * 4),
        days > n * 4,
    ]
    amt = money(amount)
    cols = [F.when(t, amt).otherwise(zero_money()).alias(b) for t, b in zip(tests, BUCKETS)]
    return cols + [amt.alias("balance")]
