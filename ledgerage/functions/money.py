"""Exact money arithmetic.

Amounts stay decimal from the scan to the report; the one-cent tolerance is
a decimal literal, because a double would flip rows at the boundary.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Type of every reported amount: sums of DECIMAL(18,2) widened to 38 digits.
MONEY = T.DecimalType(38, 2)

def cent() -> Column:
    """Open-amount tolerance of the reports: exactly one cent, as a decimal."""
    return F.lit(Decimal("0.01")).cast(T.DecimalType(18, 2))


def money(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return c.cast(MONEY)


def zero_money() -> Column:
    return F.lit(Decimal("0.00")).cast(MONEY)


def sum_money(col: Column | str) -> Column:
    """Exact sum, 0 for an empty group."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.sum(c), F.lit(0)).cast(MONEY)
