"""Partner display names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def display_name(col: str | Column = "name") -> Column:
    """Upper-cased name as the reports print it.

    Spark's ``upper`` applies the full, locale-independent Unicode mapping
    (``ß`` becomes ``SS``); nothing is trimmed and NULL stays NULL.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.upper(c)
