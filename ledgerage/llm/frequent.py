"""The most frequent values of a counted column, as a table of bounded size."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def most_frequent(counts: DataFrame, value: str, limit: int, n: str = "n") -> tuple[np.ndarray, np.ndarray]:
    """At most ``limit`` values with their counts, sorted by value as unsigned numbers.

    Takes every value counted at least so often that no more than ``limit``
    reach it; a histogram of the counts finds that bound, so no task ever
    gathers the candidates of all others.
    """
    histogram = counts.groupBy(n).agg(F.count(F.lit(1)).alias("values")).orderBy(F.desc(n)).limit(limit).collect()
    least, total = None, 0
    for row in histogram:
        total += row["values"]
        if total > limit:
            break
        least = row[n]
    if least is None:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    table = counts.where(F.col(n) >= least).select(value, n).toArrow()
    values = table.column(0).to_numpy().view(np.uint64)
    order = np.argsort(values)
    return values[order], table.column(1).to_numpy()[order]
