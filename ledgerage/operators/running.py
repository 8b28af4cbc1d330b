"""Running sums over groups of any size.

A window function puts a whole group into one task.  Here the rows are cut
into ranges in their order first, so a large group spreads over many tasks:
each range is summed by itself and starts from the sum of the ranges before.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerage.functions.money import MONEY
from ledgerage.session import materialize


def running_sums(rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str], sums: dict[str, str]) -> DataFrame:
    """Add columns that sum others over the group's rows up to and including each row.

    ``keys`` name the group and must not be NULL; ``order`` must tell all rows
    of a group apart; ``sums`` maps each new column to the column it sums.
    The ranges are written down once, because cutting them again could place
    rows differently.
    """
    ranged = rows.repartitionByRange(*[F.col(k) for k in keys], *order).withColumn("_range", F.spark_partition_id())
    ranged = materialize(ranged, "running_sums")
    group = [*keys, "_range"]
    earlier = Window.partitionBy(*keys).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    totals = ranged.groupBy(*group).agg(*[F.sum(c).alias(f"_{name}") for name, c in sums.items()])
    before = totals.select(*group, *[F.coalesce(F.sum(f"_{name}").over(earlier), F.lit(0)).alias(f"_{name}") for name in sums])
    within = Window.partitionBy(*group).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return ranged.join(before, group).select(
        *rows.columns, *[(F.col(f"_{name}") + F.sum(c).over(within)).cast(MONEY).alias(name) for name, c in sums.items()]
    )
