"""Look up a few keys in a very large table without shuffling all of it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Bits of the map, 64 to a row: at most 262,144 rows of two numbers, however
# many keys are looked up, so it can always be broadcast.
MAP_BITS = 1 << 24
# From this size on (bytes on disk, as Spark estimates them) a table is not
# shuffled for a few keys.  The extra step costs a small one more than it saves.
LARGE_TABLE = 1 << 30


def is_large(table: DataFrame) -> bool:
    """Whether Spark's own estimate puts ``table`` at :data:`LARGE_TABLE` or more; runs no job."""
    return int(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()) >= LARGE_TABLE


def rows_that_may_match(table: DataFrame, wanted: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of ``table`` whose ``keys`` are probably in ``wanted``; none that are get lost.

    Every wanted key sets one bit of a map of fixed size.  Of the other rows of
    ``table``, those stay that happen to hit a bit: under 6 % for a million
    wanted keys.  An exact join has to follow; it shuffles only what is left.
    Null keys match nothing in that join and may be dropped here.
    """
    slot = F.pmod(F.xxhash64(*keys), F.lit(MAP_BITS))
    marked = (
        wanted.select(slot.alias("_slot"))
        .groupBy(F.shiftright("_slot", 6).alias("_word"))
        .agg(F.expr("bit_or(shiftleft(1L, int(_slot % 64)))").alias("_bits"))
    )
    return (
        table.withColumn("_slot", slot)
        .withColumn("_word", F.shiftright("_slot", 6))
        .join(F.broadcast(marked), "_word")
        .where(F.expr("shiftright(_bits, int(_slot % 64)) & 1 = 1"))
        .select(*table.columns)
    )
