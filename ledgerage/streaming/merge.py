"""Tables that batches are merged into by key.

A maintained table is an ordinary Parquet table, partitioned so that a batch
touches few partitions.  Rows with a new key are appended.  Only partitions in
which a row changes are read, combined with the batch, and put back with
Spark's dynamic partition overwrite.  The combined rows are written to the
shared folder first, so the table is never read while it is replaced and a
lost executor costs no rows.

Merging is idempotent: a batch sent again, or redone after a stop, leaves the
table as it is.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerage.operators.quality import clean_move_lines
from ledgerage.session import materialize
from ledgerage.sources.ledger import conform
from ledgerage.sources.schemas import TABLE_SCHEMAS

LINES = TABLE_SCHEMAS["account_move_line"]
BATCHES = T.StructType([T.StructField("batch_id", T.StringType())])
IDS_PER_RANGE = 50_000_000


def path_exists(spark: SparkSession, path: str) -> bool:
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The table at ``path``, or no rows if nothing was written there yet."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    # Spark adds partition columns that the schema leaves out.
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def id_range(column: str, ids_per_range: int = IDS_PER_RANGE) -> Column:
    """Partition number of an id; rows without an id are in range 0."""
    return F.coalesce(F.expr(f"`{column}` div {ids_per_range}"), F.lit(0)).cast("bigint")


def merge_into(target: str, batch: DataFrame, partition: str,
               combine: Callable[[DataFrame, DataFrame], DataFrame]) -> None:
    """Replace the partitions of ``target`` that ``batch`` touches.

    ``partition`` is a column of ``batch`` without nulls.  ``combine`` gets the
    current rows of the touched partitions and the batch, and returns the rows
    these partitions hold from now on.
    """
    spark = batch.sparkSession
    # One value per partition folder, so the list stays short.
    touched = [r[0] for r in batch.select(partition).distinct().collect()]
    if not touched:
        return
    current = read_or_empty(spark, target, batch.schema).where(F.col(partition).isin(touched))
    _write(materialize(combine(current, batch).select(*batch.columns), "merge"), partition, "overwrite", target)


def _write(rows: DataFrame, partition: str, mode: str, target: str) -> None:
    # Rebalancing gives each partition few files, and splits one too large for a task.
    (rows.hint("rebalance", partition).write.mode(mode).option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition).parquet(target))


def replace_rows(keys: Sequence[str]) -> Callable[[DataFrame, DataFrame], DataFrame]:
    """Combine by ``keys``: a row of the batch takes the place of the current one."""
    def combine(current: DataFrame, batch: DataFrame) -> DataFrame:
        return current.join(batch.select(*keys), list(keys), "left_anti").unionByName(batch)
    return combine


def _content() -> Column:
    """Hash of a whole line; the flags tell apart which columns are null, as hashing skips these."""
    return F.xxhash64(*LINES.names, *[F.isnull(c) for c in LINES.names])


def merge_lines(target: str, batch: DataFrame, ids_per_range: int = IDS_PER_RANGE) -> None:
    """Merge journal lines by id, keeping the latest by ``write_date``, then ``create_date``.

    Of the table only ids and hashes are compared with the batch.  Lines it has
    already cost nothing more, new ones are appended, and only id ranges with a
    changed line are rewritten.  ``ids_per_range`` must stay the same for the
    life of a table.
    """
    arrived = clean_move_lines(conform(batch, "account_move_line"))
    known = read_lines(batch.sparkSession, target).select("id", _content().alias("known"))
    news = arrived.join(known, "id", "left").where(F.col("known").isNull() | (F.col("known") != _content()))
    # A line without an id matches none, so its range is always combined.
    news = materialize(news.select(
        *LINES.names, id_range("id", ids_per_range).alias("id_range"),
        (F.col("known").isNotNull() | F.col("id").isNull()).alias("changed")), "new_lines")
    ranges = {r.id_range: r.changed for r in news.groupBy("id_range").agg(F.bool_or("changed").alias("changed")).collect()}
    changed = F.col("id_range").isin([r for r, rewritten in ranges.items() if rewritten])
    if any(ranges.values()):
        merge_into(target, news.where(changed).drop("changed"), "id_range", lambda current, new: clean_move_lines(
            current.unionByName(new).drop("id_range")).withColumn("id_range", id_range("id", ids_per_range)))
    if not all(ranges.values()):
        _write(news.where(~changed).drop("changed"), "id_range", "append", target)


def read_lines(spark: SparkSession, target: str) -> DataFrame:
    """The maintained line table, with the columns lines are delivered with."""
    return read_or_empty(spark, target, LINES)


def merge_batches(spark: SparkSession, root: str, batches: Sequence[tuple[str, DataFrame]]) -> DataFrame:
    """Merge ``(batch_id, rows)`` deliveries in order and return the line table.

    Merged batches are noted in ``{root}/batches``, so that a run started again
    goes on after the last of them.
    """
    lines, log = f"{root}/lines", f"{root}/batches"
    merged = {r.batch_id for r in read_or_empty(spark, log, BATCHES).collect()}
    for batch_id, rows in batches:
        if batch_id not in merged:
            merge_lines(lines, rows)
            spark.createDataFrame([(batch_id,)], BATCHES).coalesce(1).write.mode("append").parquet(log)
            merged.add(batch_id)
    return read_lines(spark, lines)
