"""Structured Streaming jobs over the ledger tables.

Every job reads its table as a file stream, keeps its progress (and any
state) in a checkpoint folder, and keeps its result table current on every
micro-batch.  Totals are merged: a micro-batch rewrites only the partitions
in which totals changed.  Restarting a job with the same checkpoint resumes
after the last committed batch: nothing is lost and nothing is counted twice.

Repeated deliveries are removed by a streaming ``dropDuplicates`` on the
row id.  There is no watermark because no row may be dropped for arriving
late, so that state keeps every id seen; at scale it belongs in the RocksDB
state store (``spark.sql.streaming.stateStore.providerClass``).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerage.functions.money import sum_money
from ledgerage.operators import open_items as oi
from ledgerage.operators.rules import VARIANTS
from ledgerage.plans.reports import SUMMARY_COLUMNS, ReportParams, summary_rows
from ledgerage.sources.ledger import Ledger
from ledgerage.sources.schemas import TABLE_SCHEMAS
from ledgerage.streaming.merge import id_range, merge_into, merge_lines, read_lines, read_or_empty, replace_rows


def read_table_stream(spark: SparkSession, folder: str, table: str, max_files: int | None = None) -> DataFrame:
    """Stream ``table`` with its documented schema.

    Reads ``{folder}/{table}.parquet`` and later deliveries named
    ``{folder}/{table}-*.parquet``; each may be a file or a folder of files.
    """
    reader = spark.readStream.schema(TABLE_SCHEMAS[table])
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(f"{folder.rstrip('/')}/{table}{{,-*}}.parquet")


def _run(stream: DataFrame, mode: str, checkpoint: str, on_batch: Callable[[DataFrame, int], None]) -> None:
    query = (stream.writeStream.outputMode(mode).foreachBatch(on_batch)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def _no_rows(spark: SparkSession, table: str) -> DataFrame:
    return spark.createDataFrame([], TABLE_SCHEMAS[table])


def _keep_totals(totals: DataFrame, keys: list[str], partition: str, by: Column, checkpoint: str,
                 target: str) -> DataFrame:
    """Merge changed ``totals`` into ``target``, partitioned by ``by``, and return the table."""
    def write(batch: DataFrame, epoch: int) -> None:
        merge_into(target, batch.withColumn(partition, by), partition, replace_rows(keys))
    _run(totals, "update", checkpoint, write)
    return read_or_empty(totals.sparkSession, target, totals.schema)


def daily_posting_totals(lines: DataFrame) -> DataFrame:
    """Debit and credit totals per company and posting day over distinct line ids."""
    return lines.dropDuplicates(["id"]).groupBy("company_id", F.col("date").alias("posting_date")).agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        sum_money("debit").alias("total_debit"),
        sum_money("credit").alias("total_credit"),
    )


def run_daily_posting_totals(spark: SparkSession, source: str, checkpoint: str, target: str,
                             max_files: int | None = None) -> DataFrame:
    """Keep per-day posting totals current as line files arrive in ``source``."""
    stream = read_table_stream(spark, source, "account_move_line", max_files)
    return _keep_totals(daily_posting_totals(stream), ["company_id", "posting_date"], "posting_month",
                        F.date_format("posting_date", "yyyy-MM"), checkpoint, target)


def allocation_totals_stream(allocations: DataFrame, ledger: Ledger) -> DataFrame:
    """Per-variant allocation totals over a stream of allocations (lines static)."""
    distinct = allocations.dropDuplicates(["id"])
    rows = oi.allocation_rows(ledger.replace(allocations=distinct), list(VARIANTS))
    return rows.groupBy("variant", "line_id").agg(sum_money("applied").alias("applied"))


def run_allocation_totals(spark: SparkSession, ledger: Ledger, source: str, checkpoint: str, target: str,
                          max_files: int | None = None) -> DataFrame:
    """Keep per-line allocation totals current as allocation files arrive in ``source``."""
    stream = read_table_stream(spark, source, "account_partial_reconcile", max_files)
    return _keep_totals(allocation_totals_stream(stream, ledger), ["variant", "line_id"], "id_range",
                        id_range("line_id"), checkpoint, target)


def run_aging_summaries(spark: SparkSession, ledger: Ledger, source: str, work: str, target: str,
                        as_of, width: int = 30, max_files: int | None = None) -> DataFrame:
    """Keep the basic receivable and payable summaries current as line files arrive.

    Each micro-batch is merged by line id into a maintained line table under
    ``work`` (a replayed one changes nothing), then the summaries are
    recomputed from that table and written to ``target``.
    """
    ReportParams("RB", as_of, width)
    lines = f"{work}/lines"
    stream = read_table_stream(spark, source, "account_move_line", max_files)

    def on_batch(batch: DataFrame, epoch: int) -> None:
        merge_lines(lines, batch)
        current = ledger.replace(lines=read_lines(spark, lines))
        rows = summary_rows(current, ReportParams(["RB", "PB"], as_of, width))
        rows.select("variant", *SUMMARY_COLUMNS).write.mode("overwrite").parquet(target)

    _run(stream, "append", f"{work}/checkpoint", on_batch)
    empty = summary_rows(ledger.replace(lines=_no_rows(spark, "account_move_line")),
                         ReportParams(["RB", "PB"], as_of, width)).select("variant", *SUMMARY_COLUMNS)
    return read_or_empty(spark, target, empty.schema)
