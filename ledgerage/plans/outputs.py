"""Jobs that write tables: clean lines, month-end snapshots, the report pack.

Writes are idempotent: a rerun overwrites what it wrote before (whole table,
or only the partitions being rerun), so a job restarted after a failure
never leaves duplicates.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerage.functions.buckets import AMOUNT_COLUMNS, bucket_columns, check_date, check_width
from ledgerage.functions.money import MONEY, sum_money
from ledgerage.operators.quality import clean_move_lines
from ledgerage.plans.reports import REPORTS, SUMMARY_COLUMNS, ReportParams, aged_items, shown_partners
from ledgerage.session import materialize
from ledgerage.sources.ledger import Ledger

SNAPSHOT_COLUMNS = ("as_of_date", "variant", *SUMMARY_COLUMNS)


def write_clean_move_lines(ledger: Ledger, target: str, table: str | None = None,
                           buckets: int | None = None) -> DataFrame:
    """Write the line table with each id once to ``target`` (overwrite) and return it.

    With ``table`` and ``buckets`` the lines are stored as a catalog table
    bucketed and sorted by line id.  Reports over a ledger whose lines come
    from that table join lines by id without shuffling the line table: the
    other side is shuffled to the buckets instead.  Choose ``buckets`` like
    the shuffle partition count of the largest report stage.
    """
    spark = ledger.lines.sparkSession
    rows = clean_move_lines(ledger.lines)
    if table is None:
        rows.write.mode("overwrite").parquet(target)
        return spark.read.parquet(target)
    if buckets is None or buckets < 1:
        raise ValueError("a bucketed line table needs a bucket count of at least 1")
    (rows.write.mode("overwrite").bucketBy(buckets, "id").sortBy("id")
     .option("path", target).saveAsTable(table))
    return spark.table(table)


def snapshot_rows(ledger: Ledger, as_of_dates: Sequence[dt.date], width: int = 30,
                  variants: Sequence[str] = ("RB", "PB")) -> DataFrame:
    """Basic summaries for several as-of dates, items computed once per variant."""
    width = check_width(width)
    dates = [check_date(d) for d in as_of_dates]
    p = ReportParams(list(variants), dates[-1], width)
    items = aged_items(ledger, p).groupBy("variant", "partner_id", "date").agg(sum_money("balance").alias("balance"))
    per_date = items.withColumn("as_of_date", F.explode(F.array(*[F.lit(d) for d in dates])))
    days = F.datediff(F.col("as_of_date"), F.col("date"))
    aged = per_date.select("as_of_date", "variant", "partner_id", *bucket_columns(days, F.col("balance"), width))
    totals = aged.groupBy("as_of_date", "variant", "partner_id").agg(*[sum_money(c).alias(c) for c in AMOUNT_COLUMNS])
    return totals.join(shown_partners(ledger, p), "partner_id").select("as_of_date", "variant", *SUMMARY_COLUMNS)


def write_aging_snapshot(ledger: Ledger, target: str, as_of_dates: Sequence[dt.date], width: int = 30) -> DataFrame:
    """Write month-end summaries to ``target``, partitioned by ``as_of_date``.

    Only the partitions of ``as_of_dates`` are replaced (dynamic partition
    overwrite); other dates already in the table stay as they are.  That
    replaces a partition only if it receives rows, so a date without any gets
    an empty partition of its own.
    """
    spark = ledger.lines.sparkSession
    rows = materialize(snapshot_rows(ledger, as_of_dates, width), "aging_snapshot")
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("as_of_date").parquet(target)
    filled = {r.as_of_date for r in rows.select("as_of_date").distinct().collect()}
    for date in {check_date(d) for d in as_of_dates} - filled:
        rows.drop("as_of_date").limit(0).write.mode("overwrite").parquet(f"{target}/as_of_date={date}")
    return spark.read.schema(rows.schema).parquet(target).select(*SNAPSHOT_COLUMNS)


def run_report_pack(ledger: Ledger, target: str, as_of: dt.date | str, width: int = 30,
                    parallel: int = 4) -> DataFrame:
    """Run all eight reports, write each to ``{target}/{report}``, return what was written.

    Parameters are checked once before any report runs; a failing report
    raises and stops the run.  Returned: ``report, rows, balance`` read back
    from each written output.
    """
    width = check_width(width)
    as_of = check_date(as_of)
    spark = ledger.lines.sparkSession
    plans = {name: report(ledger, as_of, width) for name, report in REPORTS.items()}

    def write(name: str) -> None:
        plans[name].write.mode("overwrite").parquet(f"{target}/{name}")

    # The reports are independent jobs; running them side by side keeps the
    # cluster busy while one report's small stages finish.
    with ThreadPoolExecutor(max_workers=parallel) as pool:
        for done in [pool.submit(write, name) for name in plans]:
            done.result()
    written = [
        spark.read.parquet(f"{target}/{name}").agg(
            F.count(F.lit(1)).cast("bigint").alias("rows"), sum_money("balance").cast(MONEY).alias("balance"),
        ).select(F.lit(name).alias("report"), "rows", "balance")
        for name in REPORTS
    ]
    return reduce(DataFrame.unionByName, written)
