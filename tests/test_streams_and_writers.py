"""Streams resume without loss or double counting; writers are idempotent."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ledgerage.operators import open_items as oi
from ledgerage.operators.quality import clean_move_lines
from ledgerage.operators.rules import VARIANTS
from ledgerage.plans import outputs
from ledgerage.plans.reports import SUMMARY_COLUMNS, ReportParams, summary_rows
from ledgerage.streaming import jobs as streams
from ledgerage.streaming.merge import merge_batches, merge_lines, read_lines

AS_OF = dt.date(2025, 12, 31)


def _split_files(df, folder, table, parts):
    """Write ``df`` as ``parts`` files named like the table, one delivery each."""
    for i in range(parts):
        df.where(F.pmod(F.xxhash64("id"), F.lit(parts)) == i).coalesce(1).write.mode("overwrite") \
            .parquet(f"{folder}/_stage/{i}")
    return [f"{folder}/_stage/{i}" for i in range(parts)]


def _deliver(spark, stage_dir, folder, table, name):
    spark.read.parquet(stage_dir).coalesce(1).write.mode("append").parquet(f"{folder}/_tmp_{name}")
    import glob
    import shutil

    src = glob.glob(f"{folder}/_tmp_{name}/*.parquet")[0]
    shutil.copy(src, f"{folder}/{table}-{name}.parquet")


def test_daily_totals_resume_without_double_counting(spark, odd_ledger, scratch):
    source, work = f"{scratch}/in", f"{scratch}/work"
    stages = _split_files(odd_ledger.lines, scratch, "account_move_line", 3)
    _deliver(spark, stages[0], source, "account_move_line", "a")
    streams.run_daily_posting_totals(spark, source, f"{work}/ck", f"{work}/out")
    # Delivered again with the rest: the stream resumes and repeats count once.
    _deliver(spark, stages[0], source, "account_move_line", "a-again")
    _deliver(spark, stages[1], source, "account_move_line", "b")
    _deliver(spark, stages[2], source, "account_move_line", "c")
    got = streams.run_daily_posting_totals(spark, source, f"{work}/ck", f"{work}/out", max_files=1)
    want = streams.daily_posting_totals(odd_ledger.lines)
    assert Counter(got.collect()) == Counter(want.select(got.columns).collect())
    # A restart with nothing new changes nothing.
    again = streams.run_daily_posting_totals(spark, source, f"{work}/ck", f"{work}/out")
    assert Counter(again.collect()) == Counter(got.collect())


def test_allocation_totals_stream_equals_batch(spark, odd_ledger, scratch):
    source, work = f"{scratch}/in", f"{scratch}/work"
    stages = _split_files(odd_ledger.allocations, scratch, "account_partial_reconcile", 2)
    _deliver(spark, stages[0], source, "account_partial_reconcile", "a")
    streams.run_allocation_totals(spark, odd_ledger, source, f"{work}/ck", f"{work}/out")
    _deliver(spark, stages[0], source, "account_partial_reconcile", "a-again")
    _deliver(spark, stages[1], source, "account_partial_reconcile", "b")
    got = streams.run_allocation_totals(spark, odd_ledger, source, f"{work}/ck", f"{work}/out")
    want = oi.allocation_totals(odd_ledger, list(VARIANTS)).select("variant", "line_id", "applied")
    assert Counter(got.collect()) == Counter(want.collect())


def test_aging_summaries_stream_equals_batch(spark, small_ledger, scratch):
    source, work = f"{scratch}/in", f"{scratch}/work"
    stages = _split_files(small_ledger.lines, scratch, "account_move_line", 2)
    _deliver(spark, stages[0], source, "account_move_line", "a")
    streams.run_aging_summaries(spark, small_ledger, source, work, f"{work}/out", AS_OF)
    _deliver(spark, stages[1], source, "account_move_line", "b")
    _deliver(spark, stages[0], source, "account_move_line", "a-again")
    got = streams.run_aging_summaries(spark, small_ledger, source, work, f"{work}/out", AS_OF)
    want = summary_rows(small_ledger, ReportParams(["RB", "PB"], AS_OF)).select("variant", *SUMMARY_COLUMNS)
    assert Counter(got.collect()) == Counter(want.collect())


def test_line_merge_is_idempotent(spark, odd_ledger, scratch):
    lines = odd_ledger.lines
    halves = [("one", lines.where(F.col("id") % 2 == 0)), ("two", lines.where(F.col("id") % 2 == 1))]
    table = merge_batches(spark, f"{scratch}/t", halves)
    want = Counter(clean_move_lines(lines).collect())
    assert Counter(table.collect()) == want
    # A run started again skips what it merged; a batch sent under another name changes nothing.
    merge_batches(spark, f"{scratch}/t", [*halves, ("two again", halves[1][1])])
    assert Counter(read_lines(spark, f"{scratch}/t/lines").collect()) == want


def test_merged_batches_are_not_merged_again(spark, golden, scratch):
    merge_batches(spark, scratch, [("a", golden.lines.where("id < 10"))])
    # Another content under a merged name shows that the batch is skipped.
    table = merge_batches(spark, scratch, [("a", golden.lines), ("b", golden.lines.where("id = 10"))])
    assert {r.id for r in table.collect()} == set(range(1, 11))


def test_merge_rewrites_only_touched_id_ranges(spark, golden, scratch):
    from pathlib import Path

    def files():
        return {p.parent.name: p.name for p in Path(scratch).glob("id_range=*/*.parquet")}

    merge_lines(scratch, golden.lines, ids_per_range=10)
    first = files()
    assert set(first) == {"id_range=0", "id_range=1", "id_range=2"}
    later = golden.lines.where("id = 21").withColumn("ref", F.lit("changed")).withColumn(
        "write_date", F.col("write_date") + F.expr("INTERVAL 1 DAY"))
    merge_lines(scratch, later, ids_per_range=10)
    assert {name for name, file in files().items() if first[name] != file} == {"id_range=2"}
    want = golden.lines.where("id <> 21").unionByName(later)
    table = read_lines(spark, scratch)
    assert Counter(table.collect()) == Counter(want.select(table.columns).collect())
    merge_lines(scratch, golden.lines.limit(0), ids_per_range=10)
    assert read_lines(spark, scratch).count() == want.count()


def test_merge_leaves_written_lines_alone_unless_one_changes(spark, golden, scratch):
    from pathlib import Path

    def files():
        return {str(p) for p in Path(scratch).glob("id_range=*/*.parquet")}

    merge_lines(scratch, golden.lines.where("id % 2 = 0"))
    first = files()
    merge_lines(scratch, golden.lines)
    second = files()
    assert first < second
    # Sent again, nothing is written; of two columns that swap their values, one is null.
    merge_lines(scratch, golden.lines.where("id % 3 = 0"))
    assert files() == second
    swapped = golden.lines.where("id = 4").withColumn("ref", F.lit(None).cast("string")).withColumn("name", F.lit("zz"))
    other = swapped.withColumn("ref", F.lit("zz")).withColumn("name", F.lit(None).cast("string"))
    for batch in (swapped, other):
        merge_lines(scratch, batch)
    want = clean_move_lines(golden.lines.unionByName(swapped).unionByName(other))
    assert Counter(read_lines(spark, scratch).collect()) == Counter(want.collect())


def test_merged_lines_without_an_id_stay_one(spark, golden, scratch):
    nameless = golden.lines.where("id = 1").withColumn("id", F.lit(None).cast("bigint"))
    for batch in (nameless, golden.lines, nameless):
        merge_lines(scratch, batch)
    assert Counter(read_lines(spark, scratch).collect()) == Counter(clean_move_lines(golden.lines.unionByName(nameless)).collect())


def test_changed_totals_leave_other_months_alone(spark, golden, scratch):
    from pathlib import Path

    def files():
        return {p.parent.name: p.name for p in Path(f"{scratch}/out").glob("posting_month=*/*.parquet")}

    golden.lines.coalesce(1).write.parquet(f"{scratch}/in/account_move_line.parquet")
    streams.run_daily_posting_totals(spark, f"{scratch}/in", f"{scratch}/ck", f"{scratch}/out")
    before = files()
    new = golden.lines.where("id = 1").withColumn("id", F.lit(1000).cast("bigint"))
    month = f"posting_month={new.first().date:%Y-%m}"
    new.coalesce(1).write.parquet(f"{scratch}/in/account_move_line-b.parquet")
    got = streams.run_daily_posting_totals(spark, f"{scratch}/in", f"{scratch}/ck", f"{scratch}/out")
    assert len(before) > 1 and {name for name, file in files().items() if before[name] != file} == {month}
    want = streams.daily_posting_totals(golden.lines.unionByName(new))
    assert Counter(got.collect()) == Counter(want.select(got.columns).collect())


def test_merge_keeps_latest_write(spark, golden, scratch):
    lines = golden.lines
    later = lines.where(F.col("id") == 1).withColumn("ref", F.lit("changed")).withColumn(
        "write_date", F.col("write_date") + F.expr("INTERVAL 1 DAY"))
    table = merge_batches(spark, f"{scratch}/t", [("a", lines), ("b", later), ("c", lines)])
    assert table.where(F.col("id") == 1).first().ref == "changed"
    assert table.count() == lines.count()


def test_clean_lines_rerun_overwrites(spark, odd_ledger, scratch):
    target = f"{scratch}/clean"
    first = outputs.write_clean_move_lines(odd_ledger, target).count()
    again = outputs.write_clean_move_lines(odd_ledger.replace(lines=spark.read.parquet(target)), target)
    assert again.count() == first == odd_ledger.lines.select("id").distinct().count()


def test_snapshot_rerun_replaces_only_its_dates(spark, small_ledger, scratch):
    target = f"{scratch}/snap"
    dates = [dt.date(2025, 1, 31), dt.date(2025, 2, 28)]
    full = Counter(outputs.write_aging_snapshot(small_ledger, target, dates).collect())
    rerun = Counter(outputs.write_aging_snapshot(small_ledger, target, dates[1:]).collect())
    assert rerun == full
    assert {r.as_of_date for r in rerun} == set(dates)


def test_report_pack_rejects_bad_width_before_writing(spark, small_ledger, scratch):
    with pytest.raises(ValueError):
        outputs.run_report_pack(small_ledger, f"{scratch}/pack", AS_OF, 0)
    import os

    assert not os.path.exists(f"{scratch}/pack")


def test_streams_without_files_return_empty_results(spark, small_ledger, scratch):
    import os

    source = f"{scratch}/empty"
    os.makedirs(source)
    totals = streams.run_daily_posting_totals(spark, source, f"{scratch}/ck1", f"{scratch}/out1")
    assert totals.count() == 0 and totals.columns[0] == "company_id"
    applied = streams.run_allocation_totals(spark, small_ledger, source, f"{scratch}/ck2", f"{scratch}/out2")
    assert applied.count() == 0 and applied.columns == ["variant", "line_id", "applied"]
    summaries = streams.run_aging_summaries(spark, small_ledger, source, f"{scratch}/w", f"{scratch}/out3", AS_OF)
    assert summaries.count() == 0 and summaries.columns[0] == "variant"


def test_streams_read_tables_stored_as_folders(spark, small_ledger, scratch):
    small_ledger.lines.repartition(3).write.parquet(f"{scratch}/in/account_move_line.parquet")
    got = streams.run_daily_posting_totals(spark, f"{scratch}/in", f"{scratch}/c", f"{scratch}/t")
    want = streams.daily_posting_totals(small_ledger.lines)
    assert Counter(got.collect()) == Counter(want.collect())
