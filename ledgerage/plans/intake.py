"""Intake of a raw ledger delivery: what the reports may use, and what needs a look first."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerage.operators.quality import clean_move_lines
from ledgerage.session import materialize
from ledgerage.sources.ledger import Ledger, read_table
from ledgerage.sources.schemas import FACT_TABLES, LEDGER_TABLES


def entry_faults(ledger: Ledger) -> DataFrame:
    """``move_id, reason`` of every entry that can't be used, by the first reason that holds.

    ``no_entry``: lines name an entry that is not there; ``no_lines``;
    ``unknown_account``: a line is on an account that is not there;
    ``other_company``: a line belongs to another company than its entry;
    ``unbalanced``: debit and credit differ.
    """
    accounts = ledger.accounts.select(F.col("id").alias("account_id"), F.lit(True).alias("known"))
    # A repeated line counts once.  The chart of accounts is a fixed lookup.
    lines = ledger.lines.select("id", "move_id", "account_id", "company_id", "debit", "credit").dropDuplicates(["move_id", "id"]) \
        .join(F.broadcast(accounts), "account_id", "left")
    sums = lines.groupBy("move_id").agg(
        F.bool_and(F.col("known").isNotNull()).alias("known"), F.min("company_id").alias("first"), F.max("company_id").alias("last"),
        F.sum("debit").alias("debit"), F.sum("credit").alias("credit"))
    entries = ledger.moves.select(F.col("id").alias("move_id"), F.col("company_id").alias("company")).dropDuplicates(["move_id"])
    reason = (
        F.when(F.col("company").isNull(), "no_entry").when(F.col("first").isNull(), "no_lines").when(~F.col("known"), "unknown_account")
        .when((F.col("first") != F.col("company")) | (F.col("last") != F.col("company")), "other_company")
        .when(F.col("debit") != F.col("credit"), "unbalanced"))
    return sums.join(entries, "move_id", "full").select("move_id", reason.alias("reason")).where("reason IS NOT NULL")


def allocation_faults(ledger: Ledger, faults: DataFrame) -> DataFrame:
    """``id, reason`` of allocations with a line that is not there or belongs to one of the ``faults``."""
    ends = ledger.allocations.select("id", F.explode(F.array("debit_move_id", "credit_move_id")).alias("line_id"))
    lines = ledger.lines.select(F.col("id").alias("line_id"), "move_id").dropDuplicates(["line_id"]) \
        .join(faults.select("move_id", F.lit(True).alias("faulty")), "move_id", "left")
    found = ends.join(lines, "line_id", "left").groupBy("id").agg(
        F.bool_or(F.col("move_id").isNull()).alias("missing"), F.bool_or(F.coalesce("faulty", F.lit(False))).alias("faulty"))
    reason: Column = F.when(F.col("missing"), "missing_line").when(F.col("faulty"), "quarantined_line")
    return found.select("id", reason.alias("reason")).where("reason IS NOT NULL")


def accepted_ledger(ledger: Ledger, target: str) -> Ledger:
    """The ledger with the rows that :func:`take_in` accepted, for any report."""
    spark = ledger.lines.sparkSession
    return ledger.replace(**{name: read_table(spark, f"{target}/accepted", LEDGER_TABLES[name]) for name in FACT_TABLES})


def take_in(ledger: Ledger, target: str) -> DataFrame:
    """Split entries, lines and allocations into ``{target}/accepted`` and ``{target}/quarantine``.

    An entry is taken or held back whole, with all its lines.  Either folder
    has one ``{table}.parquet`` per table, with each id once; quarantined rows
    carry their ``reason``.  A rerun replaces both.  Returns ``table_name,
    reason, rows`` as counted in what was written.

    Faults are few as a rule, so they are written down first: Spark then knows
    their size and need not shuffle the tables to take them out.
    """
    spark = ledger.lines.sparkSession
    entries = materialize(entry_faults(ledger), "entry_faults")
    allocations = materialize(allocation_faults(ledger, entries), "allocation_faults")
    once = lambda rows: rows.dropDuplicates(["id"])
    judged = {
        "lines": (entries, clean_move_lines),
        "moves": (entries.withColumnRenamed("move_id", "id"), once),
        "allocations": (allocations, once),
    }
    counts = []
    for name, (faults, clean) in judged.items():
        rows, table = getattr(ledger, name), LEDGER_TABLES[name]
        key = "move_id" if name == "lines" else "id"
        held = clean(rows.join(faults, key, "left_semi")).join(faults, key).select(*rows.columns, "reason")
        for folder, part in (("accepted", clean(rows.join(faults, key, "left_anti"))), ("quarantine", held)):
            path = f"{target}/{folder}/{table}.parquet"
            part.write.mode("overwrite").parquet(path)
            reason = F.col("reason") if folder == "quarantine" else F.lit("accepted")
            counts.append(spark.read.schema(part.schema).parquet(path).groupBy(reason.alias("reason")).agg(
                F.count(F.lit(1)).alias("rows")).select(F.lit(table).alias("table_name"), "reason", "rows"))
    return reduce(DataFrame.unionByName, counts)
