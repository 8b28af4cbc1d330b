"""Turn a raw document table into a training mix, stage by stage.

Every stage takes ``(spark, docs, folder)`` and returns a DataFrame that is
written as Parquet and read again as the next stage's ``docs``.  All stages
but the last return the columns of ``documents``, whatever they are called
besides ``doc_id``, ``text`` and ``source``.  An empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerage.llm.decontamination import drop_contaminated
from ledgerage.llm.line_dedup import drop_shared_lines
from ledgerage.llm.ngram_join import keep_one_of_each
from ledgerage.llm.quality_rules import clean_documents
from ledgerage.llm.source_mix import repeat_documents
from ledgerage.session import run_folder


def quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop bad lines, and documents that fail or lose too much text.

    Missing and empty texts have no words, so they fail.  Each row is judged
    by itself, so repeated rows stay or go together.
    """
    return clean_documents(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop lines that many documents share, except in the one with the largest ``doc_id``.

    Every row stays.  Rows without ``doc_id`` keep all their lines, and rows
    that share one count as one document and lose the same lines.
    """
    kept = drop_shared_lines(docs)
    return kept.select(*[F.length("text").cast("bigint").alias(c) if c == "n_chars" else f"`{c}`" for c in docs.columns])


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of every group of near-duplicates, the one with the smallest ``doc_id``.

    Rows that share this ``doc_id`` are one document and all stay.  Rows
    without ``doc_id`` can't be told apart from the one to keep, so they stay.
    """
    return keep_one_of_each(docs)


def decontamination(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark.

    Rows that share a ``doc_id`` go together; rows without one stay.
    """
    return drop_contaminated(docs, spark.read.parquet(f"{folder.rstrip('/')}/benchmark.parquet"))


def mixture(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or thin out documents until the sources meet their target weights.

    A missing ``source`` is a source of its own, the last in order.  Repeated
    rows and rows without ``doc_id`` count as documents of their own; those
    without words are never taken.
    """
    return repeat_documents(docs)


STAGES = [
    ("quality rules", quality),
    ("line dedup", line_dedup),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", decontamination),
    ("source mix", mixture),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``{folder}/documents.parquet``."""
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        path = run_folder(spark, name.replace(" ", "_"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
