"""Ready-made jobs over a folder of document tables, one per operator.

Each takes ``(spark, folder)``, applies its operator to the whole table
``{folder}/documents.parquet`` with the operator's production parameters, and
returns one row per document with figures that are easy to compare or store.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerage.llm import (
    class_lm, decontamination, fill_in_middle, line_dedup, ngram_join, quality_net, quality_rules, repeated_passages,
    secret_scan, source_mix, token_alignment, token_counts, toxicity,
)
from ledgerage.llm.labelled import labelled_sample

# Labelled documents of either class that a classifier learns from at most.
TOXICITY_SAMPLE = 1000
QUALITY_SAMPLE = 2000


def read(spark: SparkSession, folder: str, table: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def line_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Figures and verdict of the line-first quality rules."""
    return quality_rules.quality_report(read(spark, folder))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a 5:2:1 mix of the sources takes, at most three epochs."""
    return source_mix.mix_sources(read(spark, folder)).select("doc_id", "size", "source_size", "target", "taken")


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of every document, how many of them it loses as shared, and a digest of the rest."""
    text = F.coalesce("text", F.lit(""))
    docs = read(spark, folder).select(
        "doc_id", text.alias("text"), (F.regexp_count(text, F.lit("\n")) + 1).cast("bigint").alias("n_lines")
    )
    return line_dedup.drop_shared_lines(docs).select(
        "doc_id", "n_lines", F.col("dropped_lines").alias("n_dropped"),
        F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"),
    )


def similar_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose five-word shingles overlap by 80 percent or more."""
    return ngram_join.group_similar(read(spark, folder))


def counted_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None, limit: int = 512) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of ``limit`` tokens.

    ``tokenizers`` is the folder of the vocabulary file, by default the one
    that ``TOKENIZER_DIR`` names.
    """
    path = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return token_counts.count_tokens(read(spark, folder), path).withColumn("over_limit", F.col("n_tokens") > limit)


def _digest(ids: Column) -> Column:
    """SHA-256 of the ids, sorted as strings and joined by commas."""
    return F.sha2(F.concat_ws(",", F.sort_array(ids.cast("array<string>"))), 256)


def benchmark_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that repeat a benchmark passage, and the items they come from."""
    found = decontamination.find_benchmark_passages(read(spark, folder), read(spark, folder, "benchmark"))
    n_hit = F.aggregate("hits", F.lit(0).cast("bigint"), lambda n, run: n + run["end"] - run["start"])
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("bigint").alias("n_items"),
        _digest(F.col("items")).alias("items_sha256"), (n_hit > 0).alias("contaminated"),
    )


def passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and runs that every document loses as 400-byte repeats, and a digest of the rest."""
    cut = repeated_passages.remove_repeated_passages(read(spark, folder))
    removed = F.aggregate("removed", F.lit(0).cast("bigint"), lambda n, run: n + run["end"] - run["start"])
    return cut.select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def _fold(folds: int) -> Column:
    """A document's fold, from the checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def _judged(scores: DataFrame, threshold: float) -> DataFrame:
    return scores.select(
        "doc_id", (_fold(5) == 0).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted")
    )


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learnt from labels outside the held-out fifth."""
    docs, labels = read(spark, folder), read(spark, folder, "labels").where(_fold(5) != 0)
    model = toxicity.train(*labelled_sample(docs, labels, "toxic", TOXICITY_SAMPLE))
    return _judged(toxicity.score_toxicity(docs, model), 0.5)


def good_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learnt from labels outside the held-out fifth."""
    docs, labels = read(spark, folder), read(spark, folder, "labels").where(_fold(5) != 0)
    net = quality_net.train(*labelled_sample(docs, labels, "quality", QUALITY_SAMPLE))
    return _judged(quality_net.score_quality(docs, net), 0.3)


def language_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document, learnt from six sevenths of them."""
    scores = class_lm.score_texts(read(spark, folder), _fold(7) != 2)
    return scores.withColumn("held_out", _fold(7) == 2).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def secrets_found(spark: SparkSession, folder: str) -> DataFrame:
    """Passwords, tokens and keys in every document: counts per rule, and where they stand."""
    docs = read(spark, folder)
    net = secret_scan.train_on_table(secret_scan.labelled_findings(docs))
    written = lambda found: F.concat_ws(",", F.transform(found, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])))
    by_rule = F.filter("findings", lambda f: f["kind"] != "other")
    count = lambda kind: F.size(F.filter("findings", lambda f: f["kind"] == kind)).cast("bigint")
    return secret_scan.find_secrets(docs, net).select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in secret_scan.RULES],
        F.sha2(written(by_rule), 256).alias("base_sha256"), written(F.col("findings")).alias("spans"),
    )


def aligned_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """How a byte-level vocabulary's tokens line up with a sentence-piece one's in every document.

    ``tokenizers`` is the folder of the vocabulary files, by default the one
    that ``TOKENIZER_DIR`` names.
    """
    files = tokenizers or os.environ["TOKENIZER_DIR"]
    return token_alignment.align_tokens(
        read(spark, folder), os.path.join(files, "byte_bpe_50k.json"), os.path.join(files, "piece_bpe_32k.model")
    ).documents


def middles_moved(spark: SparkSession, folder: str) -> DataFrame:
    """Documents rearranged to train filling in the middle, with digests of the new and the rebuilt text."""
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    return fill_in_middle.fill_in_middle(read(spark, folder)).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        digest(F.col("output")).alias("output_sha256"), digest(fill_in_middle.restored()).alias("restored_sha256"),
    )
