"""Mix sources to target weights with capped water-filling.

Every source gets a share of the total size in proportion to its weight, but
no more than ``max_epochs`` times what it holds.  What a capped source cannot
take is shared out again among the others, by weight, until no target lies
above its cap.  Whole repetitions take every document; the fractional one
takes documents in a seeded order until the target is met, the last of them
in part, so each source's taken size equals its target up to rounding.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerage.session import materialize

WORD = r"[^\x20\x09-\x0D]+"

# Slices of the seeded order.  Sizes are summed per source and slice before
# any running total, so only the one slice in which a source's fractional
# repetition ends is ordered row by row.
SLICES = 1 << 14


def word_count(text: Column) -> Column:
    """Number of words in a text; 0 for a missing one."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def fill_targets(sources: DataFrame, max_epochs: float) -> DataFrame:
    """Add ``target`` to ``source, source_size, weight``, one row per source.

    With sources ordered by cap per weight, the capped ones come first.  The
    level is what the rest get per unit of weight once those are full; a
    source is capped as long as the level before it reaches its own cap.
    """
    cap = F.col("source_size") * F.lit(float(max_epochs))
    rising = Window.orderBy(cap / F.col("weight"), "source_rank")
    before = rising.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    levels = sources.select(
        "*",
        F.sum("source_size").over(everything).alias("total"),
        F.sum("weight").over(everything).alias("weights"),
        F.coalesce(F.sum(cap).over(before), F.lit(0.0)).alias("capped_size"),
        F.coalesce(F.sum("weight").over(before), F.lit(0.0)).alias("capped_weight"),
    ).withColumn(
        "level", (F.col("total") - F.col("capped_size")) / (F.col("weights") - F.col("capped_weight"))
    ).withColumn("open", F.col("level") * F.col("weight") < cap)
    final = F.min(F.when(F.col("open"), F.struct("capped_weight", "level"))).over(everything)["level"]
    return levels.select(
        "source", "source_size",
        F.when(final.isNull(), cap).otherwise(F.least(cap, final * F.col("weight"))).alias("target"),
    )


def rank_weights(sources: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """Give sources, in code-point order with the missing one last, repeating weights."""
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    values = F.array(*[F.lit(float(w)) for w in weights])
    return sources.withColumn("source_rank", rank).withColumn(
        "weight", values[(F.col("source_rank") - 1) % len(weights)]
    )


def mix_sources(
    docs: DataFrame,
    weights: tuple[float, ...] = (5.0, 2.0, 1.0),
    max_epochs: float = 3.0,
    seed: int = 17,
    carried: tuple[Column, ...] = (),
) -> DataFrame:
    """How much of every document the mix takes.

    Reads ``doc_id, text, source`` and returns ``doc_id, source, size,
    source_size, target, taken``: sizes are words, ``taken`` counts
    repetitions, and no document is taken more than ``max_epochs`` times.

    One row per input row.  A missing source is a source of its own, a
    missing or empty text has size 0 and takes 0, repeated rows are mixed
    like different documents, an empty table gives no rows, and other columns
    are ignored, except that ``carried`` ones are passed on.  The same rows and
    seed always give the same result.
    """
    # Documents without an id are told apart by their text.
    order = F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("source"), F.when(F.col("doc_id").isNull(), F.col("text")))
    sized = materialize(
        docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), order.alias("position"), *carried)
        .withColumn("slice", F.pmod(F.shiftright("position", 20), F.lit(SLICES)).cast("int")),
        "source_mix",
    )
    slices = sized.groupBy("source", "slice").agg(F.sum("size").alias("slice_size"))
    sources = slices.groupBy("source").agg(F.sum("slice_size").alias("source_size"))
    targets = fill_targets(rank_weights(sources, weights), max_epochs)
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(0))
    targets = targets.withColumn("epochs", epochs.cast("bigint")).withColumn(
        "part", F.round(F.col("target") - F.col("epochs") * F.col("source_size")).cast("bigint")
    )

    running = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.withColumn("before", F.coalesce(F.sum("slice_size").over(running), F.lit(0)))
    plan = slices.alias("s").join(targets.alias("t"), F.col("s.source").eqNullSafe(F.col("t.source"))).select(
        "s.source", "s.slice", "t.source_size", "t.target", "t.epochs",
        # What the fractional repetition takes of this slice: all, nothing or a part.
        F.greatest(F.lit(0), F.least(F.col("slice_size"), F.col("part") - F.col("before"))).alias("slice_part"),
        "s.slice_size",
    )
    rows = sized.alias("d").join(
        plan.alias("p"),
        F.col("d.source").eqNullSafe(F.col("p.source")) & (F.col("d.slice") == F.col("p.slice")),
    ).select("d.*", "p.source_size", "p.target", "p.epochs", "p.slice_part", "p.slice_size")
    cut = (F.col("slice_part") > 0) & (F.col("slice_part") < F.col("slice_size"))
    inside = Window.partitionBy("source", "slice").orderBy("position", "doc_id", "size")
    earlier = F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, -1))
    partly = rows.where(cut).withColumn("earlier", F.coalesce(earlier, F.lit(0))).withColumn(
        "extra", F.greatest(F.lit(0), F.least(F.col("size"), F.col("slice_part") - F.col("earlier")))
    ).drop("earlier")
    wholly = rows.where(~cut).withColumn("extra", F.when(F.col("slice_part") > 0, F.col("size")).otherwise(F.lit(0)))
    taken = (F.col("epochs") * F.col("size") + F.col("extra")).cast("bigint").alias("taken")
    passed = sized.columns[len(sized.columns) - 1 - len(carried):-1]
    return wholly.unionByName(partly).select("doc_id", "source", "size", "source_size", "target", taken, *passed)


def repeat_documents(docs: DataFrame, **options) -> DataFrame:
    """The mixed collection itself: every document as often as the mix takes it.

    Returns the columns of ``docs`` plus ``copy`` (from 1) and ``words``, how
    many of the document's words that copy takes; only the last document of a
    source's fractional repetition is taken in part.  Documents the mix does
    not take are left out.
    """
    # Ids may be missing or repeated, so the mix carries the documents' columns along.
    carried = [F.col(f"`{c}`").alias(f"carried_{i}") for i, c in enumerate(docs.columns)]
    rows = mix_sources(docs, carried=tuple(carried), **options).where("taken > 0")
    names = {c.lower() for c in docs.columns}
    copy = "copy" if "copy" not in names else "mix_copy"
    words = "words" if "words" not in names else "mix_words"
    size, taken = F.col("size"), F.col("taken")
    copies = F.transform(F.sequence(F.lit(1), F.ceil(taken / size).cast("int")), lambda k: F.struct(
        k.alias(copy), F.least(size, taken - (k - 1) * size).alias(words)
    ))
    passed = [f"carried_{i}" for i in range(len(docs.columns))]
    return rows.select(*passed, F.inline(copies)).toDF(*docs.columns, copy, words)
