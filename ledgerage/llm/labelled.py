"""Bounded samples of labelled documents to fit classifiers on."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int, seed: int = 5) -> tuple[list[bytes], np.ndarray]:
    """Texts and labels of at most ``per_class`` documents of either class.

    ``labels`` has ``doc_id`` and a 0/1 column ``label``; other values, missing
    ones and labels without a document are left out.  The choice depends only
    on the ids and the seed.  At most ``2 * per_class`` texts reach the caller.
    """
    known = labels.where(F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.max(label).alias("label"))
    order = F.xxhash64(F.lit(seed), F.col("doc_id"))
    chosen = known.where("label = 0").orderBy(order).limit(per_class).unionByName(
        known.where("label = 1").orderBy(order).limit(per_class)
    )
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").orderBy(order, "text") \
        .limit(2 * per_class).select(F.coalesce("text", F.lit("")).cast("binary").alias("text"), "label").toArrow()
    return rows.column("text").to_pylist(), rows.column("label").to_numpy().astype(np.float64)
