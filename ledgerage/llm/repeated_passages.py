"""Remove every passage that also occurs elsewhere, to the exact byte.

A string of ``length`` bytes that starts in two places must go from both.
Sorting all suffixes would find such strings, but positions far outnumber
documents, so buckets are refined only where a repeat is still possible:

1. Every string of ``length`` bytes picks one of its q-grams, the one with the
   smallest hash.  Equal strings pick the same one at the same offset, so the
   picked places, about one in 170, stand for all positions.  They are put
   into initial buckets by their q-gram; a place alone in its bucket is done.
2. A bucket is refined by what stands at further offsets around the place.
   The strings that contain the place begin within ``length`` bytes before it.
   Their range of offsets is split again and again; the bytes common to all
   strings of a part identify its next, finer bucket.  A part alone in its
   bucket is settled as unique, and one whose whole surroundings occur twice
   is settled as repeated, with all its strings.  The rest is split further,
   down to single strings.

Buckets are only ever counted, never gathered, so thousands of copies cost no
more than their rows.  Copies of long texts settle in the first step.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from ledgerage.llm.text import _BYTE_VALUES, mix, text_blocks
from ledgerage.session import materialize

# Length of the q-grams that open the first buckets: a power of two.
Q = 64
# Parts into which a range of offsets is split per refinement.
SPLIT = 8

PLACE = [("doc", pa.int64()), ("row", pa.int64()), ("place", pa.int64())]
PART = pa.struct([("first", pa.int32()), ("last", pa.int32()), ("settled", pa.bool_())])
FIRST = pa.schema([*PLACE, ("low", pa.int32()), ("high", pa.int32()), ("core", pa.int64()), ("around", pa.binary())])
SURROUNDINGS = pa.schema([*PLACE, ("low", pa.int32()), ("high", pa.int32()), ("left", pa.int32()), ("near", pa.binary()),
                           ("parts", pa.list_(PART))])
FINER = pa.schema([*PLACE, ("first", pa.int32()), ("last", pa.int32()), ("settled", pa.bool_()),
                    ("core", pa.binary()), ("around", pa.binary())])


def qgram_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the ``Q`` bytes from every position, doubled up from single bytes."""
    h, width, factor = _BYTE_VALUES[data], 1, 0x9E3779B97F4A7C15
    while width < Q:
        h = h[:-width] * np.uint64(factor) + h[width:]
        factor = factor * factor % (1 << 64)
        width *= 2
    return mix(h)


def picked_places(hashes: np.ndarray, span: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places picked by the windows of ``span`` neighbouring q-grams.

    Returns the places and the first and last window start that pick each.
    Of equal hashes the first place is picked.
    """
    n = len(hashes)
    keyed = (hashes & ~np.uint64((1 << 28) - 1)) | np.arange(n, dtype=np.uint64)
    least, width = keyed, 1
    while 2 * width <= span:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if width < span:
        least = np.minimum(least[:n - span + 1], least[span - width:])
    place = (least & np.uint64((1 << 28) - 1)).astype(np.int64)
    first = np.flatnonzero(np.diff(place, prepend=-1))
    return place[first], first, np.append(first[1:], len(place)) - 1


def bucket(text: memoryview, place: int, start: int, end: int, part: int = 0) -> bytes:
    """Identify the bytes around a place, as far as the text goes.

    The place's position in them and the part of the range belong to the
    identity, so the same bytes of one text never meet themselves.
    """
    start = max(start, 0)
    return xxhash.xxh3_128_digest(text[start:end], seed=(part << 32) + place - start)


def _first_buckets(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """The picked places of every text with their q-gram and all that surrounds them."""
    span = length - Q + 1
    for batch in batches:
        ids = [column.to_numpy(zero_copy_only=False) for column in batch.columns[:2]]
        for block in text_blocks(batch.column(2)):
            rows, places, around = [np.zeros((6, 0), np.int64)], [], []
            for i in np.flatnonzero(block.lengths >= length):
                data = block.data[block.offsets[i]:block.offsets[i + 1]]
                hashes = qgram_hashes(data)
                place, first, last = picked_places(hashes, span)
                doc, row = (np.full(len(place), column[block.first + i]) for column in ids)
                rows.append(np.stack([doc, row, place, place - last, place - first, hashes[place].view(np.int64)]))
                text = memoryview(data)
                around += [bucket(text, p, p - span + 1, p + length) for p in place.tolist()]
            doc, row, place, low, high, core = np.concatenate(rows, axis=1)
            yield pa.record_batch([
                pa.array(doc), pa.array(row), pa.array(place), pa.array(low, pa.int32()), pa.array(high, pa.int32()),
                pa.array(core), pa.array(around, pa.binary()),
            ], schema=FIRST)


def _surroundings(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Cut out, for every unsettled place, the bytes that its strings can cover."""
    for batch in batches:
        out = []
        for doc, row, text, places in zip(*(batch.column(i) for i in range(4))):
            doc, row, text = doc.as_py(), row.as_py(), text.as_buffer()
            for p in places.as_py():
                place, low, high = p["place"], p["low"], p["high"]
                start, end = max(0, place - length), min(len(text), place + length)
                out.append((doc, row, place, low, high, place - start, text[start:end].to_pybytes(), [p["part"]]))
        if out:
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*out), SURROUNDINGS)], schema=SURROUNDINGS)


def _finer_buckets(batches: Iterator[pa.RecordBatch], length: int, width: int) -> Iterator[pa.RecordBatch]:
    """Split the open parts of every place into parts of ``width`` offsets."""
    for batch in batches:
        out = []
        for row in batch.to_pylist():
            text, at = memoryview(row["near"]), row["left"]
            for part in row["parts"]:
                for first in range(part["first"], part["last"] + 1, width):
                    last = min(first + width - 1, part["last"])
                    if first <= row["high"] and last >= row["low"]:
                        core = bucket(text, at, at - first, at + length - last, first)
                        around = bucket(text, at, at - last, at + length - first, first) if width > 1 else core
                        out.append((row["doc"], row["row"], row["place"], first, last, part["settled"], core, around))
        if out:
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*out), FINER)], schema=FINER)


def _settle(parts: DataFrame, length: int) -> tuple[DataFrame, DataFrame]:
    """Spans of the parts now known to repeat, and the parts to refine further.

    A part that shares its bucket with no unsettled part is done.  Of parts
    with equal surroundings one stays, marked as settled, because others may
    still repeat a piece of it.
    """
    # Written down, the counts meet the parts in a join of its own, in which
    # Spark can split the parts of a very frequent bucket.
    cores = materialize(parts.groupBy("core").agg(
        F.count(F.lit(1)).alias("n"), F.bool_and("settled").alias("settled")
    ).where("n > 1 AND NOT settled").select("core"), "passage_buckets")
    live = materialize(parts.join(cores, "core", "left_semi"), "passage_live")
    place = F.struct("doc", "row", "place")
    equal = materialize(
        live.groupBy("around").agg(F.count(F.lit(1)).alias("n"), F.min(place).alias("kept")).where("n > 1").drop("n"), "passage_equals"
    )
    judged = live.join(equal, "around", "left")
    spans = judged.where("kept IS NOT NULL AND NOT settled").select(
        "doc", "row", F.greatest(F.lit(0), F.col("place") - F.col("last")).alias("start"),
        (F.col("place") + length - F.col("first")).alias("end"),
    )
    further = judged.where(F.col("kept").isNull() | (F.col("kept") == place)).withColumn(
        "settled", F.col("settled") | F.col("kept").isNotNull()
    )
    return spans, further


def repeated_spans(docs: DataFrame, length: int = 400) -> DataFrame:
    """Byte ranges covered by strings of ``length`` bytes that occur twice or more.

    ``docs`` has ``doc, row, text``; ``doc`` and ``row`` together name a row.
    Returns them with ``spans``, an array of ``start`` and ``end``, for rows
    that have any.  Ranges may overlap.
    """
    if length < 2 * Q:
        raise ValueError(f"length must be at least {2 * Q}")
    span = length - Q + 1
    places = materialize(docs.where(F.octet_length("text") >= length).mapInArrow(
        lambda batches: _first_buckets(batches, length), from_arrow_schema(FIRST)
    ), "passage_places")
    part = F.struct("first", "last", "settled")
    spans, further = _settle(places.select(
        "*", F.lit(0).alias("first"), F.lit(span - 1).alias("last"), F.lit(False).alias("settled")
    ), length)
    near = materialize(
        docs.join(further.groupBy("doc", "row").agg(
            F.collect_set(F.struct("place", "low", "high", part.alias("part"))).alias("places")
        ).hint("shuffle_hash"), ["doc", "row"]).select("doc", "row", F.col("text").cast("binary"), "places")
        .mapInArrow(lambda batches: _surroundings(batches, length), from_arrow_schema(SURROUNDINGS)), "passage_surroundings",
    )
    key, width = ["doc", "row", "place"], span
    open_parts = near
    while width > 1:
        width = -(-width // SPLIT)
        parts = materialize(open_parts.mapInArrow(
            lambda batches, width=width: _finer_buckets(batches, length, width), from_arrow_schema(FINER)
        ), "passage_parts")
        found, further = _settle(parts, length)
        spans = spans.unionByName(found)
        open_parts = near.drop("parts").join(further.groupBy(*key).agg(F.collect_set(part).alias("parts")), key)
    return spans.groupBy("doc", "row").agg(F.collect_set(F.struct("start", "end")).alias("spans"))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the ranges of every text and take them out."""
    for batch in batches:
        removed, kept = [], []
        for text, spans in zip(batch.column(1), batch.column(2)):
            text, at, pieces, runs = text.as_py() or b"", 0, [], []
            for span in sorted(spans.as_py() or [], key=lambda s: s["start"]):
                start, end = span["start"], min(span["end"], len(text))
                if runs and start <= runs[-1]["end"]:
                    runs[-1]["end"] = max(runs[-1]["end"], end)
                else:
                    runs.append({"start": start, "end": end})
            for run in runs:
                pieces.append(text[at:run["start"]])
                at = run["end"]
            removed.append(runs)
            kept.append(b"".join([*pieces, text[at:]]))
        yield pa.record_batch([
            batch.column(0), pa.array(map(len, map(lambda t: t.as_py() or b"", batch.column(1))), pa.int64()),
            pa.array(removed, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), pa.array(kept, pa.binary()),
        ], names=["doc_id", "n_bytes", "removed", "kept"])


def remove_repeated_passages(docs: DataFrame, length: int = 400) -> DataFrame:
    """Every text without the bytes of any ``length``-byte string that repeats.

    A string repeats if it starts anywhere else, in the same text or another.
    Returns ``doc_id, n_bytes, removed, kept``: the removed ranges in bytes,
    merged and in order, and what is left as bytes, since a cut may fall
    inside a character.

    One row per input row.  Missing and empty texts have 0 bytes and keep
    them; repeated rows repeat each other, with or without ``doc_id``; an
    empty table gives no rows; other columns are ignored.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    named = docs.select(
        "doc_id", F.coalesce(F.col("doc_id").cast("bigint"), F.lit(0)).alias("doc"), F.xxhash64("doc_id", "text").alias("row"), "text"
    )
    spans = repeated_spans(named.select("doc", "row", "text"), length)
    return named.join(spans.hint("shuffle_hash"), ["doc", "row"], "left").select(
        "doc_id", F.col("text").cast("binary"), "spans"
    ).mapInArrow(
        _cut, f"doc_id {kind}, n_bytes bigint, removed array<struct<start:bigint,end:bigint>>, kept binary"
    )
