"""Find benchmark passages in documents with a prefix-filtered set join.

Every window of ``window`` neighbouring words of a benchmark item is a set of
short shingles.  A document that contains the window has all of them, so it is
enough to look for one, the rarest in the documents: the window's prefix.
Where a document holds that shingle, its place in the window tells where the
window would have to begin, and only if there is room in the document are all
words compared.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerage.llm.text import LOWER, ngram_hashes, ngram_starts, per_document, span_hashes, spans, text_blocks
from ledgerage.session import materialize

# ASCII letters and digits and everything outside ASCII.
WORD = np.zeros(256, dtype=bool)
WORD[ord("0"):ord("9") + 1] = WORD[ord("a"):ord("z") + 1] = WORD[0x80:] = True

SHINGLE = 3
# Benchmark words looked up in one pass over the documents.  Larger benchmarks
# take several passes, so what is broadcast never exceeds about 150 MB.
PASS_WORDS = 1_000_000


def word_hashes(block) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of a block's words and how many words precede each document."""
    data = LOWER[block.data]
    begin, end, offsets = spans(WORD[data], block.offsets)
    return span_hashes(data, begin, end), offsets


@dataclasses.dataclass(frozen=True)
class Windows:
    """The windows of some items.  Row ``i`` of ``words`` is window ``i``, of
    ``lengths[i]`` words, from item ``items[i]``."""

    words: np.ndarray
    lengths: np.ndarray
    items: np.ndarray

    @staticmethod
    def of(texts: pa.Array, items: np.ndarray, window: int) -> Windows:
        rows, lengths, owners = [np.zeros((0, window), np.uint64)], [], []
        for block in text_blocks(texts):
            words, offsets = word_hashes(block)
            for i, (a, b) in enumerate(zip(offsets, offsets[1:])):
                size = min(window, b - a)
                if size:
                    found = np.zeros((b - a - size + 1, window), np.uint64)
                    found[:, :size] = np.lib.stride_tricks.sliding_window_view(words[a:b], size)
                    rows.append(found)
                    lengths += [size] * len(found)
                    owners += [items[block.first + i]] * len(found)
        return Windows(np.concatenate(rows), np.array(lengths, np.int64), np.array(owners, np.int64))

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """The windows cut into shingles of this width, and their hashes by offset."""
        rows = np.flatnonzero(np.minimum(self.lengths, SHINGLE) == width)
        size = self.words.shape[1] - width + 1
        hashes = np.stack([ngram_hashes(row, width) for row in self.words[rows]]) if len(rows) else np.zeros((0, size), np.uint64)
        return rows, hashes


def _count(batches: Iterator[pa.RecordBatch], wanted: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
    """How often the wanted shingles occur in this task's documents."""
    counts = {width: np.zeros(len(keys), np.int64) for width, keys in wanted.items()}
    for batch in batches:
        for block in text_blocks(batch.column(0)):
            words, offsets = word_hashes(block)
            for width, keys in wanted.items():
                found, at = _lookup(ngram_hashes(words, width), keys)
                inside = ngram_starts(offsets, width)[found]
                counts[width] += np.bincount(at[inside], minlength=len(keys))
    for width, count in counts.items():
        at = np.flatnonzero(count)
        yield pa.record_batch(
            [pa.array(np.full(len(at), width)), pa.array(at), pa.array(count[at])], names=["width", "at", "n"]
        )


def _lookup(hashes: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in ``hashes`` whose value is among the sorted ``keys``, and which key."""
    if not len(keys) or not len(hashes):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    # One byte per 20-bit prefix turns most hashes away without a search.
    marked = np.zeros(1 << 20, dtype=bool)
    marked[keys >> np.uint64(44)] = True
    maybe = np.flatnonzero(marked[hashes >> np.uint64(44)])
    at = np.searchsorted(keys, hashes[maybe])
    at[at == len(keys)] = 0
    same = keys[at] == hashes[maybe]
    return maybe[same], at[same]


@dataclasses.dataclass(frozen=True)
class Prefixes:
    """Sorted rarest shingles; windows ``order[first[i]:first[i + 1]]`` share
    key ``i``, which stands ``places`` words into each of them."""

    width: int
    keys: np.ndarray
    first: np.ndarray
    order: np.ndarray
    places: np.ndarray


def _prefixes(windows: Windows, docs: DataFrame) -> list[Prefixes]:
    cut = {width: windows.shingles(width) for width in range(1, SHINGLE + 1)}
    valid = {
        width: np.arange(hashes.shape[1]) <= (windows.lengths[rows] - width)[:, None]
        for width, (rows, hashes) in cut.items()
    }
    wanted = {width: np.unique(hashes[valid[width]]) for width, (rows, hashes) in cut.items() if len(rows)}
    counted = docs.select("text").mapInArrow(
        lambda batches: _count(batches, wanted), "width bigint, at bigint, n bigint"
    ).groupBy("width", "at").agg(F.sum("n").alias("n")).toArrow()
    width_of, at_of, n_of = (counted.column(c).to_numpy() for c in ("width", "at", "n"))
    out = []
    for width, keys in wanted.items():
        rows, hashes = cut[width]
        counts = np.zeros(len(keys), np.int64)
        counts[at_of[width_of == width]] = n_of[width_of == width]
        rarity = np.where(valid[width], counts[np.searchsorted(keys, hashes).clip(max=len(keys) - 1)], np.iinfo(np.int64).max)
        places = rarity.argmin(axis=1)
        chosen = hashes[np.arange(len(rows)), places]
        order = np.argsort(chosen, kind="stable")
        prefix, first = np.unique(chosen[order], return_index=True)
        out.append(Prefixes(width, prefix, np.append(first, len(rows)), rows[order], places[order]))
    return out


def _hits(words: np.ndarray, offsets: np.ndarray, windows: Windows, prefixes: list[Prefixes]) -> tuple[np.ndarray, np.ndarray]:
    """Word positions where a window occurs, and which window."""
    starts, found = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    document = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    for p in prefixes:
        place, key = _lookup(ngram_hashes(words, p.width), p.keys)
        n = p.first[key + 1] - p.first[key]
        which = np.repeat(p.first[key], n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        window, length = p.order[which], windows.lengths[p.order[which]]
        start, of = np.repeat(place, n) - p.places[which], np.repeat(document[place], n)
        # The window must lie within the document that holds its shingle.
        room = (start >= offsets[of]) & (start + length <= offsets[of + 1])
        start, window, length = start[room], window[room], length[room]
        same = np.ones(len(start), dtype=bool)
        for i in range(windows.words.shape[1]):
            same &= (i >= length) | (words[np.minimum(start + i, len(words) - 1)] == windows.words[window, i])
        starts.append(start[same])
        found.append(window[same])
    return np.concatenate(starts), np.concatenate(found)


def _search(batches: Iterator[pa.RecordBatch], index, text_at: int) -> Iterator[pa.RecordBatch]:
    windows, prefixes = index.value
    for batch in batches:
        n_words, hit_runs, items = [], [], []
        for block in text_blocks(batch.column(text_at)):
            words, offsets = word_hashes(block)
            start, window = _hits(words, offsets, windows, prefixes)
            change = np.zeros(len(words) + 1, np.int64)
            np.add.at(change, start, 1)
            np.add.at(change, start + windows.lengths[window], -1)
            hit = np.cumsum(change[:-1]) > 0
            n_words += np.diff(offsets).tolist()
            n_hit = per_document(hit, offsets)
            owner = np.searchsorted(offsets, start, side="right") - 1
            for i, (a, b) in enumerate(zip(offsets, offsets[1:])):
                if not n_hit[i]:
                    hit_runs.append([])
                    items.append([])
                    continue
                edges = np.flatnonzero(np.diff(hit[a:b].astype(np.int8), prepend=0, append=0))
                hit_runs.append([{"start": int(s), "end": int(e)} for s, e in edges.reshape(-1, 2)])
                items.append(np.unique(windows.items[window[owner == i]]).tolist())
        yield pa.record_batch(
            [*batch.columns, pa.array(n_words, pa.int64()),
             pa.array(hit_runs, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
             pa.array(items, pa.list_(pa.int64()))],
            names=[*batch.schema.names, "n_words", "hits", "items"],
        )


def find_benchmark_passages(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, pass_words: int = PASS_WORDS
) -> DataFrame:
    """Where benchmark items occur in documents.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z
    lower-cased.  A window is ``window`` neighbouring words of an item, or the
    whole item if it has fewer.  Reads ``doc_id, text`` and ``item_id, text``
    and returns ``doc_id, n_words, hits, items``: the runs of words covered by
    windows, as word positions, and the ids of the items they come from.

    One row per document row.  Missing and empty texts have no words and match
    nothing, on either side; repeated items are found alike; an empty
    benchmark hits nothing; items without ``item_id`` are ignored, and so are
    other columns.
    """
    spark = docs.sparkSession
    items = benchmark.where("item_id IS NOT NULL AND text IS NOT NULL").select(F.col("item_id").cast("bigint"), "text")
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    passes = 1 + size // (4 * pass_words)
    kind = docs.schema["doc_id"].dataType.simpleString()
    found = docs.select("doc_id", "text")
    hits = "n_words bigint, hits array<struct<start:int,end:int>>, items array<bigint>"
    for i in range(passes):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == i).toArrow().combine_chunks()
        texts = part.column("text").combine_chunks() if part.num_rows else pa.array([], pa.string())
        windows = Windows.of(texts, part.column("item_id").to_numpy(), window)
        index = spark.sparkContext.broadcast((windows, _prefixes(windows, docs)))
        last = i == passes - 1
        found = found.mapInArrow(
            lambda batches, index=index, i=i, last=last: _merge(_search(batches, index, 1), i > 0, last),
            f"doc_id {kind}, {'' if last else 'text string, '}{hits}",
        )
        found = found if last else materialize(found, "benchmark_passages")
    return found


def _merge(batches: Iterator[pa.RecordBatch], later: bool, last: bool) -> Iterator[pa.RecordBatch]:
    """Join the hits of this pass with those that the row carries from earlier ones."""
    for batch in batches:
        columns = batch.columns
        if later:
            old_hits, old_items, hits, items = (columns[i].to_pylist() for i in (3, 4, 6, 7))
            columns = [
                *columns[:3],
                pa.array([_union(a + b) for a, b in zip(old_hits, hits)], columns[3].type),
                pa.array([sorted({*a, *b}) for a, b in zip(old_items, items)], columns[4].type),
            ]
        named = pa.record_batch(columns, names=["doc_id", "text", "n_words", "hits", "items"])
        yield named.select(["doc_id", "n_words", "hits", "items"]) if last else named


def _union(runs: list[dict]) -> list[dict]:
    out: list[dict] = []
    for run in sorted(runs, key=lambda r: r["start"]):
        if out and run["start"] <= out[-1]["end"]:
            out[-1]["end"] = max(out[-1]["end"], run["end"])
        else:
            out.append(dict(run))
    return out


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """``docs`` without the documents that hold a benchmark passage.

    All columns stay.  Rows that share a ``doc_id`` go together if one of them
    is hit; rows without ``doc_id`` are kept.
    """
    hit = find_benchmark_passages(docs, benchmark, **options).where("size(hits) > 0 AND doc_id IS NOT NULL")
    return docs.alias("d").join(
        hit.select("doc_id").distinct().alias("h"), F.col("d.doc_id") == F.col("h.doc_id"), "left_anti"
    )
