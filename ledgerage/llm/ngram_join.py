"""Group near-duplicate documents with an exact n-gram Jaccard join.

Two documents are linked when their sets of word shingles overlap enough.
Finding links is a T-occurrence search: a partner must appear in at least T of
the document's inverted lists (shingle to documents).  As in DivideSkip, only
the short lists, those of a document's rarest shingles, are built and merged;
just so many are left out that a partner cannot hide in them.  The long lists
are never built: a candidate's own sorted shingles are binary-probed instead.

Copies and close variants would meet in every list, so links are looked for
in two steps.  First every document is tried against one partner, the first
document of the list most of its shingles lead to, which connects most of a
group with one comparison a member.  Then only lists that still span several
groups are merged, and only pairs from different groups are compared.  No link
between groups is lost, and no group is ever expanded into its pairs.
"""

from __future__ import annotations

import heapq
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from ledgerage.llm.frequent import most_frequent
from ledgerage.llm.text import LOWER, SPACE, ngram_hashes, span_hashes, spans, text_blocks
from ledgerage.operators.graph import connected_components
from ledgerage.session import materialize

# Shingles known to be frequent, so that they come last in every document's
# order.  The table only steers which lists are short; links never depend on it.
FREQUENT = 200_000
# Shingles counted at a time within a task.
COUNTED = 4_000_000
# Bits of a document's sketch, a power of two and at least 64.
SKETCH_BITS = 256
# Members of an inverted list merged in one task; longer lists are split.
LIST_PART = 10_000
# Members compared with one copy of their center's set.
GROUP_PART = 1_000
# Candidate pairs sent to every executor at most; more are joined.
BROADCAST_PAIRS = 500_000

DELIVERED = pa.schema([
    ("center", pa.int64()), ("part", pa.int32()), ("member", pa.int32()), ("doc_id", pa.int64()), ("shingles", pa.binary()),
])


def shingle_sets(column: pa.Array, n: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of every text."""
    for block in text_blocks(column):
        data = LOWER[block.data]
        begin, end, offsets = spans(~SPACE[data], block.offsets)
        words = span_hashes(data, begin, end)
        grams = ngram_hashes(words, n)
        for a, b in zip(offsets, offsets[1:]):
            # Fewer than n words are one shingle, none are no shingle.
            yield np.unique(grams[a:b - n + 1]) if b - a >= n else ngram_hashes(words[a:b], b - a) if b > a else grams[:0]


def _frequent(batches: Iterator[pa.RecordBatch], n: int) -> Iterator[pa.RecordBatch]:
    """Shingles that several documents of the same stretch of a task hold."""
    waiting: list[np.ndarray] = []

    def counted():
        shingles, counts = np.unique(np.concatenate(waiting), return_counts=True)
        many = counts >= 3
        return pa.record_batch(
            [pa.array(shingles[many].view(np.int64)), pa.array(counts[many])], names=["shingle", "n"]
        )

    for batch in batches:
        for shingles in shingle_sets(batch.column(0), n):
            waiting.append(shingles)
            if len(waiting) % 256 == 0 and sum(map(len, waiting)) >= COUNTED:
                yield counted()
                waiting = []
    if waiting:
        yield counted()


def _required(n: int, percent: int) -> int:
    """Shingles that a set of ``n`` must share with any partner."""
    return -(-percent * n // 100)


def _short_overlap(a: int, b: int, percent: int) -> int:
    """Short lists that partners of these sizes must share: T less the long ones.

    Of two documents, the one whose short lists end first in the common order
    shares everything up to there in short lists, and the rest is long ones.
    """
    return -(-percent * (a + b) // (100 + percent)) - max(_required(a, percent), _required(b, percent)) + 1


def _sketch(shingles: np.ndarray) -> np.ndarray | None:
    """One bit per range of hashes: whether an odd number of shingles falls into it.

    Sketches of long documents would all differ in half of their bits, which
    tells nothing, so those have none; nor have documents without shingles.
    """
    if not 0 < len(shingles) <= 2 * SKETCH_BITS:
        return None
    ranges = shingles >> np.uint64(65 - SKETCH_BITS.bit_length())
    return np.packbits(np.bincount(ranges.astype(np.int64), minlength=SKETCH_BITS) & 1).view(np.int64)


def _possible_partners(percent: int) -> str:
    """SQL: the ``members`` of a list that a document may link with, from other groups only.

    Partners are of similar size.  Every bit in which two sketches differ
    stands for a shingle that only one of the sets has.
    """
    differing = " + ".join(f"bit_count(sketch[{i}] ^ m.sketch[{i}])" for i in range(SKETCH_BITS // 64))
    return f"""transform(filter(members, m -> m.label <> label
        AND {percent} * greatest(size, m.size) <= 100 * least(size, m.size)
        AND coalesce(({differing}) * {100 + percent} <= (size + m.size) * {100 - percent}, true)
    ), m -> struct(m.doc_id, m.size))"""


def _short_lists(batches: Iterator[pa.RecordBatch], n: int, percent: int, frequent) -> Iterator[pa.RecordBatch]:
    """Size, digest, sketch and rarest shingles of every document."""
    common, rank = frequent.value
    for batch in batches:
        sizes, digests, sketches, rarest = [], [], [], []
        for shingles in shingle_sets(batch.column(1), n):
            size = len(shingles)
            sizes.append(size)
            digests.append(xxhash.xxh3_128_digest(shingles.tobytes()) if size else None)
            sketches.append(_sketch(shingles))
            if size and len(common):
                at = np.searchsorted(common, shingles)
                at[at == len(common)] = 0
                seen = np.where(common[at] == shingles, rank[at], 0)
                if seen.any():
                    shingles = shingles[np.argsort(seen, kind="stable")]
            rarest.append(shingles[:size - _required(size, percent) + 1 if size else 0].view(np.int64))
        yield pa.record_batch([
            batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
            pa.array(sketches, pa.list_(pa.int64())), pa.array(rarest, pa.list_(pa.int64())),
        ], names=["doc_id", "size", "digest", "sketch", "rarest"])


def _shared_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of lists with two documents or more, each with the first document met.

    Rows come sorted by shingle and document.  A list may go on in another
    task, so the first and last row of a range are always kept.
    """
    shingle, doc_id = np.zeros(0, np.int64), np.zeros(0, np.int64)
    before, head = None, 0

    def shared(end: int, after: int | None):
        same = shingle[1:end] == shingle[:end - 1]
        opens = np.append([before != shingle[0]], ~same)
        start = np.maximum.accumulate(np.where(opens, np.arange(end), -1))
        heads = np.where(start < 0, head, doc_id[start])
        closes = np.append(~same, [after is not None and after != shingle[end - 1]])
        keep = ~(opens & closes)
        keep[0] |= before is None
        return heads, pa.record_batch(
            [pa.array(c[:end][keep]) for c in (shingle, doc_id, heads)], names=["shingle", "doc_id", "head"]
        )

    for batch in batches:
        new = [column.to_numpy() for column in batch.columns]
        shingle, doc_id = np.append(shingle, new[0]), np.append(doc_id, new[1])
        if len(shingle) > 1:
            end = len(shingle) - 1
            heads, rows = shared(end, shingle[end])
            before, head = shingle[end - 1], heads[-1]
            shingle, doc_id = shingle[end:], doc_id[end:]
            yield rows
    if len(shingle):
        yield shared(1, None)[1]


def _merge_lists(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Heap-merge the short lists of each document; keep partners that enough of them hold.

    Rows come sorted by document and part, one per list.
    """
    def rows():
        for batch in batches:
            yield from batch.to_pylist()

    pairs: list[tuple[int, int]] = []
    for _, lists in itertools.groupby(rows(), key=lambda r: (r["doc_id"], r["part"])):
        lists = list(lists)
        doc_id, size = lists[0]["doc_id"], lists[0]["size"]
        members = heapq.merge(*([(m["doc_id"], m["size"]) for m in r["members"]] for r in lists))
        for (other, other_size), same in itertools.groupby(members):
            if sum(1 for _ in same) >= _short_overlap(size, other_size, percent):
                pairs.append((max(doc_id, other), min(doc_id, other)))
        if len(pairs) >= 100_000:
            yield _pairs(pairs)
            pairs = []
    yield _pairs(pairs)


def _pairs(pairs: list[tuple[int, int]]) -> pa.RecordBatch:
    ids = np.array(pairs, dtype=np.int64).reshape(-1, 2)
    return pa.record_batch([pa.array(ids[:, 0]), pa.array(ids[:, 1])], names=["src", "dst"])


def _overlaps(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Binary-probe one sorted set in the other."""
    at = np.searchsorted(a, b)
    at[at == len(a)] = 0
    shared = int((a[at] == b).sum())
    return 100 * shared >= percent * (len(a) + len(b) - shared)


def _deliver(batches: Iterator[pa.RecordBatch], n: int) -> Iterator[pa.RecordBatch]:
    """Send every set to the groups that its document is compared in."""
    for batch in batches:
        rows = [
            (visit["center"], visit["part"], visit["member"], doc_id, shingles.tobytes())
            for doc_id, visits, shingles in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist(), shingle_sets(batch.column(1), n))
            for visit in visits
        ]
        if rows:
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows), DELIVERED)], schema=DELIVERED)


def _compare(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Hold each center's set and probe the members that follow it."""
    center, key = np.zeros(0, np.uint64), None
    for batch in batches:
        links = []
        for group, part, member, doc_id, shingles in zip(*[c.to_pylist() for c in batch.columns]):
            shingles = np.frombuffer(shingles, dtype=np.uint64)
            if key != (group, part):
                key, center = (group, part), shingles
            elif member and _overlaps(center, shingles, percent):
                links.append((doc_id, group))
        yield _pairs(links)


def _links(pairs: DataFrame, docs: DataFrame, n: int, percent: int) -> DataFrame:
    """The pairs ``src, dst`` whose full sets overlap enough.

    Each ``dst`` is the center of a group.  Its set is sent to the group once,
    or once per part of a large group, and every member's set passes by it.
    """
    pairs = materialize(pairs, "ngram_pairs")
    centers = pairs.groupBy("dst").agg((1 + F.floor(F.count(F.lit(1)) / GROUP_PART)).cast("int").alias("parts"))
    members = pairs.join(centers, "dst").select(
        F.col("src").alias("doc_id"), F.col("dst").alias("center"),
        F.pmod(F.xxhash64("src"), F.col("parts")).cast("int").alias("part"), F.lit(1).alias("member"),
    )
    visits = members.unionByName(centers.select(
        F.col("dst").alias("doc_id"), F.col("dst").alias("center"),
        F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.lit(0).alias("member"),
    )).groupBy("doc_id").agg(F.collect_list(F.struct("center", "part", "member")).alias("visits"))
    # Only texts of candidates are needed.  A short list of ids goes to the
    # texts; a long one meets them in a join.
    visits = F.broadcast(visits) if pairs.count() <= BROADCAST_PAIRS else visits
    sets = docs.join(visits, "doc_id").select("doc_id", "text", "visits").mapInArrow(
        lambda batches: _deliver(batches, n), from_arrow_schema(DELIVERED)
    )
    return materialize(
        sets.repartition("center", "part").sortWithinPartitions("center", "part", "member")
        .mapInArrow(lambda batches: _compare(batches, percent), "src bigint, dst bigint"), "ngram_links",
    )


def group_similar(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of ``percent`` or more.

    Words are runs of anything but ASCII white space, A-Z lower-cased; a
    document's set holds its distinct runs of ``n`` words, or all its words as
    one if there are fewer.  Returns ``doc_id, n_shingles, component_id``, the
    smallest ``doc_id`` that links lead to, and one row per input row.

    Missing and empty texts have no shingles and link with nothing, a row
    without ``doc_id`` has no component, and rows that share a ``doc_id`` are
    the same document, the first of them compared.  An empty table gives no
    rows; other columns are ignored.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("bigint"), "text")
    counts = materialize(
        docs.select("text").mapInArrow(lambda batches: _frequent(batches, n), "shingle bigint, n bigint")
        .groupBy("shingle").agg(F.sum("n").alias("n")), "ngram_counts",
    )
    frequent = spark.sparkContext.broadcast(most_frequent(counts, "shingle", FREQUENT))
    sets = materialize(docs.mapInArrow(
        lambda batches: _short_lists(batches, n, percent, frequent),
        "doc_id bigint, size bigint, digest binary, sketch array<bigint>, rarest array<bigint>",
    ), "ngram_short_lists")

    named = sets.where("doc_id IS NOT NULL AND size > 0")
    originals = named.groupBy("digest").agg(F.min("doc_id").alias("dst"), F.count(F.lit(1)).alias("n")).where("n > 1")
    copies = materialize(
        named.select("doc_id", "digest").join(originals, "digest").select(F.col("doc_id").alias("src"), "dst"), "ngram_copies"
    )

    # Sorting by shingle and document cuts even a very long list into ranges.
    postings = named.select(F.explode("rarest").alias("shingle"), "doc_id")
    lists = postings.repartitionByRange("shingle", "doc_id").sortWithinPartitions("shingle", "doc_id") \
        .mapInArrow(_shared_lists, "shingle bigint, doc_id bigint, head bigint")
    later_copies = copies.where("src > dst").select(F.col("src").alias("doc_id")).distinct()
    shared = materialize(lists.join(later_copies, "doc_id", "left_anti"), "ngram_lists")

    # One comparison for every document: the head most of its lists agree on.
    # Heads met too seldom to be partners are left to the exact search below.
    sizes = named.groupBy("doc_id").agg(F.max("size").alias("size"))
    heads = shared.where("doc_id > head").groupBy("doc_id", "head").count().join(sizes, "doc_id").where(
        F.col("count") * (100 + percent) * 100 >= F.col("size") * percent * (100 - percent)
    )
    tried = heads.groupBy(F.col("doc_id").alias("src")).agg(F.max_by("head", F.struct("count", -F.col("head"))).alias("dst"))
    links = _links(tried, docs, n, percent)

    labels = connected_components(links.unionByName(copies))
    grouped = shared.join(labels.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "shingle", "doc_id", F.coalesce("label", "doc_id").alias("label")
    )
    sketches = named.groupBy("doc_id").agg(F.max(F.struct("size", "sketch")).alias("s")).select("doc_id", "s.*")
    spanning = grouped.groupBy("shingle").agg(
        F.min("label").alias("main"), F.max("label").alias("other"), F.count(F.lit(1)).alias("n")
    ).where("main < other")
    open_lists = materialize(
        grouped.join(spanning.select("shingle", "main", "n"), "shingle").join(sketches, "doc_id"), "ngram_open_lists"
    )
    parts = 1 + (open_lists.agg(F.max("n")).first()[0] or 0) // LIST_PART
    part = F.pmod(F.xxhash64("doc_id"), F.lit(parts))
    members = open_lists.groupBy("shingle", part.alias("part")).agg(
        F.sort_array(F.collect_list(F.struct("doc_id", "size", "label", "sketch"))).alias("members")
    )
    searches = open_lists.where("label <> main").select("shingle", "doc_id", "size", "label", "sketch").join(members, "shingle")
    # Members that can't be partners stay behind; the others travel to the document.
    found = searches.select("doc_id", "part", "size", F.expr(_possible_partners(percent)).alias("members")) \
        .repartition("doc_id", "part") \
        .sortWithinPartitions("doc_id", "part").mapInArrow(
            lambda batches: _merge_lists(batches, percent), "src bigint, dst bigint"
        ).distinct()
    links = links.unionByName(_links(found, docs, n, percent)).unionByName(copies)

    labels = connected_components(links)
    return sets.alias("s").join(labels.alias("l"), F.col("s.doc_id") == F.col("l.node"), "left").select(
        "s.doc_id", F.col("s.size").alias("n_shingles"), F.coalesce("l.label", "s.doc_id").alias("component_id")
    )


def keep_one_of_each(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with one document of every group, the one with the smallest ``doc_id``.

    All columns stay.  Rows without ``doc_id`` are kept.
    """
    others = group_similar(docs, **options).where("doc_id <> component_id").select("doc_id").distinct()
    return docs.alias("d").join(others.alias("o"), F.col("d.doc_id") == F.col("o.doc_id"), "left_anti")
