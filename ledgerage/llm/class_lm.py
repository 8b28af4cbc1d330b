"""Score texts with a class-based bigram language model.

Words fall into classes, and a text's probability is the product over its
words of the class transition and the word's emission from its class (Brown
et al. 1992).  Classes come from exchange clustering: each unit moves to the
class that raises the likelihood of the training bigrams most, until few move.
The units are the most frequent words and, for all other words, their endings.
Then every other word seen :data:`OWN_CLASS` times or more joins the class that
its own neighbours in all training texts speak for; only rarer and unseen words
keep the class of their ending.

Every training word is counted.  Counts and classes of frequent words travel to
the texts as a table of bounded size; the others meet the texts' rare words in
a join.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerage.llm.frequent import most_frequent
from ledgerage.llm.text import LOWER, SPACE, span_hashes, spans, text_blocks
from ledgerage.session import materialize

# The token that closes every text.
END = np.uint64(0x454E44)
# Words whose counts are sent to every task.
TABLE_WORDS = 400_000
# Units that are clustered: frequent words, then endings of two bytes.
UNIT_WORDS = 1200
UNIT_ENDINGS = 700
CLASSES = 48
# Occurrences from which a word's own neighbours decide its class.
OWN_CLASS = 5
# Tokens summed up at a time within a task.
STRETCH = 4_000_000


def token_stream(block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes and endings of a block's words, each text closed by :data:`END`.

    The third array tells how many tokens precede each text.
    """
    data = LOWER[block.data]
    begin, end, offsets = spans(~SPACE[data], block.offsets)
    n = len(offsets) - 1
    at = np.arange(len(begin)) + np.repeat(np.arange(n), np.diff(offsets))
    tokens, endings = np.full(len(begin) + n, END), np.zeros(len(begin) + n, np.int64)
    tokens[at] = span_hashes(data, begin, end)
    endings[at] = data[end - 1].astype(np.int64) * 256 + data[np.maximum(end - 2, begin)]
    return tokens, endings, offsets + np.arange(n + 1)


def _summed(batches: Iterator[pa.RecordBatch], keys_of, names: list[str]) -> Iterator[pa.RecordBatch]:
    """Count the pairs of keys of all blocks, a long stretch of them at a time."""
    waiting: list[tuple[np.ndarray, np.ndarray]] = []

    def counted():
        keys, extra = (np.concatenate(c) for c in zip(*waiting))
        values, at = np.unique(keys, return_inverse=True)
        width = int(extra.max(initial=0)) + 1
        pairs, n = np.unique(at * width + extra, return_counts=True)
        return pa.record_batch(
            [pa.array(values[pairs // width].view(np.int64)), pa.array(pairs % width), pa.array(n)], names=names
        )

    for batch in batches:
        for block in text_blocks(batch.column(0)):
            waiting.append(keys_of(block))
            if sum(len(k) for k, _ in waiting) >= STRETCH:
                yield counted()
                waiting = []
    if waiting:
        yield counted()


def _find(values: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Index of every value in a sorted table, or -1."""
    if not len(table):
        return np.full(len(values), -1)
    at = np.searchsorted(table, values)
    at[at == len(table)] = 0
    return np.where(table[at] == values, at, -1)


@dataclasses.dataclass(frozen=True)
class Units:
    """Numbers of the clustered units: words first, endings next, one for the rest."""

    words: np.ndarray
    endings: np.ndarray

    def __len__(self) -> int:
        return len(self.words) + int(self.endings.max(initial=-1)) + 2

    def of(self, tokens: np.ndarray, endings: np.ndarray) -> np.ndarray:
        word, ending = _find(tokens, self.words), self.endings[endings]
        return np.where(word >= 0, word, np.where(ending >= 0, len(self.words) + ending, len(self) - 1))


def exchange_classes(bigrams: np.ndarray, classes: int, sweeps: int = 8) -> np.ndarray:
    """Assign units to classes so that class bigrams explain the unit bigrams best.

    ``bigrams[i, j]`` counts unit ``j`` after unit ``i``.  Units start in
    turn by frequency; each sweep moves every unit to its best class.
    """
    log = lambda x: x * np.log(np.maximum(x, 1))
    size = bigrams.sum(axis=0)
    order = np.argsort(-size, kind="stable")
    of = np.empty(len(size), dtype=np.int64)
    of[order] = np.arange(len(size)) % classes
    member = np.eye(classes)[of]
    pair = member.T @ bigrams @ member
    total = member.T @ size
    for _ in range(sweeps):
        moved = 0
        for u in order:
            old, own = of[u], float(bigrams[u, u])
            after = np.bincount(of, bigrams[u], classes)
            before = np.bincount(of, bigrams[:, u], classes)
            after[old] -= own
            before[old] -= own
            pair[old] -= after
            pair[:, old] -= before
            pair[old, old] -= own
            total[old] -= size[u]
            # Change of the likelihood if the unit joined each class.
            joined = log(pair + after).sum(axis=1) - log(pair).sum(axis=1)
            joined += log(pair + before[:, None]).sum(axis=0) - log(pair).sum(axis=0)
            corner = np.diag(pair)
            joined += log(corner + after + before + own) + log(corner) - log(corner + after) - log(corner + before)
            joined -= 2 * (log(total + size[u]) - log(total))
            new = int(joined.argmax())
            pair[new] += after
            pair[:, new] += before
            pair[new, new] += own
            total[new] += size[u]
            of[u] = new
            moved += new != old
        if moved <= len(size) // 200:
            break
    return of


def unseen_words(once: np.ndarray, twice: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Occurrences to reserve for all unseen words of an ending, and for one of them.

    Text holds as many unseen words as the training texts held words seen
    once (Good-Turing).  They share that among the number of unseen words that
    the words seen once and twice point to (Chao 1984), so one unseen word
    never outweighs a word seen once.
    """
    reserved = once + 0.5
    return reserved, reserved / np.maximum(reserved, once * (once - 1) / (2 * (twice + 1)))


@dataclasses.dataclass(frozen=True)
class Vocabulary:
    """What a task needs to look words up; logarithms are to base 10."""

    units: Units
    classes: np.ndarray
    unseen: np.ndarray
    reserved: np.ndarray
    table: np.ndarray
    counts: np.ndarray
    kinds: np.ndarray
    tokens: int
    types: int


def _coded(batches: Iterator[pa.RecordBatch], shared) -> Iterator[pa.RecordBatch]:
    """Every text as a string of classes, with its words' weights summed up.

    Words outside the table count as unseen here; they are listed with their
    places and weights, so that they can be put right.
    """
    v: Vocabulary = shared.value
    for batch in batches:
        totals, kinds, rare, places, shares, lefts = [np.zeros((4, 0))], [], [], [], [], []
        for block in text_blocks(batch.column(4)):
            tokens, endings, first = token_stream(block)
            unit, at = v.units.of(tokens, endings), _find(tokens, v.table)
            count = np.where(at >= 0, v.counts[at] if len(v.counts) else 0, 0)
            kinds.append(np.where(at >= 0, v.kinds[at] if len(v.kinds) else 0, v.classes[unit]).astype(np.uint8))
            weight = np.where(at >= 0, np.log10(np.maximum(count, 1)), v.unseen[unit])
            base = np.log10((count + 1) / (v.tokens + v.types + 1))
            totals.append(np.stack([
                np.diff(first), *(np.add.reduceat(x, first[:-1]) for x in (at >= 0, base, weight))
            ]) if len(tokens) else np.zeros((4, len(first) - 1)))
            left = np.flatnonzero(at < 0)
            lefts.append(np.diff(np.searchsorted(left, first)))
            rare.append(tokens[left].view(np.int64))
            places.append(left - np.repeat(first[:-1], lefts[-1]))
            shares.append(v.unseen[unit[left]])
        if not kinds:
            continue
        n, known, base, weight = np.concatenate(totals, axis=1)
        listed = pa.array(np.append(0, np.cumsum(np.concatenate(lefts))).astype(np.int32))
        yield pa.record_batch([
            *batch.columns[:4], pa.array(n.astype(np.int64)), pa.array(known.astype(np.int64)), pa.array(base), pa.array(weight),
            _strings(np.concatenate(kinds), n),
            *(pa.ListArray.from_arrays(listed, pa.array(np.concatenate(x))) for x in (rare, places, shares)),
        ], names=["doc_id", "doc", "row", "training", "n_tokens", "n_known", "base_score", "weight", "kinds",
                  "rare", "places", "shares"])


def _strings(data: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Cut bytes into binary values of the given lengths."""
    offsets = np.append(0, np.cumsum(lengths)).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(lengths), [None, pa.py_buffer(offsets), pa.py_buffer(data)])


def _bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a binary column, and where each value begins and ends."""
    column = column.cast(pa.binary())
    offsets = np.frombuffer(column.buffers()[1], np.int32)[column.offset:column.offset + len(column) + 1]
    return np.frombuffer(column.buffers()[2], np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def _put_right(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Write the classes found in the join into the strings of classes."""
    for batch in batches:
        if not batch.num_rows:
            continue
        *others, kinds, places, found = batch.columns
        data, offsets = _bytes(kinds)
        data = data.copy()
        at = np.repeat(offsets[:-1], places.value_lengths().to_numpy()) + places.flatten().to_numpy()
        data[at] = found.flatten().to_numpy()
        yield pa.record_batch([*others, _strings(data, np.diff(offsets))], names=batch.schema.names[:-2])


def _class_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each class follows each other one."""
    n = np.zeros(CLASSES * CLASSES, np.int64)
    for batch in batches:
        if batch.num_rows:
            kinds = _bytes(batch.column(0))[0].astype(np.int64)
            # All texts close alike, so the last one's end also stands before the first.
            n += np.bincount(np.roll(kinds, 1) * CLASSES + kinds, minlength=len(n))
    yield pa.record_batch([pa.array(np.arange(len(n))), pa.array(n)], names=["pair", "n"])


def _scored(batches: Iterator[pa.RecordBatch], step: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Add the class transitions to the weights of every text's words."""
    for batch in batches:
        if batch.num_rows:
            *others, weight, kinds = batch.columns
            data, offsets = _bytes(kinds)
            score = weight.to_numpy() + np.add.reduceat(step[np.roll(data, 1), data], offsets[:-1])
            yield pa.record_batch([*others, pa.array(score)], names=[*batch.schema.names[:-2], "score"])


def _best_classes(batches: Iterator[pa.RecordBatch], gains: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The class of every word under which its neighbours are likeliest."""
    for batch in batches:
        word, sides, n = batch.columns
        beside = np.zeros((len(word), len(gains)))
        beside[np.repeat(np.arange(len(word)), sides.value_lengths().to_numpy()), sides.flatten().to_numpy()] = n.flatten().to_numpy()
        yield pa.record_batch([word, pa.array((beside @ gains).argmax(axis=1))], names=["word", "kind"])


def _transitions(pair: np.ndarray) -> np.ndarray:
    """Smoothed probabilities of each class after each other one."""
    share = (pair.sum(axis=0) + 1) / (pair.sum() + CLASSES)
    return (pair + 10 * share) / (pair.sum(axis=1, keepdims=True) + 10)


def learn_words(training: DataFrame) -> tuple[Vocabulary, DataFrame]:
    """The vocabulary of all texts in ``training``, and every word's count and class.

    The class is missing where the word's ending decides it.
    """
    spark = training.sparkSession
    counts = materialize(training.select("text").mapInArrow(
        lambda batches: _summed(batches, lambda b: token_stream(b)[:2], ["word", "ending", "n"]),
        "word bigint, ending bigint, n bigint",
    ).groupBy("word").agg(F.min("ending").alias("ending"), F.sum("n").alias("n")), "word_counts")
    total = counts.agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("types")).first()
    table, table_counts = most_frequent(counts, "word", TABLE_WORDS)
    top = np.sort(np.append(table[np.argsort(-table_counts, kind="stable")][:UNIT_WORDS], END))
    words = np.unique(top)

    others = counts.join(
        F.broadcast(spark.createDataFrame([(int(w),) for w in words.view(np.int64)], "word bigint")), "word", "left_anti"
    ).groupBy("ending").agg(
        F.sum("n").alias("n"), F.count_if(F.col("n") == 1).alias("once"), F.count_if(F.col("n") == 2).alias("twice"),
    ).orderBy(F.desc("n"), "ending").toArrow()
    number, n, once, twice = (others.column(c).to_numpy() for c in ("ending", "n", "once", "twice"))
    endings = np.full(1 << 16, -1)
    endings[number[:UNIT_ENDINGS]] = np.arange(min(len(number), UNIT_ENDINGS))
    units = Units(words, endings)

    size = len(units)
    shared = spark.sparkContext.broadcast(units)

    def bigrams(block):
        tokens, ends, _ = token_stream(block)
        unit = shared.value.of(tokens, ends)
        opening = shared.value.of(np.array([END]), np.array([0]))
        pairs = np.append(opening, unit[:-1]) * size + unit
        return pairs, np.zeros(len(pairs), np.int64)

    found = training.select("text").mapInArrow(
        lambda batches: _summed(batches, bigrams, ["pair", "none", "n"]), "pair bigint, none bigint, n bigint"
    ).groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    # Units are bounded in number, and so is this matrix.
    matrix = np.zeros(size * size)
    matrix[found.column("pair").to_numpy()] = found.column("n").to_numpy()
    matrix = matrix.reshape(size, size)
    classes = exchange_classes(matrix, CLASSES)

    # What one neighbour of each class, before or after a word, says for each class of the word.
    member = np.eye(CLASSES)[classes]
    pair = member.T @ matrix @ member
    follows = np.log(_transitions(pair))
    gains = np.concatenate([follows - np.log(pair.sum(axis=0) + 1), follows.T])
    grouped = spark.sparkContext.broadcast((units, classes))

    def neighbours(block):
        units, classes = grouped.value
        tokens, ends, _ = token_stream(block)
        unit = units.of(tokens, ends)
        kind = classes[unit]
        # A text's end is a clustered unit itself, so every word here has a token after it.
        at = np.flatnonzero(unit >= len(units.words))
        return np.tile(tokens[at], 2), np.append(np.roll(kind, 1)[at], CLASSES + kind[(at + 1) % max(len(kind), 1)])

    beside = training.select("text").mapInArrow(
        lambda batches: _summed(batches, neighbours, ["word", "side", "n"]), "word bigint, side bigint, n bigint"
    ).groupBy("word", "side").agg(F.sum("n").alias("n")).groupBy("word").agg(
        F.collect_list(F.struct("side", "n")).alias("beside"), F.sum("n").alias("both"),
    ).where(F.col("both") >= 2 * OWN_CLASS).select("word", "beside.side", "beside.n")
    own = beside.mapInArrow(lambda batches: _best_classes(batches, gains), "word bigint, kind bigint")
    clustered = spark.createDataFrame(
        [(int(w), int(k)) for w, k in zip(words.view(np.int64), classes)], "word bigint, kind bigint"
    )
    known = materialize(counts.join(own.unionByName(clustered), "word", "left")
                        .select("word", "ending", "n", "kind"), "word_classes")
    kinds = np.zeros(0, np.int64)
    if len(table):
        # Words too rare for a class of their own get their ending's.
        frequent = known.where(F.col("n") >= int(table_counts.min())) \
            .select("word", "ending", F.coalesce("kind", F.lit(-1)).alias("kind")).toArrow()
        order = np.argsort(frequent.column("word").to_numpy().view(np.uint64))
        kinds, ends = (frequent.column(c).to_numpy()[order] for c in ("kind", "ending"))
        kinds = np.where(kinds >= 0, kinds, classes[units.of(table, ends)])

    at = np.where(endings[number] >= 0, len(words) + endings[number], size - 1)
    reserved, unseen = unseen_words(*(np.bincount(at, x, size) for x in (once, twice)))
    reserved[:len(words)] = 0
    return Vocabulary(
        units, classes, np.log10(unseen), np.bincount(classes, reserved, CLASSES), table, table_counts, kinds,
        int(total["n"] or 0), int(total["types"]),
    ), known


def score_texts(docs: DataFrame, training: Column) -> DataFrame:
    """Log-probabilities of every text under the class model and a unigram model.

    Rows where ``training`` holds are learnt from.  Tokens are runs of
    anything but ASCII white space, A-Z lower-cased, and one end per text.
    Returns ``doc_id, n_tokens, n_known, train_tokens, base_score, score``:
    known tokens occur in the training texts, ``base_score`` is the add-one
    unigram model's, ``score`` the class model's, both to base 10.

    One row per input row.  Missing and empty texts are just their end, and
    repeated rows count and score alike; without training texts nothing is
    known; an empty table gives no rows; other columns are ignored.
    """
    named = docs.select(
        "doc_id", F.coalesce(F.col("doc_id").cast("bigint"), F.lit(0)).alias("doc"),
        F.xxhash64("doc_id", "text").alias("row"), F.coalesce(training, F.lit(False)).alias("training"), "text",
    )
    words, known = learn_words(named.where("training"))
    shared = docs.sparkSession.sparkContext.broadcast(words)
    kind = docs.schema["doc_id"].dataType.simpleString()
    figures = f"doc_id {kind}, training boolean, n_tokens bigint, n_known bigint, base_score double"
    coded = materialize(named.mapInArrow(
        lambda batches: _coded(batches, shared),
        f"doc_id {kind}, doc bigint, row bigint, training boolean, n_tokens bigint, n_known bigint, base_score double, "
        "weight double, kinds binary, rare array<bigint>, places array<bigint>, shares array<double>",
    ), "text_classes")
    # Words outside the table were taken as unseen; those that were seen after all are put right.
    rare = coded.dropDuplicates(["doc", "row"]).select("doc", "row", F.inline(F.arrays_zip("rare", "places", "shares"))) \
        .withColumnRenamed("rare", "word")
    right = rare.join(known, "word").groupBy("doc", "row").agg(
        F.count(F.lit(1)).alias("known"), F.sum(F.log10(F.col("n") + 1)).alias("base"),
        F.sum(F.log10("n") - F.col("shares")).alias("more"),
        F.collect_list(F.when(F.col("kind").isNotNull(), F.struct("places", "kind"))).alias("found"),
    )
    none = F.array().cast("array<bigint>")
    texts = materialize(coded.drop("rare", "places", "shares").join(right, ["doc", "row"], "left").select(
        "doc_id", "training", "n_tokens", (F.col("n_known") + F.coalesce("known", F.lit(0))).alias("n_known"),
        (F.col("base_score") + F.coalesce("base", F.lit(0.0))).alias("base_score"),
        (F.col("weight") + F.coalesce("more", F.lit(0.0))).alias("weight"), "kinds",
        F.coalesce("found.places", none).alias("places"), F.coalesce("found.kind", none).alias("found"),
    ).mapInArrow(_put_right, f"{figures}, weight double, kinds binary"), "text_scores")

    found = texts.where("training").select("kinds").mapInArrow(_class_pairs, "pair bigint, n bigint") \
        .groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    pair = np.zeros(CLASSES * CLASSES)
    pair[found.column("pair").to_numpy()] = found.column("n").to_numpy()
    pair = pair.reshape(CLASSES, CLASSES)
    # A word's share of its class is its count among those of all members, seen or not.
    step = np.log10(_transitions(pair)) - np.log10(np.maximum(pair.sum(axis=0) + words.reserved, 0.5))
    return texts.mapInArrow(lambda batches: _scored(batches, step), f"{figures}, score double").select(
        "doc_id", "n_tokens", "n_known", F.lit(words.tokens).cast("bigint").alias("train_tokens"), "base_score", "score"
    )
