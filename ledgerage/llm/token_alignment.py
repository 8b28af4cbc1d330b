"""Align the tokens of two tokenizers over a corpus.

Both tokenizers cut the same bytes.  Where both cut at once, a group ends, and
two tokens are linked if their byte ranges overlap.  Most groups hold one token
of either side, with the same bytes.  For these an array from each id of the
first vocabulary to the id with the same bytes in the second says everything,
so every task counts them in a vector as long as the vocabulary.  Only links of
the other groups are counted as pairs of ids, which Spark shuffles.
"""

from __future__ import annotations

import dataclasses
import functools
import hashlib
import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from ledgerage.llm.frequent import most_frequent
from ledgerage.llm.text import per_document, text_blocks
from ledgerage.llm.token_counts import PRE_TOKEN, UNSETTLED, byte_symbols
from ledgerage.session import materialize

# Pair counts that every task holds; links of rarer pairs meet theirs in a join.
TABLE_PAIRS = 1_000_000
# Documents whose links are looked up at once.
ROWS = 200

ALIGNED = pa.schema([
    ("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()), ("n_links", pa.int64()), ("groups_sha256", pa.string()),
    ("exact", pa.list_(pa.int32())), ("pairs", pa.list_(pa.int64())), ("totals", pa.list_(pa.int64())),
])


@dataclasses.dataclass(frozen=True)
class Alignment:
    """Figures per document, and how often each pair of ids is linked in the corpus."""

    documents: DataFrame
    pairs: DataFrame


class Tokenizers:
    """Both tokenizers, the bytes of their tokens and the map between equal ones."""

    def __init__(self, tokenizer_json: str, piece_model: bytes):
        import sentencepiece
        import tiktoken
        from tokenizers import Tokenizer

        spec, symbols = json.loads(tokenizer_json), byte_symbols()
        added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ranks = {
            bytes(symbols[c] for c in entry): number
            for entry, number in spec["model"]["vocab"].items() if entry not in added
        }
        self.library = Tokenizer.from_str(tokenizer_json)
        self.library.encode_special_tokens = True
        self.quick = tiktoken.Encoding("quick", pat_str=PRE_TOKEN, mergeable_ranks=ranks, special_tokens={})
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=piece_model)

        self.bytes_a = [b""] * (max([*ranks.values(), *added.values()]) + 1)
        for token, number in ranks.items():
            self.bytes_a[number] = token
        self.bytes_b = [self._piece_bytes(i) for i in range(self.pieces.get_piece_size())]
        self.length_a, self.length_b = (np.array(list(map(len, v))) for v in (self.bytes_a, self.bytes_b))
        by_bytes = {token: i for i, token in reversed(list(enumerate(self.bytes_b)))}
        self.same = np.array([by_bytes.get(token, -1) if token else -1 for token in self.bytes_a])

        # Every id in decimal, followed by each of the marks that can come after it.
        a, b = range(len(self.bytes_a)), range(len(self.bytes_b))
        self.written = [f"{i}{mark}".encode() for ids, mark in ((a, ","), (a, "|"), (b, ","), (b, ";")) for i in ids]

    def _piece_bytes(self, number: int) -> bytes:
        piece = self.pieces.id_to_piece(number)
        return bytes([int(piece[3:5], 16)]) if self.pieces.is_byte(number) else piece.replace("▁", " ").encode()

    @staticmethod
    def _joined(table: list[bytes], ids: list[int]) -> bytes:
        return b"".join(map(table.__getitem__, ids))

    def encode(self, texts: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
        """Ids of both tokenizers for every text; none where one loses or changes bytes."""
        out = []
        for text, b in zip(texts, self.pieces.encode(texts, num_threads=1)):
            spaced = " " + text
            data = spaced.encode()
            if UNSETTLED.search(text):
                a = self.library.encode(spaced, add_special_tokens=False).ids
                whole = self._joined(self.bytes_a, a) == data
            else:
                # Every byte has a token of its own, so none is ever lost here.
                a, whole = self.quick.encode_ordinary(spaced), True
            whole = text and whole and self._joined(self.bytes_b, b) == data
            out.append((np.array(a, np.int64), np.array(b, np.int64)) if whole else (np.zeros(0, np.int64),) * 2)
        return out


@dataclasses.dataclass(frozen=True)
class Links:
    """Linked tokens of several texts, in order.

    Link ``i`` joins token ``a[i]`` of the first tokenizer's sequence to token
    ``b[i]`` of the second's.  ``closes`` marks links that end a group.
    """

    a: np.ndarray
    b: np.ndarray
    closes: np.ndarray

    @staticmethod
    def between(length_a: np.ndarray, length_b: np.ndarray) -> Links:
        """Links between two sequences of tokens that cover the same bytes.

        Each stretch between neighbouring cuts, of either side, lies in one
        token of each side, and each pair that overlaps has one such stretch.
        """
        cuts = np.zeros((2, int(length_a.sum())), dtype=bool)
        cuts[0, np.cumsum(length_a) - 1] = True
        cuts[1, np.cumsum(length_b) - 1] = True
        stretch = np.flatnonzero(cuts[0] | cuts[1])
        ends = cuts[:, stretch]
        a, b = np.cumsum(ends, axis=1) - ends
        return Links(a, b, ends[0] & ends[1])

    @property
    def alone(self) -> np.ndarray:
        """Links that are a whole group: one token of either side."""
        return self.closes & np.append(True, self.closes[:-1])


def written_groups(known: Tokenizers, a: np.ndarray, b: np.ndarray, links: Links) -> tuple[list[bytes], np.ndarray]:
    """Pieces of ``a1,a2|b1;a3|b2,b3`` in order, and the first place of each group in them."""
    last = np.flatnonzero(links.closes)
    end_a, end_b = links.a[last] + 1, links.b[last] + 1
    size_a, size_b = np.diff(end_a, prepend=0), np.diff(end_b, prepend=0)
    order = np.zeros(len(a) + len(b), dtype=np.int64)
    code_a, code_b = a.copy(), b + 2 * len(known.bytes_a)
    code_a[end_a - 1] += len(known.bytes_a)
    code_b[end_b - 1] += len(known.bytes_b)
    order[np.arange(len(a)) + np.repeat(end_b - size_b, size_a)] = code_a
    order[np.arange(len(b)) + np.repeat(end_a, size_b)] = code_b
    return list(map(known.written.__getitem__, order.tolist())), np.append(0, end_a + end_b)


def _lists(values: np.ndarray, sizes: np.ndarray, kind: pa.DataType) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)), pa.int32()), pa.array(values, kind))


@functools.lru_cache(maxsize=1)
def _tokenizers(shared) -> Tokenizers:
    return Tokenizers(*shared.value)


def _align(batches: Iterator[pa.RecordBatch], shared, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """A row per document; the last row of a task holds its vector of exact groups."""
    known = _tokenizers(shared)
    totals = np.zeros(len(known.bytes_a), dtype=np.int64)
    for batch in batches:
        for block in text_blocks(batch.column(1)):
            rows = slice(block.first, block.last)
            encoded = known.encode([text or "" for text in batch.column(1)[rows].to_pylist()])
            a, b = (np.concatenate(side) for side in zip(*encoded))
            n_a, n_b = (np.array(list(map(len, side))) for side in zip(*encoded))
            links = Links.between(known.length_a[a], known.length_b[b])
            id_a, id_b = a[links.a], b[links.b]
            exact = links.alone & (known.same[id_a] == id_b)
            totals += np.bincount(id_a[exact], minlength=len(totals))

            # Texts end where a group ends, so sums over links split at their tokens.
            of_text = np.searchsorted(links.a, np.append(0, np.cumsum(n_a)))
            written, first = written_groups(known, a, b, links)
            n_groups = per_document(links.closes, of_text)
            border = first[np.append(0, np.cumsum(n_groups))]
            digests = [
                hashlib.sha256(b"".join(written[start:end])[:-1]).hexdigest() if end > start else ""
                for start, end in zip(border, border[1:])
            ]
            yield pa.record_batch([
                batch.column(0)[rows], pa.array(n_a), pa.array(n_b), pa.array(n_groups), pa.array(np.diff(of_text)),
                pa.array(digests, pa.string()), _lists(id_a[exact], per_document(exact, of_text), pa.int32()),
                _lists((id_a * len(known.bytes_b) + id_b)[~exact], per_document(~exact, of_text), pa.int64()),
                pa.nulls(len(digests), pa.list_(pa.int64())),
            ], schema=schema)
    yield pa.record_batch(
        [pa.nulls(1, f.type) for f in schema][:-1] + [pa.array([totals], pa.list_(pa.int64()))], schema=schema
    )


@dataclasses.dataclass(frozen=True)
class PairTable:
    """Corpus counts that every task looks links up in.

    ``exact`` has the count of each first id with its equal, ``best`` the
    highest count of each second id, and ``pairs`` and ``counts`` the most
    frequent other pairs, sorted.
    """

    same: np.ndarray
    exact: np.ndarray
    best: np.ndarray
    pairs: np.ndarray
    counts: np.ndarray


def few_rows(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Slices of a batch, so that what is computed per link takes little memory."""
    for first in range(0, len(batch), ROWS):
        yield batch.slice(first, ROWS)


def _sum_counts(batches: Iterator[pa.RecordBatch], shared, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Add up the counts of every document's links; pairs not in the table are passed on."""
    table = shared.value
    for batch in (part for whole in batches for part in few_rows(whole)):
        exact, pairs = batch.column("exact"), batch.column("pairs")
        a, pair = exact.flatten().to_numpy(), pairs.flatten().to_numpy()
        sizes = [np.append(0, np.cumsum(c.value_lengths().to_numpy(zero_copy_only=False))) for c in (exact, pairs)]
        n = table.exact[a]
        best = n == table.best[table.same[a]]
        at = np.minimum(np.searchsorted(table.pairs, pair), max(len(table.pairs) - 1, 0))
        known = table.pairs[at] == pair if len(table.pairs) else np.zeros(len(pair), dtype=bool)
        m = np.where(known, table.counts[at], 0) if len(table.pairs) else np.zeros(len(pair), dtype=np.int64)
        top = known & (m == table.best[pair % len(table.best)])
        yield pa.record_batch([
            *batch.columns[:-2], pa.array(per_document(n, sizes[0]) + per_document(m, sizes[1])),
            pa.array(per_document(best, sizes[0]) + per_document(top, sizes[1])),
            _lists(pair[~known], per_document(~known, sizes[1]), pa.int64()),
        ], schema=schema)


def align_tokens(docs: DataFrame, tokenizer_path: str, piece_path: str) -> Alignment:
    """Align a byte-level BPE vocabulary with a sentence-piece one over all texts.

    ``tokenizer_path`` (JSON) and ``piece_path`` (model) lie on the driver's
    disk.  The first tokenizer reads each text after a space, which the second
    puts there itself; special tokens written in a text are plain text.

    ``documents`` has ``doc_id, n_a, n_b, n_groups, n_links, groups_sha256``
    (digest of the groups' ids as ``a1,a2|b1;a3|b2,b3``), and over a document's
    links ``count_sum``, the sum of their pairs' counts, and ``n_best``, how
    many join their second id to its most frequent partner.  ``pairs`` has
    ``a, b, n``.

    One document row per input row, repeated rows counted each time.  Missing
    and empty texts, and those that a tokenizer does not give back byte for
    byte, have no tokens: all figures are 0 and the digest is empty.  An empty
    table gives no rows; other columns are ignored.
    """
    spark = docs.sparkSession
    with open(tokenizer_path, encoding="utf-8") as f, open(piece_path, "rb") as g:
        files = f.read(), g.read()
    known = Tokenizers(*files)
    shared = spark.sparkContext.broadcast(files)
    size_b = len(known.bytes_b)

    source = docs.select(F.col("doc_id"), F.col("text"))
    rows = source.withColumn("doc", F.struct("doc_id", F.monotonically_increasing_id().alias("row"))).select("doc", "text")
    doc_type = pa.struct([("doc_id", _arrow_type(source)), ("row", pa.int64())])
    schema = pa.schema([("doc", doc_type), *ALIGNED])
    aligned = materialize(
        rows.mapInArrow(lambda batches: _align(batches, shared, schema), from_arrow_schema(schema)), "token_alignment"
    )

    exact = aligned.where("totals IS NOT NULL").select(F.posexplode("totals").alias("a", "n")).where("n > 0") \
        .groupBy("a").agg(F.sum("n").alias("n"))
    equal = spark.createDataFrame(
        pa.table({"a": np.flatnonzero(known.same >= 0).astype(np.int32), "same": known.same[known.same >= 0]})
    )
    counts = materialize(
        exact.join(F.broadcast(equal), "a").select((F.col("a").cast("bigint") * size_b + F.col("same")).alias("pair"), "n")
        .unionByName(aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("n")))
        .groupBy("pair").agg(F.sum("n").alias("n")), "token_pairs",
    )
    second = (F.col("pair") % size_b).alias("b")
    highest = counts.groupBy(second).agg(F.max("n").alias("best"))

    of_equals = counts.join(F.broadcast(equal), F.col("pair") == F.col("a").cast("bigint") * size_b + F.col("same")).select("a", "n")
    totals, best = np.zeros(len(known.same), np.int64), np.zeros(size_b, np.int64)
    for vector, small in ((totals, of_equals), (best, highest)):
        found = small.toArrow()
        vector[found.column(0).to_numpy()] = found.column(1).to_numpy()
    pairs, n = most_frequent(counts, "pair", TABLE_PAIRS)
    table = spark.sparkContext.broadcast(PairTable(known.same, totals, best, pairs.view(np.int64), n))

    figures = ["n_a", "n_b", "n_groups", "n_links", "groups_sha256"]
    summed = pa.schema([
        ("doc", doc_type), *[ALIGNED.field(name) for name in figures],
        ("count_sum", pa.int64()), ("n_best", pa.int64()), ("rare", pa.list_(pa.int64())),
    ])
    looked_up = aligned.where("totals IS NULL").select("doc", *figures, "exact", "pairs").mapInArrow(
        lambda batches: _sum_counts(batches, table, summed), from_arrow_schema(summed)
    )
    if counts.count() > len(pairs):
        looked_up = _add_rare(materialize(looked_up, "token_links"), counts, highest, size_b)
    return Alignment(
        looked_up.select("doc.doc_id", *figures[:4], "n_best", "count_sum", "groups_sha256"),
        counts.select(F.floor(F.col("pair") / size_b).cast("int").alias("a"), second.cast("int"), "n"),
    )


def _arrow_type(source: DataFrame) -> pa.DataType:
    from pyspark.sql.pandas.types import to_arrow_type

    return to_arrow_type(source.schema["doc_id"].dataType)


def _add_rare(looked_up: DataFrame, counts: DataFrame, highest: DataFrame, size_b: int) -> DataFrame:
    """Add the links whose pair is too rare for the table, from the counts themselves."""
    links = looked_up.select("doc", F.explode("rare").alias("pair")).join(counts, "pair") \
        .withColumn("b", F.col("pair") % size_b).join(F.broadcast(highest), "b")
    rare = links.groupBy("doc.row").agg(
        F.sum("n").alias("rare_sum"), F.count_if(F.col("n") == F.col("best")).alias("rare_best")
    )
    return looked_up.withColumn("row", F.col("doc.row")).join(rare, "row", "left").withColumns({
        "count_sum": F.col("count_sum") + F.coalesce("rare_sum", F.lit(0)),
        "n_best": F.col("n_best") + F.coalesce("rare_best", F.lit(0)),
    })
