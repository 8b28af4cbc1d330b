"""Remove lines that many documents share, keeping them in one document.

The lines' hashes are range-partitioned together with the document id and
sorted, so that a task can stream through them: the first document of a run
of equal hashes keeps its lines, later ones lose theirs.  Equal lines may fill
many partitions; each task then leaves at most two rows per border of its
range undecided, and one small grouping settles those.  Texts never take part:
the result is one compressed bitmap per document that loses lines.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerage.llm.text import SPACE_BYTES
from ledgerage.session import materialize

KEYS = pa.schema([
    ("key", pa.binary()), ("doc_id", pa.int64()), ("n_lines", pa.int32()), ("lines", pa.list_(pa.int32())),
])
DROPS = pa.schema([*KEYS, ("docs", pa.int64())])
BATCH_ROWS = 20_000


def line_key(line: bytes, min_chars: int) -> bytes | None:
    """What makes lines equal: stripped, A-Z lower-cased; ``None`` if too short."""
    key = line.strip(SPACE_BYTES).lower()
    if len(key) < min_chars or (not key.isascii() and len(key.decode("utf-8")) < min_chars):
        return None
    return xxhash.xxh3_128_digest(key)


def _line_keys(batches: Iterator[pa.RecordBatch], min_chars: int) -> Iterator[pa.RecordBatch]:
    """Every distinct key of every document with the places of its lines."""
    for batch in batches:
        rows: list[tuple] = []
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            places: dict[bytes, list[int]] = {}
            lines = (text.as_py() or "").encode("utf-8").split(b"\n")
            for i, line in enumerate(lines):
                key = line_key(line, min_chars)
                if key is not None:
                    places.setdefault(key, []).append(i)
            rows.extend((key, doc_id, len(lines), at) for key, at in places.items())
            if len(rows) >= BATCH_ROWS:
                yield _table(rows, KEYS)
                rows = []
        if rows:
            yield _table(rows, KEYS)


def _table(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def _stream_drops(batches: Iterator[pa.RecordBatch], min_docs: int) -> Iterator[pa.RecordBatch]:
    """Walk one sorted range and emit the lines to drop.

    Within a run of one key the documents descend.  The first ``min_docs - 1``
    are held until the run proves long enough.  A run at either border of the
    range may go on in another task: its held rows are emitted with their key
    and ``docs``, the documents seen here, for :func:`shared_lines` to settle.
    """
    out: list[tuple] = []
    held: list[tuple] = []
    key, doc_id, docs, at_border = None, None, 0, True

    def settle(border: bool) -> None:
        if border:
            open_rows = held if docs < min_docs else [row for row in held if row[1] == held[0][1]]
            out.extend((*row, docs if i == 0 else 0) for i, row in enumerate(open_rows))

    for batch in batches:
        for row in zip(*[c.to_pylist() for c in batch.columns]):
            if row[0] != key:
                if key is not None:
                    settle(at_border)
                    at_border = False
                key, doc_id, docs, held = row[0], None, 0, []
            if row[1] != doc_id:
                doc_id, docs = row[1], docs + 1
                if docs == min_docs:
                    out.extend((None, *r[1:], 0) for r in held if r[1] != held[0][1])
            if docs >= min_docs:
                out.append((None, *row[1:], 0))
            else:
                held.append(row)
            if len(out) >= BATCH_ROWS:
                yield _table(out, DROPS)
                out = []
    if key is not None:
        settle(True)
    if out:
        yield _table(out, DROPS)


def _bitmap(n_lines: int, dropped: list[int]) -> bytes:
    keep = np.ones(n_lines, dtype=bool)
    keep[dropped] = False
    return zlib.compress(np.packbits(keep).tobytes())


def _bitmaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        doc_id, n_lines, lines = [c.to_pylist() for c in batch.columns]
        dropped = [sorted({i for part in parts for i in part}) for parts in lines]
        yield pa.record_batch([
            batch.column(0), batch.column(1), pa.array(map(len, dropped), pa.int32()),
            pa.array(map(_bitmap, n_lines, dropped), pa.binary()),
        ], names=["doc_id", "n_lines", "n_dropped", "keep"])


def shared_lines(docs: DataFrame, min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """Keep bitmaps of the documents that lose lines.

    Lines are equal when they agree after stripping ASCII white space and
    lower-casing A-Z.  A line of at least ``min_chars`` characters found in
    ``min_docs`` documents or more stays only in the document with the
    largest ``doc_id``, there as often as it occurs.  Returns ``doc_id,
    n_lines, n_dropped, keep``; ``keep`` is a zlib-compressed bitmap with a 1
    for every line that stays.  Documents that keep every line have no row.

    Reads ``doc_id`` (bigint) and ``text``; other columns are ignored.  A
    missing or empty text is one empty line.  Rows without ``doc_id`` keep
    all their lines and do not count as documents; rows that share a
    ``doc_id`` count as one document.  An empty table gives no rows.
    """
    if min_docs < 2:
        raise ValueError("min_docs must be at least 2")
    keys = docs.where("doc_id IS NOT NULL AND text IS NOT NULL").select("doc_id", "text").mapInArrow(
        lambda batches: _line_keys(batches, min_chars), "key binary, doc_id bigint, n_lines int, lines array<int>"
    )
    ordered = keys.repartitionByRange(F.col("key"), F.col("doc_id").desc()).sortWithinPartitions(
        "key", F.col("doc_id").desc(), F.col("lines")[0]
    )
    streamed = materialize(ordered.mapInArrow(
        lambda batches: _stream_drops(batches, min_docs),
        "key binary, doc_id bigint, n_lines int, lines array<int>, docs bigint",
    ), "line_dedup")
    run = Window.partitionBy("key")
    borders = streamed.where("key IS NOT NULL").select(
        "*", F.sum("docs").over(run).alias("all_docs"), F.max("doc_id").over(run).alias("last_doc")
    ).where((F.col("all_docs") >= min_docs) & (F.col("doc_id") != F.col("last_doc")))
    drops = streamed.where("key IS NULL").select("doc_id", "n_lines", "lines").unionByName(
        borders.select("doc_id", "n_lines", "lines")
    )
    return drops.groupBy("doc_id").agg(F.max("n_lines").alias("n_lines"), F.collect_list("lines").alias("lines")) \
        .mapInArrow(_bitmaps, "doc_id bigint, n_lines int, n_dropped int, keep binary")


def kept_text(text: bytes, keep: bytes) -> bytes:
    """The lines of a text that its bitmap keeps, joined again."""
    lines = text.split(b"\n")
    bits = np.unpackbits(np.frombuffer(zlib.decompress(keep), dtype=np.uint8), count=len(lines))
    return b"\n".join(line for line, bit in zip(lines, bits) if bit)


def drop_shared_lines(docs: DataFrame, **options) -> DataFrame:
    """``docs`` without its shared lines, all columns and rows kept.

    Adds ``dropped_lines``, how many lines the row has lost, with as many
    underscores behind it as it takes to be a new name.  A missing text stays
    missing; texts that lose nothing are unchanged.  See :func:`shared_lines`
    for what is shared.
    """
    bitmaps = shared_lines(docs.select("doc_id", "text"), **options)
    # The bitmaps are the small side; hashing them spares sorting the texts.
    joined = docs.alias("d").join(
        bitmaps.hint("shuffle_hash").alias("b"), F.col("d.doc_id") == F.col("b.doc_id"), "left"
    )
    kept = F.pandas_udf(_kept_column, "string")
    text = F.when(F.col("b.keep").isNull(), F.col("d.text")).otherwise(kept(F.col("d.text"), F.col("b.keep")))
    columns = [text.alias(c) if c.lower() == "text" else F.col(f"d.`{c}`") for c in docs.columns]
    added = "dropped_lines"
    while added in {c.lower() for c in docs.columns}:
        added += "_"
    return joined.select(*columns, F.coalesce("b.n_dropped", F.lit(0)).cast("bigint").alias(added))


def _kept_column(texts: pd.Series, keeps: pd.Series) -> pd.Series:
    return pd.Series([
        None if text is None else text if keep is None else kept_text(text.encode("utf-8"), keep).decode("utf-8")
        for text, keep in zip(texts, keeps)
    ], dtype=object)
