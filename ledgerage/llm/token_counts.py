"""Exact token counts of a byte-level BPE tokenizer, without moving any text.

Every task looks pieces of text up in two tiers: first a read-only table with
the lengths of frequent pre-tokens, which Spark broadcasts once, then a bounded
cache of the worker.  Only what both miss is encoded.  No pre-token is ever
shuffled.  The table holds the vocabulary's own pre-tokens and those most
frequent in a few texts; it decides what is quick, never what is counted.
"""

from __future__ import annotations

import functools
import json
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The split pattern of byte-level BPE vocabularies.
PRE_TOKEN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PATTERN = regex.compile(PRE_TOKEN)

# Characters whose class no Unicode version has changed: Latin, Greek and
# Cyrillic letters and general punctuation.  Texts with others, or with rare
# white space, are left to the tokenizer's own library.
UNSETTLED = re.compile("[^\n\x20-\x7e\xa1-ɏͰ-ͳΑ-ΡΣ-ώЀ-ҁ‐-‧‰-⁞€]")

CACHE_ENTRIES = 600_000
# Texts that show which pre-tokens are frequent, their largest size, and how
# many pre-tokens the table takes from them.
SEEN_TEXTS = 1_000
SEEN_BYTES = 50_000
FREQUENT = 50_000


def byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in such vocabularies."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(rest)}


def pre_token_lengths(tokenizer_json: str) -> dict[str, int]:
    """The vocabulary entries that are whole pre-tokens: each is one token."""
    symbols = byte_symbols()
    lengths = {}
    for entry in json.loads(tokenizer_json)["model"]["vocab"]:
        try:
            text = bytes(symbols[c] for c in entry).decode("utf-8")
        except (KeyError, UnicodeDecodeError):
            continue
        if PATTERN.fullmatch(text) and not UNSETTLED.search(text):
            lengths[text] = 1
    return lengths


class _Encoder:
    """Counts tokens of whole texts with one tokenizer, as its library does."""

    def __init__(self, tokenizer_json: str, frequent: dict[str, int]):
        import tiktoken
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_str(tokenizer_json)
        spec = json.loads(tokenizer_json)
        symbols = byte_symbols()
        added = {t["content"] for t in spec["added_tokens"]}
        ranks = {
            bytes(symbols[c] for c in entry): number
            for entry, number in spec["model"]["vocab"].items() if entry not in added
        }
        self.pieces = tiktoken.Encoding("pieces", pat_str=PRE_TOKEN, mergeable_ranks=ranks, special_tokens={})
        self.line_break = ranks[b"\n"]
        self.special = re.compile("|".join(map(re.escape, added)) or r"(?!)")
        self.frequent = frequent | {"": 0}
        self.cache = dict(self.frequent)

    def learn(self, pieces: list[str]) -> None:
        """Encode pieces that neither tier knows, in one call, and cache their lengths."""
        if len(self.cache) + len(pieces) > CACHE_ENTRIES:
            self.cache = dict(self.frequent)
        tokens = np.array(self.pieces.encode_ordinary("\n".join([*pieces, ""])))
        breaks = np.flatnonzero(tokens == self.line_break)
        self.cache.update(zip(pieces, np.diff(breaks, prepend=-1) - 1))

    def count(self, text: str) -> int:
        if UNSETTLED.search(text) or self.special.search(text):
            return len(self.library.encode(text, add_special_tokens=False).ids)
        if "  " in text or "\n " in text or " \n" in text or "\n\n" in text:
            pieces, breaks = PATTERN.findall(text), 0
            pieces = [p for p in pieces if p != "\n" or not (breaks := breaks + 1)]
            if any("\n" in p for p in pieces):
                return len(self.library.encode(text, add_special_tokens=False).ids)
        else:
            # Single blanks and line breaks stand at pre-token borders: a line
            # break is a token of its own, a blank opens the next word.
            breaks = text.count("\n")
            pieces = text.replace(" ", "\n ").split("\n")
        if unknown := set(pieces).difference(self.cache):
            known = {p: self.cache[p] for p in set(pieces) - unknown}
            self.learn(list(unknown))
            self.cache.update(known)
        return breaks + int(sum(map(self.cache.__getitem__, pieces)))


def frequent_lengths(tokenizer_json: str, texts: list[str]) -> dict[str, int]:
    """Tokens of each pre-token in the vocabulary, and of the most frequent ones in ``texts``."""
    encoder = _Encoder(tokenizer_json, pre_token_lengths(tokenizer_json))
    seen = Counter(p for text in texts if not UNSETTLED.search(text) for p in PATTERN.findall(text) if "\n" not in p)
    encoder.learn([piece for piece, _ in seen.most_common(FREQUENT) if piece not in encoder.cache])
    return encoder.cache


@functools.lru_cache(maxsize=1)
def _encoder(tokenizer_json: str, table) -> _Encoder:
    return _Encoder(tokenizer_json, table.value)


def _count_batches(batches: Iterator[pa.RecordBatch], spec, table) -> Iterator[pa.RecordBatch]:
    encoder = _encoder(spec.value, table)
    for batch in batches:
        doc_ids, texts = batch.columns
        counts, sizes = [], []
        for text in texts:
            text = text.as_py() or ""
            counts.append(encoder.count(text))
            sizes.append(len(text.encode("utf-8")))
        yield pa.record_batch(
            [doc_ids, pa.array(sizes, pa.int64()), pa.array(counts, pa.int64())],
            names=["doc_id", "n_bytes", "n_tokens"],
        )


def count_tokens(docs: DataFrame, tokenizer_path: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Bytes and tokens of every text: ``doc_id, n_bytes, n_tokens``.

    ``tokenizer_path`` names a byte-level BPE vocabulary in JSON form on the
    driver's disk.  The counts equal those of the
    ``tokenizers`` library without added begin or end tokens; a special token
    written inside a text counts as that token.

    One row per input row, repeated rows included.  A missing or empty text
    has 0 bytes and 0 tokens, an empty table gives no rows, and other columns
    are ignored whatever their names.
    """
    spark = docs.sparkSession
    with open(tokenizer_path, encoding="utf-8") as f:
        tokenizer_json = f.read()
    spec = spark.sparkContext.broadcast(tokenizer_json)
    # Taking rows reads as few partitions as it needs; a limit would gather some of each.
    texts = [row[0] for row in docs.where(F.octet_length(text) <= SEEN_BYTES).select(text).take(SEEN_TEXTS)]
    table = spark.sparkContext.broadcast(frequent_lengths(tokenizer_json, texts))
    kind = docs.schema[doc_id].dataType.simpleString()
    return docs.select(F.col(doc_id), F.col(text)).mapInArrow(
        lambda batches: _count_batches(batches, spec, table),
        f"doc_id {kind}, n_bytes bigint, n_tokens bigint",
    )
