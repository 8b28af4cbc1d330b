"""Line-first cleaning: judge every line, drop the bad ones, then the document.

Each line is held against rules for punctuation, navigation, shouting,
repetition and boilerplate.  Lines that fail go, and a document that loses
too much of its text that way is rejected as a whole.  Documents that are
very short or repeat themselves are rejected before any line counts.
"""

from __future__ import annotations

import dataclasses
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from ledgerage.llm.text import SPACE, mix, ngram_hashes, ngram_starts, per_document, span_hashes, spans, text_blocks

SYMBOLS = np.zeros(256, dtype=bool)
SYMBOLS[list(b"#*$%&|<>")] = True
CONTINUATION = (np.arange(256) & 0xC0) == 0x80

# Notices and page furniture that say nothing about a document's subject.
BOILERPLATE = [phrase.encode() for phrase in (
    "all rights reserved", "©", "licensed under", "spdx-license", "terms of use", "terms of service",
    "privacy policy", "cookie policy", "cookie settings", "uses cookies", "enable javascript",
    "subscribe to our", "sign up for our newsletter", "click here",
)]
SEPARATORS = [mark.encode() for mark in "|»›•·>"]
# ASCII punctuation that prose seldom needs.
PUNCTUATION = b"!#$%&*+/<=>?@[\\]^_`{|}~"


@dataclasses.dataclass(frozen=True)
class LineRules:
    """Limits of the line rules; a share above its limit fails the line."""

    symbols_per_word: float = 0.5
    separators_per_word: float = 0.15
    shouting_words: int = 4
    repeated_share: float = 0.5
    repetition_words: int = 8
    max_lost: float = 0.5
    min_words: int = 50
    max_repeated_percent: int = 50

    def failure(self, line: bytes) -> str | None:
        """The first rule a line breaks; ``None`` for a good or blank line."""
        words = line.split()
        n = len(words)
        if n == 0:
            return None
        if sum(map(line.count, SEPARATORS)) > max(1, self.separators_per_word * n):
            return "navigation"
        if len(line) - len(line.translate(None, PUNCTUATION)) > max(2, self.symbols_per_word * n):
            return "punctuation"
        if n >= self.shouting_words and line.isupper():
            return "shouting"
        # A word can only fill more than its share if few others are left.
        if n >= self.repetition_words and len(set(words)) <= 1 + (1 - self.repeated_share) * n \
                and Counter(words).most_common(1)[0][1] > self.repeated_share * n:
            return "repetition"
        lower = line.lower()
        return "boilerplate" if any(phrase in lower for phrase in BOILERPLATE) else None


FIGURES = (
    "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, "
    "n_lost_words bigint, base_failed boolean, kept boolean"
)


def _figures(column: pa.Array) -> Iterator[np.ndarray]:
    """Words, their characters, symbols and repeated words of every text, by block."""
    for block in text_blocks(column):
        is_word = ~SPACE[block.data]
        begin, end, offsets = spans(is_word, block.offsets)
        words = span_hashes(block.data, begin, end)
        n = np.diff(offsets)
        covered = np.zeros(len(words), dtype=bool)
        triples = ngram_hashes(words, 3)
        at = np.flatnonzero(ngram_starts(offsets, 3)[:len(triples)])
        if len(at):
            # Equal triples count only within a document, so its number goes into the key.
            keys = mix(triples[at] + np.repeat(np.arange(len(n)), n)[at].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
            order = np.argsort(keys)
            same = np.flatnonzero(keys[order][1:] == keys[order][:-1])
            repeated = at[np.union1d(order[same], order[same + 1])]
            for i in range(3):
                covered[repeated + i] = True
        yield np.stack([
            n,
            per_document(is_word & ~CONTINUATION[block.data], block.offsets),
            per_document(SYMBOLS[block.data], block.offsets),
            per_document(covered, offsets),
        ])


def clean_text(text: bytes, rules: LineRules) -> tuple[bytes, int, int]:
    """The text without failing lines, the words lost, and the repeated lines."""
    kept, lost, repeated, seen = [], 0, 0, set()
    for line in text.split(b"\n"):
        if line and not line.isspace():
            repeated += line in seen
            seen.add(line)
        if rules.failure(line) is None:
            kept.append(line)
        else:
            lost += len(line.split())
    return b"\n".join(kept), lost, repeated


def _judge(batches: Iterator[pa.RecordBatch], rules: LineRules, at: int) -> Iterator[tuple[pa.RecordBatch, list, list]]:
    """Every batch with its cleaned texts and the values of :data:`FIGURES`."""
    for batch in batches:
        column = batch.column(at)
        if len(column) == 0:
            continue
        n_words, word_chars, n_symbols, n_repeat = np.concatenate(list(_figures(column)), axis=1)
        cleaned, lost, repeated = zip(*(clean_text(t or b"", rules) for t in column.cast(pa.binary()).to_pylist()))
        failed = (n_words < rules.min_words) | (100 * n_repeat > rules.max_repeated_percent * n_words)
        kept = ~failed & (np.array(lost) <= rules.max_lost * n_words)
        yield batch, cleaned, [n_words, word_chars, n_symbols, repeated, n_repeat, lost, failed, kept]


def quality_report(docs: DataFrame, rules: LineRules = LineRules()) -> DataFrame:
    """Figures and verdict per document: ``doc_id`` and :data:`FIGURES`.

    Words are runs of anything but ASCII white space.  ``n_dup_lines`` are
    lines with a word that equal an earlier line; ``n_repeat_words`` are words
    inside three-word runs that occur twice or more.  ``base_failed`` marks
    short or self-repeating documents, ``kept`` those that pass everything.

    One row per input row.  A missing or empty text has no words and fails;
    other columns are ignored; an empty table gives no rows.
    """
    def figures(batches):
        for batch, _, values in _judge(batches, rules, 1):
            kinds = [pa.int64()] * 6 + [pa.bool_()] * 2
            yield pa.record_batch(
                [batch.column(0), *[pa.array(v, k) for v, k in zip(values, kinds)]],
                names=["doc_id", *[f.split()[0] for f in FIGURES.split(", ")]],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(figures, f"doc_id {kind}, {FIGURES}")


def clean_documents(docs: DataFrame, rules: LineRules = LineRules()) -> DataFrame:
    """The documents that pass, without their failing lines; columns as in ``docs``.

    ``n_chars``, where there is such a column of type bigint, is brought up to date.
    """
    names = [c.lower() for c in docs.columns]
    at = names.index("text")
    counts = {i for i, f in enumerate(docs.schema) if f.name.lower() == "n_chars" and f.dataType.simpleString() == "bigint"}

    def keep(batches):
        for batch, cleaned, values in _judge(batches, rules, at):
            columns = list(batch.columns)
            columns[at] = pa.array(cleaned, pa.binary()).cast(batch.schema[at].type)
            for i in counts:
                columns[i] = pc.utf8_length(columns[at]).cast(pa.int64())
            yield pa.record_batch(columns, schema=batch.schema).filter(pa.array(values[-1]))

    return docs.mapInArrow(keep, docs.schema)
