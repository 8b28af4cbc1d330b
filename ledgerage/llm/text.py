"""Words and their hashes over Arrow text columns, many documents at a time.

The operators that need every word of every text work on blocks: the UTF-8
bytes of neighbouring documents in one numpy array.  A block holds about
``BLOCK_BYTES`` bytes, or one document where that is longer, so a task's
memory follows its longest document and not the number of its documents.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32

SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
SPACE_BYTES = b"\x20\x09\x0a\x0b\x0c\x0d"

# An odd factor and its inverse modulo 2**64 for the rolling hash.
_FACTOR = 0x9E3779B97F4A7C15
_INVERSE = pow(_FACTOR, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers: tuple[np.ndarray, np.ndarray] | None = None


@dataclasses.dataclass(frozen=True)
class Block:
    """Rows ``first`` to ``last`` (exclusive) of a batch and their text bytes.

    Document ``i`` of the block is ``data[offsets[i]:offsets[i + 1]]``.
    """

    first: int
    last: int
    data: np.ndarray
    offsets: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)


def text_blocks(column: pa.Array, size: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a text column into blocks; a missing text counts as an empty one."""
    if column.null_count:
        column = pc.fill_null(column, "")
    if len(column) == 0:
        return
    _, offsets, data = column.buffers()
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    offsets = np.frombuffer(offsets, dtype=kind)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1)
        yield Block(first, last, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
        first = last


def spans(is_word: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every run of word bytes; runs never cross documents.

    The third array tells how many words precede each document.
    """
    starts, ends = is_word.copy(), is_word.copy()
    starts[1:] &= ~is_word[:-1]
    ends[:-1] &= ~is_word[1:]
    filled = np.flatnonzero(np.diff(offsets))
    starts[offsets[filled]] = is_word[offsets[filled]]
    ends[offsets[filled + 1] - 1] = is_word[offsets[filled + 1] - 1]
    begin = np.flatnonzero(starts)
    return begin, np.flatnonzero(ends) + 1, np.searchsorted(begin, offsets)


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers
    if _powers is None or len(_powers[0]) < n:
        size = max(n, BLOCK_BYTES + 1)
        tables = []
        for factor in (_FACTOR, _INVERSE):
            table = np.full(size, factor, dtype=np.uint64)
            table[0] = 1
            tables.append(np.multiply.accumulate(table))
        _powers = (tables[0], tables[1])
    return _powers


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that any of their bits can order or split them."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(29)
    h *= np.uint64(0xC2B2AE3D27D4EB4F)
    return h ^ (h >> np.uint64(32))


def span_hashes(data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of every span, from one running sum."""
    powers, inverses = _power_tables(len(data) + 1)
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[data] * powers[:len(data)], out=total[1:])
    return mix((total[end] - total[begin]) * inverses[begin] + (end - begin).astype(np.uint64))


def ngram_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hashes of all runs of ``n`` neighbouring words, document borders ignored."""
    if len(words) < n:
        return np.zeros(0, dtype=np.uint64)
    size = len(words) - n + 1
    h = np.full(size, n, dtype=np.uint64)
    for i in range(n):
        h = h * np.uint64(_FACTOR) + words[i:i + size]
    return mix(h)


def ngram_starts(word_offsets: np.ndarray, n: int) -> np.ndarray:
    """For every word, whether the run of ``n`` words from it stays in its document."""
    total = int(word_offsets[-1])
    left = np.repeat(word_offsets[1:], np.diff(word_offsets)) - np.arange(total)
    return left >= n


def per_document(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sums of ``values`` between neighbouring offsets."""
    total = np.zeros(len(values) + 1, dtype=np.int64)
    np.cumsum(values, out=total[1:])
    return total[offsets[1:]] - total[offsets[:-1]]
