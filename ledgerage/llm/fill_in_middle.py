"""Rearrange texts so that a model learns to fill in their middle.

A text is cut twice, into prefix, middle and suffix, and the middle moves to
the end.  Cuts are counted in units of the text but made in its UTF-8 bytes.
Nearly all bytes are characters of their own, so a text is not decoded: an
index of its exceptions, the places of multibyte characters and the bytes they
have in excess, turns any cut between bytes and characters.  Between two
exceptions the conversion is a subtraction.
"""

from __future__ import annotations

import dataclasses
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerage.llm.text import SPACE, text_blocks

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
FORMS = ("plain", "psm", "spm")
SEED = 42


@dataclasses.dataclass(frozen=True)
class ExceptionIndex:
    """Multibyte characters of one text: their first bytes, and the excess bytes so far.

    ``excess[i]`` is the number of excess bytes of the first ``i`` exceptions.
    """

    places: np.ndarray
    excess: np.ndarray

    @staticmethod
    def of(data: np.ndarray) -> ExceptionIndex:
        places = np.flatnonzero(data >= 0xC0)
        lead = data[places]
        more = 1 + (lead >= 0xE0).astype(np.int64) + (lead >= 0xF0)
        return ExceptionIndex(places, np.append(0, np.cumsum(more)))

    def characters(self, cut: int) -> int:
        """Characters before a byte offset that lies between two characters."""
        return int(cut - self.excess[np.searchsorted(self.places, cut)])

    def bytes(self, cut: int) -> int:
        """Bytes before a character offset."""
        return int(cut + self.excess[np.searchsorted(self.places - self.excess[:-1], cut)])


def token_ends(data: np.ndarray) -> np.ndarray:
    """Byte offsets at which tokens end.

    A token is a word with the white space before it, or the white space that
    ends the text.
    """
    if not len(data):
        return np.zeros(0, np.int64)
    space = SPACE[data]
    return np.append(np.flatnonzero(space[1:] & ~space[:-1]) + 1, len(data))


def draws(seed: int, doc_id: object) -> list[int]:
    """Four 32-bit numbers that depend on the seed and the document's id only."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    return [int.from_bytes(digest[i:i + 4], "big") for i in range(0, 16, 4)]


def rearrange(data: np.ndarray, doc_id: object, rate: int, suffix_first: int, seed: int, unit: str) -> tuple:
    """One text's units, form, characters of prefix and middle, and its new bytes."""
    text = data.tobytes()
    index = None
    if unit == "token":
        ends = token_ends(data)
        n = len(ends)
    else:
        index = ExceptionIndex.of(data)
        n = index.characters(len(data))
    one, two, chance, order = draws(seed, doc_id)
    if not text or chance % 100 >= rate or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
        return n, "plain", None, None, text
    index = index or ExceptionIndex.of(data)
    cuts = sorted((one % (n + 1), two % (n + 1)))
    if unit == "token":
        left, right = (int(ends[cut - 1]) if cut else 0 for cut in cuts)
        first, second = index.characters(left), index.characters(right)
    else:
        left, right = map(index.bytes, cuts)
        first, second = cuts
    prefix, middle, suffix = text[:left], text[left:right], text[right:]
    if order % 100 < suffix_first:
        return n, "spm", first, second - first, b"".join([SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle])
    return n, "psm", first, second - first, b"".join([PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle])


def _rearranged(batches: Iterator[pa.RecordBatch], *how) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in text_blocks(batch.column(1)):
            ids = batch.column(0).slice(block.first, block.last - block.first)
            rows = [
                rearrange(block.data[start:end], doc_id, *how)
                for doc_id, start, end in zip(ids.to_pylist(), block.offsets, block.offsets[1:])
            ]
            n, form, prefix, middle, output = zip(*rows)
            yield pa.record_batch([
                ids, pa.array(n, pa.int64()), pa.array(form), pa.array(prefix, pa.int64()), pa.array(middle, pa.int64()),
                pa.array(output, pa.binary()).cast(pa.string()),
            ], names=["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])


def fill_in_middle(docs: DataFrame, rate: int = 50, suffix_first: int = 80, seed: int = SEED, unit: str = "token") -> DataFrame:
    """Texts with their middle at the end: ``doc_id, n, form, prefix_chars, middle_chars, output``.

    ``rate`` percent of the texts are rearranged, ``suffix_first`` percent of
    them as ``<S>suffix<P>prefix<M>middle`` (form ``spm``), the others as
    ``<P>prefix<S>suffix<M>middle`` (``psm``).  Both cuts fall after any of the
    ``n`` units, tokens or characters (``unit="char"``), equally likely.  The
    choice depends on seed and ``doc_id`` alone.  The rest stays as it is
    (``plain``, lengths missing), and so does any text that holds one of the
    three marks itself.

    One row per input row.  A missing or empty text gives an empty plain one;
    repeated rows are treated alike, and so are all rows without ``doc_id``;
    an empty table gives no rows; other columns are ignored.
    """
    if unit not in ("token", "char"):
        raise ValueError("unit must be 'token' or 'char'")
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        lambda batches: _rearranged(batches, rate, suffix_first, seed, unit),
        f"doc_id {kind}, n bigint, form string, prefix_chars bigint, middle_chars bigint, output string",
    )


def restored(output: str = "output", form: str = "form"):
    """A column with the original text, rebuilt from a rearranged text and its form.

    No mark can arise where a text meets a mark, so the three marks of a
    rearranged text are the only ones in it.
    """
    part = lambda i: F.get(F.split(output, "<[PSM]>", -1), i)
    return F.when(F.col(form) == "psm", F.concat(part(1), part(3), part(2))) \
        .when(F.col(form) == "spm", F.concat(part(2), part(3), part(1))).otherwise(F.col(output))
