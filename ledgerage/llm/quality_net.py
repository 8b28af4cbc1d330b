"""Document quality from a small convolutional network over raw bytes.

Bytes become short learned vectors, learned filters slide over them, and the
strongest answer of every filter within a chunk is kept.  Chunks overlap by
half and cover the whole document.  A chunk's answers combine into a logit,
and the mean logit of all chunks is the document's, so neither length nor
language needs special treatment.  Everything is plain numpy: the network has
a few thousand parameters and is trained in seconds on a bounded sample.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerage.llm.text import text_blocks

DEPTH = 8
WIDTH = 8
STRIDE = 4
FILTERS = 24
# Filter positions per half chunk; a chunk spans twice as many.
HALF = 64
HALF_BYTES = HALF * STRIDE


@dataclasses.dataclass
class QualityNet:
    """Byte vectors, filters with their bias, and the weights that combine them."""

    vectors: np.ndarray
    filters: np.ndarray
    bias: np.ndarray
    combine: np.ndarray

    @staticmethod
    def start(seed: int = 3) -> QualityNet:
        random = np.random.default_rng(seed)
        return QualityNet(
            random.normal(0, 0.5, (257, DEPTH)).astype(np.float32),
            random.normal(0, 0.2, (WIDTH * DEPTH, FILTERS)).astype(np.float32),
            np.zeros(FILTERS, np.float32), np.zeros(FILTERS + 1, np.float32),
        )

    def parameters(self) -> list[np.ndarray]:
        return [self.vectors, self.filters, self.bias, self.combine]


def padded(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Texts laid out in whole half chunks, two at least each, filled up with 256.

    Also returns the number of half chunks before each text.
    """
    lengths = np.diff(offsets)
    halves = np.maximum(2, -(-lengths // HALF_BYTES))
    first = np.append(0, np.cumsum(halves))
    out = np.full(first[-1] * HALF_BYTES + WIDTH, 256, dtype=np.int16)
    out[np.arange(len(data)) + np.repeat(first[:-1] * HALF_BYTES - offsets[:-1], lengths)] = data
    return out, first


def _windows(net: QualityNet, text: np.ndarray) -> np.ndarray:
    """The byte vectors under every filter position, one row each."""
    x = net.vectors[text].ravel()
    n = (len(text) - WIDTH) // STRIDE
    return np.lib.stride_tricks.as_strided(
        x, (n, WIDTH * DEPTH), (STRIDE * DEPTH * x.itemsize, x.itemsize), writeable=False
    )


def half_answers(net: QualityNet, text: np.ndarray) -> np.ndarray:
    """The strongest answer of each filter in every half chunk."""
    answers = _windows(net, text) @ net.filters
    return np.maximum(answers.reshape(-1, HALF, FILTERS).max(axis=1) + net.bias, 0)


def document_logits(net: QualityNet, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    text, first = padded(data, offsets)
    halves = half_answers(net, text)
    chunks = np.maximum(halves[:-1], halves[1:]) @ net.combine[:-1] + net.combine[-1]
    # Chunk i joins half chunks i and i + 1; the last half of a text opens none.
    chunks = np.append(chunks, 0).astype(np.float64)
    chunks[first[1:] - 1] = 0
    return np.add.reduceat(chunks, first[:-1]) / (np.diff(first) - 1)


def train(texts: list[bytes], good: np.ndarray, steps: int = 900, batch: int = 48, chunks: int = 3, rate: float = 0.01, seed: int = 3) -> QualityNet:
    """Fit the network by Adam to random stretches of labelled texts.

    Both labels are drawn equally often; the last bias then returns to the
    share of good texts in the sample.  With one label only, every score is
    that share.
    """
    net, random = QualityNet.start(seed), np.random.default_rng(seed)
    share = float(np.clip(good.mean() if len(good) else 0.5, 0.01, 0.99))
    classes = [np.flatnonzero(good == 0), np.flatnonzero(good == 1)]
    if min(map(len, classes)) == 0:
        net.combine[-1] = np.log(share / (1 - share))
        return net
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in net.parameters()]
    for step in range(1, steps + 1):
        rows = np.concatenate([random.choice(c, batch // 2) for c in classes])
        size = (chunks + 1) * HALF_BYTES
        pieces = []
        for i in rows:
            start = random.integers(0, max(1, len(texts[i]) - size + 1))
            pieces.append(np.frombuffer(texts[i], dtype=np.uint8)[start:start + size])
        text, first = padded(np.concatenate(pieces), np.append(0, np.cumsum([len(p) for p in pieces])))
        gradients = _gradients(net, text, first, good[rows])
        pace = rate * min(1.0, 2 * (1 - step / (steps + 1)))
        for p, g, (m, v) in zip(net.parameters(), gradients, moments):
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            p -= pace * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    net.combine[-1] += np.log(share / (1 - share))
    return net


def _gradients(net: QualityNet, text: np.ndarray, first: np.ndarray, y: np.ndarray) -> list[np.ndarray]:
    """Gradients of the mean logistic loss; only the strongest positions get any."""
    windows = _windows(net, text)
    answers = (windows @ net.filters).reshape(-1, HALF, FILTERS)
    strongest = answers.argmax(axis=1)
    halves = np.maximum(np.take_along_axis(answers, strongest[:, None], axis=1)[:, 0] + net.bias, 0)
    left = np.arange(len(halves) - 1)
    inner = np.ones(len(left), dtype=bool)
    inner[first[1:-1] - 1] = False
    left = left[inner]
    owner = np.searchsorted(first, left, side="right") - 1
    pooled = np.maximum(halves[left], halves[left + 1])
    n = np.diff(first) - 1
    logits = np.bincount(owner, pooled @ net.combine[:-1], len(y)) / n + net.combine[-1]
    error = ((1 / (1 + np.exp(-logits)) - y) / len(y) / n)[owner].astype(np.float32)

    d_combine = np.append(pooled.T @ error, error.sum())
    d_pooled = error[:, None] * net.combine[:-1]
    d_halves = np.zeros_like(halves)
    from_left = halves[left] >= halves[left + 1]
    d_halves[left] += d_pooled * from_left
    d_halves[left + 1] += d_pooled * ~from_left
    d_halves *= halves > 0

    half, which = np.nonzero(d_halves)
    position = half * HALF + strongest[half, which]
    g = d_halves[half, which]
    seen = windows[position] * g[:, None]
    d_filters = np.zeros_like(net.filters)
    for f in range(FILTERS):
        d_filters[:, f] = seen[which == f].sum(axis=0)
    back = (net.filters.T[which] * g[:, None]).reshape(-1, DEPTH)
    symbols = text[(position[:, None] * STRIDE + np.arange(WIDTH)).ravel()]
    d_vectors = np.stack([np.bincount(symbols, back[:, d], 257) for d in range(DEPTH)], axis=1)
    return [d_vectors.astype(np.float32), d_filters, d_halves.sum(axis=0), d_combine.astype(np.float32)]


def _score(batches: Iterator[pa.RecordBatch], net) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        logits = [np.zeros(0)]
        for block in text_blocks(batch.column(1), 1 << 18):
            logits.append(document_logits(net.value, block.data, block.offsets))
        score = 1 / (1 + np.exp(-np.clip(np.concatenate(logits), -30, 30)))
        yield pa.record_batch([batch.column(0), pa.array(score)], names=["doc_id", "score"])


def score_quality(docs: DataFrame, net: QualityNet) -> DataFrame:
    """``doc_id, score``: the probability that a text is good.

    One row per input row, repeated rows alike.  A missing or empty text is
    scored as a chunk without content; an empty table gives no rows; other
    columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(net)
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        lambda batches: _score(batches, shared), f"doc_id {kind}, score double"
    )
