"""Toxicity scores from a subsequence string kernel and a support vector machine.

Two words are similar in this kernel when they share letters in the same
order, even with gaps: ``idiot`` and ``id-i0ot`` have most of their letter
triples in common.  Every triple within a span of seven letters counts, the
less the wider its gaps.  The machine sees a word only through its similarity
to a few landmark words (the Nyström method), so whatever it learns folds into
one weight per letter triple, and scoring a text is a table lookup per triple.

A sentence is as toxic as its worst word, a document as its worst sentence.
Which words make a labelled text toxic is not known beforehand.  Training
starts with the fewest words that account for the toxic texts and are rare in
sentences of clean ones, then adds the worst words of clean sentences until
these score low.
"""

from __future__ import annotations

import dataclasses
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerage.llm.text import LOWER, SPACE, text_blocks

SYMBOLS = 64
GAPS = [(a, b) for a in (1, 2, 3) for b in (1, 2, 3)]
DECAY = 0.5
SENTENCE = re.compile(rb"[.!?\n]+")


def _symbols() -> np.ndarray:
    """Letters, digits and the last bytes of other letters; 0 only fills gaps."""
    table = np.zeros(256, dtype=np.int32)
    table[ord("a"):ord("z") + 1] = np.arange(1, 27)
    table[ord("0"):ord("9") + 1] = 27
    table[0x80:0xC0] = 28 + np.arange(64) % 32
    table[SPACE] = 60
    return table


SYMBOL = _symbols()


def triples(data: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """Letter triples of lower-cased bytes: middle position, triple number, weight.

    A word's border may open or close a triple, but none reaches across it.
    """
    symbol, spaces = SYMBOL[data], np.cumsum(SPACE[data])
    for a, b in GAPS:
        n = len(data) - a - b
        if n <= 0:
            continue
        first, middle, last = symbol[:n], symbol[a:a + n], symbol[a + b:]
        inside = spaces[a + b - 1:a + b - 1 + n] == spaces[:n]
        at = np.flatnonzero(inside & (first > 0) & (middle > 0) & (last > 0) & (middle != 60))
        yield at + a, (first[at] * SYMBOLS + middle[at]) * SYMBOLS + last[at], DECAY ** (a + b - 2)


def word_spans(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the word at every byte, counted from 0, and letters per word."""
    is_word = ~SPACE[data]
    starts = is_word.copy()
    starts[1:] &= SPACE[data[:-1]]
    number = np.cumsum(starts) - 1
    return number, np.bincount(number[is_word & (SYMBOL[data] > 0)], minlength=int(starts.sum()))


def word_scores(data: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The weighted triples of every word, scaled by its length."""
    number, letters = word_spans(data)
    total = np.zeros(len(letters))
    for at, triple, weight in triples(data):
        total += np.bincount(number[at], weights[triple] * weight, minlength=len(letters))
    return total / np.sqrt(np.maximum(letters, 3))


def _features(words: list[bytes], columns: dict | np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    data = np.frombuffer(b" " + b" ".join(words) + b" ", dtype=np.uint8)
    number, letters = word_spans(data)
    parts = [(number[at], columns[triple], np.full(len(at), weight)) for at, triple, weight in triples(data)]
    row, column, value = (np.concatenate(p) for p in zip(*parts))
    return row, column, value / np.sqrt(np.maximum(letters, 3))[row]


def _kernel(words: list[bytes], landmarks: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Similarity of words to landmarks; ``landmarks`` has a row per known triple."""
    out = np.zeros((len(words), landmarks.shape[1]))
    for i in range(0, len(words), 1000):
        row, column, value = _features(words[i:i + 1000], columns)
        known = column >= 0
        dense = np.zeros((len(words[i:i + 1000]), len(landmarks)), dtype=np.float32)
        np.add.at(dense, (row[known], column[known]), value[known])
        out[i:i + 1000] = dense @ landmarks
    return out


def _machine(x: np.ndarray, y: np.ndarray, strength: float = 1e-3, steps: int = 30) -> tuple[np.ndarray, float]:
    """Linear support vector machine with squared hinge loss, by Newton steps."""
    x1 = np.column_stack([x, np.ones(len(x))])
    weight = np.where(y > 0, len(y) / max(1, 2 * (y > 0).sum()), len(y) / max(1, 2 * (y < 0).sum())) / len(y)
    w, ridge = np.zeros(x1.shape[1]), strength * np.eye(x1.shape[1])
    ridge[-1, -1] = 1e-9
    for _ in range(steps):
        active = y * (x1 @ w) < 1
        part = x1[active] * weight[active, None]
        new = np.linalg.solve(part.T @ x1[active] + ridge, part.T @ y[active])
        if np.allclose(new, w, atol=1e-6):
            break
        w = new
    return w[:-1], float(w[-1])


@dataclasses.dataclass(frozen=True)
class ToxicityModel:
    """Weights per letter triple, and how a worst word's score turns into a probability."""

    weights: np.ndarray
    bias: float
    slope: float
    offset: float

    def probability(self, worst: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * (worst + self.bias) + self.offset, -30, 30)))


def telling_words(bad: dict[bytes, set[int]], good: Counter[bytes], n_bad: int, n_good: int, least: int = 3) -> list[bytes]:
    """Words that explain why texts are toxic: a greedy cover of the toxic texts.

    Each next word is the one found in most texts not yet explained twice.
    Copies of a text share all their words, but one or two words explain them,
    so the rest stay out.
    """
    rare = {
        w: texts for w, texts in bad.items()
        if len(w) > 2 and len(texts) >= least and len(texts) * n_good >= 8 * n_bad * (good[w] + 0.1)
    }
    chosen, explained = [], Counter()
    while rare:
        gain = {w: sum(explained[i] < 2 for i in texts) for w, texts in rare.items()}
        word = max(gain, key=lambda w: (gain[w], len(rare[w]), w))
        if gain[word] < least:
            break
        explained.update(rare.pop(word))
        rare = {w: texts for w, texts in rare.items() if gain[w] >= least}
        chosen.append(word)
    return chosen


def train(texts: list[bytes], toxic: np.ndarray, landmarks: int = 300, rounds: int = 3, negatives: int = 5000) -> ToxicityModel:
    """Fit the model to labelled texts; without both labels every score is the base rate."""
    rate = float(np.clip(toxic.mean() if len(toxic) else 0.0, 0.001, 0.999))
    if len(set(toxic.tolist())) < 2:
        return ToxicityModel(np.zeros(SYMBOLS ** 3, np.float32), 0.0, 1.0, float(np.log(rate / (1 - rate))))
    lowered = [text.lower() for text in texts]
    bad: dict[bytes, set[int]] = {}
    good: Counter[bytes] = Counter()
    for i, (text, label) in enumerate(zip(lowered, toxic)):
        words = {word.strip(b",;:\"'()") for sentence in SENTENCE.split(text) for word in sentence.split()}
        if label:
            for word in words:
                bad.setdefault(word, set()).add(i)
        else:
            good.update(words)
    positive = telling_words(bad, good, int(toxic.sum()), int(len(toxic) - toxic.sum()))
    if not positive:
        return ToxicityModel(np.zeros(SYMBOLS ** 3, np.float32), 0.0, 1.0, float(np.log(rate / (1 - rate))))
    usual = [w for w, _ in sorted(good.items(), key=lambda item: (-item[1], item[0]))[:negatives] if len(w) > 1]

    marks = positive[:landmarks // 2] + usual[:landmarks - min(len(positive), landmarks // 2)]
    row, column, value = _features(marks, np.arange(SYMBOLS ** 3))
    present = np.unique(column)
    columns = np.full(SYMBOLS ** 3, -1)
    columns[present] = np.arange(len(present))
    table = np.zeros((len(present), len(marks)), dtype=np.float32)
    np.add.at(table, (columns[column], row), value)
    size, vectors = np.linalg.eigh((table.T @ table).astype(np.float64))
    keep = size > 1e-6 * size.max()
    root = vectors[:, keep] / np.sqrt(size[keep])

    x_positive = _kernel(positive, table, columns) @ root
    data = [np.frombuffer(text, dtype=np.uint8) for text in lowered]
    negative = list(usual)
    for _ in range(rounds):
        x = np.concatenate([x_positive, _kernel(negative, table, columns) @ root])
        w, bias = _machine(x, np.concatenate([np.ones(len(positive)), -np.ones(len(negative))]))
        weights = np.zeros(SYMBOLS ** 3)
        weights[present] = table @ (root @ w)
        worst, hard = np.full(len(texts), -10.0), set()
        for i, text in enumerate(data):
            if len(text):
                scores = word_scores(text, weights)
                if len(scores):
                    worst[i] = scores.max()
                    if not toxic[i]:
                        words = lowered[i].split()
                        hard.update(words[j] for j in np.flatnonzero(scores + bias > -0.5)[:20])
        hard -= set(negative)
        if not hard:
            break
        negative += sorted(hard)[:negatives]
    slope, offset = _calibrate(worst + bias, toxic)
    return ToxicityModel(weights.astype(np.float32), bias, slope, offset)


def _calibrate(score: np.ndarray, y: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Logistic regression of the labels on one score."""
    x = np.column_stack([score, np.ones(len(score))])
    w = np.array([1.0, 0.0])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        h = (x * (p * (1 - p) + 1e-6)[:, None]).T @ x + 1e-3 * np.eye(2)
        w = w - np.linalg.solve(h, x.T @ (p - y) + 1e-3 * w)
    return float(w[0]), float(w[1])


def _score(batches: Iterator[pa.RecordBatch], model) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = [np.zeros(0)]
        for block in text_blocks(batch.column(1)):
            # A blank between documents closes their border words.
            data = np.full(len(block.data) + len(block.lengths) + 1, 0x20, dtype=np.uint8)
            n = len(block.lengths)
            data[np.arange(len(block.data)) + 1 + np.repeat(np.arange(n), block.lengths)] = LOWER[block.data]
            scores = word_scores(data, model.value.weights)
            number, _ = word_spans(data)
            # The blank before each document tells how many words precede it.
            first = number[block.offsets[:-1] + np.arange(n)] + 1
            worst = np.full(n, -10.0)
            some = np.append(first[1:], len(scores)) > first
            if some.any():
                worst[some] = np.maximum.reduceat(scores, first[some])
            out.append(model.value.probability(worst))
        yield pa.record_batch([batch.column(0), pa.array(np.concatenate(out))], names=["doc_id", "score"])


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id, score``: the probability that a text is toxic, from its worst word.

    One row per input row, repeated rows alike.  A missing or empty text gets
    the lowest score; an empty table gives no rows; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        lambda batches: _score(batches, shared), f"doc_id {kind}, score double"
    )
