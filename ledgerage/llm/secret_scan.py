"""Find passwords, tokens and keys in texts.

Three rules find secrets with a known look: values assigned to a telling name,
access keys, and long hexadecimal strings.  A small convolutional network over
characters then judges every other candidate, any long string that mixes
letters with digits or capitals, together with the text around it.  It learns
from labelled findings, a table's in parallel tasks whose networks are averaged
after every round.  Its scores are calibrated on findings it has not
learnt from, which also set the thresholds: the highest ones that still find
the share of secrets asked for.
"""

from __future__ import annotations

import dataclasses
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from ledgerage.llm.text import LOWER, Block, spans, text_blocks
from ledgerage.session import materialize

# Rules by kind: the pattern, the group that must have a length, and that length.
RULES = {
    "assign": (re.compile(rb"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), 1, 6),
    "access": (re.compile(rb"AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile(rb"[0-9a-f]+"), 0, 24),
}
ASSIGNED_NAMES = (b"passw", b"secret", b"token", b"api")
KINDS = [*RULES, "other"]

# Candidates are runs of these bytes, without dots or dashes at their ends.
KEY_BYTES = np.zeros(256, dtype=bool)
KEY_BYTES[list(b"+/_.-0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz")] = True
CANDIDATE_BYTES = 12
CONTEXT_BYTES = 24
# Longer values are judged like all others, but learnt from in pieces.
LEARNT_BYTES = 1024
# Findings of one label that a task learns from, about as many as it draws in all its steps, and how many it needs.
TASK_FINDINGS, LEAST_FINDINGS = 18_000, 64

DEPTH, WIDTH, FILTERS = 8, 5, 24
# Symbols of the network: bytes around a candidate, bytes in it, and a filler.
INSIDE, FILLER = 256, 512
ALPHABETS = [
    np.frombuffer(letters, dtype=np.uint8) for letters in (
        b"0123456789abcdef", b"0123456789ABCDEF", b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ",
        b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz-_",
    )
]

LABELLED = pa.schema([("left", pa.binary()), ("value", pa.binary()), ("right", pa.binary()), ("secret", pa.int32())])
FOUND = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())]))


@dataclasses.dataclass(frozen=True)
class Finding:
    """A candidate and the bytes before and after it."""

    left: bytes
    value: bytes
    right: bytes

    @property
    def assigned(self) -> bool:
        return self.left.rstrip(b"\"' ").endswith((b"=", b":"))


def rule_matches(text: bytes, runs: list[tuple[int, int]], named: bool) -> list[tuple[int, int, str]]:
    """Matches of the rules; ``runs`` are the text's candidates' ranges, ``named`` that it has a telling name."""
    found = []
    for kind, (pattern, group, least) in RULES.items():
        for start, end in ([(0, len(text))] if named else []) if kind == "assign" else runs:
            found += [(m.start(), m.end(), kind) for m in pattern.finditer(text, start, end) if len(m[group]) >= least]
    return found


def scan_block(block: Block) -> Iterator[tuple[int, bytes, list[tuple[int, int, str]], list[tuple[int, int]]]]:
    """Texts of a block that hold any match or candidate: row, bytes, rule matches, other candidates."""
    data, offsets = block.data, block.offsets
    begin, end, _ = spans(KEY_BYTES[data], offsets)
    long = end - begin >= CANDIDATE_BYTES
    begin, end = begin[long], end[long]
    digit = (data >= ord("0")) & (data <= ord("9"))
    upper = (data >= ord("A")) & (data <= ord("Z"))
    mixed = digit.copy()
    mixed[1:] |= upper[1:] & (data[:-1] >= ord("a")) & (data[:-1] <= ord("z"))
    total = np.append(0, np.cumsum(mixed))
    is_candidate = total[end] > total[begin]
    first = np.searchsorted(begin, offsets)

    lowered, named = LOWER[data].tobytes(), set()
    for name in ASSIGNED_NAMES:
        at = lowered.find(name)
        while at >= 0:
            row = int(np.searchsorted(offsets, at, side="right")) - 1
            named.add(row)
            at = lowered.find(name, int(offsets[row + 1]))
    for row in sorted(named.union(np.flatnonzero(np.diff(first)).tolist())):
        text = data[offsets[row]:offsets[row + 1]].tobytes()
        here = slice(first[row], first[row + 1])
        runs = list(zip((begin[here] - offsets[row]).tolist(), (end[here] - offsets[row]).tolist()))
        matches = rule_matches(text, runs, row in named)
        others = []
        for (start, stop), candidate in zip(runs, is_candidate[here]):
            run = text[start:stop]
            start, stop = stop - len(run.lstrip(b".-")), start + len(run.rstrip(b".-"))
            if candidate and stop - start >= CANDIDATE_BYTES:
                others.append((start, stop))
        if matches or others:
            yield block.first + row, text, matches, others


def overlaps(start: int, end: int, matches: list[tuple[int, int, str]]) -> bool:
    return any(start < e and s < end for s, e, _ in matches)


def _around(text: bytes, start: int, end: int) -> Finding:
    return Finding(text[max(0, start - CONTEXT_BYTES):start], text[start:end], text[end:end + CONTEXT_BYTES])


def _labelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in text_blocks(batch.column(0)):
            out = []
            for _, text, matches, others in scan_block(block):
                for start, end in others:
                    for at in range(start, end, LEARNT_BYTES):
                        to = min(at + LEARNT_BYTES, end)
                        out.append((*dataclasses.astuple(_around(text, at, to)), int(overlaps(at, to, matches))))
            if out:
                yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*out), LABELLED)], schema=LABELLED)


def labelled_findings(docs: DataFrame) -> DataFrame:
    """``left, value, right, secret``: every candidate, and whether the rules call it a secret.

    Each value counts once however many texts repeat it.  Findings labelled by
    hand can be given to :func:`train_on_table` instead.
    """
    found = docs.select("text").mapInArrow(_labelled, from_arrow_schema(LABELLED))
    once = found.groupBy("value").agg(F.max("secret").alias("secret"), F.min(F.struct("left", "right")).alias("around"))
    return once.select("around.left", "value", "around.right", "secret")


@dataclasses.dataclass
class SecretNet:
    """Symbol vectors, filters with their bias, the weights that combine them, and the calibration.

    A logit becomes a probability after ``scale`` (slope and shift).
    ``thresholds`` holds one for bare and one for assigned candidates.
    """

    vectors: np.ndarray
    filters: np.ndarray
    bias: np.ndarray
    combine: np.ndarray
    scale: tuple[float, float] = (1.0, 0.0)
    thresholds: tuple[float, float] = (np.inf, np.inf)

    def parameters(self) -> list[np.ndarray]:
        return [self.vectors, self.filters, self.bias, self.combine]

    def scores(self, findings: list[Finding]) -> np.ndarray:
        """Calibrated probability that each finding is a secret."""
        if not findings:
            return np.zeros(0)
        slope, shift = self.scale
        logits = _Pass(self, *laid_out(findings)).logits
        return 1 / (1 + np.exp(-np.clip(slope * logits + shift, -30, 30)))

    def accepts(self, findings: list[Finding], scores: np.ndarray) -> np.ndarray:
        limits = np.array([self.thresholds[f.assigned] for f in findings])
        return scores >= limits


def laid_out(findings: list[Finding]) -> tuple[np.ndarray, np.ndarray]:
    """Symbols of all findings in a row, and where each one's left, inner and right part start."""
    parts, sizes = [], []
    filler = np.full(WIDTH, FILLER, dtype=np.int64)
    for f in findings:
        left, value, right = (np.frombuffer(b, dtype=np.uint8).astype(np.int64) for b in (f.left, f.value, f.right))
        parts += [filler[:1], left, value + INSIDE, right, filler]
        sizes += [1 + len(left), len(value), len(right) + WIDTH]
    return np.concatenate([*parts, filler]), np.append(0, np.cumsum(sizes))


class _Pass:
    """One pass through the network: each part of a finding keeps every filter's strongest answer."""

    def __init__(self, net: SecretNet, symbols: np.ndarray, starts: np.ndarray):
        self.net, self.symbols, self.starts = net, symbols, starts
        vectors = net.vectors[symbols]
        self.windows = np.lib.stride_tricks.sliding_window_view(vectors, WIDTH, axis=0)[:starts[-1]] \
            .transpose(0, 2, 1).reshape(-1, WIDTH * DEPTH)
        self.answers = self.windows @ net.filters
        # Windows that reach into the next finding have no say.
        self.answers[(starts[3::3, None] - np.arange(1, WIDTH)).ravel()] = -np.inf
        self.strongest = np.maximum.reduceat(self.answers, starts[:-1])
        self.pooled = np.maximum(self.strongest + net.bias, 0).reshape(-1, 3 * FILTERS)
        self.logits = self.pooled @ net.combine[:-1] + net.combine[-1]

    def gradients(self, secret: np.ndarray) -> list[np.ndarray]:
        """Of the mean logistic loss."""
        error = (1 / (1 + np.exp(-np.clip(self.logits, -30, 30))) - secret) / len(secret)
        back = (np.outer(error, self.net.combine[:-1]) * (self.pooled > 0)).reshape(-1, FILTERS)
        sizes = np.diff(self.starts)
        at = (self.answers == np.repeat(self.strongest, sizes, axis=0)) * np.repeat(back, sizes, axis=0)
        into = (at @ self.net.filters.T).reshape(-1, DEPTH)
        seen = np.lib.stride_tricks.sliding_window_view(self.symbols, WIDTH)[:self.starts[-1]].ravel()
        vectors = np.stack([np.bincount(seen, into[:, d], FILLER + 1) for d in range(DEPTH)], axis=1)
        return [vectors, self.windows.T @ at, back.sum(axis=0), np.append(self.pooled.T @ error, error.sum())]


def varied(finding: Finding, secret: bool, plain: list[Finding], random: np.random.Generator) -> Finding:
    """A finding as it might look elsewhere: a secret may stand in any text and be drawn from any alphabet."""
    if not secret:
        return finding
    if plain and random.random() < 0.5:
        other = plain[random.integers(len(plain))]
        finding = dataclasses.replace(finding, left=other.left, right=other.right)
    if random.random() < 0.5:
        letters = ALPHABETS[random.integers(len(ALPHABETS))]
        finding = dataclasses.replace(finding, value=random.choice(letters, len(finding.value)).tobytes())
    return finding


def _new_net(random: np.random.Generator) -> SecretNet:
    return SecretNet(
        random.normal(0, 0.5, (FILLER + 1, DEPTH)), random.normal(0, 0.2, (WIDTH * DEPTH, FILTERS)),
        np.zeros(FILTERS), np.zeros(3 * FILTERS + 1),
    )


def _descend(state: list[np.ndarray], learnt: list[list[Finding]], part: int, parts: int, steps: int, batch: int, rate: float,
             random: np.random.Generator) -> None:
    """One of ``parts`` equal parts of a descent that takes every finding at least once.

    ``state`` holds the network's parameters and their first and second
    moments, and is changed in place.  ``learnt`` has the plain findings, then
    the secrets; each step takes as many of either.
    """
    half = batch // 2
    steps = max(steps, -(-max(map(len, learnt)) // half))
    net, moments = SecretNet(*state[:4]), list(zip(state[4:8], state[8:]))
    truth = np.repeat([0.0, 1.0], half)
    for step in range(steps * part // parts + 1, steps * (part + 1) // parts + 1):
        drawn = [
            varied(found[i % len(found)], label == 1, learnt[0], random)
            for label, found in enumerate(learnt) for i in range((step - 1) * half, step * half)
        ]
        gradients = _Pass(net, *laid_out(drawn)).gradients(truth)
        pace = rate * min(1.0, 2 * (1 - step / (steps + 1)))
        for p, g, (m, v) in zip(net.parameters(), gradients, moments):
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            p -= pace * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)


def _start(net: SecretNet, random: np.random.Generator) -> list[np.ndarray]:
    net.combine[:-1] = random.normal(0, 0.1, 3 * FILTERS)
    return [*net.parameters(), *(np.zeros_like(p) for _ in range(2) for p in net.parameters())]


def _checked(net: SecretNet, held: list[list[Finding]], plain: list[Finding], random: np.random.Generator) -> tuple[np.ndarray, ...]:
    """Logit, label and whether it is assigned, of two variants of each finding kept for the calibration."""
    checked = [varied(f, label == 1, plain, random) for label, found in enumerate(held) for f in found for _ in range(2)]
    logits = [_Pass(net, *laid_out(checked[i:i + 256])).logits for i in range(0, len(checked), 256)]
    return (np.concatenate([np.zeros(0), *logits]), np.repeat([0.0, 1.0], [2 * len(found) for found in held]),
            np.array([f.assigned for f in checked], dtype=bool))


def _calibrate(net: SecretNet, logits: np.ndarray, truth: np.ndarray, assigned: np.ndarray, counts: np.ndarray, recall: float) -> SecretNet:
    slope, shift = net.scale = calibration(logits, truth, counts)
    scores = 1 / (1 + np.exp(-np.clip(slope * logits + shift, -30, 30)))
    of = [(truth == 1) & (assigned == kind) for kind in (False, True)]
    net.thresholds = tuple(recall_threshold(scores[rows], counts[rows], recall) for rows in of)
    return net


def train(findings: list[Finding], secret: np.ndarray, recall: float = 0.98, steps: int = 600, batch: int = 64, rate: float = 0.01, seed: int = 3) -> SecretNet:
    """Fit the network to labelled findings; every third one is kept for the calibration.

    ``recall`` is the share of secrets that the thresholds must find among
    those kept.  With one label only nothing can be told apart, and the network
    accepts no candidate.
    """
    random = np.random.default_rng(seed)
    net = _new_net(random)
    kept = np.arange(len(findings)) % 3 == 0
    learnt, held = ([[findings[i] for i in random.permutation(np.flatnonzero((secret == label) & rows))] for label in (0, 1)]
                    for rows in (~kept, kept))
    if min(map(len, learnt)) == 0 or not held[1]:
        return net
    _descend(_start(net, random), learnt, 0, 1, steps, batch, rate, random)
    logits, truth, assigned = _checked(net, held, learnt[0], random)
    return _calibrate(net, logits, truth, assigned, np.ones(len(logits)), recall)


def _by_label(table: pa.Table, random: np.random.Generator) -> tuple[list[list[Finding]], list[list[Finding]]]:
    """A task's findings to learn from and to keep, in an order that depends on nothing but their values."""
    rows = sorted(zip(*(table[c].to_pylist() for c in ("value", "left", "right", "secret", "kept"))))
    sides = [[[], []], [[], []]]
    for i in random.permutation(len(rows)):
        value, left, right, secret, kept = rows[i]
        sides[kept][secret].append(Finding(left, value, right))
    return sides[0], sides[1]


def train_on_table(found: DataFrame, recall: float = 0.98, rounds: int = 10, steps: int = 600, batch: int = 64, rate: float = 0.01, seed: int = 3) -> SecretNet:
    """Fit the network to all findings of a table like that of :func:`labelled_findings`, as :func:`train` does.

    Findings are dealt to tasks by their value.  In every round each task goes
    on from the same network with its own findings, and the results are
    averaged.  The calibration and the thresholds count all findings kept for
    them, by logits in steps of a hundredth, so what reaches the caller doesn't
    grow with the table.
    """
    random = np.random.default_rng(seed)
    net = _new_net(random)
    found = materialize(found.where("value IS NOT NULL AND secret IN (0, 1)").select(
        "left", "value", "right", F.col("secret").cast("int").alias("secret"),
        (F.pmod(F.xxhash64(F.lit(seed), "value"), F.lit(3)) == 0).alias("kept")), "findings")
    sizes = {(r.kept, r.secret): r["count"] for r in found.groupBy("kept", "secret").count().collect()}
    learnt = [sizes.get((False, label), 0) for label in (0, 1)]
    if min(learnt) == 0 or (True, 1) not in sizes:
        return net
    tasks = -(-max(learnt) // TASK_FINDINGS)
    # A rare label's findings go to several tasks, so that each can tell both labels apart.
    copies = [min(tasks, -(-LEAST_FINDINGS * tasks // n)) for n in learnt]
    copy = F.explode(F.sequence(F.lit(0), F.when(F.col("kept"), 0).when(F.col("secret") == 1, copies[1] - 1).otherwise(copies[0] - 1)))
    dealt = found.withColumn("copy", copy).withColumn("task", F.pmod(F.xxhash64("value") % tasks + F.col("copy"), F.lit(tasks))) \
        .drop("copy").groupBy("task")

    state = _start(net, random)
    rounds = rounds if tasks > 1 else 1
    for number in range(rounds):
        def learn(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
            mine = [np.array(p) for p in state]
            own, _ = _by_label(table, np.random.default_rng([seed, key[0].as_py()]))
            if all(own):
                _descend(mine, own, number, rounds, steps, batch, rate, np.random.default_rng([seed, key[0].as_py(), number]))
            flat = np.concatenate([p.ravel() for p in mine])
            return pa.table({"at": np.arange(len(flat)), "value": flat})

        # Decimals add up to the same sum in any order.
        mean = dealt.applyInArrow(learn, "at bigint, value double").groupBy("at").agg(
            (F.sum(F.col("value").cast("decimal(28,18)")).cast("double") / F.count("value")).alias("value")).toPandas()
        flat = mean.sort_values("at")["value"].to_numpy()
        ends = np.cumsum([p.size for p in state])
        state = [part.reshape(p.shape) for part, p in zip(np.split(flat, ends[:-1]), state)]
    net = SecretNet(*state[:4])

    def check(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        own, held = _by_label(table, np.random.default_rng([seed, key[0].as_py()]))
        logits, truth, assigned = _checked(net, held, own[0], np.random.default_rng([seed, key[0].as_py(), rounds]))
        return pa.table({"logit": np.floor(np.clip(logits, -30, 30) * 100).astype(np.int64), "truth": truth, "assigned": assigned})

    counted = dealt.applyInArrow(check, "logit bigint, truth double, assigned boolean") \
        .groupBy("logit", "truth", "assigned").count().orderBy("logit", "truth", "assigned").toPandas()
    return _calibrate(net, counted["logit"].to_numpy() / 100, *(counted[c].to_numpy() for c in ("truth", "assigned", "count")), recall)


def calibration(logits: np.ndarray, truth: np.ndarray, counts: np.ndarray, rounds: int = 50) -> tuple[float, float]:
    """Slope and shift that make logits fit the labels, by Newton's method with a weak pull to 1 and 0."""
    weights, x = np.array([1.0, 0.0]), np.stack([logits, np.ones(len(logits))], axis=1)
    # Labels a little short of 0 and 1 keep the slope finite where all logits are right.
    secrets, plain = counts[truth == 1].sum(), counts[truth == 0].sum()
    smooth = np.where(truth == 1, (secrets + 1) / (secrets + 2), 1 / (plain + 2))
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (counts * (p - smooth)) + 0.01 * (weights - [1, 0])
        curve = (x * (counts * p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(2)
        step = np.linalg.solve(curve, slope)
        weights = weights - step / max(1.0, np.abs(step).max())
    return float(weights[0]), float(weights[1])


def recall_threshold(scores: np.ndarray, counts: np.ndarray, recall: float) -> float:
    """The highest threshold that the given share of the secrets' scores reaches; each score stands ``counts`` times."""
    if not len(scores):
        return float("inf")
    order = np.argsort(scores)
    below = np.floor((1 - recall) * counts.sum())
    return float(scores[order][np.searchsorted(np.cumsum(counts[order]), below, side="right")])


def _find(batches: Iterator[pa.RecordBatch], shared) -> Iterator[pa.RecordBatch]:
    net = shared.value
    for batch in batches:
        found: list[list[dict]] = [[] for _ in range(len(batch))]
        for block in text_blocks(batch.column(1)):
            for row, text, matches, others in scan_block(block):
                findings = [_around(text, s, e) for s, e in others]
                scores = net.scores(findings)
                good = net.accepts(findings, scores)
                spotted = [(s, e, kind, None) for s, e, kind in matches] + [
                    (s, e, "other", float(p)) for (s, e), p, ok in zip(others, scores, good) if ok and not overlaps(s, e, matches)
                ]
                if not spotted:
                    continue
                spotted.sort(key=lambda f: (f[0], KINDS.index(f[2])))
                characters = np.append(0, np.cumsum((np.frombuffer(text, dtype=np.uint8) & 0xC0) != 0x80))
                found[row] = [
                    {"kind": kind, "start": characters[s], "end": characters[e], "score": p} for s, e, kind, p in spotted
                ]
        yield pa.record_batch([batch.column(0), pa.array(found, FOUND)], names=["doc_id", "findings"])


def find_secrets(docs: DataFrame, net: SecretNet) -> DataFrame:
    """``doc_id, findings``: every secret as ``kind, start, end, score``, by start.

    ``kind`` is the rule that matched (``assign``, ``access``, ``hex``) or
    ``other`` for a candidate that only the network accepts; only those have a
    score.  Ranges are in characters, the end exclusive.  Ranges of different
    rules may overlap.

    One row per input row, repeated rows alike.  Missing and empty texts have
    no findings; an empty table gives no rows; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(net)
    schema = pa.schema([("findings", FOUND)])
    kind = docs.schema["doc_id"].dataType.simpleString()
    findings = from_arrow_schema(schema)["findings"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(lambda batches: _find(batches, shared), f"doc_id {kind}, findings {findings}")
