"""Every text operator against a plain-Python version, on small made-up documents."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from ledgerage.llm import (
    class_lm, decontamination, line_dedup, ngram_join, quality_net, quality_rules, repeated_passages, source_mix,
    token_counts, toxicity,
)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id bigint, text string, source string, size string, target int, row int, n int, label string"


def lower(text: str) -> str:
    return text.translate({i: i + 32 for i in range(65, 91)})


def made_up_texts() -> list[str | None]:
    """Invented prose with copies, near copies, shared lines and odd rows."""
    random.seed(11)
    syllables = ["an", "ber", "co", "dé", "est", "fi", "Gor", "hu", "ß", "日", "li", "mo"]
    word = lambda: "".join(random.choice(syllables) for _ in range(random.randint(1, 4)))
    line = lambda n: " ".join(word() for _ in range(n))
    texts: list[str | None] = ["\n".join(line(random.randint(3, 25)) for _ in range(random.randint(1, 8))) for _ in range(30)]
    base = line(150)
    for i in range(12):
        words = base.split(" ")
        for _ in range(i % 4):
            words[random.randrange(len(words))] = word()
        texts.append(" ".join(words))
    shared = line(12)
    texts += [f"{line(9)}\n  {shared.upper() if i % 2 else shared}\t\n{line(4)}" for i in range(5)]
    passage = line(90)
    texts += [f"{line(30)} {passage} {line(20)}" for _ in range(3)]
    return [*texts, None, "", " \n\t ", "one", "one", "\n\n", "la " * 900, texts[0], line(4000)]


@pytest.fixture(scope="module")
def texts():
    return made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Extra columns carry names that the operators use themselves."""
    rows = [(i, t, [None, "a", "b", "c"][i % 4] if i % 3 else "a", "x", 1, 2, 3, "y") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_quality_figures(docs, texts, nothing):
    for r in quality_rules.quality_report(docs).collect():
        text = texts[r.doc_id] or ""
        words = WORD.findall(text)
        triples = Counter(zip(words, words[1:], words[2:]))
        covered = {j for i in range(len(words) - 2) if triples[tuple(words[i:i + 3])] > 1 for j in (i, i + 1, i + 2)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(covered))
        assert r.n_dup_lines == len(lines) - len(set(lines))
        assert r.base_failed == (len(words) < 50 or 2 * len(covered) > len(words))
    assert quality_rules.clean_documents(docs).columns == docs.columns
    assert quality_rules.quality_report(nothing).count() == 0


def test_line_rules_name_what_is_wrong():
    rules = quality_rules.LineRules()
    assert rules.failure(b"Home | News | Sports | Contact") == "navigation"
    assert rules.failure(b"buy### now$$$ cheap%%%") == "punctuation"
    assert rules.failure(b"THIS IS ALL VERY LOUD") == "shouting"
    assert rules.failure(b"so so so so so so so so fine") == "repetition"
    assert rules.failure(b"(c) Some Firm. All rights reserved.") == "boilerplate"
    assert rules.failure("Ein ganz gewöhnlicher Satz, mit Komma.".encode()) is None


def test_mix_meets_targets(docs, nothing):
    first = {r.doc_id: r for r in source_mix.mix_sources(docs).collect()}
    again = {r.doc_id: r for r in source_mix.mix_sources(docs.repartition(3)).collect()}
    assert first == again
    by_source = defaultdict(list)
    for r in first.values():
        assert r.taken <= 3 * r["size"]
        by_source[r.source].append(r)
    for rows in by_source.values():
        assert abs(sum(r.taken for r in rows) - rows[0].target) <= 1
        assert rows[0].target <= 3 * rows[0].source_size + 1e-6
    assert sum(rows[0].target for rows in by_source.values()) == pytest.approx(sum(r["size"] for r in first.values()))
    assert source_mix.mix_sources(nothing).count() == 0
    copies = source_mix.repeat_documents(docs).groupBy("doc_id").agg({"words": "sum"}).collect()
    assert {r[0]: r[1] for r in copies} == {k: r.taken for k, r in first.items() if r.taken}


def test_shared_lines_stay_in_the_last_document(docs, texts, nothing):
    key = lambda line: lower(line.strip(" \t\n\x0b\x0c\r"))
    holders = defaultdict(set)
    for i, text in enumerate(texts):
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    for r in line_dedup.drop_shared_lines(docs).collect():
        text = texts[r.doc_id]
        keep = [x for x in (text or "").split("\n")
                if len(key(x)) < 20 or len(holders[key(x)]) < 3 or max(holders[key(x)]) == r.doc_id]
        assert r.text == (None if text is None else "\n".join(keep))
    assert line_dedup.drop_shared_lines(nothing).count() == 0


def test_long_runs_may_cross_partitions(spark):
    # A made-up line in 400 documents, sorted over many ranges.
    many = spark.range(400).selectExpr("id AS doc_id", "'the very same line in all of them' AS text")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "23")
    try:
        assert [r.doc_id for r in line_dedup.drop_shared_lines(many).where("dropped_lines = 0").collect()] == [399]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_groups_of_similar_documents(docs, texts, nothing):
    sets = []
    for text in texts:
        words = WORD.findall(lower(text or ""))
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in ngram_join.group_similar(docs).collect()}
    assert got == {i: (len(sets[i]), group[i]) for i in range(len(texts))}
    assert ngram_join.group_similar(nothing).count() == 0


@pytest.mark.parametrize("size", [1, 9, 60, 300, 512, 513, 3000])
def test_sketches_rule_out_no_partner(spark, size):
    """Sets that share just enough always pass; short ones that share half don't."""
    def sketch(values):
        found = ngram_join._sketch(values)
        return None if found is None else found.tolist()

    random = np.random.default_rng(size)
    rows, expected = [], []
    shared = -(-size * 8 // 9)
    own = size - shared
    for _ in range(50):
        values = np.unique(random.integers(0, 1 << 64, size + own, dtype=np.uint64))
        random.shuffle(values)
        a, b = values[:size], np.concatenate([values[:shared], values[size:]])
        overlap = len(np.intersect1d(a, b))
        half = np.concatenate([a[:size // 2], random.integers(0, 1 << 64, size - size // 2, dtype=np.uint64)])
        members = [(0, len(a), 7, sketch(a))]
        if 100 * overlap >= 80 * len(np.union1d(a, b)):
            members.append((1, len(b), 8, sketch(b)))
        expected.append([m[0] for m in members[1:]])
        if size in (60, 300):
            members.append((2, size, 9, sketch(half)))
        rows.append((len(rows), size, 7, sketch(a), members))
    searches = spark.createDataFrame(rows, "n int, size bigint, label bigint, sketch array<bigint>, "
                                           "members array<struct<doc_id bigint, size bigint, label bigint, sketch array<bigint>>>")
    got = searches.selectExpr("n", f"{ngram_join._possible_partners(80)} AS members").orderBy("n").collect()
    assert [[m.doc_id for m in r.members] for r in got] == expected and all(expected)


def test_token_counts_equal_the_library(docs, texts, nothing, monkeypatch):
    tokenizers = pytest.importorskip("tokenizers")
    # A table that misses most pre-tokens leaves them to the workers' caches.
    monkeypatch.setattr(token_counts, "FREQUENT", 100)
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names no folder of vocabularies")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = tokenizers.Tokenizer.from_file(path)
    for r in token_counts.count_tokens(docs, path).collect():
        text = texts[r.doc_id] or ""
        assert r.n_bytes == len(text.encode())
        assert r.n_tokens == len(library.encode(text, add_special_tokens=False).ids)
    assert token_counts.count_tokens(nothing, path).count() == 0
    with open(path, encoding="utf-8") as f:
        lengths = token_counts.frequent_lengths(f.read(), ["Gorhuestan ber\n Gorhuestan"])
    assert lengths[" Gorhuestan"] == len(library.encode(" Gorhuestan").ids) > 1


@pytest.mark.parametrize("pass_words", [1_000_000, 40])
def test_benchmark_passages(spark, docs, texts, pass_words):
    pattern = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    items = [" ".join(texts[3].split()[2:30]), texts[5], "one", None, "", " ".join(texts[40].split()[:10]) + " never seen"]
    benchmark = spark.createDataFrame([(i, t, 0) for i, t in enumerate(items)], "item_id bigint, text string, hits int")
    windows = defaultdict(set)
    for i, item in enumerate(items):
        words = pattern.findall(lower(item or ""))
        size = min(10, len(words))
        for j in range(len(words) - size + 1 if size else 0):
            windows[tuple(words[j:j + size])].add(i)
    for r in decontamination.find_benchmark_passages(docs, benchmark, pass_words=pass_words).collect():
        words, hit, found = pattern.findall(lower(texts[r.doc_id] or "")), set(), set()
        for size in {len(w) for w in windows}:
            for j in range(len(words) - size + 1):
                if (w := tuple(words[j:j + size])) in windows:
                    hit |= set(range(j, j + size))
                    found |= windows[w]
        assert r.n_words == len(words)
        assert {i for run in r.hits for i in range(run["start"], run["end"])} == hit
        assert set(r["items"]) == found
    assert decontamination.find_benchmark_passages(docs, benchmark.limit(0)).where("size(hits) > 0").count() == 0


def test_repeated_passages_go_to_the_byte(docs, texts, nothing):
    length = 400
    data = [(t or "").encode() for t in texts]
    seen = Counter(t[i:i + length] for t in data for i in range(len(t) - length + 1))
    for r in repeated_passages.remove_repeated_passages(docs, length).collect():
        text = data[r.doc_id]
        gone = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if seen[text[i:i + length]] > 1:
                gone[i:i + length] = b"\x01" * length
        kept = bytes(b for b, g in zip(text, gone) if not g)
        assert hashlib.sha256(r.kept).digest() == hashlib.sha256(kept).digest()
        assert sum(run["end"] - run["start"] for run in r.removed) == sum(gone)
    assert repeated_passages.remove_repeated_passages(nothing, length).count() == 0


def test_language_model_counts_and_beats_unigrams(docs, texts, nothing):
    import math

    rows = class_lm.score_texts(docs, docs.doc_id % 5 != 0).collect()
    tokens = [[*WORD.findall(lower(t or "")), None] for t in texts]
    counts = Counter(w for i, words in enumerate(tokens) if i % 5 for w in words)
    total = sum(counts.values())
    for r in rows:
        words = tokens[r.doc_id]
        assert (r.n_tokens, r.train_tokens, r.n_known) == (len(words), total, sum(w in counts for w in words))
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words))
    held = [r for r in rows if r.doc_id % 5 == 0]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)
    assert class_lm.score_texts(nothing, nothing.doc_id > 0).count() == 0


def test_documents_without_an_id_stay_in_the_mix(spark):
    rows = [(i if i % 2 else None, f"text {i} " * 5, "ab"[i % 3 == 0]) for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, source string")
    targets = {r.source: round(r.target) for r in source_mix.mix_sources(docs).collect()}
    copies = source_mix.repeat_documents(docs).collect()
    assert {s: sum(r.words for r in copies if r.source == s) for s in "ab"} == targets
    assert {r.text for r in copies if r.doc_id is None and r.source == "a"} == {t for i, t, s in rows if i is None and s == "a"}


def test_unseen_word_is_no_likelier_than_a_word_seen_once(spark):
    frequent, once = " ".join(f"f{i} f{i}" for i in range(1300)), " ".join(f"w{i}on" for i in range(300))
    docs = spark.createDataFrame(
        [(0, f"{frequent} {once}"), (1, "w7on"), (2, "unheardon")], "doc_id bigint, text string"
    )
    score = {r.doc_id: r.score for r in class_lm.score_texts(docs, docs.doc_id == 0).collect()}
    assert score[2] <= score[1]


def test_word_takes_its_class_from_its_own_neighbours(spark, monkeypatch):
    line = lambda noun, verb: f"the {noun} is here they {verb} it now"
    lines = [line(f"f{i}", f"g{i}") for i in range(650)] * 9 + [line(f"n{i}on", f"v{i}on") for i in range(60)] * 6
    texts = [*lines, "the n7on is here", "the v7on is here", "they v7on it now", "they n7on it now"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    scores = lambda: [r.score for r in class_lm.score_texts(docs, docs.doc_id < len(lines)).orderBy("doc_id").collect()]
    whole = scores()
    assert whole[-4] > whole[-3] and whole[-2] > whole[-1]
    # Words that do not fit the table get the same class and count in the join.
    monkeypatch.setattr(class_lm, "TABLE_WORDS", 1310)
    assert scores() == pytest.approx(whole)


def test_toxicity_tolerates_gaps_and_inserted_characters(spark, nothing):
    # The insults and sentences are made up for the test.
    import numpy as np

    random.seed(4)
    plain = "river stone window garden letter winter market silver bridge candle".split()
    sentence = lambda *more: " ".join(random.sample(plain, 6) + list(more)).encode()
    good = [sentence() for _ in range(80)]
    bad = [sentence(random.choice(["dolthead", "muckface"])) for _ in range(40)]
    model = toxicity.train(good + bad, np.repeat([0.0, 1.0], [80, 40]))
    rows = [(1, "you dolthead of the river"), (2, "what a do-lt.head you are"), (3, "silver bridge in winter"), (4, None), (5, "")]
    score = {r.doc_id: r.score for r in toxicity.score_toxicity(spark.createDataFrame(rows, "doc_id int, text string"), model).collect()}
    assert min(score[1], score[2]) > 0.5 > max(score[3], score[4], score[5])
    assert toxicity.score_toxicity(nothing, model).count() == 0


def test_quality_net_learns_from_bytes(spark, nothing):
    import numpy as np

    random.seed(5)
    words = "river stone window garden letter winter market silver bridge candle".split()
    prose = lambda: " ".join(random.choices(words, k=80)) + "."
    junk = lambda: "### ".join(random.choices(words, k=80)) + "$$$"
    net = quality_net.train([prose().encode() for _ in range(60)] + [junk().encode() for _ in range(60)], np.repeat([1.0, 0.0], 60), steps=150)
    rows = [(i, prose() if i % 2 else junk()) for i in range(40)] + [(40, None), (41, "")]
    score = {r.doc_id: r.score for r in quality_net.score_quality(spark.createDataFrame(rows, "doc_id int, text string"), net).collect()}
    assert all((score[i] > 0.5) == bool(i % 2) for i in range(40))
    assert 0 <= score[40] <= 1 and score[40] == pytest.approx(score[41], abs=1e-5)
    assert quality_net.score_quality(nothing, net).count() == 0
