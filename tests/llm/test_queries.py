"""Digests, counts and folds of the ready-made text jobs, against plain Python on small made-up documents."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import Counter, defaultdict

import pytest

from ledgerage.llm import queries

from tests.llm.test_operators import lower, made_up_texts


@pytest.fixture(scope="module")
def texts():
    return made_up_texts()


@pytest.fixture(scope="module")
def items(texts):
    return {10: " ".join(texts[3].split()[2:30]), 9: " ".join(texts[3].split()[5:25]), 7: None}


@pytest.fixture(scope="module")
def folder(spark, texts, items, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(list(items.items()), "item_id bigint, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def digest(data: str | bytes) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def test_deduplicated_lines(spark, folder, texts):
    key = lambda line: lower(line.strip(" \t\n\x0b\x0c\r"))
    holders = defaultdict(set)
    for i, text in enumerate(texts):
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    for r in queries.deduplicated_lines(spark, folder).collect():
        lines = (texts[r.doc_id] or "").split("\n")
        keep = [x for x in lines if len(key(x)) < 20 or len(holders[key(x)]) < 3 or max(holders[key(x)]) == r.doc_id]
        assert (r.n_lines, r.n_dropped, r.kept_sha256) == (len(lines), len(lines) - len(keep), digest("\n".join(keep)))


def test_passages_removed(spark, folder, texts):
    data = [(t or "").encode() for t in texts]
    seen = Counter(t[i:i + 400] for t in data for i in range(len(t) - 399))
    for r in queries.passages_removed(spark, folder).collect():
        text = data[r.doc_id]
        gone = bytearray(len(text))
        for i in range(len(text) - 399):
            if seen[text[i:i + 400]] > 1:
                gone[i:i + 400] = b"\x01" * 400
        want = (len(text), sum(gone), len(re.findall(b"\x01+", gone)), digest(bytes(b for b, g in zip(text, gone) if not g)))
        assert (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) == want


def test_benchmark_hits_sort_their_items_as_text(spark, folder, texts):
    got = {r.doc_id: r for r in queries.benchmark_hits(spark, folder).collect()}
    assert (got[3].n_items, got[3].items_sha256, got[3].contaminated) == (2, digest("10,9"), True)
    assert (got[0].n_items, got[0].n_hit, got[0].items_sha256, got[0].contaminated) == (0, 0, digest(""), False)


def test_folds_follow_the_checksum_of_the_id(spark, folder, texts):
    held = {r.doc_id: r.held_out for r in queries.language_scores(spark, folder).select("doc_id", "held_out").collect()}
    assert held == {i: zlib.crc32(str(i).encode()) % 7 == 2 for i in range(len(texts))}
