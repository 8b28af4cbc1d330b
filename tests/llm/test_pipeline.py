"""Every stage of the corpus pipeline, on small made-up documents with odd rows."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

STAGES = dict(corpus_pipeline.STAGES)
# Names that the operators use for their own columns.
CLASHES = ["dropped_lines", "dropped_lines_", "copy", "words", "n_dropped", "keep", "component_id", "hits", "size", "taken", "key", "spans"]
SHARED = "This line is the very same in all of these documents, word for word."


def prose(seed: int, n: int = 90) -> str:
    """Invented sentences, one a line."""
    random.seed(seed)
    words = [random.choice("bdfglmnprst") + random.choice("aeiou") + random.choice(["ra", "lin", "ten", "mor", "s"]) for _ in range(400)]
    return "\n".join(" ".join(random.sample(words, 15)).capitalize() + "." for _ in range(n // 15))


@pytest.fixture(scope="module")
def benchmark_item():
    return prose(99, 30)


@pytest.fixture(scope="module")
def texts(benchmark_item):
    near = prose(5, 150)
    return {
        1: prose(1), 2: f"{prose(2)}\n{SHARED}", 3: f"{prose(3)}\n{SHARED}", 4: f"{prose(4)}\n{SHARED}", 5: near, 6: near + " Quite so.",
        7: f"{prose(7)}\n{benchmark_item}", 8: "### $$$\n### %%%", 9: None, 10: "", None: prose(11), 12: prose(12)}


@pytest.fixture(scope="module")
def docs(spark, texts):
    extra = ", ".join(f"{name} int" for name in CLASHES)
    rows = [(i, t, "ab"[(i or 0) % 2], len(t or ""), *range(len(CLASHES))) for i, t in texts.items()]
    # The last document comes twice, byte for byte; its copy stands for a repeated delivery.
    return spark.createDataFrame([*rows, rows[-1]], f"doc_id bigint, text string, source string, n_chars bigint, {extra}")


@pytest.fixture(scope="module")
def folder(spark, docs, benchmark_item, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    docs.write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(1, benchmark_item)], "item_id bigint, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def ids(df):
    return sorted((r.doc_id for r in df.select("doc_id").collect()), key=str)


def test_quality_drops_documents_without_prose(spark, docs, folder):
    kept = STAGES["quality rules"](spark, docs, folder)
    assert kept.schema == docs.schema
    assert ids(kept) == sorted([1, 2, 3, 4, 5, 6, 7, 12, 12, None], key=str)


def test_shared_lines_stay_once(spark, docs, folder, texts):
    kept = STAGES["line dedup"](spark, docs, folder)
    assert kept.columns == docs.columns
    got = {r.doc_id: r for r in kept.collect()}
    assert kept.count() == docs.count()
    for i, text in texts.items():
        want = text if i not in (2, 3) else text.removesuffix(f"\n{SHARED}")
        assert got[i].text == want and got[i].n_chars == (None if want is None else len(want))
        assert [got[i][name] for name in CLASHES] == list(range(len(CLASHES)))


def test_near_duplicates_leave_the_first(spark, docs, folder):
    kept = STAGES["near duplicates"](spark, docs, folder)
    assert kept.columns == docs.columns
    assert ids(kept) == sorted([i for i in ids(docs) if i != 6], key=str)


def test_benchmark_passages_remove_documents(spark, docs, folder):
    kept = STAGES["benchmark decontamination"](spark, docs, folder)
    assert kept.columns == docs.columns
    assert ids(kept) == sorted([i for i in ids(docs) if i != 7], key=str)


def test_mix_takes_every_source(spark, docs, folder):
    mixed = STAGES["source mix"](spark, docs, folder)
    assert mixed.columns == [*docs.columns, "mix_copy", "mix_words"]
    assert {r.source for r in mixed.collect()} == {"a", "b"}


def test_whole_pipeline(spark, folder, docs, tmp_path):
    assert {r.doc_id for r in corpus_pipeline.run(spark, folder).collect()} <= {1, 2, 3, 4, 5, 12, None}
    docs.limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    spark.read.parquet(f"{folder}/benchmark.parquet").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
