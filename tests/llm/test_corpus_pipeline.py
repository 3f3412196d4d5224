"""The whole way from documents to packed sequences on small tables. All texts, names and addresses are made up for the tests."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from staylens.llm import personal_data

WORDS = "the house by lake has room for four guests and a garden with old trees where birds sing early in morning light over still water".split()
DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars int"


def prose(n: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return [" ".join(rng.choice(WORDS) for _ in range(40)) for _ in range(n)]


def store(spark, root: str, rows: list[tuple], labels: list[tuple]) -> str:
    docs = spark.createDataFrame([(i, text, lang, "web", len(text or "")) for i, text, lang in rows], DOCUMENTS)
    docs.selectExpr("*", "'x' AS spans", "1 AS hash", "2 AS `key`").write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    return root


def test_each_stage_removes_what_it_should(spark, tmp_dir):
    clean = prose(60, 1)
    rows = [(i, text, "en") for i, text in enumerate(clean)]
    rows += [(100, clean[5], "en"), (101, clean[6] + " again", None), (102, "日本語 のみ", None), (103, None, "en"), (104, "", None)]
    rows += [(200 + i, text.replace("garden", "zzkrugh").replace("house", "zzkrugh") + " zzkrugh", "en") for i, text in enumerate(prose(30, 2))]
    rows += [(300, clean[7][:100] + " write to jo@example.org now " + prose(1, 3)[0], "en")]
    root = store(spark, tmp_dir, rows, [(i, 1, 0) for i in range(60)] + [(200 + i, 0, 1) for i in range(25)])
    packed = {r["doc_id"] for r in corpus_pipeline.run(spark, root).select("doc_id").collect()}
    assert packed == {*range(60), 300}
    docs = spark.read.parquet(f"{root}/documents.parquet")
    masked = {r["doc_id"]: r for r in corpus_pipeline.mask_personal_data(spark, docs, root).collect()}
    assert "write to [EMAIL] now" in masked[300]["text"] and masked[300]["n_chars"] == len(masked[300]["text"])
    assert masked[3].asDict() == {"doc_id": 3, "text": clean[3], "lang": "en", "source": "web", "n_chars": len(clean[3]), "spans": "x", "hash": 1, "key": 2}


@pytest.mark.parametrize("rows", [[], [(1, "a b c", None), (1, "a b c", None), (None, None, None), (2, "write to jo@example.org", None)]])
def test_documents_without_any_labels(spark, tmp_dir, rows):
    """Nothing can be learnt, so nothing is rejected; only the repeated text without an id of its own is judged by its id."""
    root = store(spark, tmp_dir, rows, [])
    found = {r["doc_id"] for r in corpus_pipeline.run(spark, root).collect()}
    assert found == {i for i, _, _ in rows}


def test_masking_keeps_to_each_row_of_a_repeated_id(spark):
    rows = [(1, "another one without"), (1, "ask bob.c@example.org today"), (None, "or jo@example.org"), (None, "neither"), (2, None)]
    masked = personal_data.mask_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(r["text"] or "" for r in masked) == ["", "another one without", "ask [EMAIL] today", "neither", "or [EMAIL]"]


def test_context_reaches_over_long_words():
    text = "short " + "x" * 500 + " key AB-12345678"
    assert personal_data.words_before(text, text.index("AB-"), 3) == ["short", "x" * 500, "key"]
    assert personal_data.words_before("One two", 3, 3) == ["one"]
