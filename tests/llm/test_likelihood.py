"""The maximum-entropy language model, against plain counts and on texts it has not seen. All texts are made up for the tests."""

from __future__ import annotations

import math
import random
import tracemalloc
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from staylens.llm import maxent

SCHEMA = "doc_id long, text string"


def tokens_of(text: str | None) -> list[str]:
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for space in "\t\n\v\f\r":
        lowered = lowered.replace(space, " ")
    return [word for word in lowered.split(" ") if word] + ["<end>"]


def sentences(n: int, seed: int) -> list[str]:
    """Sentences in which the next word depends on the last."""
    rng, follows = random.Random(seed), {"the": ["cat", "dog", "Roof"], "a": ["bird", "tree"], "cat": ["sat", "ran"], "dog": ["ran", "ate"]}
    texts = []
    for _ in range(n):
        words = ["the"]
        for _ in range(rng.randrange(5, 30)):
            words.append(rng.choice(follows.get(words[-1], ["the", "a"])))
        texts.append(" ".join(words))
    return texts


def test_counts_and_base_score_equal_plain_ones(spark):
    texts = [None, "", " \n\t", "É é A a b", "x" * 300_000 + " the", "the\x1fcat the\x0bcat", *sentences(40, 1), *["same same"] * 30]
    docs = spark.createDataFrame(list(enumerate(texts)), SCHEMA).withColumns({"word": F.lit("x"), "n": F.lit(1), "chunk": F.lit(0), "score": F.lit("y")})
    model = maxent.fit_maxent(docs.filter("doc_id % 3 != 0"))
    counts = Counter(token for i, text in enumerate(texts) if i % 3 for token in tokens_of(text))
    total, types = counts.total(), len(counts)
    found = {r["doc_id"]: r for r in maxent.score_texts(docs.repartition(5), model).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        tokens = tokens_of(text)
        assert (found[i]["n_tokens"], found[i]["n_known"], found[i]["train_tokens"]) == (len(tokens), sum(counts[t] > 0 for t in tokens), total)
        assert found[i]["base_score"] == pytest.approx(sum(math.log10((counts[t] + 1) / (total + types + 1)) for t in tokens))


def test_texts_not_seen_score_higher_than_by_single_words(spark):
    docs = spark.createDataFrame(list(enumerate(sentences(1500, 2))), SCHEMA)
    model = maxent.fit_maxent(docs.filter("doc_id % 5 != 0"))
    held_out = maxent.score_texts(docs.filter("doc_id % 5 = 0"), model).agg(F.sum("score"), F.sum("base_score"), F.sum("n_tokens")).first()
    assert (held_out[0] - held_out[1]) / held_out[2] > 0.2  # each word is over 1.6 times as likely
    shuffled = spark.createDataFrame([(1, "the cat ran the dog ate"), (2, "ate dog the ran cat the")], SCHEMA)
    score = {r["doc_id"]: r["score"] for r in maxent.score_texts(shuffled, model).collect()}
    assert score[1] > score[2] + 1


def test_probabilities_of_all_next_words_add_up_to_one(spark):
    docs = spark.createDataFrame(list(enumerate(sentences(200, 3) + [f"the w{i} w{i % 50}" for i in range(400)])), SCHEMA)
    model = maxent.fit_maxent(docs)
    _, features = maxent.context_features(maxent.Tokens([b"", b"the", b"cat", b"ran"], np.array([1, 2, 3, 0]), np.array([4])), model.frequent)
    every = np.arange(maxent.CLASSES)
    classes = 10 ** maxent.class_logs(every, np.repeat(features[-1:], len(every), axis=0), model.weights, model.bias)
    assert classes.sum() == pytest.approx(1, abs=1e-4)
    inside = np.where(every < maxent.ENDINGS, 10**model.unseen, 0)
    for row in model.words.collect():
        inside[model.frequent.get(bytes(row["word"]), maxent.ending_class(bytes(row["word"])))] += 10 ** row["share"]
    assert inside == pytest.approx(np.ones(len(every)))


def test_likelihood_of_odd_tables(spark):
    docs = spark.createDataFrame([(None, "a b"), (None, "a b"), (7, "a b"), (7, "c")], SCHEMA)
    model = maxent.fit_maxent(docs)
    found = maxent.score_texts(docs, model).collect()
    assert sorted((r["doc_id"] or 0, r["n_tokens"]) for r in found) == [(0, 3), (0, 3), (7, 2), (7, 3)]
    assert maxent.score_texts(docs.limit(0), model).count() == 0
    untaught = maxent.score_texts(docs, maxent.fit_maxent(docs.limit(0))).collect()
    assert all(r["n_known"] == r["train_tokens"] == r["base_score"] == 0 and r["score"] < 0 for r in untaught)


def test_memory_of_training_steps_does_not_grow_with_the_text():
    def peak(n: int) -> int:
        tokens = maxent.Tokens([b"", b"the", b"cat", b"ran"], np.arange(n) % 4, np.full(n // 4, 4))
        weights, slope = np.zeros((2, 2**17), np.float32)
        tracemalloc.start()
        try:
            maxent.take_steps(weights, slope, np.zeros(maxent.CLASSES, np.float32), tokens, {b"the": maxent.ENDINGS})
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    assert peak(400_000) < 2 * peak(40_000)


def test_features_of_a_stretch_equal_those_of_the_whole():
    tokens = maxent.Tokens([b"", b"the", b"cat", b"ran"], np.array([1, 2, 3, 0, 0, 2, 0, 1, 1, 3, 2, 0]), np.array([4, 1, 2, 5]))
    whole = maxent.context_features(tokens, {b"the": maxent.ENDINGS})
    for size in (1, 2, 5):
        parts = [maxent.context_features(tokens, {b"the": maxent.ENDINGS}, at, at + size) for at in range(0, 12, size)]
        assert all((np.concatenate(part) == all_of_it).all() for part, all_of_it in zip(zip(*parts), whole))
