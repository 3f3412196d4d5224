"""Jobs that gather statistics of a whole corpus, against plain versions of the same rules. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter
from itertools import permutations

from pyspark.sql import functions as F

from staylens.llm import filter_audit, quality, resampling

LETTERS = ["the", "Red", "house", "é́", "日本語", "x9", "A", "b", "word" * 12, "ÀB", "#", "it's", "$5"]


def made_up_texts(n: int, seed: int) -> list[str | None]:
    """Texts of a few common words over several lines, with exact copies, empty ones and nulls."""
    rng = random.Random(seed)
    texts = [None, "", "\n \n", "x" * 3000 + "\nb", "the\nthe\r\nthe", "one " * 50, *["same text " * 12] * 5, "LOUD " * 60]
    lines = [" ".join(rng.choice(LETTERS) for _ in range(rng.randrange(9))) for _ in range(40)]
    return texts + ["\n".join(rng.choice(lines) for _ in range(rng.randrange(1, 25))) for _ in range(n)]


def lower_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def run_features(text: str | None) -> Counter:
    words = lower_words(text)
    return Counter(zlib.crc32(" ".join(words[i : i + n]).encode()) % 10000 for n in (1, 2, 3) for i in range(len(words) - n + 1))


def test_resampling_equals_a_plain_count(spark):
    texts, target = made_up_texts(300, 5), made_up_texts(9, 6)
    docs = spark.createDataFrame([(3 * i, t) for i, t in enumerate(texts)], "doc_id long, text string").withColumns(
        {"bucket": F.lit("x"), "n": F.lit(1), "score": F.lit(None).cast("int")})
    found = {r["doc_id"]: r for r in resampling.resample(docs.repartition(7), spark.createDataFrame([(t,) for t in target], "text string")).collect()}
    features, wanted = [run_features(t) for t in texts], Counter()
    for t in target:
        wanted += run_features(t)
    corpus = sum(features, Counter())
    gain = {b: math.floor(1000 * math.log((wanted[b] + 1) * (corpus.total() + 10000) / ((corpus[b] + 1) * (wanted.total() + 10000)))) for b in corpus}
    scores = {}
    for i, (text, own) in enumerate(zip(texts, features)):
        weight = sum(gain[b] * n for b, n in own.items())
        h = int(hashlib.sha256(f"42:{3 * i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        assert (found[3 * i]["n_features"], found[3 * i]["weight"], found[3 * i]["score"]) == (own.total(), weight, score)
        if len(lower_words(text)) >= 20:
            scores[3 * i] = score
    drawn = sorted(scores, key=lambda i: (-scores[i], i))[: len(scores) * 5 // 100]
    assert len(drawn) > 5 and {i: r["rank"] for i, r in found.items() if r["rank"]} == {i: n for n, i in enumerate(drawn, 1)}


def test_resampling_of_odd_tables(spark):
    docs = spark.createDataFrame([(None, "a b " * 20), (1, "a b " * 20), (1, "c"), (2, "a b " * 20)], "doc_id long, text string")
    nothing = docs.limit(0)
    found = resampling.resample(docs, nothing, percent=50).collect()
    assert sorted((r["doc_id"] or 0, r["n_features"]) for r in found) == [(0, 117), (1, 1), (1, 117), (2, 117)]
    assert [(r["n_features"], r["rank"]) for r in found if r["rank"]] == [(117, 1)]
    assert next(r["score"] for r in found if r["doc_id"] is None) is None
    assert resampling.resample(nothing, docs).count() == 0


def failed(text: str) -> set[str]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {name for name, fails in (("A", len(words) < 50), ("B", 100 * len(set(words)) < 65 * len(words)),
                                     ("C", 100 * len(re.findall("[A-Z]", text)) > 5 * len(text)), ("D", re.search(r"[#$%&*|]", text))) if fails}


def test_filter_audit_equals_applying_every_order(spark):
    rng = random.Random(8)
    texts = made_up_texts(150, 7) + [" ".join(f"w{rng.randrange(200)}" for _ in range(60)) for _ in range(40)]
    texts += texts[-10:] + [texts[-1] + " "]
    rows = [(i, t, rng.choice(["web", "books", "", None])) for i, t in enumerate(texts)]
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1, None])) for i in range(0, 400, 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumns({"failed": F.lit("x"), "part": F.lit(1), "hash": F.lit(0)})
    report = filter_audit.audit_filters(docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).collect()
    found = {(r["part"], r["filter_order"], r["step"]): r for r in report}
    seen, fails = set(), {}
    for i, text, _ in rows:
        fails[i] = failed(text or "") | ({"E"} if (text or "") in seen else set())
        seen.add(text or "")
    good, toxic = {i for i, q, _ in labels if q == 1}, {i for i, _, t in labels if t == 1}
    parts = {source or "" for _, _, source in rows}
    assert len(found) == len(report) == 600 * len(parts)
    for part in parts:
        members, total = {i for i, _, source in rows if (source or "") == part}, Counter()
        for order in permutations("ABCDE"):
            left = set(members)
            for step, name in enumerate(order, 1):
                gone = {i for i in left if name in fails[i]}
                r = found[part, "".join(order), step]
                assert r["redundant"] == sum(name in fails[i] for i in members - left)
                left -= gone
                total[name] += len(gone)
                assert (r["kept"], r["removed"], r["good_lost"], r["toxic_lost"]) == (len(left), len(gone), len(gone & good), len(gone & toxic))
                assert r["unique_fails"] == sum(fails[i] == {name} for i in members)
        assert all(r["shapley"] == total[r["filter_order"][r["step"] - 1]] for r in report if r["part"] == part)


def test_filter_audit_of_odd_tables(spark):
    docs = spark.createDataFrame([(None, "a", "s"), (None, "a", "s"), (4, "a", "s"), (4, "a", "t")], "doc_id long, text string, source string")
    labels = spark.createDataFrame([(4, 1, 1), (4, 0, 0), (9, 1, 1), (None, 1, 1)], "doc_id long, quality int, toxic int")
    first = {r["part"]: r for r in filter_audit.audit_filters(docs, labels).filter("filter_order = 'ABCDE' and step = 1").collect()}
    assert (first["s"]["removed"], first["s"]["good_lost"], first["t"]["removed"], first["t"]["good_lost"]) == (2, 0, 1, 1)
    assert first["s"]["unique_fails"] == 2
    assert filter_audit.audit_filters(docs.limit(0), labels).count() == 0


def test_texts_are_not_shuffled_to_meet_the_estimates_of_few_groups(spark):
    docs = spark.createDataFrame([(i, " ".join(f"word{i + j}" for j in range(25 + i)), "en", "web") for i in range(12)],
                                 "doc_id long, text string, lang string, source string")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = quality.judge_texts(docs)._jdf.queryExecution().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_estimates_lean_on_wider_groups_without_meeting_in_every_pair_of_partitions(spark):
    docs = spark.createDataFrame([(i, " ".join(f"word{i + j}" for j in range(25 + i)), "en", "web") for i in range(12)],
                                 "doc_id long, text string, lang string, source string")
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {key: spark.conf.get(key) for key in settings}
    spark.sparkContext.setJobGroup("quality estimates", "")
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        quality.judge_texts(docs)
        tracker = spark.sparkContext.statusTracker()
        stages = {stage for job in tracker.getJobIdsForGroup("quality estimates") for stage in tracker.getJobInfo(job).stageIds}
        tasks = [info.numTasks for info in map(tracker.getStageInfo, stages) if info]
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        for key, value in before.items():
            spark.conf.set(key, value)
    assert 0 < max(tasks) <= 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
