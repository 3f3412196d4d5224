"""Small tables with known answers for the operations on texts and vectors. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
import struct

import numpy as np
import pytest
from pyspark.sql import functions as F

from staylens.llm import (
    bpe, jaccard_join, language_id, licenses, neighbours, packing, personal_data, quality, token_counts, toxicity)

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
ODD = ["", " \n", "It's 'tis I'LL <|endoftext|>x<|startoftext|>", "ΑΣ İ é \x1ca\x85b", "aaaaaaa zzzz !!!! 123", "word " * 3000,
       "日本語 \U0001f642 ß", "x" * 5000]


def texts(spark, rows, clashing=True):
    """Rows with ids from 0 and a null text at the end; the extra columns have names that operations use themselves."""
    docs = spark.createDataFrame([(i, t) for i, t in enumerate([*rows, None])], "doc_id long, text string")
    return docs.withColumns({"score": F.lit("x"), "key": F.lit(1), "n": F.lit(None).cast("int")}) if clashing else docs


def empty(spark):
    return spark.createDataFrame([], "doc_id long, text string, lang string, source string, toxic int")


def test_encoding_equals_the_tokenizers_library(spark):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(VOCABULARY)
    rng = random.Random(1)
    rows = ODD + ["".join(rng.choice("abAB'strvedm 1<|>é́\n.Σ") for _ in range(50)) for _ in range(300)]
    found = {r["doc_id"]: r for r in bpe.encode_texts(texts(spark, rows), VOCABULARY, with_ids=True).collect()}
    for i, text in enumerate([*rows, ""]):
        ids = library.encode(text, add_special_tokens=False).ids
        assert found[i]["ids"] == ids and found[i]["n_tokens"] == len(ids)
        assert found[i]["decoded"] == library.decode(ids, skip_special_tokens=False)
        assert found[i]["ids_sha256"] == hashlib.sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest()
    by_word = bpe.TextEncoder(VOCABULARY, by_word=True)
    assert [len(x) // 4 for x in by_word.encode(rows)] == [found[i]["n_tokens"] for i in range(len(rows))]
    assert bpe.encode_texts(empty(spark), VOCABULARY).count() == 0


def test_packing_places_every_piece_once(spark):
    rng = random.Random(2)
    rows = ODD + ["red house " * rng.randrange(1, 700) for _ in range(300)]
    placed = packing.pack_pieces(packing.cut_pieces(texts(spark, rows), VOCABULARY), group_rows=60).toPandas()
    for _, part in placed.sort_values("offset").groupby("sequence_id"):
        assert (part["offset"] == part["length"].cumsum() - part["length"]).all() and part["length"].sum() <= 2048
    for _, part in placed.sort_values("piece").groupby("doc_id"):
        assert (part["start"] == part["length"].cumsum() - part["length"]).all() and (part["length"][:-1] == 2048).all()
    assert placed["doc_id"].nunique() == len(rows) + 1
    assert placed["sequence_id"].nunique() <= packing.lower_bound(placed["length"].to_numpy(), 2048) + 1
    assert packing.pack_documents(empty(spark), VOCABULARY).count() == 0


@pytest.mark.parametrize("least, most, slack", [(1, 99, 1.03), (30, 39, 1.01), (1, 1, 1)])
def test_packing_in_many_groups(spark, monkeypatch, least, most, slack):
    # Sizes of 30 to 39 leave gaps everywhere that no exchange can fill. With all sizes, some of these small
    # groups get more large pieces than others and are certified at more sequences.
    rng = random.Random(6)
    sizes = [rng.randint(least, most) for _ in range(6000)]
    pieces = spark.createDataFrame(list(enumerate(sizes)), "doc_id long, length long")
    dealt = []
    packer = packing.packer
    monkeypatch.setattr(packing, "packer", lambda capacity, level: dealt.append(level) or packer(capacity, level))
    placed = packing.pack_pieces(pieces, capacity=100, group_rows=500).toPandas()
    assert sorted(zip(placed["doc_id"], placed["length"])) == list(enumerate(sizes))
    for _, part in placed.sort_values("offset").groupby("sequence_id"):
        assert (part["offset"] == part["length"].cumsum() - part["length"]).all() and part["length"].sum() <= 100
    together = len(packing.best_fit_decreasing(np.array(sizes), 100)[2])
    assert placed["sequence_id"].nunique() <= slack * together
    assert 1 < len(dealt) < 8


def test_similar_groups_equal_all_pairs(spark):
    rng = random.Random(3)
    rows = ["", "  ", "one two", "One  TWO", "a b c d e", *ODD]
    for size in (8, 60, 400):
        for _ in range(4):
            base = [f"w{rng.randrange(5000)}" for _ in range(size)]
            for edits in (0, 0, 1, size // 40, size // 25, size // 15):
                copy = list(base)
                for _ in range(edits):
                    copy[rng.randrange(size)] = f"v{rng.randrange(5000)}"
                rows.append(" ".join(copy))
    passage = " ".join(f"p{i}" for i in range(60))
    rows += [passage + " " + " ".join(f"u{rng.randrange(10**6)}" for _ in range(90)) for _ in range(40)]
    sets = []
    for text in [*rows, ""]:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 75 * len(a | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    found = {r["doc_id"]: r for r in jaccard_join.similar_groups(texts(spark, rows)).collect()}
    assert [found[i]["n_shingles"] for i in range(len(sets))] == [len(s) for s in sets]
    assert [found[i]["component_id"] for i in range(len(sets))] == group
    assert jaccard_join.similar_groups(empty(spark)).count() == 0


def test_language_is_right_on_unseen_texts_and_noise_is_rejected(spark):
    words = {"en": "the house and water with stone under bridge".split(), "de": "das haus und wasser mit stein unter brücke".split()}
    rng = random.Random(4)
    rows = [(i, " ".join(rng.choices(words[lang], k=30)), lang) for i, lang in enumerate(["en", "de"] * 60)]
    docs = spark.createDataFrame([*rows, (900, None, "en"), (901, "stone", None)], "doc_id long, text string, lang string")
    models = language_id.fit_language_models(docs)
    asked = ["under the bridge", "unter das haus", "12 34 !", "", "xqzj vvkq wwpx jjqz " * 30]
    found = {r["doc_id"]: r for r in language_id.identify_languages(texts(spark, asked), models).collect()}
    assert [found[i]["lang_pred"] for i in (0, 1, 2, 3, 5)] == ["en", "de", "und", "und", "und"]
    assert [found[i]["rejected"] for i in range(6)] == [False, False, True, True, True, True]
    assert language_id.keep_languages(texts(spark, asked), models).count() == 2
    assert language_id.fit_language_models(empty(spark)) is None


def test_language_models_keep_every_n_gram_copied_or_stored(spark):
    rng = random.Random(9)
    words = {lang: ["".join(rng.choices(letters, k=5)) for _ in range(300)] for lang, letters in (("aa", "abcdefgh"), ("bb", "efghijkl"))}
    rows = [(i, " ".join(rng.choices(words[lang], k=40)), lang) for i, lang in enumerate(["aa", "bb"] * 40)]
    docs = spark.createDataFrame([*rows, (900, "qqqqq", "aa")], "doc_id long, text string, lang string")
    copied, stored = language_id.fit_language_models(docs), language_id.fit_language_models(docs, most_copied=10)
    seen = {g for _, text, _ in [*rows, (0, "qqqqq", "")] for g in language_id.word_grams(text.split(), language_id.Letters())[0].tolist()}
    assert set(copied.grams[-1][0].tolist()) == seen == {r["gram"] for r in stored.levels[-1].collect()}
    # The shares of all characters after any context add up to one.
    every = np.unique(copied.grams[0][0])
    context = int(copied.grams[-1][0][50]) >> language_id.BITS << language_id.BITS
    total = np.exp(copied.log_probabilities(context | every)).sum(axis=0) + np.exp(copied.log_probabilities(np.array([context | 4000]))).sum(axis=0)
    assert np.allclose(total, 1, atol=1e-3)
    asked = texts(spark, [" ".join(words["aa"][:9]), " ".join(words["bb"][:9]), "", "12 !", "zzyx " * 60, "zzyx " * 60])
    a, b = ({r["doc_id"]: r for r in language_id.identify_languages(asked, m).collect()} for m in (copied, stored))
    assert all(a[i]["lang_pred"] == b[i]["lang_pred"] and a[i]["rejected"] == b[i]["rejected"] for i in range(7))
    assert all(abs(a[i]["score"] - b[i]["score"]) < 1e-3 for i in range(7)) and (a[0]["lang_pred"], a[1]["lang_pred"]) == ("aa", "bb")
    assert language_id.keep_languages(asked, stored).collect() == language_id.keep_languages(asked, copied).collect()


def test_rare_languages_are_judged_by_their_own_texts(spark):
    rng = random.Random(10)
    words = {"aa": ["".join(rng.choices("abcdefgh", k=5)) for _ in range(2000)], "bb": ["ijkl", "klij", "lkji"]}
    rows = [(i, " ".join(rng.choices(words[lang], k=15)), lang) for i, lang in enumerate(["aa"] * 6000 + ["bb"] * 30)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    models = language_id.fit_language_models(docs)
    scores = language_id.score_texts(docs, models).filter("lang_pred = 'bb'").toPandas()
    assert len(scores) == 30 and np.allclose(models.usual[1], [scores["entropy"].mean(), scores["entropy"].std()])


def test_toxicity_finds_unseen_and_disguised_insults(spark):
    rng = random.Random(5)
    plain = [f"{a}{b}{c}" for a in ("gar", "mon", "tel") for b in ("di", "lo", "ve") for c in ("nar", "sto", "mip")]
    rows = [(i, " ".join(rng.choices(plain, k=20) + ["zorkwug"] * (i % 3 == 0)), int(i % 3 == 0)) for i in range(240)]  # an invented insult
    docs = spark.createDataFrame([*rows, (900, None, 1), (901, "gardinar", None)], "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(docs)
    asked = ["you zorkwug", "gardinar zorkxwug", "z o r k w u g", "gardinar monlosto", ""]
    found = {r["doc_id"]: r for r in toxicity.score_toxicity(texts(spark, asked), model).collect()}
    assert [found[i]["predicted"] for i in range(6)] == [1, 1, 1, 0, 0, 0]
    one_class = toxicity.fit_toxicity(docs.filter("toxic = 0"))
    assert toxicity.score_toxicity(texts(spark, asked), one_class).filter("predicted = 1").count() == 0
    assert toxicity.score_toxicity(texts(spark, asked), toxicity.fit_toxicity(empty(spark))).count() == 6


def test_licenses_named_and_quoted(spark):
    rows = ["See the MIT License, or the mit-license; mit license mit license.", "Permission is hereby granted, free of charge, to any person "
            "obtaining a copy of this software and associated documentation files", "plain words", *ODD]
    found = {r["doc_id"]: r for r in licenses.find_licenses(texts(spark, rows)).collect()}
    assert (found[0]["n_base"], found[0]["first_word"], found[0]["last_word"], found[0]["labels"]) == (4, 2, 10, "mit")
    assert (found[1]["n_base"], found[1]["base_labels"], found[1]["labels"]) == (0, "", "mit") and 0 < found[1]["score"] <= 1
    assert found[2]["labels"] == "" and found[2]["first_word"] is None and found[len(rows)]["n_words"] == 0
    assert licenses.find_licenses(empty(spark)).count() == 0


def test_licenses_quoted_in_part_only(spark):
    rows = ["Permission is hereby granted, free of charge, to any person obtaining a copy"] * 5 + ["plain words of the house"] * 5
    found = {r["doc_id"]: r["labels"] for r in licenses.find_licenses(texts(spark, rows)).collect()}
    assert [found[i] for i in range(10)] == ["mit"] * 5 + [""] * 5


def test_quality_verdicts_do_not_jump_with_group_size(spark):
    # Texts of language b are full of symbols; one such text in language a is an outlier however many rows a has.
    rng = random.Random(8)

    def text(symbols):
        words = [f"w{rng.randrange(9999)}" for _ in range(rng.randrange(40, 90))]
        return " ".join(w + "$#" * (symbols and rng.random() < 0.7) for w in words)

    for size in (60, 95, 105, 200):
        rows = [(i, text(i % 2 == 1), "ab"[i % 2], "web") for i in range(2 * size)] + [(9999, text(True), "a", "web"), (9999, text(False), "a", "web")]
        found = quality.judge_texts(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")).collect()
        assert len(found) == len(rows)
        assert sorted((r["n_symbols"] > 0, r["kept"]) for r in found if r["doc_id"] == 9999) == [(False, True), (True, False)]
        assert sum(r["kept"] for r in found) >= 0.97 * len(rows)


def test_quality_statistics_and_outliers(spark):
    rng = random.Random(6)
    normal = [" ".join(f"w{rng.randrange(9999)}" for _ in range(rng.randrange(40, 90))) for _ in range(150)]
    rows = [*normal, " ".join("#$%&*" * 3 + str(i) for i in range(60)), "same line here\n" * 30, "short", *ODD]
    docs = texts(spark, rows).withColumns({"lang": F.lit("en"), "source": F.lit(None).cast("string")})
    found = {r["doc_id"]: r for r in quality.judge_texts(docs).collect()}
    assert all(found[i]["kept"] for i in range(150)) and not any(found[i]["kept"] for i in (150, 151, 152, len(rows)))
    assert (found[151]["n_dup_lines"], found[151]["n_repeat_words"], found[151]["base_failed"]) == (29, 90, True)
    assert quality.judge_texts(empty(spark)).count() == 0


def test_quality_rejects_texts_with_a_fifth_of_symbols(spark):
    assert quality.distance_limit(0.999) == pytest.approx(18.4668, abs=1e-3)
    rng = random.Random(8)
    normal = [" ".join(f"w{rng.randrange(1000, 9999)}" for _ in range(rng.randrange(40, 90))) for _ in range(150)]
    docs = texts(spark, [*normal, " ".join(f"#w{i}" for i in range(100, 160))]).withColumns({"lang": F.lit("en"), "source": F.lit("web")})
    found = {r["doc_id"]: r["kept"] for r in quality.judge_texts(docs).collect()}
    assert all(found[i] for i in range(150)) and not found[150]


def test_token_counts_equal_the_best_split():
    scores = {"▁": -2.0, "▁a": -3.0, "b": -2.5, "ab": -3.0, "▁ab": -6.0, "c": -1.0, "bc": -4.0}

    def best(word):
        options = [(scores[word[:n]] + rest[0], 1 + rest[1]) for n in range(1, len(word) + 1) if word[:n] in scores for rest in [best(word[n:])] if rest] if word else [(0.0, 0)]
        return max(options, default=None)

    words = ["a", "ab", "abc", "abcb", "b", "cab", "abab"]
    assert token_counts.count_pieces(words, scores).tolist() == [best("▁" + w)[1] for w in words]


def test_token_counts_of_odd_texts(spark):
    found = {r["doc_id"]: r["n_tokens"] for r in token_counts.count_tokens(texts(spark, ODD), PIECES).collect()}
    assert found[0] == found[1] == found[len(ODD)] == 0 and found[5] == 3000 * (found[5] // 3000) > 0


def test_nearest_vectors_against_all_distances(spark):
    rng = np.random.default_rng(7)
    vectors = rng.standard_normal((3000, 16)).astype("float32")
    vectors[100:140] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(10_000, None), (10_001, [0.0] * 16), (10_002, [float("nan")] * 16), (10_100, [None] * 16)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = neighbours.nearest_vectors(table, F.col("vec_id") % 100 == 0, block_rows=1000, chunk_rows=20).toPandas()
    hits = 0
    for query, part in found.groupby("query_id"):
        distance = np.sqrt(((vectors.astype(float) - vectors[query].astype(float)) ** 2).sum(axis=1))
        part = part.sort_values("rank")
        assert np.allclose(part["score"], distance[part["vec_id"]], atol=1e-12) and (part["rank"].to_numpy() == np.arange(1, 11)).all()
        order = [i for i in np.lexsort((np.arange(3000), distance)) if i != query][:10]
        hits += len({*order} & {*part["vec_id"]})
    assert found["query_id"].nunique() == 30 and hits >= 0.9 * 300
    assert neighbours.nearest_vectors(table.limit(0), F.col("vec_id") % 100 == 0).count() == 0


def test_personal_data_by_format_and_context(spark):
    # Invented addresses, numbers and keys.
    keys = ["".join(random.Random(i).choices("0123456789abcdef", k=40)) for i in range(12)]
    rows = ["mail ann.b@example.org or 10.0.0.300 and 10.0.0.7", "card 4539 1488 0343 6467, call +1 (555) 010-9999",
            *[f"access token = \"{key}\" was set" for key in keys], "access token = \"QX77-1234-ZZ\" was set", "build 20240101x of it", *ODD]
    found = {r["doc_id"]: r for r in personal_data.report_spans(personal_data.find_personal_data(texts(spark, rows))).collect()}
    assert found[0]["spans"] == "email:5:22,ip:41:49" and found[0]["n_ip"] == 1
    assert found[1]["spans"] == "card:5:24,phone:31:48"
    assert found[14]["spans"] == "id:16:28" and found[15]["spans"] == "" and found[len(rows)]["spans"] == ""
    masked = {r["doc_id"]: r["text"] for r in personal_data.mask_personal_data(texts(spark, rows)).collect()}
    assert masked[0] == "mail [EMAIL] or 10.0.0.300 and [IP]" and masked[15] == rows[15] and masked[len(rows)] is None
    assert personal_data.find_personal_data(empty(spark)).count() == 0


@pytest.mark.parametrize("text, valid", [("4539148803436467", True), ("4539148803436468", False)])
def test_check_digits(text, valid):
    assert personal_data.passes_luhn(text) is valid
