"""Find licences that texts name or quote.

Fixed phrases give the base labels. Notices that name no licence are found with
a positional index: each known notice is listed by every word and position. All
licence words of a text that holds a notice's key phrase are looked up, and the
listed positions are intersected relative to the text's: words that stand as far
apart in the text as in the notice agree on where it would begin. Words weigh
the more in the score the fewer texts use them.

All work is in Spark's own functions; the notices are constants of a few dozen
words. Null and empty texts have no words and no labels. Repeated doc_ids share
the labels that notices give. Extra columns are ignored.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.session import checkpoint_root

# Phrase and label of licences named outright.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
# Label, key phrase and opening words of well-known licence notices.
NOTICES = [
    ("mit", "permission is hereby granted free of charge",
     "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    ("bsd", "redistribution and use in source and binary forms",
     "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"),
    ("gpl", "redistribute it and or modify it under the terms of the gnu general public license",
     "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license"),
    ("lgpl", "redistribute it and or modify it under the terms of the gnu lesser general public license",
     "this library is free software you can redistribute it and or modify it under the terms of the gnu lesser general public license"),
    ("apache", "may not use this file except in compliance with the license",
     "you may not use this file except in compliance with the license you may obtain a copy of the license at"),
    ("mpl", "subject to the terms of the mozilla public license",
     "this source code form is subject to the terms of the mozilla public license"),
    ("isc", "permission to use copy modify and or distribute this software",
     "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
    ("unlicense", "free and unencumbered software released into the public domain",
     "this is free and unencumbered software released into the public domain anyone is free to copy modify publish use compile sell"),
    ("cc-by", "creative commons attribution",
     "this work is licensed under a creative commons attribution 4 0 international license"),
]
INDEX = ("notice", "label", "phrase", "word", "place", "weight")
SIGNS = "[\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+"


def plain_words(text: Column) -> Column:
    """The text's words with A to Z in lower case and single spaces between."""
    # lower() also changes other letters, which no phrase has; only the Kelvin sign would become one of a to z.
    lowered = F.lower(F.replace(F.coalesce(text.cast("string"), F.lit("")), F.lit("\u212a"), F.lit("\u0138")))
    return F.trim(F.regexp_replace(lowered, SIGNS, " "))


def phrase_starts(words: Column, phrase: str) -> Column:
    """Places (words from 0) where the phrase's words stand one after the other."""
    # With doubled spaces, neighbouring places don't share one.
    doubled = F.concat(F.lit(" "), F.replace(words, F.lit(" "), F.lit("  ")), F.lit(" "))
    gaps = F.split(doubled, f" {phrase.replace(' ', '  ')} ")
    sizes = F.transform(gaps, lambda gap: F.size(F.array_remove(F.split(gap, " +"), "")))
    length, none = phrase.count(" ") + 1, F.array().cast("array<int>")
    add = F.aggregate(F.slice(sizes, 1, F.size(sizes) - 1), none, lambda starts, size: F.concat(
        starts, F.array(size + F.coalesce(F.try_element_at(starts, F.lit(-1)) + length, F.lit(0)))))
    return F.when(F.contains(words, F.lit(phrase)), add).otherwise(none)


def constant_rows(spark: SparkSession, names: tuple[str, ...], rows: list[tuple]) -> DataFrame:
    """A small table of constants."""
    return spark.range(1).select(F.inline(F.array(*[F.struct(*[F.lit(x).alias(n) for n, x in zip(names, row)]) for row in rows])))


def notice_index(texts: DataFrame) -> list[tuple]:
    """Every word and place of the notices, with the word's inverse document frequency as its part of the notice: rows of INDEX."""
    known = F.array(*[F.lit(word) for word in sorted({word for _, _, notice in NOTICES for word in notice.split()})])
    used = dict(texts.select(F.explode(F.array_intersect(F.split("words", " "), known)).alias("word"))
                .groupBy("word").count().collect())  # one row for each word of the constant notices
    n_texts, index = texts.count(), []
    for number, (label, key, notice) in enumerate(NOTICES):
        weights = [math.log(2 + n_texts) - math.log(1 + used.get(word, 0)) for word in notice.split()]
        index += [(number, label, key, word, place, weight / sum(weights)) for place, (word, weight) in enumerate(zip(notice.split(), weights))]
    return index


def index_hits(words: Column, index: list[tuple]) -> Column:
    """Indexed words of a text with their places (from 0)."""
    wanted = sorted({row[3] for row in index})
    return F.filter(F.transform(F.split(words, " "), lambda word, at: F.struct(word.alias("word"), at.alias("at"))), lambda hit: hit["word"].isin(wanted))


def quoted_notices(read: DataFrame, index: list[tuple], agree: int) -> DataFrame:
    """doc_id, labels of the notices it quotes, largest weight of a notice's words that agree on one place.

    ``read`` has doc_id, hits and the key phrases found (phrases).
    """
    postings = F.broadcast(constant_rows(read.sparkSession, INDEX, index))
    found = (read.select("doc_id", "phrases", F.explode("hits").alias("hit")).select("doc_id", "phrases", "hit.*").join(postings, "word")
             .filter(F.array_contains("phrases", F.col("phrase")))
             .groupBy("doc_id", "notice", "label", (F.col("at") - F.col("place")).alias("begin"))
             .agg(F.collect_set(F.struct("place", "weight")).alias("fitting")))
    weight = F.least(F.lit(1.0), F.aggregate("fitting", F.lit(0.0), lambda total, word: total + word["weight"]))
    return (found.filter(F.size("fitting") >= agree)
            .groupBy("doc_id").agg(F.collect_set("label").alias("quoted"), F.max(weight).alias("share")))


def present(texts: list[tuple[Column, str]]) -> Column:
    """The names whose condition holds."""
    return F.filter(F.array(*[F.when(holds, F.lit(name)) for holds, name in texts]), lambda name: name.isNotNull())


def find_licenses(docs: DataFrame, agree: int = 3) -> DataFrame:
    """Per text: n_words, places of the fixed phrases, their labels, all labels and a score.

    At least ``agree`` words of a notice must fit one place. The score is 1 for
    a licence named outright, else the weight of a quoted notice's words that
    fit its place, else 0.
    Texts are read twice: to count the notices' words, and to look them up.
    """
    checkpoint_root(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("bigint"), plain_words(F.col("text")).alias("words"))
    index, words = notice_index(texts), F.col("words")
    phrases = present([(F.contains(words, F.lit(key)), key) for key in sorted({key for _, key, _ in NOTICES})])
    starts = F.struct(*[phrase_starts(words, phrase).alias(label) for phrase, label in PHRASES.items()])
    count = F.when(words == "", 0).otherwise(F.length(words) - F.length(F.replace(words, F.lit(" "), F.lit(""))) + 1)
    read = texts.select(
        "doc_id", count.cast("bigint").alias("n_words"), starts.alias("starts"), phrases.alias("phrases"),
        F.when(F.size(phrases) > 0, index_hits(words, index)).alias("hits")).checkpoint()
    every = F.concat(*[F.col(f"starts.{label}") for label in PHRASES.values()])
    named = present([(F.size(f"starts.{label}") > 0, label) for label in sorted(PHRASES.values())])
    joined = (read.select("doc_id", "n_words", every.alias("every"), named.alias("named"))
              .join(quoted_notices(read, index, agree), "doc_id", "left"))
    labels = F.array_sort(F.array_distinct(F.concat("named", F.coalesce("quoted", F.array().cast("array<string>")))))
    return joined.select(
        "doc_id", "n_words", F.size("every").cast("bigint").alias("n_base"), F.array_min("every").cast("bigint").alias("first_word"),
        F.array_max("every").cast("bigint").alias("last_word"), F.array_join("named", ",").alias("base_labels"),
        F.array_join(labels, ",").alias("labels"), F.when(F.size("named") > 0, 1.0).otherwise(F.coalesce("share", F.lit(0.0))).alias("score"))
