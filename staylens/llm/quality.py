"""Judge texts by simple statistics and by how far they lie from others of their language and source.

Fixed rules reject texts with few words or much repetition. For the rest, a
vector of transformed statistics is compared with a robust centre and
covariance of its group: the minimum-covariance-determinant estimate. From two
starts, the medians and the plain estimate of all rows, it takes the three
quarters of the group's rows nearest by Mahalanobis distance and estimates both
anew, a few times over; the estimate with the smaller determinant counts. Rows
far outside are rejected: squared distances of normal rows follow a chi-square
distribution, and the limit is its quantile.

Groups are language and source. The fewer rows a group has, the more its
estimate leans on that of its language, and a language's on that of all rows,
so verdicts don't jump as a group grows.

All work is in Spark's own functions. Null and empty texts have no words and
fail the fixed rules; null languages and sources form groups like any other
value. Rows that repeat a doc_id are judged each on its own. An empty table
gives an empty result; extra columns are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.session import checkpoint_root

SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 8
# Transformed statistics, and the least deviation that counts: shares are often zero throughout a group.
# The root of a share among n characters varies by 1 / (2 sqrt(n)) by chance: 0.05 in the shortest texts judged.
STATISTICS = {"log_words": 0.5, "log_length": 0.1, "symbols": 0.05, "repeats": 0.15}


def let(value: Column, use) -> Column:
    """``use(value)`` with the value computed once per row, also where a lambda refers to it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def repeated_words(words: Column) -> Column:
    """Words that lie in a window of eight words found twice or more."""
    def covered(hashes: Column) -> Column:
        ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("place"))))

        def twice(rows: Column) -> Column:
            rest = F.size(rows) - 1
            return F.flatten(F.zip_with(F.slice(rows, 1, rest), F.slice(rows, 2, rest), lambda a, b: F.when(
                a["hash"] == b["hash"], F.array(a["place"], b["place"])).otherwise(F.array().cast("array<int>"))))

        start = F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).alias("total"))
        return F.aggregate(F.sort_array(F.array_distinct(let(ordered, twice))), start, lambda seen, place: F.struct(
            place.alias("last"), (seen["total"] + F.least(F.lit(WINDOW), place - seen["last"])).alias("total")), lambda seen: seen["total"])

    hashes = F.transform(F.sequence(F.lit(1), F.size(words) - WINDOW + 1), lambda i: F.xxhash64(F.slice(words, i, WINDOW)))
    some = let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h)).otherwise(0))
    return F.when(F.size(words) > WINDOW, some).otherwise(0)


def text_statistics(docs: DataFrame) -> DataFrame:
    """doc_id, lang, source, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^ \t-\r]"))
    words = F.array_remove(F.split(text, r"[ \t-\r]+"), "")
    counted = let(words, lambda w: F.struct(F.size(w).alias("n_words"), repeated_words(w).alias("n_repeat_words")))
    columns = docs.select(
        F.col("doc_id").cast("bigint"), "lang", "source", counted.alias("counted"),
        F.length(F.translate(text, SPACES, "")).cast("bigint").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("bigint").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("bigint").alias("n_dup_lines"))
    return columns.select("doc_id", "lang", "source", F.col("counted.n_words").cast("bigint").alias("n_words"), "word_chars",
                          "n_symbols", "n_dup_lines", F.col("counted.n_repeat_words").cast("bigint").alias("n_repeat_words"))


def distance(centre: str, root: str) -> Column:
    """Squared Mahalanobis distance, by forward substitution with the covariance's triangular root."""
    solved: list[Column] = []
    for i, name in enumerate(STATISTICS):
        rest = F.col(name) - F.col(centre)[i]
        for j, value in enumerate(solved):
            rest = rest - F.col(root)[i][j] * value
        solved.append(rest / F.col(root)[i][i])
    return sum((value * value for value in solved[1:]), solved[0] * solved[0])


SIZE = len(STATISTICS)
LEAST = [value**2 for value in STATISTICS.values()]
FEW_GROUPS = 20_000  # estimates up to this number are sent to all tasks, so texts needn't be shuffled to meet them
INNER_VARIANCE = 0.673  # share of their variance that the inner three quarters of four normal variables show


def lower_triangle(value: Callable[[int, int], Column]) -> Column:
    """``value(i, j)`` for j up to i, as rows of a triangular matrix."""
    return F.array(*[F.array(*[value(i, j) for j in range(i + 1)]) for i in range(SIZE)])


def with_root(groups: DataFrame) -> DataFrame:
    """Add root, the covariance's Cholesky factor."""
    for i in range(SIZE):
        for j in range(i + 1):
            value = F.col("covariance")[i][j]
            for k in range(j):
                value = value - F.col(f"root_{i}_{k}") * F.col(f"root_{j}_{k}")
            value = F.sqrt(F.greatest(value, F.lit(1e-12))) if i == j else value / F.col(f"root_{j}_{j}")
            groups = groups.withColumn(f"root_{i}_{j}", value)
    root = lower_triangle(lambda i, j: F.col(f"root_{i}_{j}"))
    return groups.withColumn("root", root).drop(*[f"root_{i}_{j}" for i in range(SIZE) for j in range(i + 1)])


def estimate(rows: DataFrame, shown: float) -> DataFrame:
    """Centre and covariance of each part and start, from rows that show the share ``shown`` of the variance."""
    names = list(STATISTICS)
    means = [F.avg(name).alias(f"mean_{i}") for i, name in enumerate(names)]
    shared = [F.covar_pop(names[i], names[j]).alias(f"cov_{i}_{j}") for i in range(SIZE) for j in range(i + 1)]
    found = rows.groupBy("part", "start").agg(*means, *shared)
    return found.select("part", "start", F.array(*[f"mean_{i}" for i in range(SIZE)]).alias("centre"), lower_triangle(
        lambda i, j: F.col(f"cov_{i}_{j}") / shown + (LEAST[i] if i == j else 0.0)).alias("covariance"))


def beside(groups: DataFrame, few: bool) -> DataFrame:
    """``groups`` for a join with texts, which stay where they are if there are few groups."""
    return F.broadcast(groups) if few else groups


def robust_estimates(rows: DataFrame, steps: int, inner: float) -> DataFrame:
    """part, size, centre and covariance: the minimum-covariance-determinant estimate of each part."""
    medians = rows.groupBy("part").agg(F.array(*[F.percentile_approx(name, 0.5) for name in STATISTICS]).alias("centre")).select(
        "part", F.lit(0).alias("start"), "centre", lower_triangle(lambda i, j: F.lit(LEAST[i] if i == j else 0.0)).alias("covariance"))
    found = with_root(medians.unionByName(estimate(rows.withColumn("start", F.lit(1)), 1.0))).checkpoint()
    few = found.count() <= FEW_GROUPS
    for _ in range(steps):
        measured = rows.join(beside(found, few), "part").select("part", "start", *STATISTICS, distance("centre", "root").alias("distance"))
        edge = measured.groupBy("part", "start").agg(F.percentile_approx("distance", inner).alias("edge"))
        inside = measured.join(beside(edge, few), ["part", "start"]).filter(F.col("distance") <= F.col("edge"))
        found = with_root(estimate(inside, INNER_VARIANCE)).checkpoint()
    determinant = F.aggregate(F.sequence(F.lit(0), F.lit(SIZE - 1)), F.lit(1.0), lambda product, i: product * F.col("root")[i][i])
    best = found.groupBy("part").agg(
        F.min_by(F.struct("centre", "covariance"), F.struct(determinant, F.col("start"))).alias("best"))
    return best.join(rows.groupBy("part").agg(F.count(F.lit(1)).alias("size")), "part").select("part", "size", "best.*")


def lean(groups: DataFrame, wider: DataFrame, by: str, weight: int) -> DataFrame:
    """Blend each group's estimate with its wider group's, which counts as ``weight`` rows."""
    wide = wider.select(F.col("part").alias(by), F.col("centre").alias("wide_centre"), F.col("covariance").alias("wide_covariance"))
    own = F.col("size") / (F.col("size") + weight)

    def blend(value: Column, wide_value: Column) -> Column:
        return own * value + (1 - own) * wide_value

    return groups.join(wide, by).select(
        *[name for name in groups.columns if name not in ("centre", "covariance")],
        F.array(*[blend(F.col("centre")[i], F.col("wide_centre")[i]) for i in range(SIZE)]).alias("centre"),
        lower_triangle(lambda i, j: blend(F.col("covariance")[i][j], F.col("wide_covariance")[i][j])).alias("covariance"))


def distance_limit(normal: float) -> float:
    """Squared distance within which the share ``normal`` of normal rows lies: a chi-square quantile for four degrees of freedom."""
    limit = 0.0
    for _ in range(100):  # the share beyond x is (1 + x / 2) exp(-x / 2)
        limit = 2 * (math.log1p(limit / 2) - math.log1p(-normal))
    return limit


def judge_texts(docs: DataFrame, steps: int = 3, inner: float = 0.75, normal: float = 0.999, lean_rows: int = 10) -> DataFrame:
    """The statistics of every text with base_failed, distance and kept.

    A text is rejected if it lies farther out than the share ``normal`` of
    normal rows. The estimate of a wider group counts as ``lean_rows`` rows in
    that of a narrower one.
    """
    checkpoint_root(docs.sparkSession)
    n = F.greatest(F.col("n_words"), F.lit(1))
    chars = F.greatest(F.col("word_chars"), F.lit(1))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    language = F.xxhash64(F.lit("language"), "lang", F.col("lang").isNull())
    group = F.xxhash64(F.lit("group"), "lang", "source", F.col("lang").isNull(), F.col("source").isNull())
    rows = text_statistics(docs).select(
        "*", failed.alias("base_failed"), F.log(n + F.lit(0.0)).alias("log_words"), F.log(chars / n).alias("log_length"),
        F.sqrt(F.col("n_symbols") / chars).alias("symbols"), F.sqrt(F.col("n_repeat_words") / n).alias("repeats"),
        language.alias("language"), group.alias("group")).checkpoint()
    judged = rows.filter(~F.col("base_failed"))
    parts = judged.select(F.explode(F.array("group", "language", F.lit(0).cast("bigint"))).alias("part"), *STATISTICS)
    found = robust_estimates(parts, steps, inner).checkpoint()
    everything = F.broadcast(found.filter("part = 0"))  # one row; otherwise every partition of languages would meet every partition of it
    kinds = judged.select("group", "language").distinct()
    languages = found.join(kinds.select(F.col("language").alias("part")).distinct(), "part").withColumn("all", F.lit(0).cast("bigint"))
    groups = found.join(kinds.withColumnRenamed("group", "part"), "part")
    blended = with_root(lean(groups, lean(languages, everything, "all", lean_rows), "language", lean_rows)).select(
        F.col("part").alias("group"), "centre", "root").checkpoint()
    measured = rows.join(beside(blended, blended.count() <= FEW_GROUPS), "group", "left").withColumn("distance", F.when(~F.col("base_failed"), distance("centre", "root")))
    kept = ~F.col("base_failed") & (F.col("distance") <= distance_limit(normal))
    return measured.withColumn("kept", F.coalesce(kept, F.lit(False))).drop(*STATISTICS, "language", "group", "centre", "root")
