"""Audit how text filters overlap, and what each removes under every order of applying them.

Five filters fail a text: A under 50 words; B fewer than 65 in 100 words
distinct; C more than 5 in 100 characters in A to Z; D a character of
``#$%&*|``; E the same whole text as a document with a smaller doc_id.

E is an existential self-join: a document fails if one with its hash, its exact
text and a smaller doc_id exists. The other side holds one row per repeated
text, its smallest doc_id, so no group of copies is paired with itself. The
ids that fail E are then united with the other filters' findings, and
documents are counted by their combination of failures. There are at most 32
combinations per part of the corpus; all orders are worked out from those.

Null texts are empty. A null source is the part "". Rows that share a doc_id
count as one document, which fails what any of its rows fails and belongs to
the last of their sources in alphabetical order. Rows without a doc_id count
one by one and take no part in E; labels of unknown documents count nowhere. Null labels
mean neither good nor toxic. Empty tables give an empty result; extra columns
are ignored.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])

FILTERS = "ABCDE"
REPEATED = 1 << FILTERS.index("E")
CAPITALS = bytes(range(65, 91))
SYMBOLS = b"#$%&*|"

REPORT = ("part string, filter_order string, step int, kept bigint, removed bigint, redundant bigint, "
          "unique_fails bigint, good_lost bigint, toxic_lost bigint, shapley bigint")


def failures(text: bytes, characters: int) -> int:
    """Filters A to D that a text fails, one bit each."""
    words = text.split()  # bytes are cut at ASCII white space only
    found = len(words) < 50
    found |= (100 * len(set(words)) < 65 * len(words)) << 1
    found |= (100 * (len(text) - len(text.translate(None, CAPITALS))) > 5 * characters) << 2
    return found | (len(text.translate(None, SYMBOLS)) < len(text)) << 3


def failed_filters(docs: DataFrame) -> DataFrame:
    """doc_id, part and the filters A to D that each row's text fails."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text")
            sizes = pc.utf8_length(texts).to_pylist()
            found = [failures(text.as_py(), size) for text, size in zip(texts.cast(pa.large_binary()), sizes)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("part"), pa.array(found, pa.int32())],
                                             ["doc_id", "part", "failed"])

    texts = docs.select(F.col("doc_id").cast("bigint"), F.coalesce(F.col("source").cast("string"), F.lit("")).alias("part"),
                        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    return texts.mapInArrow(run, "doc_id bigint, part string, failed int")


def repeated_texts(docs: DataFrame) -> DataFrame:
    """doc_id of every row whose whole text a smaller doc_id has too."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.filter(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("bigint"), text.alias("text"), F.xxhash64(text).alias("hash"))
    shared = rows.groupBy("hash").agg(F.count(F.lit(1)).alias("rows")).filter("rows > 1").select("hash")
    copies = rows.join(shared, "hash", "left_semi")
    first = copies.groupBy("hash", "text").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("rows")).filter("rows > 1")
    a, b = copies.alias("a"), first.alias("b")
    same = (F.col("a.hash") == F.col("b.hash")) & (F.col("a.text") == F.col("b.text"))
    return a.join(b, same & (F.col("b.first") < F.col("a.doc_id")), "left_semi").select("doc_id")


def count_combinations(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents, good ones and toxic ones by part and combination of failed filters."""
    no = F.lit(False)
    found = failed_filters(docs).select(
        "doc_id", F.when(F.col("doc_id").isNull(), F.monotonically_increasing_id()).alias("row"), "part", "failed",
        no.alias("good"), no.alias("toxic"))
    nothing, nowhere = F.lit(None).cast("bigint"), F.lit(None).cast("string")
    repeated = repeated_texts(docs).select("doc_id", nothing, nowhere, F.lit(REPEATED), no, no)
    labelled = labels.filter(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("bigint"), nothing, nowhere, F.lit(0),
        F.coalesce(F.col("quality") == 1, no), F.coalesce(F.col("toxic") == 1, no))
    documents = found.union(repeated).union(labelled).groupBy("doc_id", "row").agg(
        F.max("part").alias("part"), F.bit_or("failed").alias("failed"), F.max("good").alias("good"), F.max("toxic").alias("toxic"))
    return documents.filter(F.col("part").isNotNull()).groupBy("part", "failed").agg(
        F.count(F.lit(1)).alias("documents"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic"))


def compare_orders(group: pd.DataFrame) -> pd.DataFrame:
    """Every order of the filters, step by step, over the combinations of one part."""
    failed, counts = group["failed"].to_numpy(), group[["documents", "good", "toxic"]].to_numpy()
    rows, total = [], dict.fromkeys(FILTERS, 0)
    for order in permutations(FILTERS):
        left = np.ones(len(failed), bool)
        for step, name in enumerate(order, start=1):
            bit = 1 << FILTERS.index(name)
            fails = failed & bit > 0
            removed, good, toxic = counts[fails & left].sum(axis=0)
            redundant = counts[fails & ~left, 0].sum()
            left &= ~fails
            total[name] += removed
            rows.append(("".join(order), step, counts[left, 0].sum(), removed, redundant, counts[failed == bit, 0].sum(), good, toxic))
    report = pd.DataFrame(rows, columns=["filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost"])
    report.insert(0, "part", group["part"].iloc[0])
    report["shapley"] = [total[order[step - 1]] for order, step in zip(report["filter_order"], report["step"])]
    return report


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per part, order of the five filters and step of that order.

    Documents of the part: kept after the step; removed by it; redundant, which
    fail its filter but were removed before; unique_fails, which fail this
    filter only; good_lost and toxic_lost among those removed; shapley, what
    the filter removes summed over all orders.
    """
    return count_combinations(docs, labels).groupBy("part").applyInPandas(compare_orders, REPORT)
