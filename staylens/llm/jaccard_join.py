"""Link texts whose sets of word shingles are similar, and name the groups they form.

Two texts link if the Jaccard similarity of their sets reaches the threshold.
Candidates come from PartEnum signatures. The hash domain of the shingles is
cut into partitions, in groups; every subset of a group that leaves one
partition out gives a signature of the shingles in it. Sets of similar size and
a small difference leave some group with one unequal partition at most, so they
share a signature. Groups of two need the fewest signatures here. The number of partitions follows from a band of sizes and the largest difference
in it; a set also signs for the next band if partners reach it.

Equal sets are one set from the start. A common passage gives many texts the
same signatures, so each set leaves out its most frequent ones: similar sets
share more signatures than that. All candidates are then compared exactly.
First each set meets a few neighbours among its signatures' holders, which
joins most of a large family of near copies. Then pairs that share a signature
with few holders are compared one by one, and sets that share signatures with
many holders block by block within a task, so that no step emits the pairs of
a large group.

In small sets each shingle is a signature, and the result is exact. In larger
ones a pair exactly at the threshold fails to share enough signatures with a
probability below one in a million, and closer pairs far less often.

Texts that are null, empty or hold white space only have no shingles and link
with nothing. Texts with fewer words than a shingle have their whole sequence
as one. Extra columns are ignored.
"""

from __future__ import annotations

import gc
import hashlib
import math
import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylens.llm.words import WordNumbers, text_slices
from staylens.operators.graph import connected_components
from staylens.session import checkpoint_root

cloudpickle.register_pickle_by_value(sys.modules[__name__])

MIX = np.uint64(0x9E3779B97F4A7C15)
SMALL = 160  # shingles; up to here each shingle is a signature
SPARE = 5  # signatures that similar larger sets share at least
BAND_BITS = 5
GROUP = 2  # partitions of the hash domain in a group
FEW = 12  # holders of a signature whose pairs are compared one by one


def scramble(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (multiply and fold twice)."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


class Shingler:
    """Sorted distinct shingle hashes of texts; words are hashed once while they stay in memory."""

    def __init__(self, size: int):
        self.size = size
        self.words = WordNumbers()
        self.codes = np.empty(0, np.uint64)

    def read(self, texts: list[str | None]) -> Iterator[np.ndarray]:
        if self.words.trim():
            self.codes = self.codes[:0]
        # In bytes, lower() changes A to Z only and split() cuts at space and U+0009 to U+000D only.
        rows = [self.words.read((text or "").encode("utf-8", "replace").lower().split()) for text in texts]
        fresh = b"".join([hashlib.blake2b(word, digest_size=8).digest() for word in self.words.take_fresh()])
        self.codes = np.r_[self.codes, np.frombuffer(fresh, np.uint64)]
        for row in rows:
            codes = self.codes[row]
            width = min(self.size, len(codes))
            if not width:
                yield np.empty(0, np.uint64)
                continue
            hashes = np.full(len(codes) - width + 1, width, np.uint64)
            for i in range(width):
                hashes = hashes * MIX + codes[i : len(codes) - width + 1 + i]
            yield np.unique(scramble(hashes))


def size_bands(similarity: float, largest: int = 2**40) -> list[tuple[int, int]]:
    """Largest set size and number of partitions of each band; the first band has no partitions."""
    bands, top = [(SMALL, 0)], SMALL
    while top < largest and len(bands) < 2**BAND_BITS:
        top *= 2
        differ = 2 * top * (1 - similarity) / (1 + similarity)  # shingles in one of two similar sets only
        groups = SPARE
        while True:  # until enough subsets stay equal
            equal = math.exp(-differ / (GROUP * groups))  # chance that a partition has no difference
            if GROUP * groups * equal ** (GROUP - 1) >= 28:
                break
            groups += 1 + groups // 50
        bands.append((top, GROUP * groups))
    return bands


def set_signatures(shingles: np.ndarray, bands: list[tuple[int, int]], similarity: float) -> np.ndarray:
    """All signatures of a set; the lowest bits of each hold its band."""
    out = []
    tops = [top for top, _ in bands]
    first = int(np.searchsorted(tops, len(shingles)))
    last = int(np.searchsorted(tops, int(len(shingles) / similarity + 1e-9)))
    for band in range(first, last + 1):
        parts = bands[band][1]
        if not parts:
            found = shingles
        else:
            edges = np.searchsorted(shingles >> np.uint64(32), (np.arange(parts + 1, dtype=np.uint64) << np.uint64(32)) // np.uint64(parts))
            sums = np.r_[np.uint64(0), np.cumsum(shingles)]
            content = (sums[edges[1:]] - sums[edges[:-1]]).reshape(-1, GROUP)
            group = np.arange(len(content), dtype=np.uint64)
            found = []
            for left_out in range(GROUP):
                name, filled = group * np.uint64(GROUP) + np.uint64(left_out), np.zeros(len(content), bool)
                for i in range(GROUP):
                    if i != left_out:
                        name, filled = scramble(name * MIX + content[:, i]), filled | (content[:, i] != 0)
                found.append(name[filled])
            found = np.concatenate(found)
        out.append((found << np.uint64(BAND_BITS)) | np.uint64(band))
    return np.concatenate(out).view(np.int64)


def describe_sets(docs: DataFrame, size: int = 5) -> DataFrame:
    """doc_id, n_shingles and a digest of the whole set."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        gc.disable()  # the word tables hold no cycles
        shingler = Shingler(size)
        for batch in batches:
            texts, keys = batch["text"].tolist(), batch["doc_id"].to_numpy()
            for start, stop in text_slices(texts, most=20_000_000):
                rows = [(len(s), hashlib.blake2b(s, digest_size=16).digest()) for s in shingler.read(texts[start:stop])]
                out = pd.DataFrame(rows, columns=["n_shingles", "digest"])
                out.insert(0, "doc_id", keys[start:stop])
                yield out

    return docs.select("doc_id", "text").mapInPandas(run, "doc_id bigint, n_shingles bigint, digest binary")


def sign_sets(docs: DataFrame, size: int = 5, similarity: float = 0.75) -> DataFrame:
    """One row per signature of each text: doc_id, signature."""
    bands = size_bands(similarity)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        gc.disable()  # the word tables hold no cycles
        shingler = Shingler(size)
        for batch in batches:
            texts, keys = batch["text"].tolist(), batch["doc_id"].to_numpy()
            for start, stop in text_slices(texts, most=4_000_000):
                rows = [set_signatures(s, bands, similarity) if len(s) else s.view(np.int64) for s in shingler.read(texts[start:stop])]
                yield pd.DataFrame({"doc_id": np.repeat(keys[start:stop], list(map(len, rows))), "signature": np.concatenate(rows)})

    return docs.select("doc_id", "text").mapInPandas(run, "doc_id bigint, signature bigint")


def shingle_sets(docs: DataFrame, size: int = 5) -> DataFrame:
    """doc_id and the sorted shingle hashes of each text as bytes."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingler = Shingler(size)
        for batch in batches:
            texts, keys = batch["text"].tolist(), batch["doc_id"].to_numpy()
            for start, stop in text_slices(texts, most=4_000_000):
                yield pd.DataFrame({"doc_id": keys[start:stop], "shingles": [s.tobytes() for s in shingler.read(texts[start:stop])]})

    return docs.select("doc_id", "text").mapInPandas(run, "doc_id bigint, shingles binary")


def similar_pairs(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The pairs (a, b) whose whole sets reach the similarity."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keep = []
            for a, b in zip(batch["left"], batch["right"]):
                x, y = np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)
                at = np.minimum(np.searchsorted(y, x), len(y) - 1)
                both = int((y[at] == x).sum())
                keep.append(both >= similarity * (len(x) + len(y) - both) - 1e-9)
            yield batch.loc[keep, ["a", "b"]]

    left = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("left"))
    right = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("right"))
    return pairs.join(left, "a").join(right, "b").mapInPandas(run, "a bigint, b bigint")


def open_holders(shared: DataFrame, groups: DataFrame | None = None) -> DataFrame:
    """Holders of the signatures that lie in several groups so far: signature, doc_id, n, component, holders."""
    holders = Window.partitionBy("signature")
    component = F.col("doc_id")
    if groups is not None:
        shared = shared.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        component = F.coalesce("component", "doc_id")
    return (shared.select("signature", "doc_id", "n", component.alias("component"))
            .withColumn("low", F.min("component").over(holders)).withColumn("high", F.max("component").over(holders))
            .withColumn("holders", F.count(F.lit(1)).over(holders)).filter("low != high").drop("low", "high"))


def neighbours(placed: DataFrame, similarity: float, most: int = 4) -> DataFrame:
    """Pairs (a, b) of each set with those that most often come just before it among its signatures' holders."""
    order = Window.partitionBy("signature").orderBy("doc_id")
    before = {name: F.lag(name).over(order).alias(f"other_{name}") for name in ("doc_id", "n")}
    fits = F.least("n", "other_n") >= similarity * F.greatest("n", "other_n") - 1e-9
    often = Window.partitionBy("doc_id").orderBy(F.desc("count"), "other_doc_id")
    return (placed.select("doc_id", "n", *before.values()).filter(fits).groupBy("doc_id", "other_doc_id").count()
            .withColumn("place", F.row_number().over(often)).filter(F.col("place") <= most)
            .select(F.col("other_doc_id").alias("a"), F.col("doc_id").alias("b")))


def join_block(block: pd.DataFrame, similarity: float) -> list[tuple[int, int]]:
    """Links that join the groups (component) of a block's sets, as few as needed; every pair of groups is compared."""
    sets = [np.frombuffer(s, np.uint64) for s in block["shingles"]]
    sizes = np.array([len(s) for s in sets])
    _, place = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    by_shingle = np.argsort(place, kind="stable")
    holders, ends = owner[by_shingle], np.cumsum(np.bincount(place))
    starts, own = np.r_[0, ends[:-1]], np.r_[0, np.cumsum(sizes)]
    group = np.unique(block["component"].to_numpy(), return_inverse=True)[1]
    keys, links = block["doc_id"].to_numpy(), []
    largest = np.bincount(group).argmax()
    for i in np.flatnonzero(group != largest).tolist():
        if (group == group[i]).all():
            break
        shingles = place[own[i] : own[i + 1]]
        both = np.bincount(np.concatenate([holders[starts[s] : ends[s]] for s in shingles]), minlength=len(sets))
        near = np.flatnonzero((both >= similarity * (sizes[i] + sizes - both) - 1e-9) & (group != group[i]))
        for j in near.tolist():
            if group[j] != group[i]:
                links.append((keys[i], keys[j]))
                group[group == group[j]] = group[i]
    return links


def similar_in_families(placed: DataFrame, sets: DataFrame, similarity: float, most: int = 2_000_000) -> DataFrame:
    """Links (a, b) between groups among sets that share signatures with many others.

    Sets tied by such signatures form a family. It is cut into blocks of about
    ``most`` shingles, and each pair of blocks is compared in one task; only
    links leave it, never pairs.
    """
    lead = F.min("doc_id").over(Window.partitionBy("signature")).alias("lead")
    families = connected_components(placed.select("doc_id", lead), "lead", "doc_id").select(
        F.col("node").alias("doc_id"), F.col("component").alias("family"))
    members = placed.select("doc_id", "n", "component").distinct().join(families, "doc_id")
    blocks = members.groupBy("family").agg(F.ceil(F.sum("n") / most).cast("int").alias("blocks"))
    members = (members.join(blocks, "family").withColumn("own", F.pmod(F.xxhash64("doc_id"), "blocks").cast("int"))
               .join(sets, "doc_id")
               .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
               .select("family", "doc_id", "component", "shingles", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")))

    def run(block: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame(join_block(block, similarity), columns=["a", "b"], dtype="int64")

    return members.groupBy("family", "low", "high").applyInPandas(run, "a bigint, b bigint")


def similar_groups(docs: DataFrame, size: int = 5, similarity: float = 0.75) -> DataFrame:
    """doc_id, n_shingles and component_id: the smallest doc_id that links reach, itself included.

    ``doc_id`` names a text; ``similarity`` is at least 0.5.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    docs = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    described = describe_sets(docs, size).checkpoint()
    firsts = described.filter("n_shingles > 0").groupBy("digest").agg(F.min("doc_id").alias("first"))
    named = (described.join(firsts, "digest", "left")
             .select("doc_id", "n_shingles", F.coalesce("first", "doc_id").alias("first")).checkpoint())

    # Signatures with more than one holder; equal sets count once from here on.
    holders = Window.partitionBy("signature")
    signed = sign_sets(docs, size, similarity).withColumn("times", F.count(F.lit(1)).over(holders)).filter("times > 1")
    alone = named.filter(F.col("first") == F.col("doc_id")).select("doc_id", F.col("n_shingles").alias("n"))
    signed = signed.join(alone, "doc_id")
    band = F.col("signature").bitwiseAND(2**BAND_BITS - 1)
    spare = F.when(band == 0, F.ceil(F.col("n") * similarity - 1e-9)).otherwise(SPARE)
    by_times = Window.partitionBy("doc_id", band).orderBy(F.desc("times"), "signature")
    shared = (signed.withColumn("place", F.row_number().over(by_times)).filter(F.col("place") >= spare)
              .select("signature", "doc_id", "n", F.count(F.lit(1)).over(holders).alias("times"))
              .filter("times > 1").drop("times").checkpoint())
    sets = shingle_sets(docs.join(shared.select("doc_id").distinct(), "doc_id", "left_semi"), size).checkpoint()

    # Each set with a few neighbours first: that joins most of a large family of near copies.
    links = similar_pairs(neighbours(open_holders(shared), similarity), sets, similarity).checkpoint()
    placed = open_holders(shared, connected_components(links, "a", "b")).checkpoint()
    few, many = placed.filter(F.col("holders") <= FEW), placed.filter(F.col("holders") > FEW)
    a, b = few.alias("a"), few.alias("b")
    pairs = (a.join(b, "signature").filter("a.doc_id < b.doc_id and a.component != b.component")
             .filter(F.least("a.n", "b.n") >= similarity * F.greatest("a.n", "b.n") - 1e-9)
             .select(F.col("a.doc_id").alias("a"), F.col("b.doc_id").alias("b")).distinct())
    links = (links.unionByName(similar_pairs(pairs, sets, similarity))
             .unionByName(similar_in_families(many, sets, similarity)).checkpoint())
    groups = connected_components(links, "a", "b").withColumnRenamed("node", "first")
    return named.join(groups, "first", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "first").alias("component_id"))
