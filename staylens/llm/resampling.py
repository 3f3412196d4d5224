"""Draw the documents that most resemble a target collection, by importance resampling.

Features are runs of one to three consecutive words, hashed into buckets. A
bucket's gain is the log-ratio of its smoothed share in the target to that in
the corpus; a document's weight sums the gains of its features, and random
noise fixed by its doc_id turns the highest scores into a sample.

Texts repeat many lines, and a newline always separates words. So texts are
cut into lines: the features within a line are counted once per distinct line
and multiplied by its occurrences, and the runs that cross from one line into
the next are added separately. They need only the two outer words of a line
at either end. CRC-32 is linear, so the hash of a run comes from the hashes of
its words.

Null and empty texts have no features and weight 0. Rows without a doc_id are
never drawn and have no score. Ties go to the smaller doc_id; rows that repeat
a doc_id are scored each by its own text. An empty target or table works as
any other; extra columns are ignored.
"""

from __future__ import annotations

import math
import sys
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylens.llm.words import WordNumbers, text_slices
from staylens.session import checkpoint_root

cloudpickle.register_pickle_by_value(sys.modules[__name__])

LONGEST_RUN = 3
# Digits, lower-case letters and all bytes of other scripts make up words; newlines stay, all else becomes a space.
WORD_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if c == 10 or 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))
SHIFTS = 32


def shift_tables() -> np.ndarray:
    """What 0 to 32 more bytes do to a CRC-32: for each number and each of its four bytes, 256 values to combine."""
    one = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        one = (one >> 1) ^ np.where(one & 1, np.uint32(0xEDB88320), np.uint32(0))
    tables = [np.arange(256, dtype=np.uint32) << np.arange(0, 32, 8, dtype=np.uint32)[:, None]]
    for _ in range(SHIFTS):
        tables.append(one[tables[-1] & 255] ^ (tables[-1] >> 8))
    return np.array(tables)


class Runs:
    """Buckets of word runs; each distinct word is hashed once while it stays in memory."""

    def __init__(self, buckets: int):
        self.buckets, self.words, self.tables = buckets, WordNumbers(), shift_tables()
        self.known = np.empty((3, 0), np.uint32)

    def number(self, words: list[bytes]) -> np.ndarray:
        """Numbers of the words; their hash, hash with a space and length are then known."""
        if self.words.trim():
            self.known = self.known[:, :0]
        numbers, fresh = self.words.read(words), self.words.take_fresh()
        new = [[zlib.crc32(w) for w in fresh], [zlib.crc32(w + b" ") for w in fresh], [len(w) for w in fresh]]
        self.known = np.c_[self.known, np.array(new, np.uint32).reshape(3, -1)]
        return numbers

    def append(self, before: np.ndarray, after: np.ndarray, length: np.ndarray) -> np.ndarray:
        """CRC-32 of two texts one after another, from those of both and the second one's length."""
        for start in np.arange(SHIFTS, int(length.max(initial=0)), SHIFTS):
            long = np.flatnonzero(length > start)
            before = before.copy()
            before[long] = self.shift(before[long], np.full(len(long), SHIFTS))
        return self.shift(before, np.where(length > 0, (length.astype(np.int64) - 1) % SHIFTS + 1, 0)) ^ after

    def shift(self, crc: np.ndarray, length: np.ndarray) -> np.ndarray:
        table, at = self.tables.reshape(-1), length * 1024
        return (table[at + (crc & 255)] ^ table[at + 256 + (crc >> 8 & 255)]
                ^ table[at + 512 + (crc >> 16 & 255)] ^ table[at + 768 + (crc >> 24)])

    def find(self, numbers: np.ndarray, owner: np.ndarray, line: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Owner and bucket of every run of words with one owner; given their lines, only of runs that cross lines."""
        crc, spaced, length = self.known[:, numbers]
        owners, buckets = ([owner], [crc % self.buckets]) if line is None else ([], [])
        run = spaced
        for more in range(1, LONGEST_RUN):
            run = run[:-1]
            ends = self.append(run, crc[more:], length[more:])
            fits = owner[:-more] == owner[more:]
            if line is not None:
                fits &= line[:-more] != line[more:]
            owners.append(owner[more:][fits])
            buckets.append(ends[fits] % self.buckets)
            if more + 1 < LONGEST_RUN:
                run = self.append(run, spaced[more:], length[more:] + 1)
        return np.concatenate(owners), np.concatenate(buckets).astype(np.int64)


def flat(rows: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """All values one after another, and the row that each comes from."""
    values = np.concatenate([np.empty(0, np.int64), *rows]).astype(np.int64)
    return values, np.repeat(np.arange(len(rows)), [len(row) for row in rows])


def cut_lines(texts: list[bytes | None]) -> tuple[list[bytes], list[np.ndarray]]:
    """Distinct lines with a word, and the numbers of each text's lines in order."""
    lines = WordNumbers()
    rows = [lines.read([line for line in map(bytes.strip, text.translate(WORD_BYTES).split(b"\n")) if line]) if text
            else np.empty(0, np.int32) for text in texts]
    return lines.take_fresh(), rows


def crossing_runs(runs: Runs, lines: list[bytes], rows: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Text and bucket of every run that begins in one line and ends in another."""
    ends = []
    for line in lines:
        words = line.split(None, 4)
        ends.append(words if len(words) < 5 else words[:2] + line.rsplit(None, 2)[1:])
    numbers = runs.number([word for words in ends for word in words])
    sizes = np.fromiter(map(len, ends), np.int64, len(ends))
    starts = np.cumsum(sizes) - sizes
    line, text = flat(rows)
    place = np.repeat(np.arange(len(line)), sizes[line])
    within = np.arange(len(place)) - np.repeat(np.cumsum(sizes[line]) - sizes[line], sizes[line])
    return runs.find(numbers[starts[line[place]] + within], text[place], place)


def line_runs(runs: Runs, lines: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Line and bucket of every run within a line, and the number of words of each line."""
    words = [line.split() for line in lines]
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    numbers = runs.number([word for row in words for word in row])
    return *runs.find(numbers, np.repeat(np.arange(len(lines)), sizes)), sizes


def text_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[bytes | None]]]:
    """Parts of each batch with their texts as UTF-8, a few million bytes at a time."""
    for batch in batches:
        texts = batch.column("text").cast(pa.large_binary()).to_pylist()
        for start, stop in text_slices(texts):
            yield batch.slice(start, stop - start), texts[start:stop]


def count_runs(docs: DataFrame, buckets: int = 10_000) -> np.ndarray:
    """Features of all texts by bucket. At most one row per bucket reaches the driver."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs, crossing = Runs(buckets), np.zeros(buckets, np.int64)
        for _, texts in text_batches(batches):
            lines, rows = cut_lines(texts)
            crossing += np.bincount(crossing_runs(runs, lines, rows)[1], minlength=buckets)
            times = np.bincount(flat(rows)[0], minlength=len(lines))
            yield pa.RecordBatch.from_arrays([pa.array(lines, pa.binary()), pa.nulls(len(lines), pa.int32()), pa.array(times)],
                                             ["line", "bucket", "n"])
        yield pa.RecordBatch.from_arrays([pa.nulls(buckets, pa.binary()), pa.array(np.arange(buckets, dtype=np.int32)), pa.array(crossing)],
                                         ["line", "bucket", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs, counts = Runs(buckets), np.zeros(buckets, np.int64)
        for batch in batches:
            lines, n = batch.column("line").to_pylist(), batch.column("n").to_numpy()
            bucket = batch.column("bucket").to_numpy(zero_copy_only=False)
            whole = np.fromiter((line is None for line in lines), bool, len(lines))
            np.add.at(counts, bucket[whole].astype(np.int64), n[whole])
            for start, stop in text_slices(lines):
                some = [line or b"" for line in lines[start:stop]]
                owner, found, _ = line_runs(runs, some)
                counts += np.bincount(found, weights=n[start:stop][owner], minlength=buckets).astype(np.int64)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(counts[used])], ["bucket", "n"])

    texts = docs.filter(F.col("text").isNotNull()).select(F.col("text").cast("string").alias("text"))
    lines = texts.mapInArrow(cut, "line binary, bucket int, n bigint").groupBy("line", "bucket").agg(F.sum("n").alias("n"))
    found = lines.mapInArrow(count, "bucket int, n bigint").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(buckets, np.int64)
    counts[found.column("bucket").to_numpy()] = found.column("n").to_numpy()
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log-ratio of each bucket's smoothed share in the target to that in the corpus, rounded down."""
    size, all_corpus, all_target = len(corpus), int(corpus.sum()), int(target.sum())
    return np.array([math.floor(1000 * math.log((t + 1) * (all_corpus + size) / ((s + 1) * (all_target + size))))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def weigh_texts(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """Per row: doc_id, n_words, n_features and weight, the sum of its features' gains."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pd.DataFrame]:
        runs = Runs(len(gains))
        for batch, texts in text_batches(batches):
            lines, rows = cut_lines(texts)
            owner, bucket, sizes = line_runs(runs, lines)
            values = np.stack([sizes, np.bincount(owner, minlength=len(lines)),
                               np.bincount(owner, weights=gains[bucket], minlength=len(lines)).astype(np.int64)])
            line, text = flat(rows)
            sums = [np.bincount(text, weights=value[line], minlength=len(texts)) for value in values]
            text, bucket = crossing_runs(runs, lines, rows)
            sums[1] += np.bincount(text, minlength=len(texts))
            sums[2] += np.bincount(text, weights=gains[bucket], minlength=len(texts))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *[pa.array(x.astype(np.int64)) for x in sums]],
                                             ["doc_id", "n_words", "n_features", "weight"])

    texts = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(run, "doc_id bigint, n_words bigint, n_features bigint, weight bigint")


def number_rows(rows: DataFrame, *order) -> DataFrame:
    """Add place (from 1) in a total order of all rows; each task sorts one range of it."""
    ranges = rows.repartitionByRange(*order).withColumn("range", F.spark_partition_id()).checkpoint()
    sizes = ranges.groupBy("range").agg(F.count(F.lit(1)).alias("size"))
    before = F.sum("size").over(Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1))  # one row per range
    starts = sizes.select("range", F.coalesce(before, F.lit(0)).alias("start"))
    place = F.col("start") + F.row_number().over(Window.partitionBy("range").orderBy(*order))
    return ranges.join(starts, "range").withColumn("place", place).drop("range", "start")


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, seed: int = 42,
             buckets: int = 10_000) -> DataFrame:
    """Every document's n_features, weight, score and, if drawn, its rank from 1.

    Of the documents with ``least_words`` or more, ``percent`` in 100 are drawn (rounded down).
    """
    gains = bucket_gains(count_runs(docs, buckets), count_runs(target, buckets))
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")).cast("binary"), 256), 1, 8)
    uniform = (F.conv(digits, 16, 10).cast("double") + 0.5) / 4294967296
    checkpoint_root(docs.sparkSession)
    scored = weigh_texts(docs, gains).withColumns({
        "score": F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform))),
        "eligible": (F.col("n_words") >= least_words) & F.col("doc_id").isNotNull()}).checkpoint()
    drawn = scored.filter("eligible").count() * percent // 100
    placed = number_rows(scored, F.desc("eligible"), F.desc("score"), F.asc("doc_id"))
    rank = F.when(F.col("eligible") & (F.col("place") <= drawn), F.col("place"))
    return placed.select("doc_id", "n_features", "weight", "score", rank.alias("rank"))
