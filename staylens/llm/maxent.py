"""Score texts with a hashed maximum-entropy language model.

The probability of a word is that of its class, given the words before it,
times the word's share of its class. The most frequent words are classes of
their own; all others share one by their ending. The classes are the leaves of
a binary tree, so the softmax over them is factored into one two-way choice per
level. Each choice adds up one weight per feature of the context: the last
word, the last two, the word before the last, and the classes of the last
three. Features are hashed into a table of weights that grows with the
vocabulary up to a bound.

Training is distributed. In each round every task takes gradient steps over
its own texts, starting from the shared weights, and Spark averages the changes
by how much each task learnt about a weight. Each round takes the next part of
the training texts, so one pass uses them all. Word counts cover every training
text. A bounded number of the most frequent words is copied to the tasks; the
rest meet the counts by a join. Words that training never saw get the share
that discounting the seen ones leaves over.

Null texts are empty: they hold the end mark only. Rows that repeat a doc_id,
and those without one, are scored each on their own. Without training texts
every word is unseen, with probability 1 within its class. Extra columns are ignored.
"""

from __future__ import annotations

import sys
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.session import checkpoint_root

cloudpickle.register_pickle_by_value(sys.modules[__name__])

LEVELS = 7
CLASSES = 1 << LEVELS
ENDINGS = 64  # classes by ending; the other classes are frequent words
NODES = np.random.default_rng(7).integers(0, 2**31, CLASSES)  # a fixed hash of every inner node of the tree
BLOCK = 8192  # weights that travel together
STRIDE = 32_768  # tokens scored at once; features and choices take some hundred bytes for each
STEP = 0.3
END = b""


def text_column(docs: DataFrame) -> Column:
    return F.coalesce(docs["text"].cast("string"), F.lit("")).alias("text")


def ending_class(word: bytes) -> int:
    return zlib.crc32(word[-2:]) % ENDINGS


@dataclass
class Tokens:
    """Tokens of some texts in order, as numbers of distinct words, and how many each text has."""

    words: list[bytes]
    numbers: np.ndarray
    sizes: np.ndarray
    marks: tuple[np.ndarray, np.ndarray] | None = None

    def word_marks(self, frequent: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray]:
        """The hash and the class of every distinct word, computed once."""
        if self.marks is None:
            hashes = np.fromiter(map(zlib.crc32, self.words), np.uint64, len(self.words)) + np.uint64(1)
            classes = np.fromiter((frequent[w] if w in frequent else ending_class(w) for w in self.words), np.int64, len(self.words))
            self.marks = hashes, classes
        return self.marks


def split_tokens(texts: pa.Array) -> Tokens:
    """Words between ASCII white space, A to Z in lower case, with an end mark after each text."""
    lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words, text = lists.flatten(), pc.list_parent_indices(lists)
    full = pc.not_equal(words, "")
    coded = words.filter(full).dictionary_encode()
    sizes = np.bincount(text.filter(full).to_numpy(), minlength=len(texts)) + 1
    numbers = np.zeros(sizes.sum(), np.int64)
    inner = np.ones(len(numbers), bool)
    inner[np.cumsum(sizes) - 1] = False
    numbers[inner] = coded.indices.to_numpy() + 1
    return Tokens([END, *coded.dictionary.cast(pa.large_binary()).to_pylist()], numbers, sizes)


def read_tokens(batch: pa.RecordBatch, most: int = 2_000_000) -> Iterator[tuple[int, Tokens]]:
    """Tokens of a batch, read some million bytes at a time; the first row of each part comes with it."""
    column = batch.column("text").cast(pa.large_string())
    part = np.cumsum(pc.binary_length(column).to_numpy(zero_copy_only=False)) // most
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(column)]
    for start, stop in zip(cuts, cuts[1:]):
        if start < stop:
            tokens = split_tokens(column.slice(start, stop - start))
            pa.default_memory_pool().release_unused()  # else the pool keeps what the split took, part after part
            yield start, tokens


def count_words(docs: DataFrame) -> DataFrame:
    """word and n, over all texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, tokens in read_tokens(batch):
                yield pa.RecordBatch.from_arrays([pa.array(tokens.words, pa.binary()), pa.array(np.bincount(tokens.numbers))], ["word", "n"])

    return docs.select(text_column(docs)).mapInArrow(run, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


@dataclass
class MaxentModel:
    """``words`` is the table of all training words with their log10 share of their class; the rest is small."""

    words: DataFrame
    frequent: dict[bytes, int]
    bias: np.ndarray  # of each choice in the tree, from the classes' shares
    unseen: np.ndarray  # log10 share of each class left for words never seen
    tokens: int
    types: int
    weights: np.ndarray


def context_features(tokens: Tokens, frequent: dict[bytes, int], start: int = 0, stop: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The class of every token from ``start`` to ``stop``, and the hashed features (tokens x 4) of what stands before it."""
    hashes, classes = tokens.word_marks(frequent)
    first = max(start - 3, 0)  # features reach back three tokens
    numbers, begins = tokens.numbers[first:stop], np.cumsum(tokens.sizes) - tokens.sizes
    word, kind, place = hashes[numbers], classes[numbers], np.arange(first, first + len(numbers))
    place -= begins[np.searchsorted(begins, place, "right") - 1]

    def back(values: np.ndarray, by: int) -> np.ndarray:
        moved = np.roll(values, by)
        moved[place < by] = 0
        return moved

    last, before, marked = back(word, 1), back(word, 2), kind.astype(np.uint64) + np.uint64(1)
    three = sum((back(marked, by) << np.uint64(10 * by) for by in (1, 2, 3)), np.uint64(0))
    features, factor = np.empty((len(word), 4), np.int64), np.uint64(0xD6E8FEB86659FD93)
    for i, value in enumerate((last, last * np.uint64(0x9E3779B97F4A7C15) + before, before, three)):
        value = (value + np.uint64(i << 40)) * factor
        features[:, i] = (value ^ value >> np.uint64(32)) * factor >> np.uint64(33)
    return kind[start - first :], features[start - first :]


def choices(kind: np.ndarray, features: np.ndarray, weights: np.ndarray, bias: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """On each token's way down the tree: places of the weights, the log-odds of going right, and whether it does."""
    nodes = kind[:, None] + CLASSES >> LEVELS - np.arange(LEVELS)
    right = kind[:, None] >> LEVELS - 1 - np.arange(LEVELS) & 1
    places = (features[:, :, None] ^ NODES[nodes][:, None, :]) & len(weights) - 1
    return places, bias[nodes] + weights[places].sum(axis=1), right


def class_logs(kind: np.ndarray, features: np.ndarray, weights: np.ndarray, bias: np.ndarray) -> np.ndarray:
    """Log10 of the probability of each token's class."""
    _, odds, right = choices(kind, features, weights, bias)
    return -np.logaddexp(0, np.where(right, -odds, odds)).sum(axis=1) / np.log(10)


def take_steps(weights: np.ndarray, slope: np.ndarray, bias: np.ndarray, tokens: Tokens, frequent: dict[bytes, int]) -> None:
    """Gradient steps over the tokens in order; a weight's steps get shorter the more it has moved."""
    size = max(len(weights) // 32, 256)
    for at in range(0, len(tokens.numbers), size):
        places, odds, right = choices(*context_features(tokens, frequent, at, at + size), weights, bias)
        error = 1 / (1 + np.exp(-odds)) - right
        sums = np.bincount(places.ravel(), np.broadcast_to(error[:, None, :], places.shape).ravel(), len(weights)).astype(np.float32)
        slope += sums * sums
        weights -= STEP * sums / np.sqrt(slope + 1e-6)


def train_round(docs: DataFrame, frequent: dict[bytes, int], bias: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The weights after every task has taken its steps and their changes are averaged."""
    shared = docs.sparkSession.sparkContext.broadcast(weights)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, slope = shared.value.copy(), np.zeros(len(shared.value), np.float32)
        for batch in batches:
            for _, tokens in read_tokens(batch, most=8_000_000):  # the last step of each part is short, so parts are large
                take_steps(own, slope, bias, tokens, frequent)
        own -= shared.value
        blocks = [at for at in range(0, len(own), BLOCK) if slope[at : at + BLOCK].any()]
        parts = [pa.array([values[at : at + BLOCK].tobytes() for at in blocks], pa.binary()) for values in (slope, own.astype(np.float16))]
        yield pa.RecordBatch.from_arrays([pa.array(blocks, pa.int32()), *parts], ["block", "slope", "change"])

    def average(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, slope, change in zip(*(column.to_pylist() for column in batch.columns)):
                by = np.frombuffer(slope, np.float32).astype(float)
                sums[block] = sums.get(block, 0) + np.stack([by, by * np.frombuffer(change, np.float16)])
        means = [(total / np.maximum(by, 1e-30)).astype(np.float32).tobytes() for by, total in sums.values()]
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()), pa.array(means, pa.binary())], ["block", "change"])

    changes = docs.select(text_column(docs)).mapInArrow(run, "block int, slope binary, change binary")
    found, weights = changes.repartition("block").mapInArrow(average, "block int, change binary").toArrow(), weights.copy()
    for block, change in zip(found.column("block").to_pylist(), found.column("change").to_pylist()):
        weights[block : block + BLOCK] += np.frombuffer(change, np.float32)
    return weights


def by_class(values: np.ndarray, kind: Column) -> Column:
    """The value of a class, from a table of one value per class."""
    return F.get(F.array(*(F.lit(float(value)) for value in values)), kind)


def fit_maxent(docs: DataFrame, rounds: int = 2, most_weights: int = 2**20) -> MaxentModel:
    """Learn from the text of all rows.

    There are about eight weights for each training word, up to ``most_weights``;
    that bounds what is copied to tasks, not what is counted.
    """
    checkpoint_root(docs.sparkSession)
    words = count_words(docs).checkpoint()
    top = words.orderBy(F.desc("n"), "word").limit(CLASSES - ENDINGS).collect()
    frequent = {bytes(row["word"]): ENDINGS + i for i, row in enumerate(top)}
    ending = F.crc32(F.substring("word", -2, 2)) % ENDINGS
    if frequent:
        alone = F.create_map(*(F.lit(part) for item in frequent.items() for part in item))
        ending = F.coalesce(F.try_element_at(alone, "word"), ending)
    words = words.withColumn("class", ending.cast("int"))
    tokens, types, once, twice = np.zeros((4, CLASSES))
    for row in words.groupBy("class").agg(F.sum("n"), F.count("n"), F.count_if(F.col("n") == 1), F.count_if(F.col("n") == 2)).collect():
        tokens[row[0]], types[row[0]], once[row[0]], twice[row[0]] = row[1:]
    discount = np.where(np.arange(CLASSES) < ENDINGS, (once + 1) / (once + 2 * twice + 2), 0.0)
    unseen = np.log10(np.where(tokens > 0, np.maximum(discount * types, 1e-300) / np.maximum(tokens, 1), 1.0))
    tree = np.r_[np.zeros(CLASSES), tokens + 1]
    for node in range(CLASSES - 1, 0, -1):
        tree[node] = tree[2 * node] + tree[2 * node + 1]
    bias = np.r_[0, np.log(tree[3::2] / tree[2::2])].astype(np.float32)
    weights = np.zeros(min(max(BLOCK, 8 << int(types.sum()).bit_length()), most_weights), np.float32)
    for turn in range(rounds):
        part = docs.filter(F.pmod(F.xxhash64(text_column(docs)), F.lit(rounds)) == turn)
        weights = train_round(part, frequent, bias, weights)
    share = F.log10((F.col("n") - by_class(discount, F.col("class"))) / by_class(tokens, F.col("class")))
    return MaxentModel(words.select("word", "n", share.alias("share")), frequent, bias, unseen, int(tokens.sum()), int(types.sum()), weights)


ROWS = "row bigint, doc_id bigint, word binary, class int, n_tokens bigint, known bigint, base double, score double"


def score_texts(docs: DataFrame, model: MaxentModel, most_copied: int = 2**16) -> DataFrame:
    """Per row: doc_id, n_tokens, n_known, train_tokens, base_score and score, both log10.

    ``base_score`` is that of single words with one added to every count. Tasks
    add up what they know of each text: the classes' probabilities and the shares
    of the ``most_copied`` most frequent words. They list each text's other words,
    which meet their counts by a join.
    """
    spark, floor = docs.sparkSession, model.tokens + model.types + 1
    top = model.words.orderBy(F.desc("n"), "word").limit(most_copied).toArrow()
    shared = spark.sparkContext.broadcast((model.frequent, model.bias, model.weights, top))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, bias, weights, top = shared.value
        places = {word: i for i, word in enumerate(top.column("word").to_pylist())}
        base = np.r_[np.log10((top.column("n").to_numpy() + 1) / floor), 0]
        share, done = np.r_[top.column("share").to_numpy(), 0], TaskContext.get().partitionId() << 40
        for batch in batches:
            for start, tokens in read_tokens(batch):
                texts, words = len(tokens.sizes), np.array([places.get(word, -1) for word in tokens.words])
                text, place = np.repeat(np.arange(texts), tokens.sizes), words[tokens.numbers]
                logs = share[place]
                for at in range(0, len(logs), STRIDE):
                    logs[at : at + STRIDE] += class_logs(*context_features(tokens, frequent, at, at + STRIDE), weights, bias)
                known, base_sum, score = (np.bincount(text, weights=value, minlength=texts) for value in (place >= 0, base[place], logs))
                nothing = [pa.nulls(texts, kind) for kind in (pa.binary(), pa.int32())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(texts) + done), batch.column("doc_id").slice(start, texts), *nothing, pa.array(tokens.sizes),
                     pa.array(known.astype(np.int64)), pa.array(base_sum), pa.array(score)], [part.split()[0] for part in ROWS.split(", ")])
                rare = np.flatnonzero(place < 0)
                pairs, times = np.unique(tokens.numbers[rare] * texts + text[rare], return_counts=True)
                first, kinds = pairs // texts, tokens.word_marks(frequent)[1].astype(np.int32)
                zeros = [pa.nulls(len(pairs), kind) for kind in (pa.int64(), pa.float64(), pa.float64())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(pairs % texts + done), pa.nulls(len(pairs), pa.int64()), pa.array(tokens.words, pa.binary()).take(pa.array(first)),
                     pa.array(kinds[first]), pa.array(times), *zeros], [part.split()[0] for part in ROWS.split(", ")])
                done += texts

    listed = docs.select(F.col("doc_id").cast("bigint"), text_column(docs)).mapInArrow(run, ROWS)
    # Rows that sum up a text have no word; a line break keeps their keys apart from all words and from each other.
    key = F.coalesce("word", F.concat(F.lit("\n"), F.col("row").cast("string")).cast("binary"))
    counted = listed.withColumn("word", key).join(model.words, "word", "left")
    rare, times, n = F.col("class").isNotNull(), F.col("n_tokens"), F.coalesce("n", F.lit(0))
    sums = counted.groupBy("row").agg(
        F.max("doc_id").alias("doc_id"),
        F.sum(F.when(~rare, times)).alias("n_tokens"),
        F.sum(F.when(~rare, F.col("known")).when(n > 0, times).otherwise(0)).alias("n_known"),
        F.sum(F.when(rare, times * F.log10((n + 1) / floor)).otherwise(F.col("base"))).alias("base_score"),
        F.sum(F.when(rare, times * F.coalesce("share", by_class(model.unseen, F.col("class")))).otherwise(F.col("score"))).alias("score"))
    return sums.drop("row").withColumn("train_tokens", F.lit(model.tokens).cast("bigint"))
