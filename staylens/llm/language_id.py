"""Identify the language of texts with one character language model per language.

Each model is an interpolated Kneser-Ney model of the characters in words:
five-grams at the top, continuation counts below, and a uniform share at the
end. Characters other than letters only mark word boundaries. The n-grams of
all models lie in sorted arrays of packed characters, one array per length,
with a column per language, so one binary search serves every language.

The language with the lowest cross-entropy per character wins. A text is
rejected if even that entropy lies far above what texts of the language show;
the limit is calibrated on all training texts and widens for short texts.

Counts cover all training texts, and the models keep every n-gram: the rare
ones tell how much weight unseen ones deserve. Spark estimates the models.
Small ones are copied to every task; large ones stay tables, and the texts'
distinct five-grams are looked up by joins. Null texts and texts without a letter are "und" with score 0 and are
rejected; without any training text every text is "und". Training rows with a
null text or language don't count. Extra columns are ignored.
"""

from __future__ import annotations

import gc
import sys
import unicodedata
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylens.llm.words import WordNumbers, code_points, keep_texts, split_words, text_slices
from staylens.session import checkpoint_root

cloudpickle.register_pickle_by_value(sys.modules[__name__])

ORDER = 5
BITS = 12
UNKNOWN = "und"


class Letters:
    """Kind of each code point met so far: 2 letter, 1 combining mark, 0 other."""

    def __init__(self) -> None:
        self.kind = np.full(0x110000, -1, np.int8)

    def of(self, points: np.ndarray) -> np.ndarray:
        kinds = self.kind[points]
        new = np.unique(points[kinds < 0])
        if len(new):
            self.kind[new] = [{"L": 2, "M": 1}.get(unicodedata.category(chr(c))[0], 0) for c in new.tolist()]
            kinds = self.kind[points]
        return kinds


def word_grams(words: list[str], letters: Letters) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed five-grams that end at each letter and word end; the word each belongs to; letters per word."""
    points = code_points(words)
    if not len(points):
        return np.empty(0, np.int64), np.empty(0, np.int64), np.zeros(len(words), np.int64)
    kinds = letters.of(points)
    stops = points == 32
    owner = np.cumsum(stops) - stops
    # Code points up to 3071 keep their own code; those above share 1024 codes.
    code = np.where(points < 3072, points, 3072 + points % 1024).astype(np.int64)
    code[kinds == 0] = 0
    gram, back, shift = code.copy(), code, 0
    for i in range(1, ORDER):
        back = np.r_[0, back[:-1]]  # a boundary hides all that stands before it
        if i > 1:
            back[previous == 0] = 0
        if i == 1:
            before = back
        previous, shift = back, shift + BITS
        gram |= back << shift
    keep = (code > 0) | (before > 0)
    return gram[keep], owner[keep], np.bincount(owner[kinds == 2], minlength=len(words))


def count_grams(docs: DataFrame) -> DataFrame:
    """Occurrences of every five-gram by language, summed within tasks first: lang, gram, n."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        gc.disable()  # the word tables hold no cycles
        letters = Letters()
        for batch in batches:
            texts, langs = batch["text"].tolist(), batch["lang"].tolist()
            for start, stop in text_slices(texts, most=20_000_000):
                words, found = WordNumbers(), {}
                for text, lang in zip(texts[start:stop], langs[start:stop]):
                    found.setdefault(lang, []).append(words.read(split_words(text.lower())))
                grams, owner, _ = word_grams(words.take_fresh(), letters)
                distinct, place = np.unique(grams, return_inverse=True)
                for lang, numbers in found.items():
                    times = np.bincount(np.concatenate(numbers), minlength=len(words))
                    n = np.bincount(place, weights=times[owner], minlength=len(distinct)).astype(np.int64)
                    yield pd.DataFrame({"lang": lang, "gram": distinct[n > 0], "n": n[n > 0]})

    counted = docs.select("text", "lang").mapInPandas(run, "lang string, gram bigint, n bigint")
    return counted.groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def find(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, default: float) -> np.ndarray:
    """Rows of ``values`` for the wanted keys of a sorted array."""
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    rows = values[at]
    rows[keys[at] != wanted] = default
    return rows


@dataclass
class LanguageModels:
    """Per n-gram length: sorted n-grams with their discounted shares, and sorted contexts with the weight left over."""

    langs: list[str]
    grams: list[tuple[np.ndarray, np.ndarray]]
    contexts: list[tuple[np.ndarray, np.ndarray]]
    symbols: int
    usual: np.ndarray | None = None  # mean and deviation of the cross-entropy of training texts, by language

    def log_probabilities(self, grams: np.ndarray) -> np.ndarray:
        """Natural log of each five-gram's last character given the four before, by language."""
        p = np.full((len(grams), len(self.langs)), 1 / self.symbols, np.float32)
        for n, (shares, left) in enumerate(zip(self.grams, self.contexts), start=1):
            part = grams & ((1 << BITS * n) - 1)
            p = find(*shares, part, 0.0) + find(*left, part >> BITS, 1.0) * p
        return np.log(p)


@dataclass
class StoredModels:
    """Models too large to copy to every task: the tables of ``estimate_levels``, shortest n-grams first."""

    langs: list[str]
    levels: list[DataFrame]
    symbols: int
    usual: np.ndarray | None = None


def estimate_levels(counts: DataFrame) -> list[DataFrame]:
    """Interpolated Kneser-Ney estimates from five-gram counts (lang, gram, n), one table per n-gram length.

    Columns: lang, gram, its discounted share among those of its context, context, and the weight the context leaves over.
    """
    levels, level, n = [], counts, F.col("n")
    same_context = Window.partitionBy("lang", "context")
    for order in range(ORDER, 0, -1):
        if order < ORDER:  # how many different characters stand before
            shorter = F.col("gram").bitwiseAND(F.lit((1 << BITS * order) - 1))
            level = level.groupBy("lang", shorter.alias("gram")).agg(F.count(F.lit(1)).alias("n")).checkpoint()
        once, twice = F.count_if(n == 1), F.count_if(n == 2)
        discounts = level.groupBy("lang").agg(F.when((once > 0) & (twice > 0), once / (once + 2 * twice)).otherwise(0.5).alias("discount"))
        total, types = F.sum("n").over(same_context), F.count(F.lit(1)).over(same_context)
        levels.insert(0, level.join(F.broadcast(discounts), "lang").withColumn("context", F.shiftright("gram", BITS)).select(
            "lang", "gram", ((n - F.col("discount")) / total).alias("share"), "context", (F.col("discount") * types / total).alias("left")))
    return levels


def collect_models(langs: list[str], levels: list[DataFrame], symbols: int) -> LanguageModels:
    """The estimates as sorted arrays."""
    grams, contexts = [], []
    for level in levels:
        # Arrow whatever the session's settings: rows as Python objects would take ten times the memory.
        rows = level.select("lang", "gram", "context", F.col("share").cast("float"), F.col("left").cast("float")).toArrow()
        for out, key, value, default in ((grams, "gram", "share", 0.0), (contexts, "context", "left", 1.0)):
            union, place = np.unique(rows[key].to_numpy(), return_inverse=True)
            table = np.full((len(union), len(langs)), default, np.float32)
            table[place, rows["lang"].to_numpy()] = rows[value].to_numpy()
            out.append((union, table))
    return LanguageModels(langs, grams, contexts, symbols)


def choose_languages(langs: list[str], sums: np.ndarray, size: np.ndarray, known: np.ndarray) -> pd.DataFrame:
    """lang_pred, score, entropy and length from each text's log-probability by language, its size, and whether it has a letter."""
    entropy = -sums / np.maximum(size, 1)[:, None]
    best = entropy.argmin(axis=1)
    least = entropy[np.arange(len(best)), best]
    # Characters of one text depend on each other: it counts as 60 independent ones at most.
    share = 1 / np.exp((least[:, None] - entropy) * np.minimum(size, 60)[:, None]).sum(axis=1)
    return pd.DataFrame({"lang_pred": np.where(known, np.array(langs, object)[best], UNKNOWN),
                         "score": np.where(known, share, 0.0), "entropy": least, "length": size.astype(np.int64)})


def rejected(langs: list[str], usual: np.ndarray, scores: pd.DataFrame, deviations: float) -> np.ndarray:
    """Texts whose cross-entropy lies far above that of their language, and those without a letter."""
    limits = pd.DataFrame(usual, index=langs, columns=["mean", "spread"]).reindex(scores["lang_pred"])
    mean, spread = limits["mean"].to_numpy(), np.maximum(limits["spread"], 0.03 * limits["mean"]).to_numpy()
    widened = spread * np.sqrt(np.maximum(1.0, 200 / np.maximum(scores["length"].to_numpy(), 1)))
    return (scores["lang_pred"] == UNKNOWN).to_numpy() | (scores["entropy"].to_numpy() > mean + deviations * widened)


class LanguageScorer:
    """Scores texts; the log-probabilities of every distinct word are summed once while it stays in memory."""

    def __init__(self, models: LanguageModels):
        gc.disable()  # the word tables hold no cycles
        self.models, self.letters, self.words = models, Letters(), WordNumbers()
        self.table = np.empty((0, len(models.langs) + 2))

    def score(self, texts: list[str | None]) -> pd.DataFrame:
        """lang_pred, score, entropy (nats per character) and length (characters and word ends)."""
        models, n_langs = self.models, len(self.models.langs)
        if self.words.trim():
            self.table = self.table[:0]
        numbers = [self.words.read(split_words(text.lower())) if text else None for text in texts]
        fresh = self.words.take_fresh()
        grams, owner, n_letters = word_grams(fresh, self.letters)
        distinct, place = np.unique(grams, return_inverse=True)
        logs = models.log_probabilities(distinct)
        rows = [np.bincount(owner, weights=logs[place, i], minlength=len(fresh)) for i in range(n_langs)]
        rows += [np.bincount(owner, minlength=len(fresh)), n_letters]
        self.table = np.concatenate([self.table, np.column_stack(rows)])
        sums = np.array([np.zeros(n_langs + 2) if row is None else self.table[row].sum(axis=0) for row in numbers])
        return choose_languages(models.langs, sums[:, :n_langs], sums[:, -2], sums[:, -1] > 0)


def text_grams(docs: DataFrame) -> DataFrame:
    """Every distinct text's five-grams: digest (of the text), gram, times, letters (in the whole text)."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        letters = Letters()
        for batch in batches:
            for digest, text in zip(batch["digest"], batch["text"]):
                grams, _, n_letters = word_grams(split_words(text.lower()), letters)
                distinct, times = np.unique(grams, return_counts=True)
                yield pd.DataFrame({"digest": digest, "gram": distinct, "times": times, "letters": n_letters.sum()})

    text = F.col("text").cast("string")
    distinct = docs.filter(text.isNotNull()).select(text.alias("text"), F.sha2(text, 256).alias("digest")).dropDuplicates(["digest"])
    return distinct.mapInPandas(run, "digest string, gram bigint, times bigint, letters bigint")


def look_up_texts(docs: DataFrame, models: StoredModels, deviations: float | None) -> DataFrame:
    """Scores of every distinct text with a letter or mark, by joins with the models' tables: digest and the columns of score_texts."""
    langs, usual = models.langs, models.usual
    grams = text_grams(docs).checkpoint()
    found = grams.select("gram").distinct().withColumn("p", F.array_repeat(F.lit(1 / models.symbols), len(langs)))
    for order, level in enumerate(models.levels, start=1):
        shares = level.groupBy(F.col("gram").alias("part")).agg(F.map_from_entries(F.collect_list(F.struct("lang", "share"))).alias("shares"))
        left = level.groupBy("context").agg(F.map_from_entries(F.collect_set(F.struct("lang", "left"))).alias("left"))
        found = (found.withColumn("part", F.col("gram").bitwiseAND(F.lit((1 << BITS * order) - 1))).join(shares, "part", "left")
                 .withColumn("context", F.shiftright("part", BITS)).join(left, "context", "left")
                 .select("gram", F.transform("p", lambda p, i: F.coalesce(F.try_element_at("shares", i), F.lit(0.0))
                                             + F.coalesce(F.try_element_at("left", i), F.lit(1.0)) * p).alias("p")))
    logs = found.select("gram", F.transform("p", lambda p: F.log(p)).alias("logs"))
    sums = grams.join(logs, "gram").groupBy("digest").agg(
        F.array(*[F.sum(F.col("times") * F.col("logs")[i]) for i in range(len(langs))]).alias("sums"),
        F.sum("times").alias("size"), F.max("letters").alias("letters"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                out = choose_languages(langs, np.stack(batch["sums"]), batch["size"].to_numpy(float), batch["letters"].to_numpy() > 0)
                out["rejected"] = rejected(langs, usual, out, deviations) if deviations is not None else False
                out.insert(0, "digest", batch["digest"].to_numpy())
                yield out

    return sums.mapInPandas(run, "digest string, lang_pred string, score double, entropy double, length bigint, rejected boolean")


def score_texts(docs: DataFrame, models: LanguageModels | StoredModels, deviations: float | None = None) -> DataFrame:
    """Per text: doc_id, lang_pred, score, entropy, length; with ``deviations`` also whether it is rejected."""
    if isinstance(models, StoredModels):
        keys = docs.select(F.col("doc_id").cast("bigint"), F.sha2(F.col("text").cast("string"), 256).alias("digest"))
        missing = {"lang_pred": UNKNOWN, "score": 0.0, "entropy": 0.0, "length": 0, "rejected": deviations is not None}
        return keys.join(look_up_texts(docs, models, deviations), "digest", "left").select(
            "doc_id", *[F.coalesce(name, F.lit(value)).alias(name) for name, value in missing.items()])
    shared = docs.sparkSession.sparkContext.broadcast(models)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        models = shared.value
        scorer = LanguageScorer(models)
        for batch in batches:
            texts, keys = batch["text"].tolist(), batch["doc_id"].to_numpy()
            for start, stop in text_slices(texts):
                out = scorer.score(texts[start:stop])
                out["rejected"] = rejected(models.langs, models.usual, out, deviations) if deviations is not None else False
                out.insert(0, "doc_id", keys[start:stop])
                yield out

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInPandas(
        run, "doc_id bigint, lang_pred string, score double, entropy double, length bigint, rejected boolean")


def fit_language_models(docs: DataFrame, most_copied: int = 2**22) -> LanguageModels | StoredModels | None:
    """Learn from the text and lang of all rows; None without any usable row.

    Models of up to ``most_copied`` numbers per n-gram length are copied to
    every task, larger ones stay tables; results are the same. The scores of
    all rows calibrate the rejection.
    """
    checkpoint_root(docs.sparkSession)
    docs = docs.filter(F.col("text").isNotNull() & F.col("lang").isNotNull())
    counts = count_grams(docs).checkpoint()
    langs = sorted(row["lang"] for row in counts.select("lang").distinct().collect())
    if not langs:
        return None
    number = F.array_position(F.array(*[F.lit(lang) for lang in langs]), F.col("lang")) - 1
    levels = estimate_levels(counts.withColumn("lang", number.cast("int")))
    symbols = levels[0].select("gram").distinct().count() + 1
    small = counts.select("gram").distinct().count() * len(langs) <= most_copied
    models = collect_models(langs, levels, symbols) if small else StoredModels(langs, [level.checkpoint() for level in levels], symbols)
    models.usual = usual_entropy(score_texts(docs, models), models)
    return models


def usual_entropy(scores: DataFrame, models: LanguageModels | StoredModels, least_texts: int = 20) -> np.ndarray:
    """Mean and deviation of the cross-entropy of each language's texts.

    Languages with too few texts to tell get those of a mixture in which every language has the same weight.
    """
    entropy = F.col("entropy")
    seen = (scores.filter((F.col("length") >= 50) & (F.col("lang_pred") != UNKNOWN)).groupBy("lang_pred")
            .agg(F.count(F.lit(1)).alias("n"), F.avg(entropy).alias("mean"), F.coalesce(F.stddev_samp(entropy), F.lit(0.0)).alias("spread"))).toPandas()
    mixed = [np.log(models.symbols), 1.0]
    if seen["n"].sum() > 1:
        mixed = [seen["mean"].mean(), np.sqrt((seen["spread"] ** 2).mean() + seen["mean"].var(ddof=0))]
    own = {row.lang_pred: [row.mean, row.spread] for row in seen[seen["n"] >= least_texts].itertuples()}
    return np.array([own.get(lang, mixed) for lang in models.langs], float)


def identify_languages(docs: DataFrame, models: LanguageModels | StoredModels | None, deviations: float = 8.0) -> DataFrame:
    """Language of every text: doc_id, lang_pred, score (0 to 1), rejected.

    A text is rejected if its cross-entropy lies more than ``deviations``
    standard deviations above its language's mean; for texts under 200
    characters the deviation grows with the square root of what they lack.
    """
    if models is None:
        return docs.select(F.col("doc_id").cast("bigint"), F.lit(UNKNOWN).alias("lang_pred"),
                           F.lit(0.0).alias("score"), F.lit(True).alias("rejected"))
    return score_texts(docs, models, deviations).select("doc_id", "lang_pred", "score", "rejected")


def keep_languages(docs: DataFrame, models: LanguageModels | StoredModels | None, deviations: float = 8.0) -> DataFrame:
    """The rows, with all their columns, whose text isn't rejected; without models there is no ground to reject any."""
    if models is None:
        return docs
    if isinstance(models, StoredModels):
        kept = look_up_texts(docs, models, deviations).filter(~F.col("rejected")).select(F.col("digest").alias("kept_digest"))
        return docs.join(kept, F.sha2(docs["text"].cast("string"), 256) == kept["kept_digest"], "left_semi")
    shared = docs.sparkSession.sparkContext.broadcast(models)

    def judge() -> Callable[[list], np.ndarray]:
        models = shared.value
        scorer = LanguageScorer(models)
        return lambda texts: ~rejected(models.langs, models.usual, scorer.score(texts), deviations)

    return keep_texts(docs, judge)
