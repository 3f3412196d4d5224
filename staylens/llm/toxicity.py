"""Score texts for toxicity with a string-kernel support vector machine.

The kernel compares two words by their common subsequences of four letters,
which may skip up to two letters; each skipped letter halves the weight. So an
insult still matches with inserted, doubled or missing letters. Signs within a
word are dropped and letters set apart one by one are joined first.

Training follows the sentences of labelled texts: a toxic text holds at least
one toxic word, a clean text holds none. The words that best tell the two
kinds apart are the first positives; then the machine is trained, picks each
toxic text's most toxic word anew, meets the clean words it finds most toxic,
and is trained again. It works on Nyström features: kernel values against a
few hundred landmark words. As the kernel is a sum over subsequences, the
trained machine folds into one weight per subsequence, and a text costs one
table look-up per subsequence of its new words.

A text's score is that of its most toxic word, on a scale calibrated on the
training texts. Null and empty texts, and all texts if training saw one class
only, get the calibrated score of a text without words, or the training share
of toxic texts. Extra columns are ignored.
"""

from __future__ import annotations

import gc
import re
import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.llm.words import WordNumbers, code_points, keep_texts, split_words, text_slices

cloudpickle.register_pickle_by_value(sys.modules[__name__])

LENGTH, SKIPS, DECAY, LETTERS = 4, 2, 0.5, 32
STEPS = [(0, *rest) for rest in combinations(range(1, LENGTH + SKIPS), LENGTH - 1)]
WEIGHTS = [DECAY ** (steps[-1] + 1 - LENGTH) for steps in STEPS]
EDGE = LETTERS - 1  # marks both ends of a word
LONGEST = 24
SET_APART = re.compile(r"(?<!\S)(?:[^\W\d_][\s.*_-]+){3,}[^\W\d_](?!\S)")


def text_words(text: str) -> list[str]:
    """Lower-case words, and each run of single letters as one more word."""
    text = text.lower()
    words = split_words(text)
    if SET_APART.search(text):
        words += ["".join(filter(str.isalpha, run)) for run in SET_APART.findall(text)]
    return words


@dataclass
class WordLetters:
    """Letters of many words in one array; long words are cut into overlapping parts."""

    codes: np.ndarray = field(default_factory=lambda: np.empty(0, np.int32))
    left: np.ndarray = field(default_factory=lambda: np.empty(0, np.int32))  # letters up to the end of the part
    part: np.ndarray = field(default_factory=lambda: np.empty(0, np.int64))  # the part that a letter belongs to
    owner: np.ndarray = field(default_factory=lambda: np.empty(0, np.int64))  # the word that a part belongs to


def word_letters(words: list[str]) -> WordLetters:
    parts, owners = [], []
    for i, word in enumerate(words):
        if not word.isalpha():
            word = "".join(filter(str.isalpha, word))
        if len(word) <= LONGEST:
            parts.append(word)
            owners.append(i)
        else:
            pieces = [word[at : at + LONGEST] for at in range(0, len(word) - LONGEST // 2, LONGEST // 2)]
            parts += pieces
            owners += [i] * len(pieces)
    if not parts:
        return WordLetters()
    points = code_points(parts, "  ").astype(np.int32)  # both ends of a word are marked, the first by its neighbour
    space = points == 32
    codes = np.where(points < 128, points - 96, 27 + points % 4).clip(1, 30)
    codes[space] = EDGE
    codes = np.r_[EDGE, codes[:-1]]
    sizes = np.fromiter(map(len, parts), np.int64, len(parts)) + 2
    part = np.repeat(np.arange(len(parts)), sizes)
    left = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(codes))
    return WordLetters(codes.astype(np.int32), left.astype(np.int32), part, np.array(owners))


def subsequences(letters: WordLetters) -> Iterator[tuple[float, np.ndarray, np.ndarray]]:
    """For each pattern of skips: its weight, where it fits, and the numbers of the subsequences there."""
    padded = np.r_[letters.codes, np.zeros(LENGTH + SKIPS, np.int32)]
    n = len(letters.codes)
    for steps, weight in zip(STEPS, WEIGHTS):
        number = np.zeros(n, np.int32)
        for step in steps:
            number = number * LETTERS + padded[step : step + n]
        fits = np.flatnonzero(letters.left > steps[-1])
        yield weight, fits, number[fits]


def margins(letters: WordLetters, table: np.ndarray, n_words: int) -> np.ndarray:
    """Highest value of each word's parts under a weight per subsequence; -inf for words without one."""
    n_parts = len(letters.owner)
    value, norm = np.zeros(n_parts), np.zeros(n_parts)
    for weight, at, number in subsequences(letters):
        value += weight * np.bincount(letters.part[at], weights=table[number], minlength=n_parts)
        norm += weight**2 * np.bincount(letters.part[at], minlength=n_parts)
    best = np.full(n_words, -np.inf)
    has = norm > 0
    np.maximum.at(best, letters.owner[has], value[has] / np.sqrt(norm[has]))
    return best


def features(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sparse rows of normalised subsequence weights of (short) words: row, subsequence, value."""
    letters = word_letters(words)
    parts = [(letters.owner[letters.part[at]], number, np.full(len(at), weight)) for weight, at, number in subsequences(letters)]
    row, number, value = (np.concatenate(x) for x in zip(*parts))
    norm = np.sqrt(np.bincount(row, weights=value**2, minlength=len(words)))
    return row, number, value / norm[row]


def train_machine(positive: list[str], negative: list[str], landmarks: int, rng: np.random.Generator) -> tuple[np.ndarray, float]:
    """Support vector machine on Nyström features, folded into a weight per subsequence and a constant."""
    words = positive + negative
    label = np.r_[np.ones(len(positive)), -np.ones(len(negative))]
    chosen = [*rng.permutation(len(positive))[: landmarks // 2], *(len(positive) + rng.permutation(len(negative))[: landmarks - landmarks // 2])]
    row, number, value = features([words[i] for i in chosen])
    used, place = np.unique(number, return_inverse=True)
    basis = np.zeros((len(used) + 1, len(chosen)))
    np.add.at(basis, (place, row), value)
    inner = basis.T @ basis
    size, vectors = np.linalg.eigh(inner)
    good = size > 1e-6 * size.max()
    root = vectors[:, good] / np.sqrt(size[good])
    row, number, value = features(words)
    at = np.minimum(np.searchsorted(used, number), len(used) - 1)
    hit = used[at] == number
    kernel = np.zeros((len(words), len(chosen)))
    by_row = np.argsort(row[hit], kind="stable")
    rows, ats, values = row[hit][by_row], at[hit][by_row], value[hit][by_row]
    cuts = np.searchsorted(rows, np.arange(len(words) + 1))
    for i in range(len(words)):
        part = slice(cuts[i], cuts[i + 1])
        kernel[i] = values[part] @ basis[ats[part]]
    x = np.c_[kernel @ root, np.ones(len(words))]
    cost = np.where(label > 0, len(words) / (2 * len(positive)), len(words) / (2 * len(negative)))
    w, ridge = np.zeros(x.shape[1]), np.eye(x.shape[1]) * 1e-2 * len(words) / 100
    ridge[-1, -1] = 1e-6
    inside = np.ones(len(words), bool)
    for _ in range(30):  # Newton steps of the squared hinge loss
        a = x[inside] * cost[inside, None]
        w = np.linalg.solve(ridge + a.T @ x[inside], a.T @ label[inside])
        now = label * (x @ w) < 1
        if (now == inside).all():
            break
        inside = now
    table = np.zeros(LETTERS**LENGTH, np.float32)
    table[used] = basis[:-1] @ (root @ w[:-1])
    return table, float(w[-1])


@dataclass
class ToxicityModel:
    """Weight per subsequence, and the line from a text's highest margin to the log-odds of being toxic."""

    table: np.ndarray | None
    slope: float
    shift: float
    floor: float = -1.0  # margin of a text without a usable word


def fit_line(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Logistic regression on one value, with targets kept off 0 and 1."""
    target = np.where(y > 0, (y.sum() + 1) / (y.sum() + 2), 1 / ((1 - y).sum() + 2))
    a, b = 1.0, 0.0
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(a * x + b, -30, 30)))
        s = p * (1 - p) + 1e-9
        hessian = np.array([[(s * x * x).sum() + 1e-3, (s * x).sum()], [(s * x).sum(), s.sum() + 1e-3]])
        step = np.linalg.solve(hessian, [((target - p) * x).sum(), (target - p).sum()])
        a, b = a + step[0].clip(-2, 2), b + step[1].clip(-2, 2)
        if np.abs(step).max() < 1e-6:
            break
    return max(a, 0.0), b


def learn(texts: list[str], toxic: np.ndarray, landmarks: int = 300, rounds: int = 4) -> ToxicityModel:
    """Train on labelled texts (toxic: 0 or 1)."""
    share = (toxic.sum() + 0.5) / (len(toxic) + 1)
    if toxic.sum() in (0, len(toxic)):
        return ToxicityModel(None, 0.0, float(np.log(share / (1 - share))))
    words = WordNumbers()
    rows = [np.unique(words.read(text_words(text or ""))) for text in texts]
    names = words.take_fresh()
    letters = word_letters(names)
    n_toxic, n_clean = (np.bincount(np.concatenate([r for r, y in zip(rows, toxic) if y == kind]), minlength=len(names)) for kind in (1, 0))
    # Log-odds of each subsequence, by the texts that hold words with it.
    counts = np.zeros((2, LETTERS**LENGTH), np.float32)
    word_of = letters.owner[letters.part] if len(letters.owner) else np.empty(0, np.int64)
    for _, at, number in subsequences(letters):
        for kind, n in enumerate((n_clean, n_toxic)):
            counts[kind] += np.bincount(number, weights=n[word_of[at]], minlength=LETTERS**LENGTH)
    total = counts.sum(axis=1)
    table = np.log((counts[1] + 0.5) / (total[1] + 1)) - np.log((counts[0] + 0.5) / (total[0] + 1))
    rng = np.random.default_rng(7)
    clean = np.flatnonzero(n_clean > 0)
    value = margins(letters, table, len(names))
    value[n_clean > 0] = -np.inf
    constant = 0.0
    for turn in range(rounds):
        best = [row[np.argmax(value[row])] for row, y in zip(rows, toxic) if y and len(row)]
        chosen = sorted({i for i in best if np.isfinite(value[i])})
        if not chosen or not len(clean):
            return ToxicityModel(None, 0.0, float(np.log(share / (1 - share))))
        # All clearly toxic words of the toxic texts, not only each text's first.
        if turn:
            chosen = sorted({*chosen, *np.flatnonzero((n_clean == 0) & (value > 0.5)).tolist()})
        hardest = clean[np.argsort(-margins_of(value, clean, turn))[:2000]]
        others = rng.choice(clean, min(len(clean), 3000), replace=False)
        negative = [names[i] for i in np.unique(np.r_[hardest, others]) if any(map(str.isalpha, names[i]))]
        positive = [names[i] for i in rng.permutation(chosen)[:3000]]
        if not negative:
            return ToxicityModel(None, 0.0, float(np.log(share / (1 - share))))
        table, constant = train_machine(positive, negative, landmarks, rng)
        value = margins(letters, table, len(names)) + constant
    top = np.array([value[row].max(initial=-np.inf) for row in rows])
    top = np.where(np.isfinite(top), top, constant).clip(-3, 3)
    slope, shift = fit_line(top, toxic.astype(float))
    return ToxicityModel(table, slope, shift + slope * constant, 0.0)


def margins_of(value: np.ndarray, clean: np.ndarray, turn: int) -> np.ndarray:
    """How toxic the clean words look; nothing is known about them before the first training."""
    return value[clean] if turn else np.zeros(len(clean))


def fit_toxicity(docs: DataFrame, max_rows: int = 6000) -> ToxicityModel:
    """Learn from labelled rows (doc_id, text, toxic); null labels and texts don't count.

    At most about ``max_rows`` rows are used, by the hash of their doc_id, up to
    half of them toxic: that bounds what reaches the driver.
    """
    docs = docs.filter(F.col("toxic").isin(0, 1) & F.col("text").isNotNull()).select("doc_id", "text", "toxic")
    sizes = {row["toxic"]: row["count"] for row in docs.groupBy("toxic").count().collect()}
    if not sizes:
        return ToxicityModel(None, 0.0, -30.0)
    picked = F.lit(False)
    for kind, size in sizes.items():
        picked |= (F.col("toxic") == kind) & (F.pmod(F.xxhash64("doc_id"), F.lit(size)) < max_rows // 2)
    rows = docs.filter(picked).toArrow().sort_by("doc_id")
    return learn(rows["text"].to_pylist(), rows["toxic"].to_numpy())


class ToxicityScorer:
    """Scores texts; every distinct word is scored once while it stays in memory."""

    def __init__(self, model: ToxicityModel):
        gc.disable()  # the word tables hold no cycles
        self.model, self.words, self.known = model, WordNumbers(), np.empty(0)

    def score(self, texts: list[str | None]) -> np.ndarray:
        model, top = self.model, np.zeros(len(texts))
        if model.table is not None:
            if self.words.trim():
                self.known = self.known[:0]
            numbers = [self.words.read(text_words(text)) if text else None for text in texts]
            fresh = self.words.take_fresh()
            self.known = np.r_[self.known, margins(word_letters(fresh), model.table, len(fresh))]
            top = np.array([-np.inf if row is None else self.known[row].max(initial=-np.inf) for row in numbers])
            top = np.where(np.isfinite(top), top, model.floor)
        return 1 / (1 + np.exp(-np.clip(model.slope * top + model.shift, -30, 30)))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score every whole text: doc_id, score (0 to 1), predicted (1 from 0.5)."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scorer = ToxicityScorer(shared.value)
        for batch in batches:
            texts, keys = batch["text"].tolist(), batch["doc_id"].to_numpy()
            for start, stop in text_slices(texts, most=20_000_000):
                yield pd.DataFrame({"doc_id": keys[start:stop], "score": scorer.score(texts[start:stop])})

    scored = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInPandas(run, "doc_id bigint, score double")
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def keep_clean(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """The rows, with all their columns, whose text scores below 0.5."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def judge() -> Callable[[list], np.ndarray]:
        scorer = ToxicityScorer(shared.value)
        return lambda texts: scorer.score(texts) < 0.5

    return keep_texts(docs, judge)
