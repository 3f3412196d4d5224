"""Count the tokens of texts under a unigram model, sharing work between words with common beginnings.

The pieces of a public vocabulary get log-probabilities that fall with their
rank as in Zipf's law. A word, marked at its start, is split into the pieces
with the highest sum. Distinct words form a trie: in sorted order each word
keeps the forward scores of the prefix it shares with the one before, and only
new letters are scored. The number of pieces at a word's end is stored, and a
text's count is the sum over its words.

A character outside the vocabulary costs one token per UTF-8 byte. Null and
empty texts have no tokens. Extra columns are ignored.
"""

from __future__ import annotations

import gc
import math
import sys
from collections.abc import Iterator
from os.path import commonprefix

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.llm.words import WordNumbers, split_words, text_slices

cloudpickle.register_pickle_by_value(sys.modules[__name__])

START = "▁"


def piece_scores(path: str) -> dict[str, float]:
    """Log-probability of each piece of a vocabulary file, by rank."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    pieces = [model.id_to_piece(i) for i in range(len(model)) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    total = math.log(sum(1 / rank for rank in range(1, len(pieces) + 1)))
    return {piece: -math.log(rank) - total for rank, piece in enumerate(pieces, start=1)}


def count_pieces(words: list[str], scores: dict[str, float]) -> np.ndarray:
    """Pieces in the best split of each word."""
    longest, unknown = max(map(len, scores), default=1), 2 * min(scores.values(), default=-1.0)
    counts = np.zeros(len(words), np.int64)
    last, best, pieces = "", [0.0], [0]
    for i in sorted(range(len(words)), key=words.__getitem__):
        word = START + words[i]
        kept = len(commonprefix((last, word)))
        del best[kept + 1 :], pieces[kept + 1 :]
        for end in range(kept + 1, len(word) + 1):
            size = len(word[end - 1].encode("utf-8", "replace"))
            top, number = best[end - 1] + size * unknown, pieces[end - 1] + size
            for start in range(max(0, end - longest), end):
                score = scores.get(word[start:end])
                if score is not None and best[start] + score > top:
                    top, number = best[start] + score, pieces[start] + 1
            best.append(top)
            pieces.append(number)
        counts[i] = pieces[-1]
        last = word
    return counts


def count_tokens(docs: DataFrame, vocabulary: str) -> DataFrame:
    """doc_id, n_words and n_tokens of every whole text; ``vocabulary`` is the path of a piece model."""
    shared = docs.sparkSession.sparkContext.broadcast(piece_scores(vocabulary))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        gc.disable()  # the word tables hold no cycles
        words, counts = WordNumbers(), np.empty(0, np.int64)
        for batch in batches:
            texts, keys = batch["text"].tolist(), batch["doc_id"].to_numpy()
            for start, stop in text_slices(texts, most=20_000_000):
                if words.trim():
                    counts = counts[:0]
                rows = [words.read(split_words(text or "")) for text in texts[start:stop]]
                counts = np.r_[counts, count_pieces(words.take_fresh(), shared.value)]
                yield pd.DataFrame({"doc_id": keys[start:stop], "n_words": list(map(len, rows)), "n_tokens": [int(counts[r].sum()) for r in rows]})

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInPandas(run, "doc_id bigint, n_words bigint, n_tokens bigint")
