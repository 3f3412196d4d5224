"""Number the distinct words a task has read, so that costly per-word work runs once per word.

Tasks that score texts word by word read the same words again and again. A
``WordNumbers`` gives every new word the next number and remembers which words
are new; the caller then fills one table row per new word and reads texts as
arrays of numbers. The memory stays bounded: callers drop all words
(``trim``) once there are more than ``limit`` of them, which changes no result.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

# Functions of this module travel to executors by value, so they need no installed package there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Characters with the Unicode White_Space property. str.split() also cuts at U+001C to U+001F.
WHITE_SPACE = "".join(map(chr, (*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B),
                                0x2028, 0x2029, 0x202F, 0x205F, 0x3000)))
SPACE_RUN = re.compile(f"[{WHITE_SPACE}]+")
SEPARATORS = ("\x1c", "\x1d", "\x1e", "\x1f")


def split_words(text: str) -> list[str]:
    """Words between runs of Unicode white space."""
    if any(mark in text for mark in SEPARATORS):
        return [word for word in SPACE_RUN.split(text) if word]
    return text.split()


class WordNumbers(dict):
    """Word to number, in order of first sight; ``fresh`` holds the words not yet taken."""

    def __init__(self, limit: int = 400_000):
        super().__init__()
        self.limit = limit
        self.fresh: list[str] = []

    def __missing__(self, word: str) -> int:
        number = len(self)
        self[word] = number
        self.fresh.append(word)
        return number

    def read(self, words: list[str]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.int32, len(words))

    def take_fresh(self) -> list[str]:
        fresh, self.fresh = self.fresh, []
        return fresh

    def trim(self) -> bool:
        """Forget all words once there are more than the limit; True if so."""
        if len(self) <= self.limit:
            return False
        self.clear()
        self.fresh = []
        return True


def text_slices(texts: list, most: int = 4_000_000) -> Iterator[tuple[int, int]]:
    """Cut a batch into runs of rows with about ``most`` characters, so long texts don't add up in memory."""
    start = size = 0
    for i, text in enumerate(texts):
        size += len(text) if text else 0
        if size >= most:
            yield start, i + 1
            start, size = i + 1, 0
    if start < len(texts):
        yield start, len(texts)


def code_points(words: list[str], separator: str = " ") -> np.ndarray:
    """Code points of the words, each followed by the separator."""
    joined = separator.join(words) + separator if words else ""
    return np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)


def keep_texts(docs: DataFrame, judge: Callable[[], Callable[[list], np.ndarray]]) -> DataFrame:
    """The rows whose text a judge keeps; all columns pass unchanged.

    ``judge()`` runs once per task and returns a function from texts to booleans.
    """
    def run(batches: Iterator) -> Iterator:
        keep = judge()
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for start, stop in text_slices(texts):
                yield batch.slice(start, stop - start).filter(pa.array(keep(texts[start:stop]), pa.bool_()))

    return docs.mapInArrow(run, docs.schema)
