"""Encode texts with a byte-pair vocabulary and decode the ids again.

The vocabulary is a public tokenizer file of the kind "word ends": texts are
NFC-normalised and lower-cased, white space only separates, and a word's last
symbol carries an end mark. No match of its split pattern crosses white space,
so a text's ids are those of its white-space words put together, and each
distinct word of a task is encoded once.

New pre-tokens are merged together in one array of symbols. An index maps each
adjacent pair, by its merge rank, to all its positions in that array. Active
ranks are applied in ascending order; every merge looks up the two pairs it
creates and adds their positions to the lists of their ranks.

Nulls and empty texts have no tokens. The strings of special tokens become
their own ids wherever they stand in a text. Repeated rows give repeated
results; extra columns are ignored.
"""

from __future__ import annotations

import gc
import hashlib
import heapq
import json
import re
import sys
import unicodedata
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import regex
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.llm.words import WHITE_SPACE, WordNumbers, split_words, text_slices

cloudpickle.register_pickle_by_value(sys.modules[__name__])

PRE_TOKENS = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|[\p{{L}}]+|[\p{{N}}]|[^{WHITE_SPACE}\p{{L}}\p{{N}}]+|\n")
WORD_END = b"\xff\xff\xff\xff"
NONE = np.int32(2**31 - 1)


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    plain = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    symbols = {byte: chr(byte) for byte in plain}
    others = (byte for byte in range(256) if byte not in symbols)
    symbols.update({byte: chr(256 + i) for i, byte in enumerate(others)})
    return [symbols[byte] for byte in range(256)]


class PairMerger:
    """Merge table of a vocabulary, and the pair index that applies it to many words at once."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        vocab = model["vocab"]
        self.special = {token["content"]: token["id"] for token in spec["added_tokens"]}
        self.tokens = [""] * (1 + max([*vocab.values(), *self.special.values()]))
        for token, number in [*vocab.items(), *self.special.items()]:
            self.tokens[number] = token
        end = model["end_of_word_suffix"] or ""
        symbols = byte_symbols()
        self.inner = np.array([vocab[s] for s in symbols], np.int32)
        self.last = np.array([vocab[s + end] for s in symbols], np.int32)
        self.size = np.int64(len(self.tokens))
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        keys = np.array([vocab[a] * int(self.size) + vocab[b] for a, b in pairs], np.int64)
        self.merged = np.array([vocab[a + b] for a, b in pairs], np.int32)
        self.doubled = np.array([a == b for a, b in pairs])
        self.order = np.argsort(keys).astype(np.int32)
        self.keys = keys[self.order]

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge rank of each pair, NONE where the vocabulary doesn't merge it."""
        keys = left * self.size + right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.order[at], NONE)

    def _symbols(self, pre_tokens: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Symbols of all pre-tokens in one array, with each one's start and end."""
        encoded = [word.encode("utf-8", "replace") for word in pre_tokens]
        ends = np.cumsum(np.fromiter(map(len, encoded), np.int64, len(encoded)))
        codes = np.frombuffer(b"".join(encoded), np.uint8)
        symbol = self.inner[codes]
        symbol[ends - 1] = self.last[codes[ends - 1]]
        return symbol, np.r_[0, ends[:-1]], ends

    def encode_by_word(self, pre_tokens: list[str]) -> list[bytes]:
        """The same ids as ``encode``, by merging the lowest-ranked pair of every pre-token at once, round by round.

        Faster where memory holds only a few new words at a time.
        """
        if not pre_tokens:
            return []
        symbol, starts, ends = self._symbols(pre_tokens)
        out: list = [None] * len(pre_tokens)
        word = np.arange(len(pre_tokens))
        inner = np.ones(len(symbol), bool)  # the pair that begins here lies within a pre-token
        inner[ends - 1] = False
        rank = np.full(len(symbol), NONE, np.int32)
        at = np.flatnonzero(inner)
        rank[at] = self.ranks(symbol[at].astype(np.int64), symbol[at + 1])
        while len(word):
            lowest = np.minimum.reduceat(rank, starts)
            over = lowest == NONE
            sizes = np.diff(np.r_[starts, len(symbol)])
            if over.any():
                stays = np.repeat(over, sizes)
                ids = symbol[stays].astype("<u4").tobytes()
                cuts = [0, *(4 * np.cumsum(sizes[over])).tolist()]
                for i, (start, stop) in zip(word[over].tolist(), pairwise(cuts)):
                    out[i] = ids[start:stop]
                symbol, rank, word, sizes, lowest = symbol[~stays], rank[~stays], word[~over], sizes[~over], lowest[~over]
                if not len(word):
                    break
            at = np.flatnonzero(rank == np.repeat(lowest, sizes))
            run = np.r_[True, at[1:] != at[:-1] + 1]
            if not run.all():  # one symbol again and again: every merge uses two
                place = np.arange(len(at))
                at = at[(place - np.maximum.accumulate(np.where(run, place, 0))) % 2 == 0]
            symbol[at] = self.merged[rank[at]]
            rank[at] = rank[at + 1]  # NONE where the pre-token ends
            keep = np.ones(len(symbol), bool)
            keep[at + 1] = False
            moved = np.cumsum(keep) - 1
            owner = np.repeat(np.arange(len(word)), sizes)[keep]
            symbol, rank, at = symbol[keep], rank[keep], moved[at]
            starts = np.r_[0, np.flatnonzero(owner[1:] != owner[:-1]) + 1]
            near = np.concatenate([at, at[at > 0] - 1])
            near = near[near < len(symbol) - 1]
            near = near[owner[near] == owner[near + 1]]
            rank[at] = NONE
            rank[near] = self.ranks(symbol[near].astype(np.int64), symbol[near + 1])
        return out

    def encode(self, pre_tokens: list[str]) -> list[bytes]:
        """Ids of each pre-token (not empty), as little-endian unsigned 32-bit integers."""
        if not pre_tokens:
            return []
        symbol, starts, ends = self._symbols(pre_tokens)
        n = len(symbol)
        after = np.arange(1, n + 2, dtype=np.int32)  # next live position; n: none
        before = np.arange(-1, n, dtype=np.int32)
        turn = np.empty(n + 1, np.int32)
        first = np.zeros(n + 1, bool)  # a word begins here, so no pair ends here
        first[starts] = first[n] = True
        rank = np.full(n + 1, NONE, np.int32)  # of the pair that begins at a position
        inside = np.flatnonzero(~first[1:]).astype(np.int32)
        rank[inside] = self.ranks(symbol[inside].astype(np.int64), symbol[inside + 1])
        live = np.ones(n, bool)

        places: dict[int, list[np.ndarray]] = {}
        active: list[int] = []

        def add(positions: np.ndarray) -> None:
            """Enter positions in the lists of their pairs' ranks."""
            found = rank[positions]
            positions = positions[found != NONE]
            if not len(positions):
                return
            found = rank[positions]
            by_rank = np.argsort(found, kind="stable")
            positions, found = positions[by_rank], found[by_rank]
            cuts = np.flatnonzero(found[1:] != found[:-1]) + 1
            for value, part in zip(found[np.r_[0, cuts]].tolist(), np.split(positions, cuts) if len(cuts) else [positions]):
                if value in places:
                    places[value].append(part)
                else:
                    places[value] = [part]
                    heapq.heappush(active, value)

        add(inside)
        while active:
            now = heapq.heappop(active)
            parts = places.pop(now)
            at = parts[0] if len(parts) == 1 else np.concatenate(parts)
            at = at[rank[at] == now]  # pairs that an earlier merge took apart are gone
            turn[at] = order = np.arange(len(at), dtype=np.int32)
            at = at[turn[at] == order]  # a position can be listed twice
            if self.doubled[now] and len(at) > 1:
                # In a run of one symbol each merge uses two: keep every second position of the run.
                at = np.sort(at)
                starts_run = np.r_[True, after[at[:-1]] != at[1:]]
                places_in_run = np.arange(len(at)) - np.maximum.accumulate(np.where(starts_run, np.arange(len(at)), 0))
                at = at[places_in_run % 2 == 0]
            if not len(at):
                continue
            gone = after[at]
            follows = after[gone]
            symbol[at] = self.merged[now]
            live[gone] = False
            rank[gone] = NONE
            after[at] = follows
            before[follows] = at
            joined = ~first[follows]
            rank[at] = NONE
            right, next_one = at[joined], follows[joined]
            rank[right] = self.ranks(symbol[right].astype(np.int64), symbol[next_one])
            left = before[at[~first[at]]]
            rank[left] = self.ranks(symbol[left].astype(np.int64), symbol[after[left]])
            add(np.concatenate([right, left]))
        ids = symbol[live].astype("<u4").tobytes()
        cuts = [0, *(4 * np.cumsum(np.add.reduceat(live.astype(np.int64), starts))).tolist()]
        return [ids[start:stop] for start, stop in pairwise(cuts)]


class TextEncoder:
    """Ids of whole texts; every distinct word and pre-token is encoded once while it stays in memory."""

    def __init__(self, path: str, limit: int = 600_000, by_word: bool = False):
        self.merger = PairMerger(path)
        self.merge = self.merger.encode_by_word if by_word else self.merger.encode
        self.words = WordNumbers(limit)
        self.word_ids: list[bytes] = []
        self.pre_tokens = WordNumbers(limit)
        self.pre_token_ids: list[bytes] = []
        self.special = re.compile("(" + "|".join(map(re.escape, self.merger.special)) + ")")

    def _trim(self) -> None:
        if self.words.trim():
            self.word_ids = []
        if self.pre_tokens.trim() or not self.pre_tokens:
            self.pre_tokens["\n"] = 0
            self.pre_token_ids = [WORD_END]

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """Ids of words that hold no white space and no special token."""
        text = "\n".join([*words, ""])
        if not text.isascii():
            # Lower case character by character: a capital sigma becomes the same letter at a word's end.
            text = unicodedata.normalize("NFC", text).replace("\u03a3", "\u03c3")
        numbers = self.pre_tokens.read(PRE_TOKENS.findall(text.lower()))
        self.pre_token_ids += self.merge(self.pre_tokens.take_fresh())
        ids = b"".join(map(self.pre_token_ids.__getitem__, numbers.tolist()))
        ends = (4 * np.flatnonzero(np.frombuffer(ids, np.uint32) == 0xFFFFFFFF)).tolist()
        return [ids[start + 4 : stop] for start, stop in pairwise([-4, *ends])]

    def _encode_special(self, word: str) -> bytes:
        """Ids of a word that holds the strings of special tokens."""
        parts = self.special.split(word)
        texts = iter(self._encode_words(parts[::2]))
        return b"".join(self.merger.special[part].to_bytes(4, "little") if i % 2 else next(texts) for i, part in enumerate(parts))

    def encode(self, texts: list[str | None]) -> Iterator[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers."""
        self._trim()
        numbers = [self.words.read(split_words(text)) if text else None for text in texts]
        fresh = self.words.take_fresh()
        special = [i for i, word in enumerate(fresh) if any(map(word.__contains__, self.merger.special))]
        marked = {i: fresh[i] for i in special}
        for i in special:
            fresh[i] = ""
        done = len(self.word_ids)
        self.word_ids += self._encode_words(fresh)
        for i, word in marked.items():
            self.word_ids[done + i] = self._encode_special(word)
        for row in numbers:
            yield b"" if row is None else b"".join(map(self.word_ids.__getitem__, row.tolist()))

    def decode(self, ids: bytes) -> str:
        """The ids' tokens with spaces between, end marks and special tokens included."""
        return " ".join(map(self.merger.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def encode_texts(docs: DataFrame, vocabulary: str, with_ids: bool = False) -> DataFrame:
    """Encode and decode every text: doc_id, n_tokens, ids_sha256, decoded_sha256 (and ids, decoded).

    ``vocabulary`` is the path of the tokenizer file on every executor. The
    digests are of the ids as little-endian unsigned 32-bit integers and of the
    decoded text in UTF-8. One pass without a shuffle; memory holds one slice
    of a batch and a bounded number of words.
    """
    schema = "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string"

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        gc.disable()  # the word tables hold no cycles, and scanning them again and again takes a third of the time
        encoder = TextEncoder(vocabulary)
        for batch in batches:
            texts, keys = batch["text"].tolist(), batch["doc_id"]
            for start, stop in text_slices(texts, most=40_000_000):
                rows = []
                for ids in encoder.encode(texts[start:stop]):
                    decoded = encoder.decode(ids)
                    row = (len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(decoded.encode()).hexdigest())
                    rows.append((*row, np.frombuffer(ids, "<u4").astype(np.int64), decoded) if with_ids else row)
                names = ["n_tokens", "ids_sha256", "decoded_sha256", "ids", "decoded"][: 5 if with_ids else 3]
                out = pd.DataFrame(rows, columns=names)
                out.insert(0, "doc_id", keys.iloc[start:stop].to_numpy())
                yield out

    columns = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    return columns.mapInPandas(run, schema + (", ids array<bigint>, decoded string" if with_ids else ""))
