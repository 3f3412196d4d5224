"""Pack documents into as few fixed-length token sequences as possible.

A document's ids end with one closing id. Only documents longer than a
sequence are cut; each full-length piece is a sequence of its own, and every
other piece must be placed whole.

Pieces are packed in bounded groups, each by best-fit decreasing. A
dual-feasible function maps sizes so that no sequence can hold a mapped sum
above one; the largest such sum over all pieces of a group is therefore a
lower bound on its sequences and certifies the group once its packing needs no
more. A group keeps its full sequences. Those with gaps exchange documents:
their pieces are dealt into fewer, new groups and best-fit decreasing runs
again. A certified group only hands on its emptiest sequence, which other
groups may fill. This ends when one group is left. Once a round saves hardly
any sequences, exchanging more is in vain, and every group hands on its
emptiest sequence only.

Nulls and empty texts are one piece that holds the closing id. Rows with a
repeated doc_id are packed each on its own. An empty table gives an empty
result; extra columns are ignored.
"""

from __future__ import annotations

import gc
import sys
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.llm.bpe import TextEncoder
from staylens.llm.words import text_slices
from staylens.session import checkpoint_root

cloudpickle.register_pickle_by_value(sys.modules[__name__])

ROUNDS = 1024  # more than there can be: each exchange but the last saves a fixed share of the first one's sequences
PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"
PLACED = "key bigint, length bigint, sequence_id bigint, offset bigint, gaps boolean, emptiest boolean"


def cut_pieces(docs: DataFrame, vocabulary: str, capacity: int = 2048, closing_id: int = 0) -> DataFrame:
    """One row per piece: doc_id, piece, start, length and the CRC-32 of its ids (32-bit little-endian)."""
    end = closing_id.to_bytes(4, "little")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        gc.disable()  # the word tables hold no cycles
        encoder = TextEncoder(vocabulary, by_word=True)
        for batch in batches:
            texts, keys = batch["text"].tolist(), batch["doc_id"].tolist()
            for first, stop in text_slices(texts, most=40_000_000):
                rows = []
                for key, ids in zip(keys[first:stop], encoder.encode(texts[first:stop])):
                    ids += end
                    for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                        part = ids[at : at + 4 * capacity]
                        rows.append((key, piece, at // 4, len(part) // 4, zlib.crc32(part)))
                yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInPandas(run, PIECES)


def lower_bound(sizes: np.ndarray, capacity: int) -> int:
    """Fewest sequences that any packing needs, by two families of dual-feasible functions.

    The first counts pieces above ``capacity - t`` as whole sequences, drops
    those below ``t`` and keeps the others' sizes. The second rounds sizes to
    multiples of ``1 / k``: x becomes floor((k + 1) * x) / k, unless (k + 1) * x
    is whole.
    """
    counts = np.bincount(sizes, minlength=capacity + 1)
    value = np.arange(capacity + 1)
    best = -(-int((counts * value).sum()) // capacity)
    amount, number = np.cumsum(counts * value), np.cumsum(counts)
    t = np.arange(1, capacity // 2 + 1)
    large = number[-1] - number[capacity - t]
    middle = amount[capacity - t] - amount[t - 1]
    best = max(best, int((large + -(-middle // capacity)).max()))
    for k in range(1, 21):
        scaled = (k + 1) * value
        mapped = np.where(scaled % capacity == 0, value * k, scaled // capacity * capacity)  # in units of 1 / (k * capacity)
        best = max(best, -(-int((counts * mapped).sum()) // (k * capacity)))
    return best


def best_fit_decreasing(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sequence and offset of each piece, and each sequence's free space."""
    sequence = np.empty(len(sizes), np.int64)
    offset = np.empty(len(sizes), np.int64)
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r: some sequence has r free places
    free: list[int] = []
    for i in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[i])
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            target = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, target = capacity, len(free)
            free.append(capacity)
        sequence[i], offset[i] = target, capacity - room
        free[target] = left = room - size
        by_room[left].append(target)
        rooms |= 1 << left
    return sequence, offset, np.array(free, np.int64)


def pack_group(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Pack one group: each piece's sequence and offset, and whether that sequence has gaps
    in a group that may need fewer, and whether it is the emptiest."""
    sequence, offset, free = best_fit_decreasing(sizes, capacity)
    gaps = (free > 0) & (len(free) > lower_bound(sizes, capacity))
    emptiest = (free > 0) & (np.arange(len(free)) == np.argmax(free))
    return sequence, offset, gaps[sequence], emptiest[sequence]


def packer(capacity: int, level: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """The function that packs one group in the given round."""

    def run(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("key", ignore_index=True)
        sequence, offset, gaps, emptiest = pack_group(group["length"].to_numpy(), capacity)
        # Unique over groups and rounds: the smallest key in the sequence, with the round.
        name = group["key"].groupby(sequence).transform("min") * ROUNDS + level + 1
        return pd.DataFrame({"key": group["key"], "length": group["length"], "sequence_id": name,
                             "offset": offset, "gaps": gaps, "emptiest": emptiest})

    return run


def pack_pieces(pieces: DataFrame, capacity: int = 2048, group_rows: int = 20_000, least_saving: float = 0.01) -> DataFrame:
    """Add sequence_id and offset to pieces (doc_id, piece, start, length, ...).

    ``group_rows`` is the number of pieces that one task packs at a time, on
    average, in every round; it is raised to twice the capacity, so that no
    group is a single sequence. Groups exchange documents as long as a round
    saves the share ``least_saving`` of the sequences first exchanged.
    """
    spark = pieces.sparkSession
    checkpoint_root(spark)
    keyed = pieces.withColumn("key", F.monotonically_increasing_id()).checkpoint()
    waiting = keyed.filter(F.col("length") < capacity).select("key", "length")
    left, done, level = waiting.count(), [], 0
    exchange, handed_on, first = True, None, None
    while left:
        groups = -(-left // max(group_rows, 2 * capacity))
        dealt = waiting.withColumn("part", F.pmod(F.xxhash64("key", F.lit(level)), F.lit(groups)))
        placed = dealt.groupBy("part").applyInPandas(packer(capacity, level), PLACED).checkpoint()
        starts = F.col("offset") == 0
        packed, with_gaps = placed.agg(F.count_if(starts), F.count_if(starts & (F.col("gaps") | F.col("emptiest")))).first()
        if handed_on is not None:
            exchange = exchange and handed_on - packed >= least_saving * first
        again = F.lit(False) if groups == 1 else F.col("emptiest") | (F.col("gaps") & F.lit(exchange))
        done.append(placed.filter(~again).select("key", "sequence_id", "offset"))
        waiting = placed.filter(again).select("key", "length")
        handed_on, first = with_gaps, first or with_gaps
        left, level = waiting.count(), level + 1
    full = keyed.filter(F.col("length") >= capacity).select(
        "key", (F.col("key") * ROUNDS).alias("sequence_id"), F.lit(0).cast("bigint").alias("offset"))
    for part in done:
        full = full.unionByName(part)
    return keyed.join(full, "key").drop("key")


def pack_documents(docs: DataFrame, vocabulary: str, capacity: int = 2048) -> DataFrame:
    """Cut and pack all documents: doc_id, piece, start, length, ids_crc32, sequence_id, offset."""
    return pack_pieces(cut_pieces(docs, vocabulary, capacity), capacity)
