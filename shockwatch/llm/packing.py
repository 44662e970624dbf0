"""Packing documents into sequences of equal length by minimum bin slack.

A document's ids are cut into full windows, and what remains waits in a pool.
A window is filled from the pool by its longest piece and the set of others
that comes closest to the capacity.  That set is found by subset sums: bit n of
a number says whether some pieces sum up to n, and adding a piece is a shift.
Going back through the numbers gives how many pieces of each length to take.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shockwatch.llm.common import text_slices
from shockwatch.llm.tokens import TEXT_AT_ONCE, encoder

CAPACITY = 1024
# Pieces waiting in a task before windows are filled; more pieces leave less padding.
POOL = 2048
PIECES = ("doc_id {id}, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, "
          "ids binary")


def fullest(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """How many pieces of each length fill a window best, the longest piece included."""
    longest = max(counts)
    room, sums = capacity - longest, [(0, 1)]
    inside = (1 << (room + 1)) - 1
    for length in sorted(counts, reverse=True):
        for _ in range(min(counts[length] - (length == longest), room // length)):
            reach = sums[-1][1]
            wider = (reach | reach << length) & inside
            if wider == reach:
                break
            sums.append((length, wider))
            if wider >> room:
                break
        if sums[-1][1] >> room:
            break
    chosen, filled = defaultdict(int, {longest: 1}), sums[-1][1].bit_length() - 1
    for (length, _), (_, without) in zip(reversed(sums), reversed(sums[:-1])):
        if not without >> filled & 1:
            chosen[length] += 1
            filled -= length
    return dict(chosen)


class Pool:
    """Pieces that wait for a window, by length."""

    def __init__(self, capacity: int):
        self.capacity, self.by_length, self.size = capacity, defaultdict(list), 0

    def add(self, piece: tuple, length: int) -> None:
        self.by_length[length].append(piece)
        self.size += 1

    def windows(self, keep: int = 0) -> Iterator[list[tuple]]:
        """Fill windows until no more than ``keep`` pieces wait."""
        while self.size > keep:
            chosen = fullest({n: len(pieces) for n, pieces in self.by_length.items()}, self.capacity)
            # The same choice is good as long as there are pieces for it.
            for _ in range(min(len(self.by_length[n]) // count for n, count in chosen.items())):
                window = [self.by_length[n].pop() for n, count in chosen.items() for _ in range(count)]
                self.size -= len(window)
                yield window
                if self.size <= keep:
                    break
            for n in chosen:
                if not self.by_length[n]:
                    del self.by_length[n]


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, pool: int = POOL) -> DataFrame:
    """Pack the ids of whole texts into sequences of at most ``capacity``; one row per piece.

    Returns ``doc_id, start, length, doc_tokens, sequence_id, offset, ids``:
    where the piece begins in its document, how many ids it has, how many the
    document has, and where it lies.  ``ids`` holds little-endian unsigned
    32-bit numbers.  Every text ends with the end id; a null text has that id
    alone.  Each task packs the documents it reads, so nothing is shuffled;
    only a task's last sequences may have noticeable padding.  Rows that repeat
    a doc_id are documents of their own.  Other columns are ignored, and an
    empty table gives no sequences.
    """
    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting, encode, rows, sequence = Pool(capacity), encoder(tokenizer), [], 0

        def put(window: list[tuple]) -> None:
            nonlocal sequence
            offset = 0
            for doc, start, total, data in window:
                rows.append((doc, start, len(data) // 4, total, first_id + sequence, offset, data))
                offset += len(data) // 4
            sequence += 1

        def packed() -> pd.DataFrame:
            out = pd.DataFrame(rows, columns=["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])
            rows.clear()
            return out

        for batch in batches:
            for part in text_slices(batch, TEXT_AT_ONCE):
                first_id = int(part["task"].iat[0]) << 33
                for doc, ids in zip(part["doc_id"], encode.encode(part["text"].tolist())):
                    for start in range(0, len(ids), capacity):
                        piece = (doc, start, len(ids), ids[start: start + capacity].tobytes())
                        if len(ids) - start >= capacity:
                            put([piece])
                        else:
                            waiting.add(piece, len(ids) - start)
                if waiting.size > 2 * pool:
                    for window in waiting.windows(pool):
                        put(window)
                yield packed()
        for window in waiting.windows():
            put(window)
        yield packed()

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn(
        "task", F.spark_partition_id()).mapInPandas(pack, PIECES.format(id=id_type))
