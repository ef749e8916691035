"""Pack documents into training sequences of several permitted lengths, by best fit.

Documents are dealt at random into groups that one task packs. Within a group the longest pieces
come first. A piece goes to the open sequence that it fills best; if none has room, a sequence is
opened at the permitted length that costs least per token, when filled from the pieces still to
place. At the end each sequence shrinks to the shortest permitted length that holds its contents.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CAPACITIES = (512, 1024, 2048, 4096)
#: Cost of a sequence besides its tokens, in tokens.
SEQUENCE_COST = 32
#: Documents per group. A group wastes at most a few sequences more than one packing of all would.
GROUP_DOCUMENTS = 20_000


def best_fit(lengths: np.ndarray, capacities: Sequence[int] = CAPACITIES, sequence_cost: int = SEQUENCE_COST) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For pieces no longer than the largest capacity: sequence, start within it, and each sequence's length."""
    capacities = sorted(capacities)
    order = np.argsort(-lengths, kind="stable")
    sequence, start = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    used: list[int] = []
    opened: list[int] = []
    room: list[int] = []  # the distinct free spaces of open sequences, in order
    by_room: dict[int, list[int]] = {}
    sizes = lengths[order].tolist()
    fitting = np.searchsorted(-lengths[order], -np.arange(capacities[-1] + 1)).tolist()  # for each room, the first piece that fits

    def cost(capacity: int, i: int) -> float:
        """Cost per token of a sequence that starts with piece ``i`` and takes the longest that fits of those behind."""
        free = capacity - sizes[i]
        while (i := max(i + 1, fitting[free])) < len(sizes):
            free -= sizes[i]
        filled = capacity - free
        return (capacities[bisect_left(capacities, filled)] + sequence_cost) / filled

    for i, (piece, length) in enumerate(zip(order.tolist(), sizes)):
        at = bisect_left(room, length)
        if at < len(room):
            free = room[at]
            chosen = by_room[free].pop()
            if not by_room[free]:
                del by_room[free], room[at]
        else:
            chosen, free = len(used), min((c for c in capacities if c >= length), key=lambda c: cost(c, i))
            used.append(0)
            opened.append(free)
        sequence[piece], start[piece] = chosen, used[chosen]
        used[chosen] += length
        if free := free - length:
            if free not in by_room:
                insort(room, free)
                by_room[free] = []
            by_room[free].append(chosen)
    return sequence, start, np.array(capacities)[np.searchsorted(capacities, used)] if used else np.zeros(0, np.int64)


def pack(lengths: DataFrame, *, id_column: str = "doc_id", tokens_column: str = "n_tokens", capacities: Sequence[int] = CAPACITIES, group_documents: int = GROUP_DOCUMENTS) -> DataFrame:
    """Where each piece of each document goes.

    A document longer than the largest capacity is cut into pieces of that length and a rest. Returns
    one row per piece: ``doc_id``, ``piece`` (from 0), ``n_tokens``, ``sequence`` (unique over all
    groups), ``start`` (offset in the sequence) and ``sequence_length``. A document without tokens, or
    with a null count, has no piece to place: it has one row, with 0 tokens and null places. Repeated
    rows are packed once each; null ids are kept; other columns are not read.
    """
    largest = max(capacities)

    def place(key: tuple, table: pa.Table) -> pa.Table:
        whole = table["n_tokens"].to_numpy()
        pieces = np.maximum(1, -(-whole // largest))
        doc = np.repeat(np.arange(len(whole)), pieces)
        number = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        tokens = np.minimum(whole[doc] - number * largest, largest)
        some = tokens > 0
        sequence, start, length = np.zeros((3, len(doc)), np.int64)
        sequence[some], start[some], sizes = best_fit(tokens[some], capacities)
        length[some] = sizes[sequence[some]]
        places = [pa.array(x, mask=~some) for x in (sequence + (key[0].as_py() << 32), start, length)]
        return pa.table([table["doc_id"].take(pa.array(doc)), pa.array(number), pa.array(tokens), *places], ["doc_id", "piece", "n_tokens", "sequence", "start", "sequence_length"])

    rows = lengths.select(F.col(id_column).alias("doc_id"), F.coalesce(F.col(tokens_column).cast("long"), F.lit(0)).alias("n_tokens"))
    groups = max(1, -(-lengths.count() // group_documents))
    dealt = rows.withColumn("group", F.pmod(F.xxhash64("doc_id", "n_tokens"), F.lit(groups)))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return dealt.groupBy("group").applyInArrow(place, f"doc_id {kind}, piece long, n_tokens long, sequence long, start long, sequence_length long")
