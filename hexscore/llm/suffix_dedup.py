"""Remove long byte strings that an earlier document already has, by a distributed suffix array.

Suffixes are dealt to buckets by splitters sampled from their leading bytes, so
that the buckets in order form one suffix array. Each bucket is sorted by
multikey quicksort. Only suffixes at anchors are held (see ``repeats``).

Two suffixes that share their first eight bytes get the same bucket, and every
match shares more, so no match crosses a bucket's boundary.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hexscore.llm import repeats
from hexscore.llm.arrays import ODD, beside_row, binaries, eight_bytes, flat_texts, mixed

#: Documents whose anchors are sampled for the splitters. They only balance the buckets.
SPLITTER_DOCUMENTS = 1000
SPLITTERS_PER_DOCUMENT = 64
CORE = 16


def byte_tokens(data: np.ndarray, bounds: np.ndarray) -> repeats.Tokens:
    view = eight_bytes(np.concatenate([data, np.zeros(CORE, np.uint8)]))
    return repeats.Tokens(data, bounds, mixed(mixed(view[:-8]) * ODD + view[8:])[: len(data)])


def leading(right: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(right[:, :8]).view(">u8").ravel().astype(np.uint64)


def splitters(docs: DataFrame, text_column: str, length: int, n: int) -> np.ndarray:
    """Leading bytes that split the suffixes into ``n`` buckets of about equal size."""

    def sample(batches):
        for batch in batches:
            for text in batch.column(0):
                tokens = byte_tokens(*flat_texts(pa.array([text.as_py()], pa.string())))
                at = repeats.anchors(tokens, length, CORE)[0]
                at = at[:: max(1, -(-len(at) // SPLITTERS_PER_DOCUMENT))]
                heads = eight_bytes(tokens.values)[at].byteswap()
                yield pa.record_batch({"head": pa.array(heads.view(np.int64))})

    some = docs.select(F.col(text_column).alias("text")).orderBy(F.xxhash64("text")).limit(SPLITTER_DOCUMENTS)
    heads = np.sort(np.array([r[0] for r in some.mapInArrow(sample, "head long").collect()], np.int64).view(np.uint64))
    return np.unique(heads[np.linspace(0, len(heads) - 1, n + 1).astype(int)[1:-1]]) if len(heads) else heads


def remove_repeated_bytes(docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text", length: int = 50, whole_characters: bool = False) -> DataFrame:
    """Remove each byte covered by a ``length``-byte string that also starts in a document with a smaller id.

    Strings are judged on the input and never cross documents. Returns one row per input row:

    * ``row``: a struct of all input columns but the text
    * ``n_bytes``: bytes of the text
    * ``spans``: the removed stretches, as start and stop in bytes, in order
    * ``kept``: the remaining bytes (binary, as a cut may fall inside a character)

    With ``whole_characters`` a character that loses a byte goes altogether, so that the rest is text.
    A null or empty text has no bytes. Rows with one id count as one document. A null id counts
    as the largest. An empty table gives an empty table. Extra columns may have any name.
    ``length`` is 16 to 79.
    """
    repeats.check_length(length, CORE)
    chunks, n = repeats.chunked(docs, id_column, text_column)
    split = splitters(docs, text_column, length, n)
    plan = repeats.Plan(length, CORE, byte_tokens, lambda right: np.searchsorted(split, leading(right), "right"), "u1")

    def result(table: pa.Table, ids: np.ndarray, tokens: repeats.Tokens, gone: np.ndarray) -> pa.Table:
        bounds = tokens.bounds
        if whole_characters and gone.any():
            first = (tokens.values[: bounds[-1]] & 0xC0) != 0x80
            gone = np.logical_or.reduceat(gone, np.flatnonzero(first))[np.cumsum(first) - 1]
        total = np.r_[0, np.cumsum(~gone)]
        starts, stops, spans = spans_of(gone, bounds)
        return pa.table({
            "row": table["row"],
            "n_bytes": pa.array(np.diff(bounds)),
            "spans": pa.ListArray.from_arrays(pa.array(spans, pa.int32()), pa.StructArray.from_arrays([pa.array(starts), pa.array(stops)], ["start", "stop"])),
            "kept": binaries(tokens.values[: bounds[-1]][~gone], total[bounds]),
        })

    return repeats.with_repeats(chunks, n, plan, result, beside_row(chunks, "n_bytes long, spans array<struct<start:bigint,stop:bigint>>, kept binary"))


def spans_of(gone: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Maximal covered stretches, counted from their document's start, and each document's share of them."""
    edge = np.zeros(len(gone) + 1, bool)
    edge[bounds] = True
    starts = np.flatnonzero(gone & (edge[:-1] | ~np.r_[False, gone[:-1]]))
    stops = np.flatnonzero(gone & (edge[1:] | ~np.r_[gone[1:], False])) + 1
    base = bounds[np.searchsorted(bounds, starts, "right") - 1]
    return starts - base, stops - base, np.searchsorted(starts, bounds)
