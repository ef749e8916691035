"""Texts and records as flat numpy arrays, and as binary rows that Spark shuffles."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

PADDING = 8
ODD = np.uint64(0x9E3779B97F4A7C15)
#: ASCII white space: what separates words in a text kept as it is written.
WHITE_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def flat_texts(column: pa.ChunkedArray | pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts, one after another, and their bounds. A null text is empty.

    The bytes have ``PADDING`` zeros behind the last text.
    """
    if isinstance(column, pa.ChunkedArray):
        column = pa.chunked_array([c.cast(pa.large_binary()) for c in column.chunks], pa.large_binary()).combine_chunks()
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return np.zeros(PADDING, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    flat = np.zeros(bounds[-1] - bounds[0] + PADDING, np.uint8)
    if data is not None:
        flat[:-PADDING] = np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]]
    return flat, bounds - bounds[0]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    x = (x ^ (x >> np.uint64(32))) * ODD
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def eight_bytes(data: np.ndarray) -> np.ndarray:
    """At each position, the 8 bytes from there on as one little-endian integer."""
    return np.ndarray((max(0, len(data) - 7),), "<u8", data, strides=(1,))


def word_bounds(data: np.ndarray, bounds: np.ndarray, between: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and stop of each word, and the bounds of each text counted in words.

    ``between`` says for each byte value whether it separates words.
    """
    n = bounds[-1]
    inside = np.zeros(n + 2, bool)
    inside[1:-1] = ~between[data[:n]]
    first, last = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    edges = bounds[(bounds > 0) & (bounds < n)]
    first[edges], last[edges - 1] = inside[edges + 1], inside[edges]
    starts, stops = np.flatnonzero(first), np.flatnonzero(last) + 1
    return starts, stops, np.searchsorted(starts, bounds)


def word_hashes(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word's bytes."""
    view, length = eight_bytes(data), stops - starts
    out = length.astype(np.uint64)
    rows, at, left = slice(None), starts, length
    while len(at):
        part = view[at] & (np.uint64(0xFFFFFFFFFFFFFFFF) >> (np.uint64(8) * (8 - np.clip(left, 1, 8)).astype(np.uint64)))
        out[rows] = mixed(out[rows] * ODD + part)
        more = left > 8
        rows = np.flatnonzero(more) if isinstance(rows, slice) else rows[more]
        at, left = at[more] + 8, left[more] - 8
    return out


def dealt(bucket: np.ndarray, records: np.ndarray) -> tuple[pa.Array, pa.Array]:
    """Records grouped by bucket: the buckets, and each one's records as one binary value."""
    order = np.argsort(bucket, kind="stable")
    bucket, records = bucket[order], records[order]
    firsts = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1]]) if len(bucket) else np.zeros(0, np.int64)
    return pa.array(bucket[firsts], pa.int64()), binaries(records.view(np.uint8), np.r_[firsts, len(bucket)] * records.dtype.itemsize)


def binaries(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The stretches of ``data`` between consecutive bounds as binary values."""
    buffers = [None, pa.py_buffer(np.ascontiguousarray(bounds, np.int64)), pa.py_buffer(np.ascontiguousarray(data))]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(pa.binary())


def undealt(column: pa.ChunkedArray, dtype: np.dtype) -> np.ndarray:
    """The records of all binary values of a column, in order."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype)


def squeezed(data: pa.Array) -> pa.Array:
    """Binary values compressed by themselves, each behind its own length."""
    return pa.array([len(x).to_bytes(8, "little") + pa.compress(x, "zstd", asbytes=True) for x in data.to_pylist()], pa.binary())


def expanded(column: pa.ChunkedArray) -> list[bytes]:
    """What ``squeezed`` was given."""
    return [pa.decompress(x[8:], int.from_bytes(x[:8], "little"), "zstd", asbytes=True) for x in column.to_pylist()]


def beside_row(rows: DataFrame, columns: str) -> StructType:
    """The schema of a result that has the column ``row`` of ``rows`` and then the given columns."""
    return StructType([rows.schema["row"], *StructType.fromDDL(columns)])
