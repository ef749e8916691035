"""Find every stretch of a document that also starts in a document with a smaller id.

Shared by the byte-level and the word-level deduplication. A document is a
sequence of tokens (bytes or words) and a window is ``length`` consecutive
tokens of one document. Shuffling every window would multiply the corpus, so
each window is represented by its *anchor*: the position with the smallest
hash among the ``core``-token sequences inside it. Equal windows have equal
anchors at equal offsets, so it is enough to compare suffixes that start at
anchors, each with the tokens before it that its windows reach back to.

1. Documents are dealt into chunks of a few MB. Each chunk sends the distinct
   hashes of its anchors' cores; those seen in one chunk only are dropped.
2. Each chunk sends the surviving suffixes, equal ones once, to the bucket that
   the operator's own partitioning of suffixes names. A passage that a third of
   all documents share so reaches a bucket once per chunk.
3. Buckets sort their suffixes and mark the windows that a smaller id has too.
   At the edges of a passage suffixes differ in each document, so those of a core
   that many chunks hold would outgrow one bucket. Their windows are sent by
   themselves instead, each to the bucket that its own 64-bit hash names.
4. Each chunk turns the marks into covered tokens.

The chunked documents are shuffled once; the later steps reuse that exchange.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hexscore.llm.arrays import ODD, dealt, expanded, flat_texts, mixed, squeezed, undealt

#: Bytes of text that one chunk holds on average.
CHUNK_BYTES = 4 << 20
#: Tokens whose anchors are searched at once; keeps the arrays in the CPU's cache.
SLICE = 1 << 17
LAST_ID = np.int64(2**63 - 1)
#: Suffixes of one core that a task may have to sort. Beyond it, their windows are compared one by one: those
#: spread over all tasks, but take more room than suffixes of bytes do.
GROUP_BYTES = 64 << 20
#: Documents of a chunk that may hold the same core with other words around it, as documents are about 2 KB long.
CHUNK_DOCUMENTS = 2000
WINDOWS = np.dtype([("hash", "<u8"), ("doc", "<i8"), ("at", "<u4")])
MARKS = np.dtype([("at", "<u4"), ("windows", "<u8")])


@dataclass(frozen=True)
class Tokens:
    """The tokens of a chunk's documents, and the hash of the core at each position."""

    values: np.ndarray
    bounds: np.ndarray
    cores: np.ndarray


@dataclass(frozen=True)
class Plan:
    """How an operator reads tokens and partitions suffixes."""

    length: int
    core: int
    tokens: Callable[[np.ndarray, np.ndarray], Tokens]
    bucket: Callable[[np.ndarray], np.ndarray]
    token_type: str

    @property
    def reach(self) -> int:
        """How far before its anchor a window can start."""
        return self.length - self.core

    @property
    def suffix(self) -> np.dtype:
        return np.dtype([("right", self.token_type, (self.length,)), ("left", self.token_type, (self.reach,)), ("near", "u1"), ("far", "u1"), ("doc", "<i8"), ("at", "<u4")])


def check_length(length: int, core: int) -> None:
    """The windows of an anchor are bits of one number, so there can be 64 at most."""
    if not core <= length <= core + 63:
        raise ValueError(f"length must be between {core} and {core + 63}, not {length}")


def sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    span = 1
    while span * 2 <= width:
        x, span = np.minimum(x[:-span], x[span:]), span * 2
    return np.minimum(x[: len(x) - (width - span)], x[width - span :])


def anchors(tokens: Tokens, length: int, core: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Position of each anchor, and the first and last start of the windows it stands for."""
    n, width, found = tokens.bounds[-1], length - core + 1, []
    ends = np.repeat(tokens.bounds[1:], np.diff(tokens.bounds))
    for low in range(0, n - length + 1, SLICE):
        high = min(n - length + 1, low + SLICE)
        cores = tokens.cores[low : high + width - 1]
        packed = (cores & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(cores), dtype=np.uint64)
        at = (sliding_min(packed, width) & np.uint64(0xFFFFFFFF)).astype(np.int64)
        starts = np.flatnonzero(np.arange(low, high) + length <= ends[low:high])
        if len(starts):
            at = at[starts]
            new = np.flatnonzero(np.r_[True, at[1:] != at[:-1]])
            found.append(np.stack([at[new], starts[new], starts[np.r_[new[1:] - 1, len(at) - 1]]]) + low)
    return tuple(np.concatenate(found, 1)) if found else (np.zeros(0, np.int64),) * 3


def chunk_tokens(table: pa.Table, plan: Plan) -> tuple[pa.Table, np.ndarray, Tokens]:
    """A chunk's rows in the order of their ids (null last), the ids, and the tokens."""
    ids = table["id"].fill_null(int(LAST_ID)).to_numpy()
    order = np.argsort(ids, kind="stable")
    table = table.take(pa.array(order))
    return table, ids[order], plan.tokens(*flat_texts(table["text"]))


def suffixes(plan: Plan, ids: np.ndarray, tokens: Tokens, shared: np.ndarray, crowded: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The suffixes and the windows to compare elsewhere, and marks of windows that this chunk already settles."""
    at, first, last = anchors(tokens, plan.length, plan.core)
    keys = tokens.cores[at]
    doc = np.searchsorted(tokens.bounds, at, "right") - 1
    single = np.isin(keys, crowded)
    windows, done = crowded_windows(plan, tokens, ids[doc[single]], first[single], last[single])
    keep = ~single & (np.isin(keys, shared) | np.isin(keys, several(keys, ids[doc])))
    at, first, last, doc = at[keep], first[keep], last[keep], doc[keep]
    out = np.zeros(len(at), plan.suffix)
    padded = np.concatenate([np.zeros(plan.reach, tokens.values.dtype), tokens.values[: tokens.bounds[-1]], np.zeros(plan.length, tokens.values.dtype)])
    views = np.lib.stride_tricks.sliding_window_view(padded, plan.reach + plan.length)
    near, far = at - last, at - first
    for low in range(0, len(at), SLICE):
        part = slice(low, low + SLICE)
        around = views[at[part]]
        out["right"][part] = np.where(np.arange(plan.length) < (plan.length - near[part])[:, None], around[:, plan.reach :], 0)
        out["left"][part] = np.where(np.arange(plan.reach) < far[part][:, None], around[:, : plan.reach][:, ::-1], 0)
    out["near"], out["far"], out["doc"], out["at"] = near, far, ids[doc], at
    out, marks = settled(plan, out)
    return out, windows, np.concatenate([marks, done])


def crowded_windows(plan: Plan, tokens: Tokens, ids: np.ndarray, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every window that starts from ``first`` to ``last``. Those that a smaller id of the chunk has are marked, not sent."""
    each = last - first + 1
    at = np.arange(each.sum()) + np.repeat(first - np.cumsum(each) + each, each)
    out = np.zeros(len(at), WINDOWS)
    out["doc"], out["at"] = np.repeat(ids, each), at
    for offset in (*range(0, plan.reach, plan.core), plan.reach):
        out["hash"] = mixed(out["hash"] * ODD + tokens.cores[at + offset])
    repeat = later(out["hash"], out["doc"])
    return out[~repeat], window_marks(out["at"][repeat])


def later(keys: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """Which rows have a larger id than another row of the same key."""
    order = np.lexsort((docs, keys))
    firsts = np.flatnonzero(np.r_[True, np.diff(keys[order]) != 0]) if len(keys) else order
    out = np.zeros(len(keys), bool)
    out[order] = docs[order] > np.repeat(docs[order][firsts], np.diff(np.r_[firsts, len(keys)]))
    return out


def window_marks(starts: np.ndarray) -> np.ndarray:
    marks = np.ones(len(starts), MARKS)
    marks["at"] = starts
    return marks


def several(keys: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """The keys that more than one document has."""
    order = np.lexsort((docs, keys))
    keys, docs = keys[order], docs[order]
    return np.unique(keys[1:][(keys[1:] == keys[:-1]) & (docs[1:] != docs[:-1])])


def settled(plan: Plan, out: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of equal suffixes keep those of the smallest id; all windows of the others are repeats."""
    width = plan.suffix.fields["doc"][1]
    raw = out.view(np.uint8).reshape(len(out), -1)[:, :width] if len(out) else np.zeros((0, width), np.uint8)
    raw = np.pad(raw, ((0, 0), (0, -width % 8))).view("<u8")
    print_ = np.zeros(len(out), np.uint64)
    for column in raw.T:
        print_ = mixed(print_ * ODD + column)
    order = np.lexsort((out["doc"], print_))
    firsts = np.flatnonzero(np.r_[True, print_[order][1:] != print_[order][:-1]]) if len(out) else np.zeros(0, np.int64)
    least = np.repeat(out["doc"][order][firsts], np.diff(np.r_[firsts, len(out)]))
    repeat = out["doc"][order] > least
    gone = out[order[repeat]]
    marks = np.zeros(len(gone), MARKS)
    one = np.uint64(1)
    marks["at"], marks["windows"] = gone["at"], ((one << (gone["far"] - gone["near"]).astype(np.uint64)) * np.uint64(2) - one) << gone["near"].astype(np.uint64)
    return out[order[~repeat]], marks


def sorted_order(tokens: np.ndarray) -> np.ndarray:
    """Multikey quicksort of token sequences: sort by one column, then only ties by the next."""
    order = np.argsort(tokens[:, 0])
    group = np.cumsum(np.r_[True, np.diff(tokens[order, 0]) != 0]) if len(order) else order
    for column in range(1, tokens.shape[1]):
        tied = np.flatnonzero(np.r_[False, group[1:] == group[:-1]] | np.r_[group[1:] == group[:-1], False]) if len(order) else order
        if not len(tied):
            break
        values = tokens[order[tied], column]
        inner = np.lexsort((values, group[tied]))
        order[tied] = order[tied][inner]
        values, new = values[inner], np.zeros(len(order), np.int64)
        new[tied[1:]] = (values[1:] != values[:-1]) & (group[tied][1:] == group[tied][:-1])
        group = group + np.cumsum(new)
    return order


def repeated_windows(plan: Plan, rows: np.ndarray, compared: np.ndarray) -> np.ndarray:
    """For suffixes in sorted order, a bit for each window that a smaller id has as well.

    Neighbours with ``depth`` equal tokens lie below one inner node of the suffix
    tree; a window that starts ``back`` tokens before its anchor needs a node of
    depth ``length - back`` and equal tokens before the anchor, which are
    compared by a 64-bit hash.
    """
    differ = compared[1:] != compared[:-1]
    depth = np.r_[0, np.where(differ.any(1), differ.argmax(1), plan.length)] if len(rows) else np.zeros(0, int)
    windows, before = np.zeros(len(rows), np.uint64), np.zeros(len(rows), np.uint64)
    for back in range(plan.reach + 1):
        if back:
            before = mixed(before * ODD + rows["left"][:, back - 1].astype(np.uint64) + np.uint64(1))
        run = np.cumsum(depth < plan.length - back)
        own = np.flatnonzero((rows["near"] <= back) & (rows["far"] >= back))
        own = own[np.bincount(run[own])[run[own]] > 1] if len(own) else own
        if not len(own):
            continue
        key = mixed(before[own] * ODD + run[own].astype(np.uint64))
        order = np.argsort(key)
        key, docs = key[order], rows["doc"][own[order]]
        firsts = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
        least = np.repeat(np.minimum.reduceat(docs, firsts), np.diff(np.r_[firsts, len(key)]))
        windows[own[order[docs > least]]] |= np.uint64(1) << np.uint64(back)
    return windows


def covered(marks: np.ndarray, n: int, plan: Plan) -> np.ndarray:
    """Which of a chunk's tokens lie in a marked window."""
    starts = np.zeros(n + 1, np.int32)
    for back in range(plan.reach + 1):
        starts[marks["at"][(marks["windows"] >> np.uint64(back)) & np.uint64(1) == 1] - back] = 1
    total = np.cumsum(starts[:n], dtype=np.int64)
    total[plan.length :] -= total[: -plan.length].copy() if n > plan.length else 0
    return total > 0


def chunked(docs: DataFrame, id_column: str, text_column: str) -> tuple[DataFrame, int]:
    """Documents dealt into chunks, and the number of chunks. ``row`` holds all columns but the text."""
    size = docs.agg(F.sum(F.octet_length(text_column))).first()[0] or 0
    n = max(16, -(-size // CHUNK_BYTES))
    row = F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != text_column))
    return docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"), row.alias("row"), F.pmod(F.xxhash64(id_column), F.lit(n)).alias("chunk")), n


def with_repeats(
    chunks: DataFrame, n: int, plan: Plan, result: Callable[[pa.Table, np.ndarray, Tokens, np.ndarray], pa.Table], schema: StructType
) -> DataFrame:
    """``result`` of each chunk's rows, their ids, their tokens and which tokens are covered."""

    most = GROUP_BYTES // (plan.suffix.itemsize * CHUNK_DOCUMENTS)

    def cores(key: tuple, table: pa.Table) -> pa.Table:
        _, _, tokens = chunk_tokens(table, plan)
        keys = np.unique(tokens.cores[anchors(tokens, plan.length, plan.core)[0]])
        bucket, data = dealt((keys % np.uint64(n)).astype(np.int64), keys)
        return pa.table({"bucket": bucket, "source": pa.array([key[0].as_py()] * len(bucket), pa.int64()), "data": data})

    def shared(table: pa.Table) -> pa.Table:
        source = np.repeat(table["source"].to_numpy(), [len(x) // 8 for x in table["data"].to_pylist()])
        keys = undealt(table["data"], np.dtype("<u8"))
        _, at, times = np.unique(keys, return_inverse=True, return_counts=True)
        times, out = times[at], []
        for crowded, keep in ((False, (times > 1) & (times <= most)), (True, times > max(1, most))):
            chunk, data = dealt(source[keep], keys[keep])
            out.append(pa.table({"chunk": chunk, "crowded": pa.array([crowded] * len(chunk), pa.bool_()), "data": data}))
        return pa.concat_tables(out)

    def send(key: tuple, table: pa.Table, known: pa.Table) -> pa.Table:
        _, ids, tokens = chunk_tokens(table, plan)
        crowded = known["crowded"].to_numpy()
        few, many = (undealt(known.filter(pa.array(which))["data"], np.dtype("<u8")) for which in (~crowded, crowded))
        rows, windows, marks = suffixes(plan, ids, tokens, few, many)
        bucket, data = dealt(plan.bucket(rows["right"]) % n, rows)
        parts = {
            "suffixes": (bucket, squeezed(data)),
            "windows": dealt((windows["hash"] % np.uint64(n)).astype(np.int64), windows),
            "marks": dealt(np.full(len(marks), key[0].as_py() % n), marks),
        }
        return pa.concat_tables(
            pa.table({"bucket": bucket, "source": pa.array([key[0].as_py()] * len(bucket), pa.int64()), "kind": pa.array([kind] * len(bucket), pa.string()), "data": data})
            for kind, (bucket, data) in parts.items())

    def compare(table: pa.Table) -> pa.Table:
        done, single, table = (table.filter(pc.equal(table["kind"], kind)) for kind in ("marks", "windows", "suffixes"))
        sent = expanded(table["data"])
        source = np.repeat(table["source"].to_numpy(), [len(x) // plan.suffix.itemsize for x in sent])
        rows = np.frombuffer(b"".join(sent), plan.suffix)
        order = sorted_order(as_keys(rows["right"]))
        rows, source = rows[order], source[order]
        windows = repeated_windows(plan, rows, rows["right"])
        hit = windows > 0
        marks = np.zeros(hit.sum(), MARKS)
        marks["at"], marks["windows"] = rows["at"][hit], windows[hit]
        windows = undealt(single["data"], WINDOWS)
        repeat = later(windows["hash"], windows["doc"])
        owner = np.repeat(single["source"].to_numpy(), [len(x) // WINDOWS.itemsize for x in single["data"].to_pylist()])
        chunk, data = dealt(np.r_[source[hit], owner[repeat]], np.concatenate([marks, window_marks(windows["at"][repeat])]))
        return pa.concat_tables([pa.table({"chunk": chunk, "data": data}), pa.table({"chunk": done["source"], "data": done["data"]})])

    def finish(table: pa.Table, marks: pa.Table) -> pa.Table:
        table, ids, tokens = chunk_tokens(table, plan)
        return result(table, ids, tokens, covered(undealt(marks["data"], MARKS), int(tokens.bounds[-1]), plan))

    by_chunk = chunks.groupBy("chunk")
    known = by_chunk.applyInArrow(cores, "bucket long, source long, data binary").groupBy("bucket").applyInArrow(shared, "chunk long, crowded boolean, data binary")
    sent = by_chunk.cogroup(known.groupBy("chunk")).applyInArrow(send, "bucket long, source long, kind string, data binary")
    marks = sent.groupBy("bucket").applyInArrow(compare, "chunk long, data binary")
    return by_chunk.cogroup(marks.groupBy("chunk")).applyInArrow(finish, schema)


def as_keys(tokens: np.ndarray) -> np.ndarray:
    """Token sequences as few wide columns that sort in the same order."""
    if tokens.dtype.itemsize == 8:
        return tokens
    return np.ascontiguousarray(np.pad(tokens, ((0, 0), (0, -tokens.shape[1] % 8)))).view(">u8").astype("<u8")
