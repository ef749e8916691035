"""The tree of all beginnings that conversations share: what a model that caches prefixes can reuse.

Equal conversations are counted together and sorted by their turns; each range of them is one shard. A task
numbers its shard's turns and inserts the conversations into a ternary search tree, medians first, so that
it is balanced. One node of it is one beginning. Going through the nodes from last to first adds up
members, leaves and savings. Only the beginnings of a shard's first and last conversation can go on in another
shard; these few are merged afterwards.
"""

from __future__ import annotations

import hashlib
from array import array
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hexscore.session import broadcast_if_small, scratch_dir

#: Turns that a task holds at a time, at about 200 bytes each.
SHARD_TURNS = 1_000_000
#: Conversations of equal turns whose ids are joined in one task; the digest goes on from one such part to the next.
IDS_TOGETHER = 1 << 12

NODE = "key binary, parent_key binary, depth long, conv_id long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, size long, ends string"
_NO_ENDS = hashlib.sha256().hexdigest()


def medians(n: int) -> Iterator[int]:
    """0 to n-1, the middle of every stretch before its halves."""
    stretches = deque([(0, n)])
    while stretches:
        low, high = stretches.popleft()
        if low < high:
            middle = (low + high) // 2
            yield middle
            stretches += ((low, middle), (middle + 1, high))


class TernaryTree:
    """A ternary search tree of sequences of numbers, as parallel arrays with one entry a node.

    A node has a ``turn``, siblings with lower and higher turns, and the first node ``down``, one turn deeper.
    ``parent`` is the node one turn up (-1 at depth 1). A parent always comes before its children.
    """

    def __init__(self):
        self.turn, self.lower, self.higher, self.down, self.parent = (array("q") for _ in range(5))
        self.top = -1

    def node(self, turn: int, parent: int) -> int:
        for column, value in ((self.turn, turn), (self.lower, -1), (self.higher, -1), (self.down, -1), (self.parent, parent)):
            column.append(value)
        return len(self.turn) - 1

    def insert(self, turns: np.ndarray) -> int:
        """The node of the whole sequence, which is added where it is missing."""
        at = parent = -1
        for turn in turns.tolist():
            at = self.top if parent < 0 else self.down[parent]
            if at < 0:
                at = self.node(turn, parent)
                if parent < 0:
                    self.top = at
                else:
                    self.down[parent] = at
            while self.turn[at] != turn:
                side = self.lower if turn < self.turn[at] else self.higher
                if side[at] < 0:
                    side[at] = self.node(turn, parent)
                at = side[at]
            parent = at
        return at


def shard_nodes(paths: list, sizes: np.ndarray, codes: np.ndarray, bounds: np.ndarray, names: pa.Array) -> pa.Table:
    """All nodes of one shard's tree. Those that may go on in another shard have a ``key``, their turns' digest.

    ``paths`` has (smallest id, number of conversations, digest of their ids) for each distinct conversation in
    sorted order. Its turns are ``codes`` between ``bounds``, and ``sizes`` and ``names`` give the size and digest of
    each code. The textless root is always open.
    """
    tree, end = TernaryTree(), array("q", bytes(8 * len(paths)))
    for i in medians(len(paths)):
        end[i] = tree.insert(codes[bounds[i] : bounds[i + 1]])
    n = len(tree.turn)
    # The last entry of each list is the root, to which the parent -1 leads.
    first, members, children, leaves, saved = array("q", [1 << 62] * (n + 1)), *(array("q", bytes(8 * (n + 1))) for _ in range(4))
    depth, ends, keys = array("q", bytes(8 * (n + 1))), {}, {-1: b""}
    for i, (conv_id, count, digest) in enumerate(paths):
        first[end[i]], members[end[i]], ends[end[i]] = conv_id, count, digest
    for i in {0, len(paths) - 1} if paths else ():
        way, at = [], end[i]
        while at >= 0:
            way.append(at)
            at = tree.parent[at]
        for at in reversed(way):
            keys[at] = hashlib.sha256(keys[tree.parent[at]] + names[tree.turn[at]].as_py()).digest()
    for at in range(n):
        depth[at] = depth[tree.parent[at]] + 1
    for at in range(n - 1, -1, -1):
        up = tree.parent[at]
        first[up], members[up] = min(first[up], first[at]), members[up] + members[at]
        if at in keys:
            continue  # what is below an open node is added up once all its parts are merged
        leaves[at] += not children[at]
        saved[at] += (members[at] - 1) * int(sizes[tree.turn[at]])
        children[up], leaves[up], saved[up] = children[up] + 1, leaves[up] + leaves[at], saved[up] + saved[at]
    parent = np.array(tree.parent, np.int64)
    order = np.r_[np.arange(n), -1]
    up, is_open = np.r_[parent, -1], np.isin(order, list(keys))
    open_parent = np.isin(up, list(keys))
    column = lambda values: np.frombuffer(values, np.int64)
    return pa.table({
        "key": pa.array([keys.get(i) for i in order.tolist()], pa.binary()),
        "parent_key": pa.array([keys[u] if o and i >= 0 else None for i, u, o in zip(order.tolist(), up.tolist(), open_parent.tolist())], pa.binary()),
        "depth": column(depth), "conv_id": column(first), "parent_conv_id": pa.array(column(first)[up], mask=open_parent),
        "n_convs": column(members), "n_children": column(children), "n_leaves": column(leaves), "saved_tokens": column(saved),
        "size": np.where(is_open & (order >= 0), np.r_[sizes[np.array(tree.turn, np.int64)], 0], 0),
        "ends": pa.array([ends.get(i) for i in order.tolist()], pa.string()),
    })


def build_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Read sorted parts of conversations with equal turns, and return the nodes of their tree."""
    turns, paths, last, digest = [], [], None, None
    for batch in batches:
        keep = []
        for i, (path, conv_id, count, ids) in enumerate(zip(*(batch[c].to_pylist() for c in ("name", "conv_id", "n", "ids")))):
            if path != last:
                keep.append(i)
                paths.append([conv_id, count, hashlib.sha256(ids.encode())])
                last = path
            else:
                paths[-1][0], paths[-1][1] = min(paths[-1][0], conv_id), paths[-1][1] + count
                paths[-1][2].update(b"," + ids.encode())
        turns.append(batch["path"].take(pa.array(keep, pa.int64())))
    if not paths:
        return
    column = pa.chunked_array(turns).combine_chunks()
    bounds = np.r_[0, np.cumsum(column.value_lengths().to_numpy(zero_copy_only=False))].astype(np.int64)
    flat = column.flatten()
    coded = pc.struct_field(flat, "turn").dictionary_encode()
    # Numbers in the order of the digests, by which the conversations are sorted.
    order = pc.sort_indices(coded.dictionary).to_numpy()
    rank = np.empty(len(order), np.int64)
    rank[order] = np.arange(len(order))
    codes = rank[coded.indices.to_numpy()] if len(flat) else np.zeros(0, np.int64)
    sizes = np.zeros(len(order), np.int64)
    sizes[codes] = pc.struct_field(flat, "size").to_numpy()
    table = shard_nodes([(i, n, d.hexdigest()) for i, n, d in paths], sizes, codes, bounds, coded.dictionary.take(pa.array(order)))
    yield from table.to_batches(max_chunksize=50_000)


def merge_open(parts: pa.Table) -> pa.Table:
    """Add up the open nodes from the deepest to the root. Each has one row, its shards' parts being summed."""
    rows = {r["key"]: r for r in parts.sort_by([("depth", "descending")]).to_pylist()}
    for row in rows.values():
        row["n_leaves"] += not row["n_children"]
        row["saved_tokens"] += (row["n_convs"] - 1) * row["size"]
        up = rows.get(row["parent_key"])
        if up:
            up["n_children"] += 1
            up["n_leaves"] += row["n_leaves"]
            up["saved_tokens"] += row["saved_tokens"]
            row["parent_conv_id"] = up["conv_id"]
    return pa.Table.from_pylist(list(rows.values()), parts.schema)


def whole_conversations(turns: DataFrame, conversations: DataFrame | None, id_column: str, turn_column: str, role_column: str, text_column: str) -> DataFrame:
    """``conv_id`` and its ``path``: for each turn in order, a digest of role and text and the text's length."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role_column, text_column))
    digest = F.unhex(F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text), 256))
    one = F.struct(F.col(turn_column).alias("at"), digest.alias("turn"), F.char_length(text).cast("long").alias("size"))
    rows = turns.select(F.col(id_column).cast("long").alias("conv_id"), one.alias("one"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col(id_column).cast("long").alias("conv_id")), allowMissingColumns=True)
    path = F.transform(F.array_sort(F.collect_list("one")), lambda t: F.struct(t["turn"].alias("turn"), t["size"].alias("size")))
    return rows.where("conv_id IS NOT NULL").groupBy("conv_id").agg(path.alias("path"))


def prefix_tree(
    turns: DataFrame, conversations: DataFrame | None = None, *, id_column: str = "conv_id", turn_column: str = "turn",
    role_column: str = "role", text_column: str = "text", shard_turns: int = SHARD_TURNS,
) -> DataFrame:
    """One row for each distinct beginning of a conversation, from none of its turns to all of them.

    ``turns`` has a row a turn. Turns are equal if role and text are; null counts as empty. They are ordered by
    ``turn_column``, null first, ties by content, and repeated rows are turns of their own. ``conversations`` may
    name further conversations, which have no turns. Rows with a null conversation id are left out. Other columns aren't
    read. Without conversations there are no rows.

    A row's members are the conversations that begin with it. Returns ``conv_id`` (smallest member), ``depth`` (turns),
    ``parent_conv_id`` (``conv_id`` of the beginning one turn shorter, null at the root), ``n_convs`` (members),
    ``n_children`` (beginnings one turn longer), ``n_leaves`` (those below it, or itself, that go no further),
    ``saved_tokens`` (characters that need no second pass if each beginning is processed once: for it and all below it,
    members but one times the length of the last text) and ``ends_sha256``, a digest of the comma-joined ids of members that
    end here. (``conv_id``, ``depth``) is unique.
    """
    spark = turns.sparkSession
    store = scratch_dir(spark, "prefix-tree")
    convs = whole_conversations(turns, conversations, id_column, turn_column, role_column, text_column)
    # Ids are joined in parts, so that no task holds those of a conversation that millions repeat.
    part = F.floor(F.col("conv_id") / IDS_TOGETHER).alias("part")
    ids = F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",")
    convs.groupBy("path", part).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n"), ids.alias("ids")).write.parquet(f"{store}/paths")
    paths = spark.read.parquet(f"{store}/paths")
    n_shards = max(1, -(-(paths.agg(F.sum(F.size("path") + 1)).first()[0] or 0) // shard_turns))
    name = F.sha2(F.concat_ws("", F.transform("path", lambda t: F.hex(t["turn"]))), 256)
    sorted_paths = paths.repartitionByRange(n_shards, "path").sortWithinPartitions("path", "part").select("path", name.alias("name"), "conv_id", "n", "ids")
    sorted_paths.mapInArrow(build_shard, NODE).write.parquet(f"{store}/nodes")

    nodes = spark.read.parquet(f"{store}/nodes")
    total = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    same = [F.max(c).alias(c) for c in ("parent_key", "depth", "size", "ends")]
    parts = nodes.where("key IS NOT NULL").groupBy("key").agg(F.min("conv_id").alias("conv_id"), *total, *same, F.lit(None).cast("long").alias("parent_conv_id"))
    # At most two conversations' nodes a shard, whatever the number of conversations.
    parts.select(nodes.columns).groupBy().applyInArrow(merge_open, NODE).write.parquet(f"{store}/open")
    merged = spark.read.parquet(f"{store}/open")

    inner = nodes.where("key IS NULL")
    above = merged.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("open_parent"))
    below_open = inner.where("parent_key IS NOT NULL").join(broadcast_if_small(above), "parent_key").withColumn("parent_conv_id", F.col("open_parent"))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
    out = [df.select(*columns, F.coalesce("ends", F.lit(_NO_ENDS)).alias("ends_sha256")) for df in (inner.where("parent_key IS NULL"), below_open, merged)]
    return out[0].unionByName(out[1]).unionByName(out[2])
