"""Exact search for the vectors with the largest inner products, by dual cover trees.

Queries and data are dealt into blocks. A task indexes one block of each in a cover tree and walks
both together: a pair of nodes is skipped if even the best product that their covering radii allow
is below the worst k-th score in the group of queries. Each query's best of all blocks are merged.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

K = 5
LEAF = 64
DATA_BLOCK = 16_384
QUERY_BLOCK = 4_096
_NONE = np.iinfo(np.int64).max


@dataclass
class Node:
    """Points within ``radius`` of ``centre``. A leaf holds rows of the block in ``rows``."""

    centre: np.ndarray
    radius: float
    rows: np.ndarray
    children: list[Node] = field(default_factory=list)
    worst: float = -np.inf

    @property
    def size(self) -> float:
        return float(np.sqrt(self.centre @ self.centre))


def cover_tree(points: np.ndarray, rows: np.ndarray, keep: int) -> Node:
    """Index the given rows of ``points``, which are in ascending order of id.

    Children's centres lie more than half the radius apart and cover all points within that distance.
    Of points that are all equal, the first ``keep`` can be results; the others never can.
    """
    centre = points[rows[0]]
    far = np.sqrt(((points[rows] - centre) ** 2).sum(1))
    node = Node(centre, float(far.max()), rows)
    if node.radius == 0:
        node.rows = rows[:keep]
        return node
    if len(rows) <= LEAF:
        return node
    open_, reach, groups = rows, far, []
    while len(open_):
        near = reach <= node.radius / 2
        groups.append(open_[near])
        open_ = open_[~near]
        if len(groups) > max(8, len(rows) // LEAF):  # no structure left at this scale
            groups += np.array_split(open_, -(-len(open_) // LEAF)) if len(open_) else []
            break
        if len(open_):
            reach = np.sqrt(((points[open_] - points[open_[0]]) ** 2).sum(1))
    node.children = [cover_tree(points, g, keep) for g in groups if len(g)]
    return node


def search(queries: np.ndarray, query_ids: np.ndarray, data: np.ndarray, data_ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Scores and ids of each query's ``k`` best data rows of another id, ties by the smaller id.

    Vectors hold integers, ids of ``data`` ascend. Missing results have id ``_NONE``.
    """
    scores, ids = np.full((len(queries), k), -np.inf), np.full((len(queries), k), _NONE)
    top = cover_tree(queries, np.arange(len(queries)), len(queries))

    def visit(q: Node, d: Node) -> None:
        if bound(q, d) < q.worst:
            return
        if not q.children and not d.children:
            found = queries[q.rows] @ data[d.rows].T
            found[query_ids[q.rows][:, None] == data_ids[d.rows][None]] = -np.inf
            names = np.where(np.isinf(found), _NONE, data_ids[d.rows][None])
            found, names = np.concatenate([scores[q.rows], found], 1), np.concatenate([ids[q.rows], names], 1)
            order = np.lexsort((names, -found), axis=1)[:, :k]
            scores[q.rows], ids[q.rows] = np.take_along_axis(found, order, 1), np.take_along_axis(names, order, 1)
            q.worst = scores[q.rows, -1].min()
        elif q.children and (not d.children or q.radius >= d.radius):
            for child in q.children:
                visit(child, d)
            q.worst = min(child.worst for child in q.children)
        else:
            for child in sorted(d.children, key=lambda child: -bound(q, child)):
                visit(q, child)

    visit(top, cover_tree(data, np.arange(len(data)), k + 1))
    return scores, ids


def bound(q: Node, d: Node) -> float:
    """No product of two points of the nodes is larger."""
    best = q.centre @ d.centre + q.size * d.radius + d.size * q.radius + q.radius * d.radius
    return best + 1e-9 * abs(best) + 1e-6


def matrix(column: pa.ChunkedArray) -> np.ndarray:
    vectors = column.to_pylist()
    out = np.zeros((len(vectors), max(map(len, vectors), default=0)))
    for row, vector in zip(out, vectors):
        row[: len(vector)] = vector
    return out


def most_similar(data: DataFrame, queries: DataFrame, *, id_column: str = "vec_id", vector_column: str = "vector", k: int = K) -> DataFrame:
    """Each query's ``k`` data rows with the largest inner product, exactly.

    Vectors are arrays of whole numbers whose products stay below 2^53. Rows of the query's own id
    aren't candidates. Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; ties go to the
    smaller id, and there are fewer ranks if there are fewer candidates. Rows with a null id or a vector that
    is null or holds a null take no part. A shorter vector counts as if zeros followed. Repeated data
    rows are separate candidates; of queries with one id, one is used. Other columns aren't read.
    """

    def usable(rows: DataFrame) -> DataFrame:
        rows = rows.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<long>").alias("vector"))
        return rows.where("id IS NOT NULL AND vector IS NOT NULL AND NOT exists(vector, x -> x IS NULL)")

    def dealt(rows: DataFrame, own: str, n_own: int, other: str, n_other: int) -> DataFrame:
        rows = rows.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(n_own)))
        return rows.withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(n_other - 1)).cast("array<long>")))

    def compare(queries: pa.Table, data: pa.Table) -> pa.Table:
        none = pa.table({c: pa.array([], pa.int64()) for c in ("query_id", "vec_id", "score")})
        if not len(queries) or not len(data):
            return none
        queries, data = queries.sort_by("id"), data.sort_by("id")
        q, d = matrix(queries["vector"]), matrix(data["vector"])
        width = max(q.shape[1], d.shape[1])
        q, d = (np.pad(x, ((0, 0), (0, width - x.shape[1]))) for x in (q, d))
        names = queries["id"].to_numpy()
        scores, ids = search(q, names, d, data["id"].to_numpy(), k)
        found = ids != _NONE
        return pa.table({"query_id": np.repeat(names, found.sum(1)), "vec_id": ids[found], "score": scores[found].astype(np.int64)})

    data, queries = usable(data), usable(queries).dropDuplicates(["id"])
    n_data, n_queries = max(1, -(-data.count() // DATA_BLOCK)), max(1, -(-queries.count() // QUERY_BLOCK))
    q = dealt(queries, "query_block", n_queries, "data_block", n_data).groupBy("query_block", "data_block")
    d = dealt(data, "data_block", n_data, "query_block", n_queries).groupBy("query_block", "data_block")
    found = q.cogroup(d).applyInArrow(compare, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
