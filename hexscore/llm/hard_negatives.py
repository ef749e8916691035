"""Mine hard negatives: rows of another label that score almost as high for an anchor as its positives.

Anchors and rows are dealt into blocks. A task scores one block of each, tile by tile, by Strassen's
multiplication of whole numbers. A first pass keeps each anchor's best rows of its own label, a
second the best rows of other labels in the window below each of those. What a tile gives is merged into
heaps of fixed size, and so are the heaps of different blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hexscore.session import scratch_dir

POSITIVES = NEGATIVES = 5
#: A negative's score in hundredths of the positive's: at least, and at most.
WINDOW = (80, 100)
ANCHOR_BLOCK, ROW_BLOCK, TILE = 8_192, 16_384, 1_024
#: Smallest side of a matrix that is still split into quarters.
SPLIT_FROM = 48
_NONE = np.iinfo(np.int64).max
_LEAST = -(1 << 62)


def product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The matrix product of int64 matrices, by seven products of quarters instead of eight.

    Odd sides get a row or column of zeros. Additions of int64 are exact modulo 2^64, so the result is exact
    where it fits.
    """
    (n, k), m = a.shape, b.shape[1]
    if min(n, k, m) < SPLIT_FROM:
        return a @ b
    a, b = np.pad(a, ((0, n % 2), (0, k % 2))), np.pad(b.T, ((0, m % 2), (0, k % 2))).T
    (a11, a12), (a21, a22) = (np.hsplit(half, 2) for half in np.vsplit(a, 2))
    (b11, b12), (b21, b22) = (np.hsplit(half, 2) for half in np.vsplit(b, 2))
    m1 = product(a11 + a22, b11 + b22)
    m2 = product(a21 + a22, b11)
    m3 = product(a11, b12 - b22)
    m4 = product(a22, b21 - b11)
    m5 = product(a11 + a12, b22)
    m6 = product(a21 - a11, b11 + b12)
    m7 = product(a12 - a22, b21 + b22)
    return np.block([[m1 + m4 - m5 + m7, m3 + m5], [m2 + m4, m1 - m2 + m3 + m6]])[:n, :m]


class Heaps:
    """The ``k`` best (score, id) of each of many owners: higher scores first, ties by smaller id."""

    def __init__(self, *shape: int):
        self.scores, self.ids = np.full(shape, _LEAST), np.full(shape, _NONE)

    def merge(self, at, scores: np.ndarray, ids: np.ndarray) -> None:
        """Merge more candidates into the heaps at ``at``."""
        k = self.ids.shape[-1]
        scores, ids = np.concatenate([self.scores[at], scores], -1), np.concatenate([self.ids[at], ids], -1)
        best = np.lexsort((ids, -scores), axis=-1)[..., :k]
        self.scores[at], self.ids[at] = np.take_along_axis(scores, best, -1), np.take_along_axis(ids, best, -1)


def tiles(n: int, m: int) -> Iterator[tuple[slice, slice]]:
    return ((slice(i, i + TILE), slice(j, j + TILE)) for i in range(0, n, TILE) for j in range(0, m, TILE))


def best_of_own_label(anchors: dict, rows: dict, k: int) -> Heaps:
    """Heaps of each anchor's ``k`` best other rows of its label. Only rows of equal labels are multiplied."""
    found = Heaps(len(anchors["id"]), k)
    for label in np.intersect1d(anchors["label"], rows["label"]):
        mine, theirs = np.flatnonzero(anchors["label"] == label), np.flatnonzero(rows["label"] == label)
        for i, j in tiles(len(mine), len(theirs)):
            a, r = mine[i], theirs[j]
            scores, ids = product(anchors["vector"][a], rows["vector"][r].T), np.broadcast_to(rows["id"][r], (len(a), len(r)))
            own = anchors["id"][a][:, None] == ids
            found.merge(a, np.where(own, _LEAST, scores), np.where(own, _NONE, ids))
    return found


def best_in_windows(anchors: dict, rows: dict, positives: np.ndarray, k: int, window: tuple[int, int]) -> Heaps:
    """Heaps of the ``k`` best rows of other labels within the window of each positive's score.

    ``positives`` has a row of scores for each anchor. ``rows`` are in ascending order of id.
    """
    low, high = window
    found = Heaps(*positives.shape, k)
    for a, r in tiles(len(anchors["id"]), len(rows["id"])):
        scores = product(anchors["vector"][a], rows["vector"][r].T)
        scores[anchors["label"][a][:, None] == rows["label"][r]] = _LEAST
        order = np.argsort(-scores, axis=1, kind="stable")
        ranked, ids = np.take_along_axis(scores, order, 1), rows["id"][r][order]
        for p in range(positives.shape[1]):
            limit = positives[a, p][:, None]
            # Scores fall from left to right, so a window is a run of columns behind those above it.
            at = (100 * ranked > high * limit).sum(1, where=ranked != _LEAST)[:, None] + np.arange(k)
            inside = at < ranked.shape[1]
            at = np.minimum(at, ranked.shape[1] - 1)
            best = np.take_along_axis(ranked, at, 1)
            inside &= (best != _LEAST) & (100 * best >= low * limit) & (limit != _LEAST)
            found.merge((a, p), np.where(inside, best, _LEAST), np.where(inside, np.take_along_axis(ids, at, 1), _NONE))
    return found


def as_arrays(table: pa.Table, width: int) -> dict[str, np.ndarray]:
    """Columns as arrays, and vectors as one matrix with zeros behind shorter ones."""
    vectors = table["vector"].combine_chunks()
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    matrix = np.zeros((len(table), width), np.int64)
    matrix[np.arange(width) < lengths[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return {"id": table["id"].to_numpy(), "label": table["label"].to_numpy().astype(str), "vector": matrix}


def in_steps(rows: DataFrame, vector_column: str, steps: int = 256) -> DataFrame:
    """Add ``vector``: the components in whole steps of ``1 / steps``, rounded down; null if one is null or not finite."""
    finite = ~F.exists(vector_column, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return rows.withColumn("vector", F.when(finite, F.transform(vector_column, lambda x: F.floor(steps * x.cast("double")))))


def hard_negatives(
    rows: DataFrame, anchors: DataFrame, *, id_column: str = "vec_id", vector_column: str = "vector", label_column: str = "label",
    positives: int = POSITIVES, negatives: int = NEGATIVES, window: tuple[int, int] = WINDOW,
) -> DataFrame:
    """For each anchor and each of its best positives, the best negatives that score just below.

    A score is the inner product of two vectors of whole numbers; it must stay below 2^55. An anchor's positives are
    the ``positives`` best rows of its label but another id. A negative has another label and a score of ``window``
    hundredths of the positive's. Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``. Higher scores come first, ties by smaller id. An anchor without
    positives gives no row, nor does a positive without negatives.

    Rows with a null id, label or vector, or a null in the vector, take no part. A shorter vector counts as if zeros
    followed. Of rows that repeat an id, each is a candidate; of such anchors, the one with the smallest label and
    vector is used. Other columns aren't read.
    """
    spark = rows.sparkSession

    def usable(df: DataFrame) -> DataFrame:
        df = df.select(F.col(id_column).cast("long").alias("id"), F.col(label_column).cast("string").alias("label"), F.col(vector_column).cast("array<long>").alias("vector"))
        return df.where("id IS NOT NULL AND label IS NOT NULL AND vector IS NOT NULL AND NOT exists(vector, x -> x IS NULL)")

    def dealt(df: DataFrame, own: str, n_own: int, other: str, n_other: int):
        df = df.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(n_own)))
        return df.withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(n_other - 1)).cast("array<long>"))).groupBy("anchor_block", "row_block")

    def both(a: pa.Table, r: pa.Table) -> tuple[dict, dict]:
        width = max(t["vector"].combine_chunks().value_lengths().to_numpy(zero_copy_only=False).max() for t in (a, r))
        return as_arrays(a, width), as_arrays(r.sort_by("id"), width)

    def find_positives(a: pa.Table, r: pa.Table) -> pa.Table:
        if not len(a) or not len(r):
            return pa.table({c: pa.array([], pa.int64()) for c in ("id", "positive_id", "positive_score")})
        a, r = both(a, r)
        heaps = best_of_own_label(a, r, positives)
        found = heaps.ids != _NONE
        return pa.table({"id": np.repeat(a["id"], found.sum(1)), "positive_id": heaps.ids[found], "positive_score": heaps.scores[found]})

    def find_negatives(a: pa.Table, r: pa.Table) -> pa.Table:
        if not len(a) or not len(r):
            return pa.table({c: pa.array([], pa.int64()) for c in ("anchor_id", "place", "positive_id", "positive_score", "negative_id", "negative_score")})
        best = a["positives"].to_pylist()
        goals = np.full((len(a), positives), _LEAST)
        for goal, found in zip(goals, best):
            goal[: len(found)] = [p["positive_score"] for p in found]
        a, r = both(a, r)
        heaps = best_in_windows(a, r, goals, negatives, window)
        owner, place, rank = np.nonzero(heaps.ids != _NONE)
        return pa.table({
            "anchor_id": a["id"][owner], "place": place, "positive_id": np.array([best[i][p]["positive_id"] for i, p in zip(owner, place)], np.int64),
            "positive_score": goals[owner, place], "negative_id": heaps.ids[owner, place, rank], "negative_score": heaps.scores[owner, place, rank]})

    def first(df: DataFrame, k: int, score: str, name: str, *owner: str) -> DataFrame:
        """The ``k`` best rows of each owner: the heaps of all blocks, merged."""
        rank = F.row_number().over(Window.partitionBy(*owner).orderBy(F.desc(score), name))
        return df.withColumn("rank", rank).where(F.col("rank") <= k)

    rows = usable(rows)
    anchors = usable(anchors).groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*")
    n_rows, n_anchors = max(1, -(-rows.count() // ROW_BLOCK)), max(1, -(-anchors.count() // ANCHOR_BLOCK))
    candidates = dealt(rows, "row_block", n_rows, "anchor_block", n_anchors)
    found = dealt(anchors, "anchor_block", n_anchors, "row_block", n_rows).cogroup(candidates).applyInArrow(find_positives, "id long, positive_id long, positive_score long")
    best = first(found, positives, "positive_score", "positive_id", "id").groupBy("id").agg(F.array_sort(F.collect_list(F.struct("rank", "positive_id", "positive_score"))).alias("positives"))
    store = scratch_dir(spark, "positives")
    anchors.join(best, "id").write.parquet(store)
    found = dealt(spark.read.parquet(store), "anchor_block", n_anchors, "row_block", n_rows).cogroup(candidates).applyInArrow(
        find_negatives, "anchor_id long, place long, positive_id long, positive_score long, negative_id long, negative_score long")
    return first(found, negatives, "negative_score", "negative_id", "anchor_id", "place").select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
