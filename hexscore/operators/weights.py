"""Score weights learned from an observed outcome instead of fixed by hand.

The normalised score features of every cell and an outcome per cell are
reduced in one aggregation to the normal equations (X'X, X'y and y'y, a few
dozen sums that combine partially in every task); the data never leaves the
executors.  The non-negative least-squares weights are then solved exactly on
the driver from that 9 x 9 system by checking every support set (2^9 small
solves), and scaled to add up to 1 like the fixed weights.

Cells are split into fit and held-out sets by a hash of the cell id, and the
held-out R^2 of the learned weights is reported next to that of the fixed
weights (each with the best non-negative scale and intercept-free fit).
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hexscore.operators import scoring as sc
from hexscore.settings import DEFAULT_MODEL, ScoreModel


def _moments(df: DataFrame, names: list[str], outcome: str) -> DataFrame:
    aggs = [F.count(F.lit(1)).alias("n"), F.sum(F.col(outcome) * F.col(outcome)).alias("yy")]
    for i, a in enumerate(names):
        aggs.append(F.sum(F.col(a) * F.col(outcome)).alias(f"xy_{i}"))
        for j in range(i, len(names)):
            aggs.append(F.sum(F.col(a) * F.col(names[j])).alias(f"xx_{i}_{j}"))
    return df.groupBy("heldout").agg(*aggs)


def _system(row, k: int):
    xx = np.zeros((k, k))
    xy = np.zeros(k)
    for i in range(k):
        xy[i] = row[f"xy_{i}"] or 0.0
        for j in range(i, k):
            xx[i, j] = xx[j, i] = row[f"xx_{i}_{j}"] or 0.0
    return xx, xy, float(row["yy"] or 0.0)


def nonnegative_least_squares(xx: np.ndarray, xy: np.ndarray) -> np.ndarray:
    """Exact minimiser of |Xw - y|^2 with w >= 0, from X'X and X'y, by trying every support."""
    k = len(xy)
    best, best_w = 0.0, np.zeros(k)  # w = 0 gives the objective y'y - 0
    for size in range(1, k + 1):
        for support in combinations(range(k), size):
            s = list(support)
            sol, *_ = np.linalg.lstsq(xx[np.ix_(s, s)], xy[s], rcond=None)
            if np.any(sol < 0):
                continue
            gain = 2 * sol @ xy[s] - sol @ xx[np.ix_(s, s)] @ sol  # reduction of the squared error
            if gain > best + 1e-12:
                best, best_w = gain, np.zeros(k)
                best_w[s] = sol
    return best_w


def _r2(w: np.ndarray, xx: np.ndarray, xy: np.ndarray, yy: float, n: int, y_sum: float) -> float | None:
    if n == 0:
        return None
    sse = yy - 2 * w @ xy + w @ xx @ w
    sst = yy - y_sum * y_sum / n
    return None if sst <= 0 else float(1 - sse / sst)


def learn_weights(features: DataFrame, outcome: DataFrame, model: ScoreModel = DEFAULT_MODEL,
                  heldout_share: float = 0.2) -> DataFrame:
    """Weights for ``model``'s features that best predict ``outcome`` (``cell, outcome``).

    Returns one row per feature: ``feature, weight, default_weight, heldout_r2,
    default_heldout_r2`` (the R^2 values repeat on every row).
    """
    names = list(dict.fromkeys(model.features))
    normed = sc.normalise(sc.score(features, model).select("cell", *names), names)
    norm_cols = [f"{f}_norm" for f in names]
    y = outcome.select("cell", F.col("outcome").cast("double").alias("__y"))
    y_range = y.agg(F.min("__y").alias("lo"), F.max("__y").alias("hi"))
    data = (
        normed.join(y, "cell")
        .crossJoin(F.broadcast(y_range))  # one row by construction
        .withColumn("__yn", F.when(F.col("hi") > F.col("lo"),
                                   (F.col("__y") - F.col("lo")) / (F.col("hi") - F.col("lo"))).otherwise(F.lit(0.0)))
        .withColumn("heldout", (F.pmod(F.xxhash64("cell"), F.lit(1000)) < int(heldout_share * 1000)))
    )
    sums = {r["heldout"]: r for r in _moments(data, norm_cols, "__yn").collect()}
    y_sums = {r["heldout"]: r["s"] for r in data.groupBy("heldout").agg(F.sum("__yn").alias("s")).collect()}
    k = len(names)
    fit = sums.get(False)
    if fit is None:
        raise ValueError("no cells to learn weights from")
    xx, xy, _ = _system(fit, k)
    w = nonnegative_least_squares(xx, xy)
    learned = w / w.sum() if w.sum() > 0 else w
    default = np.array([dict(model.weights)[f] for f in names])
    r2 = r2_default = None
    test = sums.get(True)
    if test is not None:
        txx, txy, tyy = _system(test, k)
        n, ys = int(test["n"]), float(y_sums.get(True) or 0.0)
        r2 = _r2(w, txx, txy, tyy, n, ys)
        # The fixed weights get their best scale on the fit cells, for a fair comparison.
        denom = default @ xx @ default
        scale = (default @ xy) / denom if denom > 0 else 0.0
        r2_default = _r2(max(scale, 0.0) * default, txx, txy, tyy, n, ys)
    spark = features.sparkSession
    rows = [(f, float(lw), float(dw), r2, r2_default) for f, lw, dw in zip(names, learned, default)]
    return spark.createDataFrame(
        rows, "feature STRING, weight DOUBLE, default_weight DOUBLE, heldout_r2 DOUBLE, default_heldout_r2 DOUBLE")
