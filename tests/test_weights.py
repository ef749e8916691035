"""Learned weights: exact non-negative fit on made-up cells, and a run on the data."""

from __future__ import annotations

import os

import numpy as np
import pytest

from hexscore.operators.weights import learn_weights, nonnegative_least_squares
from hexscore.plans import jobs
from hexscore.settings import DEFAULT_MODEL


def test_nnls_matches_known_solution():
    rng = np.random.default_rng(7)
    x = rng.random((200, 4))
    w = np.array([0.5, 0.0, 0.3, 0.2])
    y = x @ w
    got = nonnegative_least_squares(x.T @ x, x.T @ y)
    assert got == pytest.approx(w, abs=1e-9)
    # A negative true weight is clipped to zero.
    got = nonnegative_least_squares(x.T @ x, x.T @ (x @ np.array([1.0, -1.0, 0.0, 0.0])))
    assert got[1] == 0.0 and (got >= 0).all()


def test_learned_weights_recover_outcome(spark):
    # Made-up cells whose outcome is an exact mix of two features.
    names = DEFAULT_MODEL.features
    rng = np.random.default_rng(3)
    rows = []
    for cell in range(400):
        vals = rng.random(len(names))
        outcome = 0.7 * vals[names.index("mean_ntl")] + 0.3 * vals[names.index("banks")]
        rows.append((cell, *map(float, vals), float(outcome)))
    schema = "cell BIGINT, " + ", ".join(f"{f} DOUBLE" for f in names) + ", outcome DOUBLE"
    df = spark.createDataFrame(rows, schema)
    out = {r.feature: r for r in learn_weights(df.drop("outcome"), df.select("cell", "outcome")).collect()}
    assert sum(r.weight for r in out.values()) == pytest.approx(1.0)
    assert out["mean_ntl"].weight == pytest.approx(0.7, abs=0.02)
    assert out["banks"].weight == pytest.approx(0.3, abs=0.02)
    assert out["mean_ntl"].heldout_r2 > 0.99
    assert out["mean_ntl"].heldout_r2 >= out["mean_ntl"].default_heldout_r2


def test_learned_weights_on_data(spark, data_root):
    rows = jobs.score_weights_learned(spark, os.path.join(data_root, "sf0.01")).collect()
    assert {r.feature for r in rows} == set(DEFAULT_MODEL.features)
    assert all(r.weight >= 0 for r in rows)
