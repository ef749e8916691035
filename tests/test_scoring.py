"""Scoring: normalisation edge cases, summation order, tiers and score laws."""

from __future__ import annotations

import os

import pytest

from hexscore.operators import scoring as sc
from hexscore.plans import jobs
from hexscore.settings import DEFAULT_MODEL, ScoreModel

FEATURES = DEFAULT_MODEL.features


def _table(spark, rows):
    schema = "cell BIGINT, " + ", ".join(f"{f} DOUBLE" for f in FEATURES)
    return spark.createDataFrame(rows, schema)


def test_lone_cell_without_hotel_price_is_high(spark):
    # One target whose every feature is positive except a missing hotel price.
    row = [1] + [None if f == "avg_hotel_price" else 3.0 for f in FEATURES]
    out = sc.score(_table(spark, [row])).first()
    assert out.score == 84.99999999999999
    assert out.tier == "High"
    assert out.avg_hotel_price_norm == 0.0 and out.mean_ntl_norm == 1.0


def test_constant_zero_column_normalises_to_zero(spark):
    rows = [[c] + [0.0 if f == "banks" else float(c) for f in FEATURES] for c in (1, 2, 3)]
    out = {r.cell: r for r in sc.score(_table(spark, rows)).collect()}
    assert all(out[c].banks_norm == 0.0 for c in out)
    assert out[1].mean_ntl_norm == 0.0 and out[3].mean_ntl_norm == 1.0


def test_nan_and_null_features_count_as_zero(spark):
    rows = [[1] + [float("nan")] * len(FEATURES), [2] + [None] * len(FEATURES), [3] + [1.0] * len(FEATURES)]
    out = {r.cell: r for r in sc.score(_table(spark, rows)).collect()}
    assert out[1].score == 0.0 and out[2].score == 0.0
    assert out[3].score == pytest.approx(100.0)


@pytest.mark.parametrize("value,tier", [
    (85.0, "Exceptional"), (84.999, "High"), (70.0, "High"), (55.0, "Moderate"), (40.0, "Emerging"),
    (39.99, "Low"), (None, "Unknown"), (float("nan"), "Unknown"),
])
def test_tier_bounds(spark, value, tier):
    df = spark.createDataFrame([(value,)], "score DOUBLE")
    assert df.select(sc.tier(df.score).alias("t")).first().t == tier


def test_weights_are_added_in_model_order(spark):
    rows = [[1] + [1.0] * len(FEATURES), [2] + [0.0] * len(FEATURES)]
    top = {r.cell: r.score_raw for r in sc.score(_table(spark, rows)).collect()}
    total = 0.0
    for _, w in DEFAULT_MODEL.weights:
        total += 1.0 * w
    assert top[1] == total


def test_scores_on_data(spark, data_root):
    path = os.path.join(data_root, "sf0.01")
    scores = jobs.cell_scores(spark, path).collect()
    targets = jobs.targets_read(spark, path).count()
    assert len(scores) == targets == len({r.cell for r in scores})
    assert all(0.0 <= r.score <= 100.0 for r in scores)
    tiers = jobs.tier_counts(spark, path).collect()
    assert sum(r.cells for r in tiers) == targets
    default = {r.cell: (r.score, r.tier) for r in jobs.score_with_weights(
        spark, path, weights=DEFAULT_MODEL.weights, bounds=[b for _, b in DEFAULT_MODEL.tiers]).collect()}
    assert default == {r.cell: (r.score, r.tier) for r in scores}
    by_run = {r.cell: (r.score, r.tier) for r in jobs.scores_by_run(spark, path).collect()
              if r.run_name == "r00_full"}
    assert by_run == default


def test_top_and_contributions(spark, data_root):
    path = os.path.join(data_root, "sf0.01")
    scores = sorted(jobs.cell_scores(spark, path).collect(), key=lambda r: (-r.score, r.cell))
    top = jobs.scores_top(spark, path).collect()
    assert [(r.rank, r.cell) for r in sorted(top, key=lambda r: r.rank)] == [
        (i + 1, r.cell) for i, r in enumerate(scores[:10])]
    points = {}
    for r in jobs.score_contributions(spark, path).collect():
        points[r.cell] = points.get(r.cell, 0.0) + r.points
    for r in scores:
        assert points[r.cell] == pytest.approx(r.score, abs=1e-9)


def test_sensitivity_matches_rescoring(spark, data_root):
    path = os.path.join(data_root, "sf0.01")
    features = jobs.feature_table(spark, path)
    got = {(r.cell, r.feature): (r.score_without, r.rank_without) for r in jobs.score_sensitivity(spark, path).collect()}
    for f in FEATURES:
        scores = {r.cell: r.score for r in sc.score(features, DEFAULT_MODEL.without(f)).collect()}
        for cell, s in scores.items():
            rank = 1 + sum(1 for other in scores.values() if other > s)
            assert got[(cell, f)][0] == pytest.approx(s, abs=1e-9)
            assert got[(cell, f)][1] == rank


def test_model_validation():
    with pytest.raises(ValueError):
        ScoreModel.with_bounds([("mean_ntl", 1.0)], [1, 2, 3, 4])
