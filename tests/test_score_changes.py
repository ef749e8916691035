"""Score changes between two collections, against plain-Python scores of each one's features."""

import pytest

from hexscore.plans import jobs
from hexscore.settings import DEFAULT_MODEL

PLACE_FEATURES = ["restaurants", "hotels", "banks", "gas_stations", "avg_hotel_price"]


def scores(rows: dict[int, dict]) -> dict[int, float]:
    out = dict.fromkeys(rows, 0.0)
    for feature, weight in DEFAULT_MODEL.weights:
        values = {cell: float(row.get(feature) or 0) for cell, row in rows.items()}
        low, high = min(values.values()), max(values.values())
        for cell, x in values.items():
            out[cell] += 100 * weight * ((x - low) / (high - low) if high > low else float(x > 0))
    return out


@pytest.mark.parametrize("folder, run", [("sf0.01", "r00_full"), ("sf0.01", "r00_pilot"), ("odd", "r00_full")])
def test_scores_of_both_collections(spark, data_root, tmp_path, folder, run):
    path = f"{data_root}/{folder}"
    got = {r.cell: r for r in jobs.score_changes(spark, path, run, folder=str(tmp_path)).collect()}
    earlier = {r.cell: r.asDict() for r in jobs.feature_table(spark, path, run).collect()}
    listed = {r.cell: r for r in jobs.listing_place_features(spark, path, run).collect()}
    later = {cell: row | {f: listed[cell][f] for f in PLACE_FEATURES} for cell, row in earlier.items()}
    before, after = scores(earlier), scores(later)
    assert got and got.keys() == before.keys()
    for cell, row in got.items():
        assert (row.score_before, row.score_after) == pytest.approx((before[cell], after[cell]))
        assert row.change == pytest.approx(after[cell] - before[cell], abs=1e-9)
    assert before != after
    assert {r.cell: r.tier for r in jobs.cell_scores(spark, path, run).collect()} == {c: r.tier_before for c, r in got.items()}
    assert spark.read.parquet(f"{tmp_path}/listings").count() == spark.read.parquet(f"{tmp_path}/places").count() == len(got)
