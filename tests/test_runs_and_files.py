"""Runs from files, repeated runs, long error lists, and clusters of any length."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from hexscore.operators.components import smallest_connected
from hexscore.operators.scoring import normalise
from hexscore.operators.targets import TargetFileError, require_valid
from hexscore.plans import jobs, stages
from hexscore.session import scratch_dir
from hexscore.sources.tables import Tables, read_table
from hexscore.streaming import listings as sl


def test_long_chains_are_one_component(spark):
    ids = list(range(300))
    random.Random(1).shuffle(ids)
    edges = [*zip(ids, ids[1:]), (1000, 1001), (1002, 1001), (1000, 1000), (7, None)]
    got = dict(smallest_connected(spark.createDataFrame(edges, "src long, dst long")).collect())
    assert got == {**dict.fromkeys(range(300), 0), 1000: 1000, 1001: 1000, 1002: 1000}
    assert smallest_connected(spark.createDataFrame([], "src long, dst long")).count() == 0


def test_every_bad_line_is_listed(spark):
    problems = spark.createDataFrame([(i, f"bad{i}", "invalid") for i in range(25)], "line_no long, value string, problem string")
    with pytest.raises(TargetFileError) as error:
        require_valid(problems, "made up")
    assert all(f"'bad{i}'" in str(error.value) for i in range(25))


def test_columns_named_like_ranges_stay(spark):
    df = spark.createDataFrame([("r", 1.0, 5), ("r", 3.0, 6)], "run string, hotels double, hi_fi_shops int")
    for by in (None, ["run"]):
        out = normalise(df, ["hotels"], by)
        assert out.columns == ["run", "hotels", "hi_fi_shops", "hotels_norm"] and out.agg(F.sum("hotels_norm")).first()[0] == 1


def test_table_folders_are_found_at_a_uri(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "zonelike"))
    assert read_table(spark, f"file://{tmp_path}", "zonelike").count() == 3


def test_publishing_again_replaces_both_layers(spark, data_root, tmp_path):
    folder = f"{data_root}/sf0.001"
    (tmp_path / "notes.txt").write_text("stays")
    full = jobs.map_layers_publish(spark, folder, "r00_full", str(tmp_path)).count()
    layers = jobs.map_layers_publish(spark, folder, "r00_pilot", str(tmp_path))
    targets = jobs.targets_read(spark, folder, "r00_pilot").count()
    assert layers.count() == 2 * targets <= full
    assert (tmp_path / "notes.txt").read_text() == "stays"


def test_reports_cover_every_target(spark, data_root):
    folder = f"{data_root}/sf0.01"
    scores = {r.cell: r for r in jobs.cell_scores(spark, folder).collect()}
    report = sorted(jobs.area_report(spark, folder).collect(), key=lambda r: r["rank"])
    assert [r.cell for r in report] == sorted(scores, key=lambda c: (-scores[c].score, c))
    best = {}
    for r in jobs.score_contributions(spark, folder).collect():
        if r.points > 0:
            best[r.cell] = min(best.get(r.cell, (0, "")), (-r.points, r.feature))
    assert all(r.top_feature == best.get(r.cell, (0, None))[1] for r in report)
    gaps = {r.cell: r for r in jobs.source_gaps(spark, folder).collect()}
    counted = {r.cell: r.building_count for r in jobs.building_features(spark, folder).collect()}
    assert gaps.keys() == scores.keys() and all(gaps[c].building_rows >= n for c, n in counted.items())


def test_a_replayed_batch_counts_once(spark, data_root):
    """A batch that stopped between the place log and the counts runs again."""
    folder, store = f"{data_root}/sf0.001", scratch_dir(spark, "replay")
    inputs = stages.Inputs(Tables(spark, folder), "r00_full")
    listings = scratch_dir(spark, "replay-input")
    inputs.tables.listings().write.parquet(listings)
    stream = lambda: spark.readStream.schema(inputs.tables.listings().schema).parquet(listings)
    sl.start_listing_cleaner(stream(), store, scratch_dir(spark, "first")).awaitTermination()
    sl.start_listing_cleaner(stream(), store, scratch_dir(spark, "second"), zones=inputs.zones, step=inputs.step).awaitTermination()
    want = jobs.listing_place_features(spark, folder)
    got = sl.place_features_now(spark, store, inputs.targets, [c for c in want.columns if c not in ("cell", "avg_hotel_price")])
    assert sorted(map(tuple, got.select(*want.columns).collect())) == sorted(map(tuple, want.collect()))
