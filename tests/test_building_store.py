"""The building store: all rows, narrow files, and no file opened that lies far from the targets."""

from __future__ import annotations

import random

import pyarrow.parquet as pq

from hexscore.operators.buildings import within_boxes
from hexscore.plans import jobs
from hexscore.sources.building_store import read_building_store, write_building_store
from tests.conftest import as_bag

COLUMNS = "latitude double, longitude double, name string"


def test_far_files_are_not_opened(spark, tmp_path):
    rows = [(6.5, 3.4, "near"), (-6.01, -0.001, "south"), (6.5, 3.4, "near"), (52.5, 13.4, "far"), (None, 1.0, "nowhere")]
    folder = write_building_store(spark.createDataFrame(rows, COLUMNS), str(tmp_path / "store"))
    stored = read_building_store(spark, str(tmp_path / "store"))
    assert as_bag(stored.select("latitude", "longitude", "name").collect()) == as_bag(rows)
    for file in (tmp_path / "store").glob("*/lat_degree=52/*/*.parquet"):
        file.write_bytes(b"no Parquet: made up, to fail if it is read")
    found = within_boxes(read_building_store(spark, folder), [(6.0, 7.0, 3.0, 4.0), (-6.1, -6.0, -0.1, 0.1)])
    assert sorted(r.name for r in found.collect()) == ["near", "near", "south"]


def test_files_of_a_dense_square_are_narrow(spark, tmp_path):
    rng = random.Random(2)
    rows = [(6 + rng.random() / 10, 3 + rng.random() / 10, "x") for _ in range(8000)]
    write_building_store(spark.createDataFrame(rows, COLUMNS), str(tmp_path / "store"), rows_a_file=500)
    files = [pq.read_table(f, columns=["latitude", "longitude"], partitioning=None) for f in (tmp_path / "store").rglob("*.parquet")]
    assert len(files) > 10 and sum(map(len, files)) == 8000
    areas = [(max(f[0].to_pylist()) - min(f[0].to_pylist())) * (max(f[1].to_pylist()) - min(f[1].to_pylist())) for f in files]
    assert sum(areas) < 3 * 0.01  # files drawn at random would cover the whole square each


def test_features_from_the_store(spark, data_root):
    data = f"{data_root}/sf0.01"
    assert as_bag(jobs.building_store_features(spark, data).collect()) == as_bag(jobs.building_features(spark, data).collect())
