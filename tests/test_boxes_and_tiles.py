"""Pruning boxes for targets far apart, and raster tiles that overlap."""

from __future__ import annotations

import random

from hexscore.operators.buildings import within_boxes
from hexscore.operators.rasters import light_overlaps
from hexscore.operators.targets import pruning_boxes

ZONES = "center_lat double, center_lng double, boundary array<struct<lng double, lat double>>"


def hexagon(lat: float, lng: float) -> tuple:
    return lat, lng, [(lng + x / 100, lat + y / 100) for x, y in ((0, 1), (1, 0.5), (1, -0.5), (0, -1), (-1, -0.5), (-1, 0.5))]


def test_cities_far_apart_have_boxes_of_their_own(spark, tmp_path):
    near, far = [(5.5, 3.4), (6.99, 3.98), (7.01, 4.02)], [(52.5, 13.4)]
    boxes = pruning_boxes(spark.createDataFrame([hexagon(*p) for p in near + far], ZONES))
    assert [tuple(round(x, 9) for x in b) for b in boxes] == [(5.45, 5.55, 3.35, 3.45), (6.94, 7.06, 3.93, 4.07), (52.45, 52.55, 13.35, 13.45)]
    assert pruning_boxes(spark.createDataFrame([], ZONES)) is None
    points = [(5.5, 3.4), (30.0, 8.0), (52.5, 13.4), (5.5, 13.4)]
    spark.createDataFrame(points, "latitude double, longitude double").write.parquet(str(tmp_path / "points"))
    kept = within_boxes(spark.read.parquet(str(tmp_path / "points")), boxes)
    assert sorted(map(tuple, kept.collect())) == [(5.5, 3.4), (52.5, 13.4)]
    plan = kept._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [Or(" in plan


def test_many_cities_share_boxes(spark):
    rng = random.Random(3)
    places = [(rng.uniform(-60, 60), rng.uniform(-170, 170)) for _ in range(300)]
    boxes = pruning_boxes(spark.createDataFrame([hexagon(*p) for p in places], ZONES), most=10)
    assert 0 < len(boxes) <= 10
    assert all(any(b[0] < lat < b[1] and b[2] < lng < b[3] for b in boxes) for lat, lng in places)
    assert not any(a is not b and a[0] <= b[1] and b[0] <= a[1] and a[2] <= b[3] and b[2] <= a[3] for a in boxes for b in boxes)


def test_overlapping_light_tiles(spark):
    rng = random.Random(6)
    axis = lambda start, n, step=1.0: [start + i * step for i in range(n)]
    tiles = [(i, axis(4 * (i // 5), 4), axis(4 * (i % 5), 4)) for i in range(25)]  # a proper tiling
    assert light_overlaps(spark.createDataFrame(tiles, "tile_id long, lats array<double>, lngs array<double>")).count() == 0
    tiles += [(100, axis(0.5, 4), axis(0, 4))]  # between the rows of others
    tiles += [(200 + i, axis(rng.randint(0, 30), rng.randint(1, 6)), axis(rng.randint(15, 60), rng.randint(1, 6))) for i in range(40)]
    tiles += [(300 + i, *tiles[7][1:]) for i in range(5)] + [(-1, [3.0], [3.0, 50.0]), (400, [], [1.0])]
    first = {}
    for i, lats, lngs in tiles:
        for point in ((a, b) for a in lats for b in lngs):
            first[point] = min(first.get(point, i), i)
    want = {i for i, lats, lngs in tiles if any(first[a, b] < i for a in lats for b in lngs)}
    got = light_overlaps(spark.createDataFrame(tiles, "tile_id long, lats array<double>, lngs array<double>")).collect()
    assert len(got) == len(want) and {r.tile_id for r in got} == want and 0 in want and 100 not in want
