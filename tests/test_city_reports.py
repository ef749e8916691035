"""City targets, city comparison and corridors against plain-Python models of their inputs."""

from __future__ import annotations

from collections import defaultdict
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from hexscore.operators.corridors import growth_corridors
from hexscore.operators.neighbourhood import grown
from hexscore.operators.spatial import adjacent_pairs
from hexscore.operators.targets import targets_of_runs
from hexscore.plans import jobs
from hexscore.sources.tables import Tables
from tests.conftest import as_bag
from tests.test_places_by_value import Model


def test_a_city_grows_over_dense_zones_only(spark, data_root, tmp_path):
    data = f"{data_root}/sf0.01"
    zones = Tables(spark, data).zones()
    near = defaultdict(set)
    for a, b in adjacent_pairs(zones).collect():
        near[a].add(b)
    cells = sorted(r.cell for r in zones.select("cell").collect())
    people = {c: (i * 7919) % 10 for i, c in enumerate(cells)}  # made up
    for least, given in ((4, set(cells[:2])), (0, {cells[5]}), (10, {cells[0], cells[9]})):
        want, edge = set(given), set(given)
        while edge:
            edge = {b for a in edge for b in near[a] if people[b] >= least} - want
            want |= edge
        table = spark.createDataFrame([(c, people[c], c in given) for c in cells], "cell long, population int, given boolean")
        assert {r.cell for r in grown(table, zones, table.population >= least).collect()} == want
    file = str(tmp_path / "targets.csv")
    city = {r.cell: r for r in jobs.city_targets(spark, data, file=file).collect()}
    assert {c for c, r in city.items() if r.given} == {r.cell for r in jobs.targets_read(spark, data, "r00_pilot").collect()}
    with open(file) as f:
        assert f.read().split() == ["h3", *sorted(r.h3 for r in city.values())]


def test_corridors(spark, data_root):
    data = f"{data_root}/sf0.01"
    model = Model(spark, data, "r00_full")
    day, days = datetime(2026, 4, 2, tzinfo=timezone.utc), 20
    t = Tables(spark, data)
    rides = t.read("rides").selectExpr("*", "CAST(boarded_at AS long) AS second")
    want = defaultdict(lambda: (set(), set()))
    for r in rides.collect():
        after = timedelta(seconds=r.second - day.timestamp())
        if None in (r.board_lat, r.board_lng, r.alight_lat, r.alight_lng) or not -timedelta(days) <= after < timedelta(days):
            continue
        a, b = sorted((model.cell(r.board_lat, r.board_lng) or 0, model.cell(r.alight_lat, r.alight_lng) or 0))
        if a != b and {a, b} <= model.targets:
            want[a, b][after >= timedelta(0)].add(r.ride_id)
    zones = t.zones().where(F.col("cell").isin(list(model.targets)))
    got = growth_corridors(rides.unionAll(rides), zones, day.date(), days)
    assert len(want) > 20 and as_bag(got.collect()) == as_bag((*pair, len(b), len(a), len(a) - len(b)) for pair, (b, a) in want.items())


def test_cities_share_one_scale(spark, data_root):
    """With one valid run, the comparison sums up that run's own scores."""
    data = f"{data_root}/sf0.01"
    t = Tables(spark, data)
    assert {r.run_name for r in targets_of_runs(t.target_list(), t.zones(), "_full").collect()} == {"r00_full"}
    scores = jobs.cell_scores(spark, data).collect()
    active = {r.cell for r in scores if r.tier in ("Moderate", "High", "Exceptional")}
    people = sum(r.population for r in jobs.population_by_cell(spark, data).collect() if r.cell in active)
    want = [("r00_full", len(scores), sum(r.score for r in scores) / len(scores), len(active), float(people))]
    assert as_bag(jobs.city_comparison(spark, data).collect()) == as_bag(want)
