"""Neighbourhoods, clusters, grid distances and report laws against brute force."""

from __future__ import annotations

import os
from collections import deque

import pytest

from hexscore.plans import jobs


def _adjacency(zones):
    """Zones sharing an edge (two common vertices), by comparing every pair of hexagons."""
    verts = {z.cell: {(round(v.lng, 9), round(v.lat, 9)) for v in z.boundary} for z in zones}
    cells = sorted(verts)
    adj = {c: set() for c in cells}
    for i, a in enumerate(cells):
        for b in cells[i + 1:]:
            if len(verts[a] & verts[b]) >= 2:
                adj[a].add(b)
                adj[b].add(a)
    return adj


@pytest.fixture(scope="module")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")


def test_neighbour_scores_and_clusters(spark, sf001):
    zones = spark.read.parquet(f"{sf001}/zones.parquet").collect()
    adj = _adjacency(zones)
    scores = {r.cell: r for r in jobs.cell_scores(spark, sf001).collect()}
    got = {r.cell: r for r in jobs.cell_neighbourhood_scores(spark, sf001).collect()}
    assert set(got) == set(scores)
    for cell, row in got.items():
        near = [scores[o].score for o in adj[cell] if o in scores]
        assert row.neighbours == len(near)
        if near:
            assert row.neighbour_score == pytest.approx(sum(near) / len(near))
        else:
            assert row.neighbour_score is None

    chosen = {c for c, r in scores.items() if r.tier in ("Exceptional", "High", "Moderate")}
    clusters = {r.cell: r for r in jobs.activity_clusters(spark, sf001).collect()}
    assert set(clusters) == chosen
    seen = set()
    for start in chosen:
        if start in seen:
            continue
        comp, todo = {start}, deque([start])
        while todo:
            for o in adj[todo.popleft()]:
                if o in chosen and o not in comp:
                    comp.add(o)
                    todo.append(o)
        seen |= comp
        for c in comp:
            assert clusters[c].cluster == min(comp) and clusters[c].size == len(comp)
            assert clusters[c].cluster_score == pytest.approx(sum(scores[x].score for x in comp) / len(comp))


def test_top_landing_distances(spark, sf001):
    zones = spark.read.parquet(f"{sf001}/zones.parquet").collect()
    adj = _adjacency(zones)

    def steps(a, b):
        dist, todo = {a: 0}, deque([a])
        while todo:
            x = todo.popleft()
            for o in adj[x]:
                if o not in dist:
                    dist[o] = dist[x] + 1
                    todo.append(o)
        return dist.get(b)

    landing = jobs.place_landing_cells(spark, sf001).collect()
    top = jobs.place_top_landing_cells(spark, sf001).collect()
    by_search = {}
    for r in landing:
        by_search.setdefault((r.search_cell, r.category_key), []).append(r)
    expected = set()
    for key, rows in by_search.items():
        rows.sort(key=lambda r: (-r.n, r.first_row, r.cell))
        for i, r in enumerate(rows[:5]):
            expected.add((*key, i + 1, r.cell, r.n, steps(key[0], r.cell), r.cell == key[0]))
    assert {tuple(r) for r in top} == expected


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_report_laws(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    if not os.path.isdir(path):
        pytest.skip(f"no {folder} data")
    for r in jobs.place_quality(spark, path).collect():
        assert r.total == r.missing + r.invalid + r.inside + r.outside
    for r in jobs.listing_quality(spark, path).collect():
        assert r.total == r.missing + r.invalid + r.inside + r.outside
    for r in jobs.duplicate_listings_report(spark, path).collect():
        assert r.rows == r.repeated_rows + r.dropped_by_name + r.dropped_by_code + r.kept


def test_feature_table_joins_branches(spark, sf001):
    table = {r.cell: r.asDict() for r in jobs.feature_table(spark, sf001).collect()}
    places = {r.cell: r.asDict() for r in jobs.place_features(spark, sf001).collect()}
    light = {r.cell: r.asDict() for r in jobs.light_features(spark, sf001).collect()}
    build = {r.cell: r.asDict() for r in jobs.building_features(spark, sf001).collect()}
    assert set(table) == set(places) == set(light) == set(build)
    for cell, row in table.items():
        merged = {**places[cell], **light[cell], **build[cell]}
        for k, v in row.items():
            if k in ("mean_ntl", "avg_hotel_price") and merged[k] is None:
                assert v == 0.0
            else:
                assert v == merged[k], k


def test_targets_ingest_refuses_bad_file(spark, sf001):
    from hexscore.operators.targets import TargetFileError
    with pytest.raises(TargetFileError):
        jobs.targets_ingest(spark, sf001, run="r00_retry")
    assert jobs.targets_ingest(spark, sf001, run="r00_pilot").count() == 5


def test_stages_and_exports(spark, sf001):
    scores = {r.cell: (r.score, r.tier) for r in jobs.cell_scores(spark, sf001).collect()}
    assert {r.cell: (r.score, r.tier) for r in jobs.rescore_stage(spark, sf001).collect()} == scores
    run = jobs.activity_score_run(spark, sf001).collect()
    assert {r.cell: (r.score, r.tier) for r in run} == scores
    export = jobs.economic_export(spark, sf001).collect()
    assert [r.score for r in export] == sorted((s for s, _ in scores.values()), reverse=True)
    pop = {r.cell: r.population for r in jobs.population_by_cell(spark, sf001).collect()}
    assert {r.cell: r.population for r in run} == pop
