"""Scores against rides: counts and ranks as plain Python finds them."""

from hexscore.operators.spatial import assign_cells
from hexscore.plans import jobs
from hexscore.sources.tables import Tables


def test_rides_and_ranks(spark, data_root):
    folder = f"{data_root}/sf0.01"
    rows = jobs.underserved_areas(spark, folder).collect()
    t, seen = Tables(spark, folder), set()
    for end in ("board", "alight"):
        points = t.read("rides").selectExpr("ride_id", f"{end}_lat AS lat", f"{end}_lng AS lng")
        seen |= {(r.cell, r.ride_id) for r in assign_cells(points, t.zones(), how="inner").collect()}
    cells = [cell for cell, _ in seen]
    assert rows and any(r.rides for r in rows)
    for r in rows:
        assert r.rides == cells.count(r.cell)
        assert r.score_rank == 1 + sum(o.score > r.score for o in rows)
        assert r.ride_rank == 1 + sum(o.rides > r.rides for o in rows)
        assert r.gap == r.ride_rank - r.score_rank
