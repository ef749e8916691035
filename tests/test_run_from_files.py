"""The user's own CSV files: columns by name, split files, and fields with commas, quotes and line breaks."""

from __future__ import annotations

import gzip

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException

from hexscore.operators.targets import TargetFileError
from hexscore.plans import jobs
from hexscore.sources.tables import Tables

COLUMNS = {"latitude": "double", "confidence": "double"}


def test_run_from_files(spark, data_root, tmp_path):
    """Made-up places and buildings in a pilot's cells, in files of several forms."""
    data = f"{data_root}/sf0.001"
    zones = {r.cell: r for r in Tables(spark, data).zones().collect()}
    cells = [zones[r.cell] for r in jobs.targets_read(spark, data, "r00_pilot").collect()][:3]
    a, b, c = cells
    (tmp_path / "targets.csv").write_text(f'note,h3\nx," {a.h3.upper()} "\ny,{b.h3}\n,\nz,{c.h3}\nagain,{a.h3}\n')
    places, buildings = tmp_path / "places", tmp_path / "buildings"
    places.mkdir()
    buildings.mkdir()
    (places / f"hotels_{a.h3}.csv").write_text('hotel_price,name\n"1,500",Inn\n')  # no codes: nothing is inside
    (places / f"banks_{b.h3}.csv").write_text("")
    row = lambda z, area, conf: f"{conf},{area},{z.center_lng},{z.center_lat}\n"
    (buildings / "1.csv").write_text("confidence,area_in_meters,longitude,latitude\n" + row(a, 300, 0.77) + row(a, 20, 0.9) + row(a, 20, 0.5))
    (buildings / "2.csv").write_text(f"latitude,longitude,area_in_meters,confidence,geometry\n{b.center_lat},{b.center_lng},10,0.8,\"POLYGON((1 2,\n3 4))\"\n")
    run = lambda: jobs.score_run_from_files(spark, data, str(tmp_path / "targets.csv"), str(places), str(buildings))
    got = {r.cell: r for r in run().collect()}
    assert {i: (r.building_count, r.large_buildings, r.avg_building_confidence, r.hotels) for i, r in got.items()} == {
        a.cell: (2, 1, 0.835, 0), b.cell: (1, 0, 0.8, 0), c.cell: (0, 0, 0.0, 0)}
    (tmp_path / "targets.csv").write_text(f"h3\n{a.h3}\nnonsense\n")
    with pytest.raises(TargetFileError, match="nonsense"):
        run()
    (tmp_path / "targets.csv").unlink()
    with pytest.raises((AnalysisException, Py4JJavaError)):
        run()
