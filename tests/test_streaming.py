"""Streaming jobs: arrival in several batches, late rows, and a restart, equal the batch jobs."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq

from hexscore.plans import jobs, stages
from hexscore.sources.tables import Tables
from hexscore.streaming import buildings as sb
from hexscore.streaming import listings as sl
from hexscore.streaming.sources import stream_table
from tests.conftest import as_bag


def _split(src: str, folder: str, parts: int, order: str | None = None, descending: bool = False) -> list[str]:
    """Write the table at ``src`` as ``parts`` files (optionally sorted so small keys arrive last)."""
    table = pq.read_table(src)
    if order:
        table = table.sort_by([(order, "descending" if descending else "ascending")])
    size = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * size, size), path)
        paths.append(path)
    return paths


def test_listing_stream_with_late_rows_and_restart(spark, data_root):
    src = os.path.join(data_root, "sf0.01")
    work = tempfile.mkdtemp(prefix="hexscore-stream-")
    staged, live = os.path.join(work, "staged"), os.path.join(work, "listings")
    os.makedirs(staged)
    os.makedirs(live)
    # Largest seq first, so rows that win deduplication arrive in later batches.
    files = _split(f"{src}/listings.parquet", staged, 4, order="seq", descending=True)
    store, ckpt = os.path.join(work, "store"), os.path.join(work, "ckpt")
    for f in files[:2]:
        os.link(f, os.path.join(live, os.path.basename(f)))
    sl.start_listing_cleaner(stream_table(spark, work, "listings", files_per_batch=1), store, ckpt).awaitTermination()
    for f in files[2:]:
        os.link(f, os.path.join(live, os.path.basename(f)))
    # A new query on the same checkpoint: resumes after the committed batches.
    sl.start_listing_cleaner(stream_table(spark, work, "listings", files_per_batch=1), store, ckpt).awaitTermination()
    got = sl.cleaned_places(spark, store).collect()
    assert as_bag(got) == as_bag(jobs.listings_clean(spark, src).collect())


def test_building_stream_restart(spark, data_root):
    src = os.path.join(data_root, "sf0.01")
    work = tempfile.mkdtemp(prefix="hexscore-stream-")
    staged, live = os.path.join(work, "staged"), os.path.join(work, "buildings")
    os.makedirs(staged)
    os.makedirs(live)
    files = _split(f"{src}/buildings.parquet", staged, 3)
    inputs = stages.Inputs(Tables(spark, src), "r00_full")
    sums, ckpt = os.path.join(work, "sums"), os.path.join(work, "ckpt")
    for i, f in enumerate(files):
        os.link(f, os.path.join(live, os.path.basename(f)))
        sb.start_building_sums(stream_table(spark, work, "buildings", files_per_batch=1), inputs.target_zones,
                               sums, ckpt, step=inputs.step).awaitTermination()
    got = sb.building_features_now(spark, sums, inputs.targets).collect()
    assert as_bag(got) == as_bag(jobs.building_features(spark, src).collect())
