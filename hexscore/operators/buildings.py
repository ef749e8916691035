"""Building footprints: confidence filter, cell assignment and per-cell features."""

from __future__ import annotations

import math
from functools import reduce
from operator import and_, or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hexscore.operators.spatial import assign_cells
from hexscore.settings import LARGE_AREA, MIN_CONFIDENCE
from hexscore.sources.building_store import SQUARE

BUILDING_FEATURES = ["building_count", "large_buildings", "large_buildings_pct", "avg_building_confidence"]


def confident(buildings: DataFrame, min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """Rows with ``confidence >= min_confidence``; NULL and NaN drop out."""
    c = F.col("confidence")
    return buildings.filter(c.isNotNull() & ~F.isnan(c) & (c >= F.lit(float(min_confidence))))


def within_boxes(points: DataFrame, boxes, lat: str = "latitude", lng: str = "longitude") -> DataFrame:
    """Literal range filters (pushed into the scan); a box is (min_lat, max_lat, min_lng, max_lng).

    Of points stored by place, only the folders of squares that meet a box are opened.
    """
    def inside(box) -> F.Column:
        axes = [(lat, box[0], box[1]), (lng, box[2], box[3])]
        axes += [(c, math.floor(low), math.floor(high)) for c, (_, low, high) in zip(SQUARE, list(axes)) if c in points.columns]
        return reduce(and_, (F.col(c).between(low, high) for c, low, high in axes))

    return points.filter(reduce(or_, map(inside, boxes)))


def building_cells(buildings: DataFrame, zones: DataFrame) -> DataFrame:
    """Number of building rows per containing zone (NULL cell: outside every zone)."""
    cells = assign_cells(buildings.select("latitude", "longitude"), zones, "latitude", "longitude")
    return cells.groupBy("cell").agg(F.count(F.lit(1)).alias("points"))


def buildings_in_targets(
    buildings: DataFrame,
    target_zones: DataFrame,
    min_confidence: float = MIN_CONFIDENCE,
    boxes=None,
    step: float | None = None,
) -> DataFrame:
    """Confident buildings inside a target hexagon, tagged with its cell.

    ``boxes`` (optional) prune the scan first; every target must lie in one.
    """
    b = confident(buildings, min_confidence)
    if boxes is not None:
        b = within_boxes(b, boxes)
    kept = assign_cells(b, target_zones, "latitude", "longitude", how="inner", step=step)
    return kept.select("cell", "latitude", "longitude", "area_in_meters", "confidence")


def all_in_targets(buildings: DataFrame, target_zones: DataFrame, boxes=None, step: float | None = None) -> DataFrame:
    """The target cell of every building row in one, whatever its confidence."""
    b = buildings if boxes is None else within_boxes(buildings, boxes)
    b = b.select("latitude", "longitude")
    return assign_cells(b, target_zones, "latitude", "longitude", how="inner", step=step).select("cell")


def building_sums(kept: DataFrame, large_area: float = LARGE_AREA) -> DataFrame:
    """Partial sums per cell, combined map-side before the shuffle.

    Confidence is summed as a decimal so the total, and the rounded mean, do
    not depend on how rows are split over tasks or stream batches.
    """
    return kept.groupBy("cell").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("area_in_meters") >= F.lit(float(large_area))).alias("large"),
        F.sum(F.col("confidence").cast("decimal(38,12)")).alias("conf_sum"),
    )


def finish_building_features(targets: DataFrame, sums: DataFrame) -> DataFrame:
    """One row per target from partial sums; rounding only here."""
    n = F.coalesce(F.col("n"), F.lit(0).cast("bigint"))
    large = F.coalesce(F.col("large"), F.lit(0).cast("bigint"))
    pct = F.when(n > 0, F.bround(F.lit(100.0) * large / n, 2)).otherwise(F.lit(0.0))
    mean = F.when(n > 0, F.bround(F.col("conf_sum").cast("double") / n, 4)).otherwise(F.lit(0.0))
    return (
        targets.select("cell")
        .join(sums, "cell", "left")
        .select(
            "cell",
            n.alias("building_count"),
            large.alias("large_buildings"),
            pct.alias("large_buildings_pct"),
            mean.alias("avg_building_confidence"),
        )
    )


def building_features(kept: DataFrame, targets: DataFrame, large_area: float = LARGE_AREA) -> DataFrame:
    """Per target: count, large count, large share (2 dp) and mean confidence (4 dp)."""
    return finish_building_features(targets, building_sums(kept, large_area))
