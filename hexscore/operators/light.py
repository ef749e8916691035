"""Night-light features per target cell."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hexscore.operators.rasters import light_pixels, light_tile_bounds, tiles_touching
from hexscore.operators.spatial import assign_cells, bucket_step

LIGHT_FEATURES = ["mean_ntl", "median_ntl", "max_ntl", "pixel_count"]


def target_light_pixels(tiles: DataFrame, target_zones: DataFrame, step: float | None = None) -> DataFrame:
    """Valid pixels of tiles near the targets, tagged with the target cell containing them."""
    if step is None:
        step = bucket_step(target_zones)
    near = tiles_touching(light_tile_bounds(tiles), target_zones, step)
    return assign_cells(light_pixels(near), target_zones, "lat", "lng", how="inner", step=step)


def light_features(pixels: DataFrame, targets: DataFrame, approximate: bool = False,
                   accuracy: int = 10000) -> DataFrame:
    """Per target: mean, median, max and count of valid pixels.

    The exact median keeps each cell's values in its aggregation buffer; a
    cell holds only the pixels its area covers (a few dozen at 500 m), so the
    buffer is bounded by geometry, not by data volume.  ``approximate`` uses
    a quantile sketch instead (rank error at most 1/accuracy of the count).
    """
    median = (
        F.percentile_approx("value", 0.5, accuracy) if approximate else F.median("value")
    ).cast("double")
    per_cell = pixels.groupBy("cell").agg(
        F.avg("value").alias("mean_ntl"),
        median.alias("median_ntl"),
        F.max("value").alias("max_ntl"),
        F.count(F.lit(1)).alias("pixel_count"),
    )
    return targets.select("cell").join(per_cell, "cell", "left").select(
        "cell", "mean_ntl", "median_ntl", "max_ntl",
        F.coalesce(F.col("pixel_count"), F.lit(0).cast("bigint")).alias("pixel_count"),
    )


def with_light(features: DataFrame, light: DataFrame) -> DataFrame:
    """Add (or replace) the four light columns of a feature table."""
    base = features.drop(*[c for c in LIGHT_FEATURES if c in features.columns])
    return base.join(light.select("cell", *LIGHT_FEATURES), "cell", "left")
