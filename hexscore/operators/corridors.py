"""Growth of ridership between pairs of target cells."""

from __future__ import annotations

from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hexscore.operators.spatial import assign_cells


def growth_corridors(rides: DataFrame, target_zones: DataFrame, day: date, days: int, step: float | None = None) -> DataFrame:
    """Rides between each two targets in the ``days`` before ``day`` and in those from it on (UTC).

    Returns ``cell_a`` (the smaller), ``cell_b``, ``rides_before``, ``rides_after`` and ``change``. The direction of a
    ride doesn't matter, and repeated rows count once. A ride without one of its points, within one cell
    or with an end outside the targets links nothing.
    """
    start = datetime.combine(day, time(), timezone.utc)
    boarded, span = F.col("boarded_at"), timedelta(days)
    rides = rides.where((boarded >= F.lit(start - span)) & (boarded < F.lit(start + span)))
    ends = assign_cells(rides, target_zones, "board_lat", "board_lng", "cell_from", how="inner", step=step)
    ends = assign_cells(ends, target_zones, "alight_lat", "alight_lng", "cell_to", how="inner", step=step).where("cell_from != cell_to")
    once = ends.select(
        F.least("cell_from", "cell_to").alias("cell_a"), F.greatest("cell_from", "cell_to").alias("cell_b"), "ride_id", (boarded >= F.lit(start)).alias("after")).distinct()
    counts = once.groupBy("cell_a", "cell_b").agg(F.count_if(~F.col("after")).alias("rides_before"), F.count_if("after").alias("rides_after"))
    return counts.withColumn("change", F.col("rides_after") - F.col("rides_before"))
