"""Building features kept current while building rows arrive in chunks.

The stream keeps one running partial sum per cell (count, large count and
the confidence total as a decimal) in Spark's state store; the checkpoint
folder records which input files were consumed and the state after each
batch, so a restarted query neither loses nor repeats rows.  Every batch
writes the current sums as a new version of a stage table; rounding happens
only when the final features are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from hexscore.operators import buildings as bld
from hexscore.sources import files


def start_building_sums(
    stream: DataFrame,
    target_zones: DataFrame,
    sums_table: str,
    checkpoint: str,
    boxes=None,
    step: float | None = None,
    available_now: bool = True,
):
    """Start the streaming query that maintains per-target building sums in ``sums_table``."""
    kept = bld.buildings_in_targets(stream, target_zones, boxes=boxes, step=step)
    sums = bld.building_sums(kept)

    def publish(batch: DataFrame, batch_id: int) -> None:
        files.write_stage(batch, sums_table)

    writer = (
        sums.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def building_features_now(spark, sums_table: str, targets: DataFrame) -> DataFrame:
    """Per-target building features from the latest published sums (zeros before any batch)."""
    if files.latest_version(spark, sums_table) is None:
        empty = targets.select("cell").limit(0).selectExpr(
            "cell", "CAST(0 AS BIGINT) AS n", "CAST(0 AS BIGINT) AS large", "CAST(0 AS DECIMAL(38,12)) AS conf_sum")
        return bld.finish_building_features(targets, empty)
    return bld.finish_building_features(targets, files.read_stage(spark, sums_table))
