"""Order statistics within groups that may be very large.

A window partitioned by a search sends the whole search to one task; one
search can hold a large share of all rows.  These helpers split the ordering
column into fixed-size blocks: work inside a block is a window over at most
``block`` distinct values, and work across blocks runs on one row per block.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Width of an ordering block (in units of the ordering column).
BLOCK = 1 << 16


def dense_rank_within(df: DataFrame, keys: list[str], order: str, out: str = "rank", block: int = BLOCK) -> DataFrame:
    """1-based dense rank of ``order`` within ``keys`` (equal values share a rank).

    ``df`` must hold integral ``order`` values.  Equivalent to
    ``dense_rank().over(partitionBy(keys).orderBy(order))`` without a
    per-group partition.
    """
    blk = "__blk"
    vals = df.select(*keys, order).distinct().withColumn(blk, F.floor(F.col(order) / block))
    in_block = vals.withColumn(
        "__r", F.row_number().over(Window.partitionBy(*keys, blk).orderBy(order))
    )
    per_block = vals.groupBy(*keys, blk).agg(F.count(F.lit(1)).alias("__n"))
    before = per_block.withColumn(
        "__before",
        F.coalesce(
            F.sum("__n").over(Window.partitionBy(*keys).orderBy(blk).rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).drop("__n")
    ranks = in_block.join(before, [*keys, blk]).select(*keys, order, (F.col("__before") + F.col("__r")).alias(out))
    return df.join(ranks, [*keys, order], "left")


def max_before(df: DataFrame, keys: list[str], order: str, value: str, out: str, block: int = BLOCK) -> DataFrame:
    """Largest ``value`` among rows of the same ``keys`` with a strictly smaller ``order``.

    NULL for rows without such a row.  Equivalent to a running maximum over
    ``rangeBetween(unboundedPreceding, -1)`` without a per-group partition.
    """
    blk = "__blk"
    # Maximum per distinct order value, then running maximum inside each block.
    per_value = (
        df.groupBy(*keys, order).agg(F.max(value).alias("__vmax"))
        .withColumn(blk, F.floor(F.col(order) / block))
    )
    in_block = per_value.withColumn(
        "__inb",
        F.max("__vmax").over(Window.partitionBy(*keys, blk).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)),
    )
    per_block = per_value.groupBy(*keys, blk).agg(F.max("__vmax").alias("__bmax"))
    prev_blocks = per_block.withColumn(
        "__prev",
        F.max("__bmax").over(Window.partitionBy(*keys).orderBy(blk).rowsBetween(Window.unboundedPreceding, -1)),
    ).drop("__bmax")
    running = in_block.join(prev_blocks, [*keys, blk]).select(
        *keys, order, F.greatest(F.col("__inb"), F.col("__prev")).alias(out)
    )
    return df.join(running, [*keys, order], "left")
