"""Scores seen together with their neighbours: neighbourhood means and clusters.

Two cells are neighbours when their hexagons share an edge, which on a
regular grid means their centres are one grid step apart.  Neighbour pairs
come from :func:`adjacent_pairs` (a bucket equi join, never all pairs).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hexscore.operators.components import smallest_connected
from hexscore.operators.spatial import adjacent_pairs

# Tiers a cell must reach to join an activity cluster, by default.
CLUSTER_TIERS = ("Exceptional", "High", "Moderate")


def neighbour_scores(scores: DataFrame, target_zones: DataFrame) -> DataFrame:
    """Per scored cell: its score, the number of target neighbours and their mean score."""
    pairs = adjacent_pairs(target_zones)
    other = scores.select(F.col("cell").alias("other"), F.col("score").alias("__other_score"))
    per_cell = pairs.join(other, "other").groupBy("cell").agg(
        F.count(F.lit(1)).alias("neighbours"), F.avg("__other_score").alias("neighbour_score")
    )
    return scores.select("cell", "score").join(per_cell, "cell", "left").select(
        "cell", "score",
        F.coalesce(F.col("neighbours"), F.lit(0).cast("bigint")).alias("neighbours"),
        "neighbour_score",
    )


def activity_clusters(scores: DataFrame, target_zones: DataFrame, tiers=CLUSTER_TIERS) -> DataFrame:
    """Contiguous groups of well-scoring cells: ``cell, cluster, size, cluster_score``.

    ``cluster`` is the smallest cell id of the cluster; isolated cells form
    clusters of size one.
    """
    chosen = scores.filter(F.col("tier").isin(*tiers)).select("cell", "score")
    zones = target_zones.join(chosen.select("cell"), "cell", "left_semi")
    edges = adjacent_pairs(zones).select(F.col("cell").alias("src"), F.col("other").alias("dst"))
    linked = smallest_connected(edges).withColumnRenamed("node", "cell")
    with_comp = chosen.join(linked, "cell", "left").withColumn("component", F.coalesce("component", "cell"))
    stats = with_comp.groupBy("component").agg(
        F.count(F.lit(1)).alias("size"), F.avg("score").alias("cluster_score")
    )
    return with_comp.join(stats, "component").select(
        "cell", F.col("component").alias("cluster"), "size", "cluster_score"
    )


def grown(cells: DataFrame, zones: DataFrame, wanted: F.Column) -> DataFrame:
    """The rows of ``cells`` that are ``given``, and the wanted ones that they reach over shared edges.

    A way leads over given and wanted cells only.
    """
    nodes = cells.where(F.col("given") | wanted)
    edges = adjacent_pairs(zones.join(nodes.select("cell"), "cell", "left_semi")).select(F.col("cell").alias("src"), F.col("other").alias("dst"))
    parts = nodes.join(smallest_connected(edges).withColumnRenamed("node", "cell"), "cell", "left").withColumn("component", F.coalesce("component", "cell"))
    return parts.join(parts.where("given").select("component").distinct(), "component", "left_semi").drop("component")
