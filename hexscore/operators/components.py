"""Connected components of a large, sparse graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hexscore.session import ensure_checkpoint_dir


def smallest_connected(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node that it is connected with, for every node of ``edges``.

    ``edges`` has the columns ``src`` and ``dst`` in either or both directions; loops and repeats are
    harmless, and rows with a null end are left out. Each round first links the larger neighbours of a node to its smallest
    neighbour, then the node and its smaller neighbours to the smallest of them. The number of rounds
    grows with the logarithm of the longest path. Edges are checkpointed each round; a node with many
    neighbours is only ever aggregated and joined, not gathered.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    up, down = F.greatest("src", "dst").alias("node"), F.least("src", "dst").alias("to")
    links = edges.where("src IS NOT NULL AND dst IS NOT NULL AND src != dst").select(up, down).distinct().checkpoint()
    state = None
    while True:
        both = links.union(links.select("to", "node"))
        least = both.groupBy("node").agg(F.min("to").alias("least")).select("node", F.least("node", "least").alias("least"))
        links = both.join(least, "node").where("to > node").select(F.col("to").alias("node"), F.col("least").alias("to")).distinct()
        least = links.groupBy("node").agg(F.min("to").alias("least"))
        moved = links.join(least, "node").where("to > least").select(F.col("to").alias("node"), F.col("least").alias("to"))
        links = moved.union(least).distinct().checkpoint()
        last, state = state, links.agg(F.count("*"), F.sum(F.xxhash64("node", "to").cast("decimal(38,0)"))).first()
        if state == last:
            break
    roots = links.select(F.col("to").alias("node"), F.col("to").alias("component")).distinct()
    return links.select("node", F.col("to").alias("component")).union(roots)
