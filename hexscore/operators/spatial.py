"""Point-to-zone assignment and zone adjacency as equi joins.

A bare point-in-polygon join is a nested loop.  Instead both sides get
coarse square buckets: a point falls in one bucket, a zone is listed under
every bucket its bounding box touches.  The equi join on the bucket pairs
each point with the few zones near it, and the exact polygon test runs as a
join condition.  With a bucket at least as large as a zone, a zone covers at
most four buckets and a bucket meets only a handful of zones, whatever the
data volume.

The zone side is broadcast when a count shows it is small enough, so the
point table is neither shuffled nor skewed by a dense cell; beyond that
bound the join shuffles on the bucket and adaptive execution splits hot
buckets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hexscore.functions.geometry import (
    crossing_inside,
    edge_columns,
    hex_basis,
    hex_steps,
    ring_bounds,
    strictly_inside,
)
from hexscore.session import broadcast_if_small

_E = "__z_e"


def bucket_step(zones: DataFrame) -> float:
    """Bucket edge in degrees: the largest zone extent (one small aggregate)."""
    b = ring_bounds(F.col("boundary"))
    row = zones.agg(F.max(F.greatest(b["max_lat"] - b["min_lat"], b["max_lng"] - b["min_lng"])).alias("s")).first()
    return float(row.s) if row and row.s else 1.0


def largest_ring(zones: DataFrame) -> int:
    """Vertices of the largest boundary, to which the polygon tests are unrolled."""
    return zones.agg(F.max(F.size("boundary"))).first()[0] or 0


def zone_buckets(zones: DataFrame, step: float, vertices: int, cell_out: str = "cell", keep: tuple[str, ...] = ()) -> DataFrame:
    """Zones listed under every bucket their box touches, with flat edge columns."""
    b = ring_bounds(F.col("boundary"))
    z = zones.select(
        F.col("cell").alias(cell_out),
        *keep,
        F.col("boundary").alias("__ring"),
        F.floor(b["min_lng"] / step).alias("__bx0"), F.floor(b["max_lng"] / step).alias("__bx1"),
        F.floor(b["min_lat"] / step).alias("__by0"), F.floor(b["max_lat"] / step).alias("__by1"),
    )
    z = z.withColumns(edge_columns("__ring", _E, vertices))
    z = z.withColumn("__zbx", F.explode(F.sequence("__bx0", "__bx1")))
    z = z.withColumn("__zby", F.explode(F.sequence("__by0", "__by1")))
    return z.drop("__ring", "__bx0", "__bx1", "__by0", "__by1")


def assign_cells(
    points: DataFrame,
    zones: DataFrame,
    lat: str = "lat",
    lng: str = "lng",
    cell_out: str = "cell",
    how: str = "left",
    strict: bool = False,
    step: float | None = None,
    keep_zone: tuple[str, ...] = (),
) -> DataFrame:
    """Add the zone containing each point as ``cell_out``.

    ``how='left'`` keeps points outside every zone with a NULL cell;
    ``how='inner'`` drops them.  The default test is half-open, so a point on
    an edge shared by two hexagons goes to exactly one of them; ``strict``
    instead leaves points on a boundary out of every zone.
    """
    if step is None:
        step = bucket_step(zones)
    vertices = largest_ring(zones)
    zb = broadcast_if_small(zone_buckets(zones, step, vertices, cell_out, keep_zone))
    pts = points.withColumns({
        "__pbx": F.floor(F.col(lng) / step), "__pby": F.floor(F.col(lat) / step),
        "__px": F.col(lng), "__py": F.col(lat),
    })
    test = (strictly_inside if strict else crossing_inside)("__px", "__py", _E, vertices)
    cond = (F.col("__pbx") == F.col("__zbx")) & (F.col("__pby") == F.col("__zby")) & F.expr(test)
    joined = pts.join(zb, cond, how)
    drop = ["__pbx", "__pby", "__px", "__py", "__zbx", "__zby"] + [c for c in zb.columns if c.startswith(_E)]
    return joined.drop(*drop)


def with_grid_distance(df: DataFrame, zones: DataFrame, a: str, b: str, out: str = "distance") -> DataFrame:
    """Grid steps between the zones ``a`` and ``b`` (0 when equal), from their centres.

    The basis is read from zone ``a``'s own hexagon, so the grid may be
    stretched in degrees.  NULL when either zone is unknown.
    """
    za = zones.select(
        F.col("cell").alias("__ca"), F.col("center_lat").alias("__la"), F.col("center_lng").alias("__ga"),
        *[v.alias("__" + k) for k, v in hex_basis(F.col("boundary"), F.col("center_lat"), F.col("center_lng")).items()],
    )
    zb = zones.select(F.col("cell").alias("__cb"), F.col("center_lat").alias("__lb"), F.col("center_lng").alias("__gb"))
    j = (
        df.join(broadcast_if_small(za), F.col(a) == F.col("__ca"), "left")
        .join(broadcast_if_small(zb), F.col(b) == F.col("__cb"), "left")
    )
    dist = F.when(
        F.col(a) == F.col(b), F.lit(0).cast("bigint")
    ).otherwise(
        hex_steps(F.col("__gb") - F.col("__ga"), F.col("__lb") - F.col("__la"),
                  F.col("__ax"), F.col("__ay"), F.col("__bx"), F.col("__by"))
    )
    j = j.withColumn(out, dist)
    return j.drop(*[c for c in j.columns if c.startswith("__")])


def adjacent_pairs(zones: DataFrame, step: float | None = None) -> DataFrame:
    """Pairs ``(cell, other)`` of distinct zones one grid step apart (both orders).

    Candidates come from a bucket join on centres (each centre is listed in the
    3 x 3 buckets around it), then the grid distance decides.  Each zone has a
    bounded number of candidates, so no group emits all of its pairs.
    """
    if step is None:
        step = bucket_step(zones)
    basis = hex_basis(F.col("boundary"), F.col("center_lat"), F.col("center_lng"))
    a = zones.select(
        F.col("cell"), F.col("center_lat").alias("__la"), F.col("center_lng").alias("__ga"),
        *[v.alias("__" + k) for k, v in basis.items()],
        F.floor(F.col("center_lng") / step).alias("__kx"), F.floor(F.col("center_lat") / step).alias("__ky"),
    )
    offsets = F.array(F.lit(-1), F.lit(0), F.lit(1))
    b = (
        zones.select(
            F.col("cell").alias("other"), F.col("center_lat").alias("__lb"), F.col("center_lng").alias("__gb"),
            F.floor(F.col("center_lng") / step).alias("__cx"), F.floor(F.col("center_lat") / step).alias("__cy"),
        )
        .withColumn("__dx", F.explode(offsets))
        .withColumn("__dy", F.explode(offsets))
        .select("other", "__lb", "__gb", (F.col("__cx") + F.col("__dx")).alias("__nx"),
                (F.col("__cy") + F.col("__dy")).alias("__ny"))
    )
    j = a.join(broadcast_if_small(b), (F.col("__kx") == F.col("__nx")) & (F.col("__ky") == F.col("__ny")))
    dist = hex_steps(
        F.col("__gb") - F.col("__ga"), F.col("__lb") - F.col("__la"),
        F.col("__ax"), F.col("__ay"), F.col("__bx"), F.col("__by"),
    )
    return j.filter((F.col("cell") != F.col("other")) & (dist == 1)).select("cell", "other")
