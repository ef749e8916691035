"""Planar geometry on (lng, lat) as Column expressions.

Polygons are rings of ``struct<lng, lat>`` vertices, not closed.  The
containment tests are unrolled to the largest ring in the data, so
they stay plain arithmetic inside whole-stage code generation instead of
interpreted higher-order functions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Vertices that the tests are unrolled to where the caller names no other number.
HEXAGON_VERTICES = 6


def ring_bounds(ring: Column) -> dict[str, Column]:
    lngs = F.transform(ring, lambda v: v["lng"])
    lats = F.transform(ring, lambda v: v["lat"])
    return {
        "min_lng": F.array_min(lngs),
        "max_lng": F.array_max(lngs),
        "min_lat": F.array_min(lats),
        "max_lat": F.array_max(lats),
    }


def edge_columns(ring: str, prefix: str = "e", max_vertices: int = HEXAGON_VERTICES) -> dict[str, Column]:
    """Edges of the ring in a column, as flat columns ``{prefix}{i}_x1 .. _y2``.

    Each edge is stored with its lower end first, so two polygons that share
    an edge evaluate the crossing test from identical inputs and a point on
    the shared edge is claimed by exactly one of them.  Missing edges are NULL.
    """
    out: dict[str, Column] = {}
    for i in range(max_vertices):
        a, b = f"get({ring}, {i})", f"get({ring}, IF({i + 1} < size({ring}), {i + 1}, 0))"
        for end, first, second in (("1", b, a), ("2", a, b)):
            for axis, name in (("x", "lng"), ("y", "lat")):
                out[f"{prefix}{i}_{axis}{end}"] = F.expr(f"IF({i} < size({ring}), IF({a}.lat > {b}.lat, {first}.{name}, {second}.{name}), NULL)")
    return out


def crossing_inside(px: str, py: str, prefix: str = "e", max_vertices: int = HEXAGON_VERTICES) -> str:
    """SQL for the even-odd ray test with half-open edges (each point of a tiling lands in one polygon)."""
    edge = "coalesce(CAST({e}_y1 <= {py} AND {e}_y2 > {py} AND {px} < {e}_x1 + try_divide(({e}_x2 - {e}_x1) * ({py} - {e}_y1), {e}_y2 - {e}_y1) AS INT), 0)"
    return "(" + " + ".join(["0", *(edge.format(e=f"{prefix}{i}", px=px, py=py) for i in range(max_vertices))]) + ") % 2 = 1"


def on_boundary(px: str, py: str, prefix: str = "e", max_vertices: int = HEXAGON_VERTICES) -> str:
    """SQL that is true when the point lies exactly on an edge (zero cross product within the edge's box)."""
    edge = ("coalesce(({e}_x2 - {e}_x1) * ({py} - {e}_y1) - ({e}_y2 - {e}_y1) * ({px} - {e}_x1) = 0D AND {px} >= least({e}_x1, {e}_x2)"
            " AND {px} <= greatest({e}_x1, {e}_x2) AND {py} >= {e}_y1 AND {py} <= {e}_y2, false)")
    return "(" + " OR ".join(["false", *(edge.format(e=f"{prefix}{i}", px=px, py=py) for i in range(max_vertices))]) + ")"


def strictly_inside(px: str, py: str, prefix: str = "e", max_vertices: int = HEXAGON_VERTICES) -> str:
    return f"{crossing_inside(px, py, prefix, max_vertices)} AND NOT {on_boundary(px, py, prefix, max_vertices)}"


def hex_basis(boundary: Column, center_lat: Column, center_lng: Column) -> dict[str, Column]:
    """Two neighbour steps of a hexagon: twice the offsets of two adjacent edge midpoints."""
    v0, v1, v2 = (F.get(boundary, F.lit(i)) for i in range(3))
    return {
        "ax": v0["lng"] + v1["lng"] - 2 * center_lng,
        "ay": v0["lat"] + v1["lat"] - 2 * center_lat,
        "bx": v1["lng"] + v2["lng"] - 2 * center_lng,
        "by": v1["lat"] + v2["lat"] - 2 * center_lat,
    }


def hex_steps(dx: Column, dy: Column, ax: Column, ay: Column, bx: Column, by: Column) -> Column:
    """Grid distance of a centre offset (dx, dy) in the hex basis (a, b).

    Solves d = u*a + v*b; a and b are neighbour steps 60 degrees apart, so the
    third step is b - a and the distance is (|u| + |v| + |u + v|) / 2.
    """
    det = ax * by - ay * bx
    u = F.round(F.try_divide(dx * by - dy * bx, det))
    v = F.round(F.try_divide(ax * dy - ay * dx, det))
    return ((F.abs(u) + F.abs(v) + F.abs(u + v)) / 2).cast("bigint")
