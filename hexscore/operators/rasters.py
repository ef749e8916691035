"""Raster tiles: pixel explosion, validity filters, pruning and tile checks.

Rasters are stored as tiles (one row per tile, samples row-major).  A tile
is exploded to pixel rows only after a cheap semi join has shown that its
box can touch a target; the explode itself is a generator inside the scan
stage, so pixels are never shuffled before they are assigned to cells.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hexscore.functions.geometry import ring_bounds
from hexscore.session import broadcast_if_small

# Radiance at or above this is a sensor flag, not a measurement.
RADIANCE_FLAG = 65535.0


# ------------------------------------------------------------------ light

def light_tile_bounds(tiles: DataFrame) -> DataFrame:
    return tiles.withColumns({
        "__min_lat": F.array_min("lats"), "__max_lat": F.array_max("lats"),
        "__min_lng": F.array_min("lngs"), "__max_lng": F.array_max("lngs"),
    })


def light_pixels(tiles: DataFrame) -> DataFrame:
    """Valid radiance pixels: ``tile_id, r, c, lat, lng, value``.

    Pixel (r, c) lies at (lats[r], lngs[c]).  Kept when the value is a
    number, differs from the fill value, lies within [valid_min, valid_max]
    (each only if given), and always 0 <= value < 65535.
    """
    px = tiles.select(
        "tile_id", "lats", "lngs", "fill_value", "valid_min", "valid_max",
        F.posexplode("samples").alias("__pos", "value"),
    )
    width = F.size("lngs")
    px = px.withColumns({
        "r": F.floor(F.col("__pos") / width).cast("int"),
        "c": F.pmod(F.col("__pos"), width).cast("int"),
    })
    px = px.withColumns({"lat": F.get("lats", F.col("r")), "lng": F.get("lngs", F.col("c"))})
    v = F.col("value")
    keep = (
        v.isNotNull() & ~F.isnan(v)
        & F.col("lat").isNotNull() & F.col("lng").isNotNull()
        & (F.col("fill_value").isNull() | (v != F.col("fill_value")))
        & (F.col("valid_min").isNull() | (v >= F.col("valid_min")))
        & (F.col("valid_max").isNull() | (v <= F.col("valid_max")))
        & (v >= 0.0) & (v < RADIANCE_FLAG)
    )
    return px.filter(keep).select("tile_id", "r", "c", "lat", "lng", "value")


# ------------------------------------------------------------------ population

def population_tile_bounds(tiles: DataFrame) -> DataFrame:
    g = F.col("geo")
    return tiles.withColumns({
        "__max_lat": g["y0"] - F.col("row0") * g["sy"],
        "__min_lat": g["y0"] - (F.col("row0") + F.col("height")) * g["sy"],
        "__min_lng": g["x0"] + F.col("col0") * g["sx"],
        "__max_lng": g["x0"] + (F.col("col0") + F.col("width")) * g["sx"],
    })


def population_pixels(tiles: DataFrame) -> DataFrame:
    """Valid population pixels with centres: ``source_file, row, col, lat, lng, value``.

    Kept when the value is a number, differs from the nodata value (if any)
    and is positive.
    """
    px = tiles.select(
        "source_file", "row0", "col0", "height", "width", "geo", "nodata",
        F.posexplode("samples").alias("__pos", "value"),
    )
    w = F.col("width")
    px = px.filter(F.col("__pos") < F.col("height") * w).withColumns({
        "row": (F.col("row0") + F.floor(F.col("__pos") / w)).cast("int"),
        "col": (F.col("col0") + F.pmod(F.col("__pos"), w)).cast("int"),
    })
    g = F.col("geo")
    px = px.withColumns({
        "lat": g["y0"] - (F.col("row") + 0.5) * g["sy"],
        "lng": g["x0"] + (F.col("col") + 0.5) * g["sx"],
    })
    v = F.col("value")
    keep = v.isNotNull() & ~F.isnan(v) & (F.col("nodata").isNull() | (v != F.col("nodata"))) & (v > 0.0)
    return px.filter(keep).select("source_file", "row", "col", "lat", "lng", "value")


# ------------------------------------------------------------------ pruning

def tiles_touching(tiles_with_bounds: DataFrame, zones: DataFrame, step: float) -> DataFrame:
    """Tiles whose box meets the box of at least one zone (semi join on coarse buckets)."""
    zb = ring_bounds(F.col("boundary"))
    z = zones.select(
        F.explode(F.sequence(F.floor(zb["min_lng"] / step), F.floor(zb["max_lng"] / step))).alias("__bx"),
        zb["min_lat"].alias("__a"), zb["max_lat"].alias("__b"),
    ).select("__bx", F.explode(F.sequence(F.floor(F.col("__a") / step), F.floor(F.col("__b") / step))).alias("__by"))
    z = z.distinct()
    t = tiles_with_bounds.withColumn(
        "__bx", F.explode(F.sequence(F.floor(F.col("__min_lng") / step), F.floor(F.col("__max_lng") / step)))
    ).withColumn(
        "__by", F.explode(F.sequence(F.floor(F.col("__min_lat") / step), F.floor(F.col("__max_lat") / step)))
    )
    hit = t.join(broadcast_if_small(z), ["__bx", "__by"], "left_semi").select("tile_id").distinct()
    # The ids go to the tiles, so that no tile is shuffled with its samples.
    out = tiles_with_bounds.join(broadcast_if_small(hit), "tile_id", "left_semi")
    return out.drop(*[c for c in out.columns if c.startswith("__")])


# ------------------------------------------------------------------ checks

def _shape_problems(tiles: DataFrame, kind: str, expected: F.Column) -> DataFrame:
    got = F.size("samples")
    return tiles.filter(got != expected).select(
        F.lit(kind).alias("kind"), F.lit("shape").alias("problem"), "tile_id",
        F.format_string("%d samples, expected %d", got, expected).alias("detail"),
    )


def light_overlaps(tiles: DataFrame) -> DataFrame:
    """Light tiles giving a pixel coordinate that a tile with a smaller id also gives.

    Two tiles share a pixel if they share a latitude and a longitude, so only their axes are compared, never
    pixels. Tiles of equal axes are counted as one first. Others meet in squares as large as the largest tile, of which
    each touches at most four.
    """
    places = light_tile_bounds(tiles.select("tile_id", "lats", "lngs").where("size(lats) > 0 AND size(lngs) > 0")).groupBy(
        "lats", "lngs").agg(F.min("tile_id").alias("first"), *(F.first(f"__{m}_{a}").alias(f"{m}_{a}") for m in ("min", "max") for a in ("lat", "lng")))
    side = places.agg(F.max(F.greatest(F.col("max_lat") - F.col("min_lat"), F.col("max_lng") - F.col("min_lng")))).first()[0] or 1.0
    squares = places
    for axis in ("lat", "lng"):
        squares = squares.withColumn(f"square_{axis}", F.explode(F.sequence(F.floor(F.col(f"min_{axis}") / side), F.floor(F.col(f"max_{axis}") / side))))
    a, b = squares.alias("a"), squares.alias("b")
    shared = a.join(b, F.expr(
        "a.square_lat = b.square_lat AND a.square_lng = b.square_lng AND b.first < a.first AND arrays_overlap(a.lats, b.lats) AND arrays_overlap(a.lngs, b.lngs)"))
    earlier = shared.groupBy(F.col("a.first").alias("first")).agg(F.min("b.first").alias("other"))
    owners = places.join(earlier, "first", "left").select("lats", "lngs", F.coalesce("other", "first").alias("other"))
    return tiles.join(owners, ["lats", "lngs"]).where("tile_id > other").select(
        F.lit("light").alias("kind"), F.lit("overlap").alias("problem"), "tile_id", F.format_string("pixel coordinates also in tile %d", "other").alias("detail"))


def population_overlaps(tiles: DataFrame, block: int = 128) -> DataFrame:
    """Population tiles covering a file position that a tile with a smaller id covers.

    Tiles are rectangles of file positions.  Each is listed under the
    ``block`` x ``block`` squares it touches; pairs are formed only within a
    square (a handful of tiles in a proper tiling) and tested for overlap.
    """
    rect = tiles.select(
        "tile_id", "source_file", "row0", "col0",
        (F.col("row0") + F.col("height")).alias("row1"), (F.col("col0") + F.col("width")).alias("col1"),
    ).filter((F.col("height") > 0) & (F.col("width") > 0))
    sq = rect.withColumn(
        "__br", F.explode(F.sequence(F.floor(F.col("row0") / block), F.floor((F.col("row1") - 1) / block)))
    ).withColumn(
        "__bc", F.explode(F.sequence(F.floor(F.col("col0") / block), F.floor((F.col("col1") - 1) / block)))
    )
    a = sq.alias("a")
    b = sq.alias("b")
    pairs = a.join(
        b,
        (F.col("a.source_file") == F.col("b.source_file")) & (F.col("a.__br") == F.col("b.__br"))
        & (F.col("a.__bc") == F.col("b.__bc")) & (F.col("b.tile_id") < F.col("a.tile_id"))
        & (F.col("a.row0") < F.col("b.row1")) & (F.col("b.row0") < F.col("a.row1"))
        & (F.col("a.col0") < F.col("b.col1")) & (F.col("b.col0") < F.col("a.col1")),
    )
    return pairs.groupBy(F.col("a.tile_id").alias("tile_id")).agg(F.min("b.tile_id").alias("__other")).select(
        F.lit("population").alias("kind"), F.lit("overlap").alias("problem"), "tile_id",
        F.format_string("file positions also in tile %d", F.col("__other")).alias("detail"),
    )


def raster_tile_check(light_tiles: DataFrame, population_tiles: DataFrame) -> DataFrame:
    """Malformed tiles and pixels covered twice: ``kind, problem, tile_id, detail``."""
    return (
        _shape_problems(light_tiles, "light", F.size("lats") * F.size("lngs"))
        .unionByName(_shape_problems(population_tiles, "population", F.col("height") * F.col("width")))
        .unionByName(light_overlaps(light_tiles))
        .unionByName(population_overlaps(population_tiles))
    )


class RasterTileError(ValueError):
    """Raster tiles are malformed or overlap; raster stages must not run."""


def require_clean_tiles(problems: DataFrame) -> None:
    rows = problems.orderBy("kind", "tile_id").collect()
    if rows:
        listed = "; ".join(f"{r.kind} tile {r.tile_id}: {r.problem} ({r.detail})" for r in rows)
        raise RasterTileError(f"raster tiles are not usable: {listed}")
