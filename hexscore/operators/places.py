"""Place files: reading, geocoding, locating and per-cell place features.

A place file holds the results of one map search: ``<category>_<cell>.csv``
with ``name, plus_code, hotel_price``.  Each place is geocoded from its
location code (short codes are completed near the centre of the searched
cell) and counted only when it lands in the cell it was searched from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hexscore.functions.pluscode import with_code_kind, with_decoded
from hexscore.functions.text import category_key, parse_price
from hexscore.operators.spatial import assign_cells, with_grid_distance
from hexscore.session import broadcast_if_small
from hexscore.settings import STANDARD_CATEGORY_KEYS

_FILE_NAME = r"^(.*)_([^_]*)\.csv$"


def place_files(places: DataFrame) -> DataFrame:
    """Category and cell-id text taken from each row's file name."""
    return places.withColumns({
        "category": F.regexp_extract("file_name", _FILE_NAME, 1),
        "file_cell": F.regexp_extract("file_name", _FILE_NAME, 2),
    })


def places_read(places: DataFrame, targets: DataFrame) -> DataFrame:
    """Rows of the targets' place files: ``search_cell, category_key, row_no, name, plus_code, hotel_price``.

    Files of cells outside the target set are left out.
    """
    t = targets.select(F.col("cell").alias("search_cell"), F.col("h3").alias("file_cell"))
    return (
        place_files(places)
        .join(broadcast_if_small(t), "file_cell")
        .select(
            "search_cell",
            category_key(F.col("category")).alias("category_key"),
            "row_no", "name", "plus_code", "hotel_price",
        )
    )


def plus_code_parse(places: DataFrame) -> DataFrame:
    """Token and kind of every place row's code: ``file_name, row_no, token, kind``."""
    return with_code_kind(places.select("file_name", "row_no", "plus_code"), "plus_code").select(
        "file_name", "row_no", "token", "kind"
    )


def geocode(rows: DataFrame, zones: DataFrame, code: str = "plus_code", full_code: str | None = None) -> DataFrame:
    """Add ``kind, lat, lng``: codes decoded, short ones recovered near the searched cell's centre.

    If ``full_code`` names a column, it gets the code as written in full instead of the point, and rows without a
    valid code are left out.
    """
    centres = zones.select(
        F.col("cell").alias("__ref_cell"), F.col("center_lat").alias("__ref_lat"), F.col("center_lng").alias("__ref_lng")
    )
    with_kind = with_code_kind(rows, code, token="__token", kind="kind")
    if full_code:
        with_kind = with_kind.where(F.col("kind").isin("full", "short"))
    with_ref = with_kind.join(broadcast_if_small(centres), F.col("search_cell") == F.col("__ref_cell"), "left")
    decoded = with_decoded(with_ref, "__token", "kind", "__ref_lat", "__ref_lng", "lat", "lng", full_code)
    return decoded.drop("__token", "__ref_cell", "__ref_lat", "__ref_lng")


def locate(rows: DataFrame, zones: DataFrame, step: float | None = None) -> DataFrame:
    """Geocode, then add the containing ``cell`` and a ``status``.

    status is 'missing' or 'invalid' from the code kind, else 'inside' when
    the point lies in the searched cell and 'outside' otherwise (also when it
    lies in no zone).
    """
    g = geocode(rows, zones)
    located = assign_cells(g, zones, "lat", "lng", cell_out="cell", step=step)
    status = (
        F.when(F.col("kind").isin("missing", "invalid"), F.col("kind"))
        .when(F.col("cell") == F.col("search_cell"), F.lit("inside"))
        .otherwise(F.lit("outside"))
    )
    return located.withColumn("status", status)


def file_categories(places: DataFrame, targets: DataFrame) -> list[str]:
    """Category columns for the targets' place files: the standard four, then other keys by name.

    Only file names are read (a handful of distinct values is collected).
    """
    files = places.select("file_name").distinct()
    read = places_read(files.withColumns({c: F.lit(None) for c in ("row_no", "name", "plus_code", "hotel_price")}),
                       targets)
    return category_columns([r[0] for r in read.select("category_key").distinct().collect()])


def category_columns(keys: list[str]) -> list[str]:
    """Standard category columns first, then any other keys in name order."""
    extra = sorted({k for k in keys if k is not None and k not in STANDARD_CATEGORY_KEYS})
    return list(STANDARD_CATEGORY_KEYS) + extra


def discover_categories(rows: DataFrame, col: str = "category_key") -> list[str]:
    """Category keys present (a handful of values, collected to size the output)."""
    return category_columns([r[0] for r in rows.select(col).distinct().collect()])


def place_counts(
    located: DataFrame,
    targets: DataFrame,
    categories: list[str],
    price: F.Column,
) -> DataFrame:
    """Per target: inside counts per category and the mean hotel price.

    ``price`` is the hotel price column (double, NULL when absent).  The
    aggregation is partial per task before the shuffle, so a dense cell does
    not land whole in one task.
    """
    inside = located.filter(F.col("status") == "inside").withColumn("__price", price)
    aggs = [F.count_if(F.col("category_key") == k).alias(k) for k in categories]
    aggs.append(F.avg(F.when(F.col("category_key") == "hotels", F.col("__price"))).alias("avg_hotel_price"))
    per_cell = inside.groupBy(F.col("search_cell").alias("cell")).agg(*aggs)
    return (
        targets.select("cell")
        .join(per_cell, "cell", "left")
        .select(
            "cell",
            *[F.coalesce(F.col(k), F.lit(0).cast("bigint")).alias(k) for k in categories],
            F.col("avg_hotel_price").cast("double").alias("avg_hotel_price"),
        )
    )


def place_features(located: DataFrame, targets: DataFrame, categories: list[str] | None = None) -> DataFrame:
    """In-cell counts per category and mean hotel price, one row per target."""
    if categories is None:
        categories = discover_categories(located)
    return place_counts(located, targets, categories, parse_price(F.col("hotel_price")))


def quality_report(located: DataFrame) -> DataFrame:
    """Per (search_cell, category_key): total and counts per status."""
    s = F.col("status")
    return located.groupBy("search_cell", "category_key").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(s == "missing").alias("missing"),
        F.count_if(s == "invalid").alias("invalid"),
        F.count_if(s == "inside").alias("inside"),
        F.count_if(s == "outside").alias("outside"),
    )


def landing_cells(located: DataFrame, order: str = "row_no") -> DataFrame:
    """Where decoded places fell: ``search_cell, category_key, cell, n, first_row``."""
    return (
        located.filter(F.col("status").isin("inside", "outside") & F.col("cell").isNotNull())
        .groupBy("search_cell", "category_key", "cell")
        .agg(F.count(F.lit(1)).alias("n"), F.min(order).alias("first_row"))
    )


def top_landing_cells(landing: DataFrame, zones: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most frequent landing cells per search, with grid distance.

    Ties go to the smaller first row, then the smaller cell.  The filter on
    ``row_number`` becomes a per-task group limit before the shuffle.
    """
    w = Window.partitionBy("search_cell", "category_key").orderBy(
        F.col("n").desc(), F.col("first_row").asc(), F.col("cell").asc()
    )
    top = landing.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    with_d = with_grid_distance(top, zones, "search_cell", "cell", "distance")
    return with_d.select(
        "search_cell", "category_key", F.col("rank").cast("int").alias("rank"), "cell", "n", "distance",
        (F.col("cell") == F.col("search_cell")).alias("is_target"),
    )


def category_coverage(read: DataFrame) -> DataFrame:
    """Per (search_cell, category_key) with a file: row count and whether it is a standard category."""
    return read.groupBy("search_cell", "category_key").agg(F.count(F.lit(1)).alias("rows")).withColumn(
        "standard", F.col("category_key").isin(*STANDARD_CATEGORY_KEYS)
    )
