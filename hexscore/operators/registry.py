"""One table of real places from all collections.

Neighbouring searches find the same place again, and its code may be short, full or in lower case. The code
is written out in full, and places of equal code, category and name are one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hexscore.functions.pluscode import with_code_centre
from hexscore.functions.text import listing_code_text
from hexscore.operators import places as pl
from hexscore.operators.listings import listing_names
from hexscore.operators.spatial import assign_cells
from hexscore.session import broadcast_if_small


def name_key(name: F.Column) -> F.Column:
    """Lower-case name with single spaces and none at the ends, so that spellings of one name meet."""
    return F.trim(F.regexp_replace(F.lower(name), r"\s+", " "))


def place_registry(places: DataFrame, listings: DataFrame, zones: DataFrame) -> DataFrame:
    """Every place once: ``code, category_key, name_key, cell, searches``.

    ``code`` is the full location code of at most ten digits, and ``cell`` the zone in which the centre of its area
    lies, null outside all zones. ``searches`` counts the cells from which the place was found. Rows without a valid
    code are left out, and so are searches from cells that are no zones.
    """
    columns = ["search_cell", "category_key", "name", "plus_code"]
    known = broadcast_if_small(zones.select(F.col("cell").alias("search_cell")))
    listed = listing_names(listings).join(known, "search_cell", "left_semi").withColumn("plus_code", listing_code_text(F.col("code_text")))
    found = pl.places_read(places, zones).select(columns).unionByName(listed.select(columns))
    coded = pl.geocode(found, zones, full_code="code")
    # Counting distinct cells combines in every task first, so a place that many searches find is no hot key.
    once = coded.groupBy("code", "category_key", name_key(F.col("name")).alias("name_key")).agg(F.count_distinct("search_cell").alias("searches"))
    return assign_cells(with_code_centre(once, "code"), zones).select("code", "category_key", "name_key", "cell", "searches")
