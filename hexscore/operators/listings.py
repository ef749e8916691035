"""Scraped map listings: naming, code and price extraction, and deduplication.

A search is one (search_cell, category).  ``seq`` is the arrival order of a
listing within its search; rows with equal (search_cell, category, seq) are
copies of one listing.  Raw listings are read and shuffled once, to blocks of
consecutive ``seq`` values of a search, so a search holding a large share of
all rows is never gathered into one task.  Both deduplication steps then keep,
per key, the listing with the smallest ``seq``; they are aggregations (``min``
over a struct led by ``seq``), which combine partially in every task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hexscore.functions.text import category_key, hotel_price, listing_code_text, place_name
from hexscore.operators.ordering import BLOCK

SEARCH = ["search_cell", "category"]


def distinct_listings(listings: DataFrame) -> DataFrame:
    """One row per (search_cell, category, seq)."""
    return listings.dropDuplicates(["search_cell", "category", "seq"])


def listing_names(listings: DataFrame, columns: tuple[str, ...] = ("label", "code_text", "price_texts"), block: int = BLOCK) -> DataFrame:
    """``search_cell, category, seq, name, category_key`` for every distinct listing, with ``columns`` of the input.

    An empty label becomes 'Place N', N being the listing's 1-based position
    among the distinct seq values of its search. ``rows`` counts the copies.
    """
    # A struct is never null, so the join below adds no filter to one side only, and both sides read one shuffle.
    key = F.struct(*SEARCH, F.floor(F.col("seq") / block).alias("block"))
    dealt = listings.select(key.alias("__block"), "seq", *columns).repartition("__block")
    distinct = dealt.groupBy("__block", "seq").agg(F.min(F.struct(*columns)).alias("__row"), F.count(F.lit(1)).alias("rows"))
    # Counting the rows themselves, not 1, reads the columns that the other side reads.
    sizes = distinct.groupBy("__block").agg(F.count("__row").alias("__size"))
    earlier = Window.partitionBy(*(f"__block.{c}" for c in SEARCH)).orderBy("__block.block").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select("__block", F.sum("__size").over(earlier).alias("__before")).where("__before > 0")
    position = F.row_number().over(Window.partitionBy("__block").orderBy("seq"))
    placed = distinct.withColumn("__at", position).join(before, "__block", "left")
    name = place_name(F.col("__row.label"), F.col("__at") + F.coalesce("__before", F.lit(0)))
    return placed.select(
        *(f"__block.{c}" for c in SEARCH), "seq", *(f"__row.{c}" for c in columns), "rows", name.alias("name"),
        category_key(F.col("__block.category")).alias("category_key"))


def listing_codes(listings: DataFrame) -> DataFrame:
    d = distinct_listings(listings)
    return d.select(*SEARCH, "seq", listing_code_text(F.col("code_text")).alias("plus_code"))


def listing_prices(listings: DataFrame) -> DataFrame:
    d = distinct_listings(listings)
    return d.select(*SEARCH, "seq", hotel_price(F.col("category"), F.col("price_texts")).alias("hotel_price"))


def parsed_listings(listings: DataFrame) -> DataFrame:
    """Distinct listings with name, category key, extracted code and price."""
    return listing_names(listings).select(
        *SEARCH, "seq", "name", "category_key",
        listing_code_text(F.col("code_text")).alias("plus_code"),
        hotel_price(F.col("category"), F.col("price_texts")).alias("hotel_price"), "rows",
    )


def _first_per_key(df: DataFrame, keys: list[str], carried: list[str], *counts: F.Column) -> DataFrame:
    """The row with the smallest seq per key and ``counts`` over its rows, as one partial-aggregating groupBy."""
    best = F.min(F.struct("seq", *carried)).alias("__best")
    found = df.groupBy(*keys).agg(best, *counts)
    return found.select(*keys, "__best.*", *[c for c in found.columns if c not in (*keys, "__best")])


def dedup_by_name(parsed: DataFrame) -> DataFrame:
    """Within each search keep the first listing of each exact name.

    ``rows`` and ``listings`` count the raw rows and the distinct listings that it stands for.
    """
    carried = [c for c in parsed.columns if c not in (*SEARCH, "seq", "name", "rows")]
    return _first_per_key(parsed, [*SEARCH, "name"], carried, F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("listings"))


def dedup_by_code(by_name: DataFrame) -> DataFrame:
    """Within each search keep the first listing per code, or per name when the code is empty.

    ``rows``, ``listings`` and ``names`` count what it stands for.
    """
    keyed = by_name.withColumn(
        "__key", F.coalesce(F.when(F.col("plus_code") != "", F.col("plus_code")), F.col("name"))
    )
    carried = [c for c in by_name.columns if c not in (*SEARCH, "seq", "rows", "listings")]
    counts = [F.sum("rows").alias("rows"), F.sum("listings").alias("listings"), F.count(F.lit(1)).alias("names")]
    return _first_per_key(keyed, [*SEARCH, "__key"], carried, *counts).drop("__key")


def listings_clean(listings: DataFrame) -> DataFrame:
    """Place rows from raw listings: name step first, then the code step."""
    kept = dedup_by_code(dedup_by_name(parsed_listings(listings)))
    return kept.select("search_cell", "category_key", "seq", "name", "plus_code", "hotel_price")


def listings_dedup_name(listings: DataFrame) -> DataFrame:
    return dedup_by_name(listing_names(listings, ("label",)).select(*SEARCH, "seq", "name", "rows")).select(*SEARCH, "seq", "name")


def duplicate_report(listings: DataFrame) -> DataFrame:
    """Per search: rows, repeated rows, rows dropped by name and by code, rows kept.

    rows = repeated_rows + dropped_by_name + dropped_by_code + kept. The cleaning itself counts
    what each kept row stands for, so the report only sums up its result.
    """
    kept = dedup_by_code(dedup_by_name(parsed_listings(listings)))
    totals = kept.groupBy(*SEARCH).agg(*(F.sum(c).alias(c) for c in ("rows", "listings", "names")), F.count(F.lit(1)).alias("kept"))
    return totals.select(
        *SEARCH, "rows",
        (F.col("rows") - F.col("listings")).alias("repeated_rows"),
        (F.col("listings") - F.col("names")).alias("dropped_by_name"),
        (F.col("names") - F.col("kept")).alias("dropped_by_code"),
        "kept",
    )


def pending_searches(targets: DataFrame, listings: DataFrame, categories: tuple[str, ...]) -> DataFrame:
    """(target, category) searches without any listing row.

    The category list is expanded per target with ``explode`` (no join), then
    searches already present are removed with an anti join on the distinct
    (search_cell, category) pairs.
    """
    wanted = targets.select("cell", F.explode(F.array(*[F.lit(c) for c in categories])).alias("category"))
    done = listings.select(F.col("search_cell").alias("cell"), "category").distinct()
    return wanted.join(done, ["cell", "category"], "left_anti")
