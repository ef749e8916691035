"""Collection monitoring: what the scraper delivered per category and day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hexscore.operators.ordering import max_before

_MICROS_PER_DAY = 86_400_000_000


def utc_day(ts: F.Column) -> F.Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int"))


def scrape_activity_daily(listings: DataFrame) -> DataFrame:
    """Per (category, UTC day): rows, distinct searched cells, and late rows.

    A row is late when its ``scraped_at`` is earlier than the latest
    ``scraped_at`` of any row of the same search with a smaller ``seq``.  The
    running maximum is computed in blocks of ``seq`` (see
    :func:`max_before`), so a search holding a large share of all rows is not
    ordered inside one task.
    """
    rows = listings.select("search_cell", "category", "seq", "scraped_at")
    marked = max_before(rows, ["search_cell", "category"], "seq", "scraped_at", "__before")
    return (
        marked.withColumn("day", utc_day(F.col("scraped_at")))
        .groupBy("category", "day")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.countDistinct("search_cell").alias("searches"),
            F.count_if(F.col("scraped_at") < F.col("__before")).alias("late"),
        )
    )
