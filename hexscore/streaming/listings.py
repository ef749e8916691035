"""Listings cleaned continuously into the place store, and place features kept current.

Cleaning depends on the whole search: a listing that arrives late with a
smaller ``seq`` renumbers unnamed places and can displace a row kept
earlier.  So each micro-batch

1. appends its raw rows to a raw log (replays only add exact copies, which
   cleaning removes anyway),
2. recleans the searches it touched from their full raw history, and
3. appends the recleaned rows, tagged with the batch id, to the place log,
   together with each touched search's place counts.

Readers take, per search, the rows of the newest batch that touched it, so
rows displaced by a later arrival disappear from the result without any file
being rewritten.  Structured Streaming's checkpoint records the consumed
input, so a restart resumes after the last committed batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hexscore.functions.text import category_key
from hexscore.operators import listings as ls
from hexscore.operators import places as pl
from hexscore.session import materialized, released

SEARCH = ["search_cell", "category"]

# Folders of the raw log, by a hash of the search. A batch rereads only those that it adds to.
RAW_PARTS = 256


def _paths(store: str) -> dict[str, str]:
    root = store.rstrip("/")
    return {"raw": f"{root}/raw", "places": f"{root}/places", "counts": f"{root}/counts"}


def start_listing_cleaner(
    stream: DataFrame,
    store: str,
    checkpoint: str,
    zones: DataFrame | None = None,
    step: float | None = None,
    available_now: bool = True,
):
    """Start the query that keeps the cleaned place log (and, with ``zones``, place counts) current."""
    paths = _paths(store)

    def process(batch: DataFrame, batch_id: int) -> None:
        with released():
            clean_batch(batch, batch_id)

    def clean_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.withColumn("part", F.pmod(F.xxhash64(*SEARCH), F.lit(RAW_PARTS)).cast("int"))
        batch.write.mode("append").partitionBy("part").parquet(paths["raw"])
        touched = materialized(batch.select(*SEARCH, "part").distinct())
        parts = [r.part for r in touched.select("part").distinct().collect()]
        raw = spark.read.parquet(paths["raw"]).where(F.col("part").isin(parts)).drop("part").join(touched, SEARCH, "left_semi")
        clean = ls.listings_clean(raw).withColumn("batch", F.lit(batch_id).cast("bigint"))
        clean.write.mode("append").partitionBy("category_key").parquet(paths["places"])
        if zones is not None:
            # A replay has appended the batch's rows once more.
            own = spark.read.parquet(paths["places"]).filter(F.col("batch") == batch_id)
            located = pl.locate(own.dropDuplicates(["search_cell", "category_key", "seq"]), zones, step=step)
            inside = located.filter(F.col("status") == "inside")
            counts = (
                touched.select("search_cell", category_key(F.col("category")).alias("category_key"))
                .join(
                    inside.groupBy("search_cell", "category_key").agg(
                        F.count(F.lit(1)).alias("inside"),
                        F.count(F.col("hotel_price")).alias("priced"),
                        F.sum(F.col("hotel_price").cast("decimal(38,0)")).alias("price_sum"),
                    ),
                    ["search_cell", "category_key"], "left",
                )
                .select(
                    "search_cell", "category_key",
                    F.coalesce("inside", F.lit(0).cast("bigint")).alias("inside"),
                    F.coalesce("priced", F.lit(0).cast("bigint")).alias("priced"),
                    F.coalesce("price_sum", F.lit(0).cast("decimal(38,0)")).alias("price_sum"),
                    F.lit(batch_id).cast("bigint").alias("batch"),
                )
            )
            counts.write.mode("append").parquet(paths["counts"])

    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def _newest_per_search(df: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of the newest batch per search key (a batch replayed after a failure counts once)."""
    newest = df.groupBy(*keys).agg(F.max("batch").alias("batch"))
    return df.join(newest, [*keys, "batch"], "left_semi")


def cleaned_places(spark: SparkSession, store: str) -> DataFrame:
    """The place store as it stands: the cleaned rows of every search seen so far."""
    places = spark.read.parquet(_paths(store)["places"])
    current = _newest_per_search(places, ["search_cell", "category_key"])
    return current.dropDuplicates(["search_cell", "category_key", "seq"]).select(
        "search_cell", "category_key", "seq", "name", "plus_code", "hotel_price"
    )


def place_features_now(spark: SparkSession, store: str, targets: DataFrame, categories: list[str]) -> DataFrame:
    """Per-target place counts and mean hotel price from the newest counts of every search."""
    counts = spark.read.parquet(_paths(store)["counts"])
    current = _newest_per_search(counts, ["search_cell", "category_key"]).dropDuplicates(
        ["search_cell", "category_key", "batch"])
    aggs = [F.sum(F.when(F.col("category_key") == k, F.col("inside")).otherwise(0)).cast("bigint").alias(k)
            for k in categories]
    hotels = F.col("category_key") == "hotels"
    aggs.append(F.sum(F.when(hotels, F.col("price_sum"))).alias("__price_sum"))
    aggs.append(F.sum(F.when(hotels, F.col("priced"))).alias("__priced"))
    per_cell = current.groupBy(F.col("search_cell").alias("cell")).agg(*aggs)
    return targets.select("cell").join(per_cell, "cell", "left").select(
        "cell",
        *[F.coalesce(F.col(k), F.lit(0).cast("bigint")).alias(k) for k in categories],
        F.when(F.col("__priced") > 0, F.col("__price_sum").cast("double") / F.col("__priced")).alias("avg_hotel_price"),
    )
