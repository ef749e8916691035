"""Readers for the input tables, stored as one Parquet dataset per table.

Each reader selects the columns it documents, so Catalyst prunes the scan to
them; filters applied later are pushed into the Parquet reader.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

TABLE_COLUMNS = {
    "zones": ["cell", "h3", "resolution", "center_lat", "center_lng", "boundary"],
    "target_list": ["line_no", "run_name", "h3"],
    "listings": ["search_cell", "category", "seq", "label", "code_text", "price_texts", "scraped_at"],
    "places": ["file_name", "row_no", "name", "plus_code", "hotel_price"],
    "buildings": ["latitude", "longitude", "area_in_meters", "confidence"],
    "light_tiles": ["tile_id", "source_file", "lats", "lngs", "samples", "fill_value", "valid_min", "valid_max"],
    "population_tiles": ["tile_id", "source_file", "row0", "col0", "height", "width", "geo", "nodata", "samples"],
}


def table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """``<name>.parquet`` if there is one, else the folder ``<name>``; on any file system Spark reads."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(os.path.join(data_dir, f"{name}.parquet"))
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return os.path.join(data_dir, f"{name}.parquet" if fs.exists(path) else name)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table with the columns the jobs use."""
    df = spark.read.parquet(table_path(spark, data_dir, name))
    cols = TABLE_COLUMNS.get(name)
    return df.select(*cols) if cols else df


class Tables:
    """The input tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    def zones(self) -> DataFrame:
        return self.read("zones")

    def target_list(self) -> DataFrame:
        return self.read("target_list")

    def listings(self) -> DataFrame:
        return self.read("listings")

    def places(self) -> DataFrame:
        return self.read("places")

    def buildings(self) -> DataFrame:
        """Building points, columns as stored.

        Confidence may be NaN; the confidence filter drops NaN and NULL
        itself, so its range test can be pushed into the Parquet scan.
        """
        return self.read("buildings")

    def light_tiles(self) -> DataFrame:
        return self.read("light_tiles")

    def population_tiles(self) -> DataFrame:
        return self.read("population_tiles")
