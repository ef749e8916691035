"""Stream readers for the input tables and the progress folders of streaming jobs."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hexscore.sources.tables import TABLE_COLUMNS, table_path


def stream_table(spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """An input table read as a stream of its Parquet files (new files become new batches).

    A table stored as one file is streamed from its folder with a file-name
    filter, since a file stream source watches folders.
    """
    path = table_path(spark, data_dir, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if path.endswith(".parquet") and os.path.isfile(path):
        reader = reader.option("pathGlobFilter", os.path.basename(path))
        path = os.path.dirname(path)
    df = reader.parquet(path)
    cols = TABLE_COLUMNS.get(name)
    df = df.select(*cols) if cols else df
    if name == "buildings":
        df = df.withColumn("confidence", F.nanvl("confidence", F.lit(None).cast("double")))
    return df
