"""Building points stored by place, so that a run over a few cities opens only the files near them.

The store has a folder for each square of one degree. In a square, rows are ordered along a curve that keeps
neighbours together, and cut into files of about equal size, so the ranges of latitude and longitude in a file's
statistics are narrow. A dense city gets more files, not larger ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hexscore.sources import files

ROWS_A_FILE = 4_000_000
#: Folders of the store: the degree in which a point lies, on each axis.
SQUARE = ("lat_degree", "lng_degree")

# Steps that move the bits of a 31-bit number apart, so that another's fit between them.
_SPREAD = ((16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F), (2, 0x3333333333333333), (1, 0x5555555555555555))


def along_curve(lat: Column, lng: Column) -> Column:
    """Place of a point on a Z-order curve through its square of one degree."""

    def spread(degrees: Column) -> Column:
        bits = F.floor((degrees - F.floor(degrees)) * (1 << 31)).cast("bigint")
        for step, mask in _SPREAD:
            bits = bits.bitwiseOR(F.shiftleft(bits, step)).bitwiseAND(F.lit(mask))
        return bits

    return F.shiftleft(spread(lat), 1).bitwiseOR(spread(lng))


def write_building_store(buildings: DataFrame, path: str, rows_a_file: int = ROWS_A_FILE) -> str:
    """Write a new version of the store with all columns and rows of ``buildings``; return its folder.

    Rows without a point lie in a folder of their own, which no search opens.
    """
    squares = {name: F.floor(axis).cast("int") for name, axis in zip(SQUARE, ("latitude", "longitude"))}
    n_files = max(1, -(-buildings.count() // rows_a_file))
    rows = buildings.withColumns(squares | {"__along": along_curve(F.col("latitude"), F.col("longitude"))})
    ordered = rows.repartitionByRange(n_files, *SQUARE, "__along").sortWithinPartitions(*SQUARE, "__along").drop("__along")
    return files.write_stage(ordered, path, partition_by=SQUARE)


def read_building_store(spark: SparkSession, path: str) -> DataFrame:
    """The newest version of a store, with the columns of ``SQUARE``."""
    return files.read_stage(spark, path)
