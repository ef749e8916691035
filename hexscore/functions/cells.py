"""Cell-id text handling as Column expressions.

A cell id is written as 15 hexadecimal digits.  Its 64-bit value holds the
index mode in bits 59-62 (1 for a cell) and the resolution in bits 52-55.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading/trailing white space in the Unicode sense (spaces, tabs, line
# breaks, no-break spaces, ...), which Spark's ``trim`` does not all remove.
_EDGE_SPACE = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$"


def strip_text(c: Column) -> Column:
    """Remove leading and trailing white space of any kind."""
    return F.regexp_replace(c, _EDGE_SPACE, "")


def clean_cell_text(c: Column) -> Column:
    """Stripped, lower-case id text; NULL for NULL and blank lines."""
    s = F.lower(strip_text(c))
    return F.when(s != "", s)


def is_hex15(c: Column) -> Column:
    return F.coalesce(c.rlike(r"^[0-9a-fA-F]{15}$"), F.lit(False))


def cell_value(c: Column) -> Column:
    """The 64-bit value of 15 hex digits, NULL for any other text."""
    return F.when(is_hex15(c), F.conv(c, 16, 10).cast("bigint"))


def index_mode(v: Column) -> Column:
    return F.shiftright(v, 59).bitwiseAND(F.lit(15))


def resolution_bits(v: Column) -> Column:
    return F.shiftright(v, 52).bitwiseAND(F.lit(15)).cast("int")


def cell_resolution(text: Column) -> Column:
    """Resolution encoded in an id text, NULL unless it is a well-formed cell id."""
    v = cell_value(clean_cell_text(text))
    return F.when(index_mode(v) == 1, resolution_bits(v))


def cell_text_problem(clean: Column, resolution: int) -> Column:
    """'invalid', 'resolution' or NULL for an already cleaned id text."""
    v = cell_value(clean)
    return (
        F.when(v.isNull() | (index_mode(v) != 1), F.lit("invalid"))
        .when(resolution_bits(v) != resolution, F.lit("resolution"))
    )
