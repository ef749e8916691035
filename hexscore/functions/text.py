"""Listing and place text cleaning as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hexscore.functions.cells import strip_text

# A location code inside free text: 4-8 code digits, '+', 2-3 more (any case),
# followed by the rest of that line.
_CODE_IN_TEXT = r"(?i)[23456789CFGHJMPQRVWX]{4,8}\+[23456789CFGHJMPQRVWX]{2,3}[^\n]*"
# The currency sign that marks a nightly price on a hotel card.
NAIRA = "₦"
# A plain decimal number after thousands commas are removed.
_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def category_key(category: Column) -> Column:
    """File key of a search category: spaces become underscores."""
    return F.regexp_replace(category, " ", "_")


def listing_code_text(code_text: Column) -> Column:
    """The code and the rest of its line, or the whole text on one line, stripped."""
    found = F.regexp_extract(code_text, _CODE_IN_TEXT, 0)
    whole = F.regexp_replace(code_text, "\n", " ")
    return F.when(code_text.isNull(), F.lit(None).cast("string")).otherwise(
        strip_text(F.when(found != "", found).otherwise(whole))
    )


def hotel_price(category: Column, price_texts: Column) -> Column:
    """Digits of the first card text with a naira sign, for hotels only."""
    first = F.get(F.filter(price_texts, lambda t: F.instr(t, NAIRA) > 0), 0)
    digits = F.regexp_replace(first, r"[^0-9]", "")
    return F.when((category == "hotels") & (digits != ""), digits.try_cast("bigint"))


def place_name(label: Column, position: Column) -> Column:
    """The label, or 'Place N' (1-based position in the search) when it is empty."""
    return F.when(label.isNull() | (label == ""), F.concat(F.lit("Place "), position.cast("string"))).otherwise(label)


def parse_price(text: Column) -> Column:
    """A stored hotel price as a double: commas removed, stripped; NULL if unparsable."""
    s = strip_text(F.regexp_replace(text, ",", ""))
    return F.when(s.rlike(_DECIMAL), s.try_cast("double"))
