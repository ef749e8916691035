"""Cleaning of scraped listings on small made-up searches."""

import random

import pytest

from hexscore.operators.listings import duplicate_report, listing_names, listings_clean

SCHEMA = "search_cell long, category string, seq long, label string, code_text string, price_texts array<string>"


@pytest.fixture(scope="module")
def rows():
    """Searches with gaps in seq, copies, chain names, shared codes and nulls, made up for the test."""
    rng, out = random.Random(5), []
    for cell in (1, 2):
        for category in ("hotels", "gas stations"):
            for seq in sorted(rng.sample(range(500), 120)):
                label = rng.choice(["", None, "Place 3", f"Chain {rng.randint(0, 9)}", f"Only {seq}"])
                code = rng.choice([None, "", f"J9{rng.choice('23456789')}2+PJ Oduna\nCopy"])
                out += [(cell, category, seq, label, code, ["4.5", "₦1,200"])] * rng.choice([1, 1, 3])
    return out


def expected(rows):
    """Kept rows and counts of each search, one listing after the other."""
    kept, report = set(), set()
    for search in {r[:2] for r in rows}:
        mine = [r for r in rows if r[:2] == search]
        distinct = sorted({r[2]: r for r in mine}.items())
        names, codes = {}, {}
        for place, (seq, r) in enumerate(distinct, 1):
            names.setdefault(r[3] or f"Place {place}", (seq, (r[4] or "").split("\n")[0]))
        for name, (seq, code) in sorted(names.items(), key=lambda x: x[1][0]):
            codes.setdefault(code or name, (search[0], search[1].replace(" ", "_"), seq, name))
        kept |= set(codes.values())
        report.add((*search, len(mine), len(mine) - len(distinct), len(distinct) - len(names), len(names) - len(codes), len(codes)))
    return kept, report


def test_cleaning_and_its_report(spark, rows):
    listings = spark.createDataFrame(rows, SCHEMA).repartition(5)
    kept, report = expected(rows)
    assert {tuple(r)[:4] for r in listings_clean(listings).collect()} == kept
    assert {tuple(r) for r in duplicate_report(listings).collect()} == report


def test_positions_run_on_over_blocks(spark, rows):
    listings = spark.createDataFrame(rows, SCHEMA)
    one, many = (sorted(map(str, listing_names(listings, block=block).collect())) for block in (1 << 16, 7))
    assert one == many


def test_listings_are_shuffled_once(spark, rows, tmp_path):
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / "listings"))
    named = listing_names(spark.read.parquet(str(tmp_path / "listings")), block=7)
    named.collect()
    final = named._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert final.count("FileScan") == 1 and "ReusedExchange" in final


def test_no_listings(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert listings_clean(none).count() == duplicate_report(none).count() == 0
