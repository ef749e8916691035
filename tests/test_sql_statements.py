"""Every job that has a DuckDB statement returns the same rows as the statement."""

from __future__ import annotations

import os

import duckdb
import pytest

from hexscore.plans import duckdb_sql, jobs
from tests.conftest import as_bag

TABLES = ["zones", "target_list", "listings", "places", "buildings", "light_tiles", "population_tiles"]
FOLDERS = ["sf0.01", "odd"]


def _duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(duckdb_sql.STATEMENTS))
def test_job_equals_statement(spark, data_root, folder, name):
    path = os.path.join(data_root, folder)
    if not os.path.isdir(path):
        pytest.skip(f"no {folder} data")
    expected = _duck(path).sql(duckdb_sql.STATEMENTS[name]).fetchall()
    got = getattr(jobs, name)(spark, path).collect()
    assert as_bag(got) == as_bag(expected)
