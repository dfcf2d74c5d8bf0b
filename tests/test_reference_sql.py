"""Every job that has reference SQL returns the same rows as DuckDB on the given tables."""

import os

import pytest

from compare import compare, duckdb_connection
from tabstar import jobs
from tabstar.plans import reference_sql

FOLDERS = ("sf0.001", "odd")


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(reference_sql.QUERIES))
def test_matches_duckdb(spark, data_root, folder, name):
    path = os.path.join(data_root, folder)
    if not os.path.exists(os.path.join(path, "tourism_cells.parquet")):
        pytest.skip(f"no tourism tables in {path}")
    ok, message = compare(getattr(jobs, name)(spark, path), duckdb_connection(path), reference_sql.QUERIES[name])
    assert ok, message
