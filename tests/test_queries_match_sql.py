"""Test that every query with a reference SQL file matches that SQL's result in DuckDB."""

import inspect
from pathlib import Path

import pytest

from ridestitch.plans.catalog import discover_queries
from tests.compare import assert_matches_sql

QUERIES_WITH_SQL = [
    query
    for name, query in discover_queries().items()
    if Path(inspect.getfile(query)).with_name(f"{name}.sql").exists()
]


@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, query, data_dir):
    assert assert_matches_sql(
        spark, query, data_dir
    ), "the data should give the query some rows"
