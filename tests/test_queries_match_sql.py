"""Tests that each query with reference SQL returns exactly the same rows as DuckDB."""

import importlib
import importlib.util

import pytest

from hireledger.queries import all_queries
from tests.helpers import assert_same_rows, run_sql


def _get_reference_sql(name: str, query) -> str | None:
    module_name = f"{query.__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), name.upper(), None)


QUERIES = all_queries()
REFERENCE_SQL = {
    name: sql
    for name, query in QUERIES.items()
    if (sql := _get_reference_sql(name, query))
}


@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_query_matches_sql(spark, data_dir, name):
    assert_same_rows(
        QUERIES[name](spark, data_dir).toArrow(), run_sql(data_dir, REFERENCE_SQL[name])
    )
