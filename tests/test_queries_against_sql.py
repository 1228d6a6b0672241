"""Compare every catalog query expressible in SQL with its DuckDB reference."""

import sys

import pytest

from batchlens.plans.catalog import QUERIES
from tests.support import assert_matches_sql, rows

REFERENCE_SQL = {
    name: statement
    for name, query in QUERIES.items()
    if (
        statement := getattr(sys.modules[query.__module__], f"{name.upper()}_SQL", None)
    )
}


@pytest.mark.parametrize("data", ["small_data", "awkward_data", "empty_data"])
@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_query_matches_reference_sql(spark, request, name, data):
    data_dir = request.getfixturevalue(data)
    assert_matches_sql(QUERIES[name](spark, data_dir), data_dir, REFERENCE_SQL[name])


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in REFERENCE_SQL]
)
def test_query_without_reference_sql_handles_empty_tables(spark, empty_data, name):
    expected = [("all", None, 0, 0)] if name == "approx_vocabulary_size" else []
    assert rows(QUERIES[name](spark, empty_data)) == expected


def test_every_sql_constant_has_a_registered_query():
    modules = {sys.modules[query.__module__] for query in QUERIES.values()}
    sql_constants = {
        name for module in modules for name in vars(module) if name.endswith("_SQL")
    }
    assert sql_constants == {f"{name.upper()}_SQL" for name in REFERENCE_SQL}
