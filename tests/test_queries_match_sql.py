"""Compare each catalog query with its equivalent SQL on typical, edge-case and empty tables."""

from functools import partial

import pytest

from caseatlas.catalog import all_queries, equivalent_sql
from caseatlas.session import run_concurrently
from tests.compare import assert_matches_sql

QUERIES = all_queries()
WITH_SQL = [name for name, query in QUERIES.items() if equivalent_sql(query)]
WITHOUT_SQL = [name for name in QUERIES if name not in WITH_SQL]


@pytest.mark.parametrize("name", WITH_SQL)
def test_query_matches_equivalent_sql(
    spark, small_data, awkward_data, empty_data, name
):
    def check_query(data_dir: str) -> None:
        assert_matches_sql(
            QUERIES[name](spark, data_dir), equivalent_sql(QUERIES[name]), data_dir
        )

    data_dirs = (small_data, awkward_data, empty_data)
    run_concurrently(spark, *(partial(check_query, data_dir) for data_dir in data_dirs))


@pytest.mark.parametrize("name", WITHOUT_SQL)
def test_query_without_sql_handles_empty_tables(spark, empty_data, name):
    expected = [(None, None, 0)] if name == "approx_reporting_places" else []
    assert QUERIES[name](spark, empty_data).collect() == expected
