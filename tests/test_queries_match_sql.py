"""Tests that every query with a SQL equivalent returns the same rows as that SQL."""

import re

import pytest

from storepulse.queries import all_queries, render_sql, list_sql_queries
from tests.support import assert_matches_sql, get_physical_plan

QUERIES = all_queries()


def assert_query_matches_sql(spark, name, tables_dir):
    result = QUERIES[name](spark, str(tables_dir))
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython", get_physical_plan(result)
    )
    assert_matches_sql(result, render_sql(name), tables_dir)


@pytest.mark.parametrize("name", list_sql_queries())
def test_on_sample_tables(spark, data_dir, name):
    assert_query_matches_sql(spark, name, data_dir / "sf0.01")


@pytest.mark.parametrize("name", list_sql_queries())
def test_on_edge_case_tables(spark, awkward_dir, name):
    assert_query_matches_sql(spark, name, awkward_dir)


@pytest.mark.parametrize("name", list_sql_queries())
def test_with_skew_handling(spark, awkward_dir, crowded, name):
    assert_query_matches_sql(spark, name, awkward_dir)


@pytest.mark.parametrize("name", QUERIES)
def test_on_empty_tables(spark, empty_dir, name):
    if name in list_sql_queries():
        assert_query_matches_sql(spark, name, empty_dir)
    else:
        assert QUERIES[name](spark, str(empty_dir)).collect() == []
