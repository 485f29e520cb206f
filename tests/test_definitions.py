"""Test that each query with a SQL definition returns the same result as that definition."""

from contextlib import nullcontext

import pytest

from acctlens.catalog import get_queries
from acctlens.definitions import has_definition
from tests.helpers import (
    assert_rows_equal,
    plan_of,
    plans_of_huge_data,
    run_queries_concurrently,
    run_sql_definition,
)

_QUERIES_WITH_DEFINITIONS = list(filter(has_definition, get_queries()))
_UNWANTED_OPERATORS = ("CartesianProduct", "NestedLoopJoin", "EvalPython")


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def outcomes(request, spark, folder, awkward_dir):
    """Collect each query's plan, dtypes and rows, forcing large-scale plans for edge-case data."""

    def run_query(name):
        result_df = get_queries()[name](spark, folder)
        return plan_of(result_df), result_df.dtypes, result_df.collect()

    with plans_of_huge_data(spark) if folder == awkward_dir else nullcontext():
        return run_queries_concurrently(request, _QUERIES_WITH_DEFINITIONS, run_query)


@pytest.mark.parametrize("name", _QUERIES_WITH_DEFINITIONS)
def test_query_matches_sql_definition(outcomes, folder, name):
    expected_dtypes, expected_rows = run_sql_definition(name, folder)
    assert expected_rows, "the tables give this query nothing to do"
    plan, dtypes, rows = outcomes[name].result()
    assert not [operator for operator in _UNWANTED_OPERATORS if operator in plan]
    assert dtypes == expected_dtypes
    assert_rows_equal(rows, expected_rows)
