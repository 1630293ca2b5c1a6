"""Tests that each query with a reference SQL statement returns exactly the same rows as that statement."""

import pytest

from panelflow.plans import plain_sql
from panelflow.registry import QUERIES
from tests.comparison import assert_same_rows, run_reference_sql


@pytest.fixture(scope="module")
def results(run_ahead, spark, data_dir):
    return run_ahead(lambda name: QUERIES[name](spark, data_dir).toArrow())


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if plain_sql.has_statement(name)]
)
def test_query_matches_reference_sql(results, data_dir, name):
    assert_same_rows(results[name].result(), run_reference_sql(name, data_dir))
