"""Every query with a reference SQL implementation returns the same results as that SQL."""

import importlib
import importlib.util
from functools import partial

import pytest

from tests.support import assert_matches_sql, run_checks_concurrently
from tillhouse.catalog import find_queries


def _find_reference_sql(query):
    module_name = f"{query.__module__}_sql"
    return importlib.util.find_spec(module_name) and getattr(
        importlib.import_module(module_name), query.__name__.upper(), None
    )


QUERIES_WITH_SQL = {
    name: query for name, query in find_queries().items() if _find_reference_sql(query)
}


def compare(spark, data_dir, name):
    assert_matches_sql(
        QUERIES_WITH_SQL[name](spark, data_dir),
        data_dir,
        _find_reference_sql(QUERIES_WITH_SQL[name]),
    )


@pytest.fixture(scope="module")
def awkward_comparisons(request, spark_at_scale, awkward_dir):
    return run_checks_concurrently(
        request, partial(compare, spark_at_scale, awkward_dir)
    )


@pytest.fixture(scope="module")
def sample_comparisons(request, spark, small_dir):
    return run_checks_concurrently(request, partial(compare, spark, small_dir))


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_edge_cases_without_broadcast_joins(awkward_comparisons, name):
    awkward_comparisons[name].result()


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_sample_tables(sample_comparisons, name):
    sample_comparisons[name].result()
