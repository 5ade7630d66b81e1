"""Tests for properties shared by all queries: empty input handling and scalable query plans."""

import re

import pytest

from tests.support import get_executed_plan, run_checks_concurrently
from tillhouse.analytics.products import top_products_per_region
from tillhouse.catalog import find_queries
from tillhouse.cli import main
from tillhouse.models.recommendations import product_recommendations
from tillhouse.operators.cleaning import clean_lines
from tillhouse.plans.dashboard import sales_by_category, top_products
from tillhouse.plans.steps import fact_sales
from tillhouse.schema import ORDER_LINES
from tillhouse.sources.tables import read_table

QUERIES = find_queries()
# Reports with one row per table, column or run. All other queries return no rows for empty input.
FIXED_ROW_COUNTS = {
    "atomic_load_commit": 16,
    "create_warehouse": 47,
    "incremental_load": 24,
    "load_restart_after_stop": 8,
    "load_warehouse": 8,
    "raw_column_profile": 19,
    "stream_landing_folder_load": 8,
}


@pytest.fixture(scope="module")
def empty_runs(request, spark, empty_dir):
    return run_checks_concurrently(
        request, lambda name: QUERIES[name](spark, empty_dir).collect()
    )


def test_cli_lists_every_query_with_description(capsys):
    main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert set(descriptions) == set(QUERIES)


def test_metric_prunes_columns_and_aggregates_before_join(spark_at_scale, small_dir):
    plan = get_executed_plan(sales_by_category(spark_at_scale, small_dir))
    assert (
        "struct<product_id:string,sales:decimal(18,4)>" in plan
        and "IsNotNull(product_id)" in plan
    )
    assert "Broadcast" not in plan
    assert plan.index("SortMergeJoin") < plan.index("partial_sum(sales")


def test_deduplication_partially_aggregates_before_single_shuffle(spark, small_dir):
    plan = get_executed_plan(fact_sales(spark, small_dir))
    assert plan.count("Exchange") == 1 and plan.index("Exchange") < plan.index(
        "partial_min_by"
    )
    assert "product_name" not in plan


def test_top_n_queries_apply_limit_before_shuffle(spark, small_dir):
    assert "TakeOrderedAndProject" in get_executed_plan(top_products(spark, small_dir))
    for query in (top_products_per_region, product_recommendations):
        assert re.search(
            "WindowGroupLimit.*Partial", get_executed_plan(query(spark, small_dir))
        )


def test_cleaning_uses_one_codegen_stage_within_jit_size_limit(
    spark, small_dir, capsys
):
    clean_lines(read_table(spark, small_dir, ORDER_LINES)).explain("codegen")
    [max_method_size] = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert int(max_method_size) < 8000
