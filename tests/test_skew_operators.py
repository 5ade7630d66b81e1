"""Test the operators that handle data skew against naive reference implementations."""

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    lit,
    sort_array,
    spark_partition_id,
)

from tests.support import get_executed_plan, rows_of
from tillhouse.operators import ordered
from tillhouse.operators.components import (
    connected_components,
    build_shared_value_edges,
)
from tillhouse.operators.joins import lookup
from tillhouse.operators.keyed import find_new_rows
from tillhouse.operators.pairs import frequent_pairs
from tillhouse.operators.sizing import (
    fits_broadcast,
    is_estimated_small,
    repartition_if_small,
)
from tillhouse.runtime import materialize


@pytest.fixture
def skewed(spark_at_scale):
    """Return 30,000 rows, a third of which share one hot key."""
    return spark_at_scale.range(30_000).selectExpr(
        "id",
        "if(id % 3 = 0, 'hot', string(id % 5000)) AS key",
        "hash(id div 7) % 2 AS value",
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_lookup_matches_unsalted_join(skewed, how):
    df = skewed.withColumn("key", expr("if(id % 7 = 0, NULL, key)"))
    lookup_df = skewed.filter("id < 2000").groupBy("key").count()
    joined_df = lookup(df, lookup_df, ["key"], spread_by="id", how=how)
    assert "_salt" in get_executed_plan(joined_df)
    assert rows_of(joined_df) == rows_of(df.join(lookup_df, "key", how))


@pytest.fixture
def hot_rows(spark):
    """Return rows where a third share one hot key, with AQE disabled to keep all eight shuffle partitions."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    return session.range(0, 30_000, numPartitions=8).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS key"
    )


def assert_balanced_partitions(df):
    assert (
        max(count for _, count in df.groupBy(spark_partition_id()).count().collect())
        < 30_000 / 8 * 1.2
    )


def test_lookup_balances_hot_key_across_partitions(hot_rows):
    assert_balanced_partitions(
        lookup(hot_rows, hot_rows.selectExpr("id AS key"), ["key"], spread_by="id")
    )


def test_find_new_rows_uses_broadcast_semi_join_for_small_batch(spark):
    existing_df = spark.range(5_000_000)
    batch_df = spark.range(4_999_998, 5_000_002)
    assert fits_broadcast(batch_df) and not fits_broadcast(existing_df)
    new_df = find_new_rows(batch_df, existing_df, ["id"])
    assert any(
        "BroadcastHashJoin" in node and "LeftSemi" in node
        for node in get_executed_plan(new_df).splitlines()
    )
    assert rows_of(new_df) == [(5_000_000,), (5_000_001,)]


def test_find_new_rows_handles_batch_too_large_to_broadcast(spark_at_scale):
    existing_df = spark_at_scale.range(1_000_000)
    batch_df = spark_at_scale.range(990_000, 1_000_003)
    assert rows_of(find_new_rows(batch_df, existing_df, ["id"])) == [
        (1_000_000,),
        (1_000_001,),
        (1_000_002,),
    ]


@pytest.mark.parametrize(("name_length", "is_broadcast"), [(4, True), (4000, False)])
def test_lookup_broadcasts_based_on_decoded_size(spark, name_length, is_broadcast):
    lookup_df = materialize(
        spark.range(5000).selectExpr("id", f"repeat('x', {name_length}) AS name")
    )
    joined_df = lookup(
        spark.range(5_000_000), lookup_df, ["id"], spread_by="id", how="left"
    )
    assert (
        is_estimated_small(lookup_df)
        and ("Broadcast" in get_executed_plan(joined_df)) == is_broadcast
    )


def test_only_small_inputs_are_repartitioned(spark):
    small_df, large_df = (
        spark.range(0, row_count, numPartitions=1) for row_count in (10**6, 10**12)
    )
    assert "Exchange" in get_executed_plan(repartition_if_small(small_df, "id"))
    assert repartition_if_small(large_df, "id") is large_df


def test_row_numbering_balances_hot_key_across_partitions(hot_rows):
    assert_balanced_partitions(
        ordered.number_rows(hot_rows, ["key"], ["id"], "place").filter("place > 0")
    )


@pytest.mark.parametrize("keys", [[], ["key"]])
def test_running_totals_match_window_functions(skewed, keys):
    window = f"OVER (PARTITION BY {', '.join(keys) or 'isnull(id)'} ORDER BY value, id)"
    totals_df = ordered.add_running_totals(
        skewed, keys, ["value", "id"], {"place": lit(1), "sum": col("id")}
    )
    assert rows_of(totals_df) == rows_of(
        skewed.selectExpr("*", f"row_number() {window}", f"sum(id) {window}")
    )


@pytest.mark.parametrize("value", ["value", "0", "id", "nullif(value, 0)"])
def test_runs_are_numbered_across_partition_boundaries(skewed, value):
    df = skewed.withColumn("value", expr(value))
    window = "OVER (PARTITION BY key ORDER BY id)"
    run_start_expr = f"row_number() {window} = 1 OR value IS DISTINCT FROM lag(value) {window} AS opens"
    expected_df = df.selectExpr("*", run_start_expr).selectExpr(
        "*", f"count_if(opens) {window}"
    )
    assert rows_of(
        ordered.number_runs(df, ["key"], ["id"], ["value"], "run")
    ) == rows_of(expected_df)


def test_connected_components_of_long_path_star_and_cycle(spark):
    groups = [range(400), range(1000, 1500), range(2000, 2003)]
    edges = [(n, n + 1) for n in groups[0][:-1]] + [(1000, n) for n in groups[1][1:]]
    edges += [(2000, 2001), (2001, 2002), (2002, 2000), (2001, 2000)]
    components_df = connected_components(spark.createDataFrame(edges, "a int, b int"))
    members_df = components_df.groupBy("component").agg(
        sort_array(collect_list("node")).alias("nodes")
    )
    assert rows_of(members_df, "nodes") == [(list(group),) for group in groups]


def test_shared_value_edges_form_star_instead_of_clique(skewed):
    assert (
        build_shared_value_edges(skewed.filter("key = 'hot'"), "id", ["key"]).count()
        == 10_000 - 1
    )


def count_pairs(baskets, min_support):
    counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    return sorted(
        (*pair, count) for pair, count in counts.items() if count >= min_support
    )


def make_basket_items_df(spark, baskets):
    rows = [
        (basket_id, item) for basket_id, items in enumerate(baskets) for item in items
    ]
    return spark.createDataFrame(rows, "basket int, item int")


@pytest.mark.parametrize(
    ("min_support", "block_items"), [(1, 4), (2, 10), (3, 1), (3, 4), (3, 100)]
)
def test_frequent_pairs_are_exact_for_any_large_basket_threshold(
    spark, min_support, block_items
):
    rng = random.Random(3)
    baskets = [
        rng.sample(range(40), rng.choice([1, 2, 2, 3, 4, 5, 9, 9, 25]))
        for _ in range(45)
    ]
    pairs_df = frequent_pairs(
        make_basket_items_df(spark, baskets), min_support, block_items
    )
    assert rows_of(pairs_df) == count_pairs(baskets, min_support)


def test_large_baskets_count_toward_support_without_pair_explosion(spark_at_scale):
    """Enumerating all pairs in the two large baskets would produce ten billion rows."""
    large_baskets_df = spark_at_scale.range(100_000).selectExpr(
        "explode(array(-1, -2)) AS basket", "int(id) AS item"
    )
    basket_items_df = large_baskets_df.union(
        make_basket_items_df(spark_at_scale, [[1, 2, 3], [2, 3], [5, -5]])
    )
    assert rows_of(frequent_pairs(basket_items_df, 3)) == [
        (1, 2, 3),
        (1, 3, 3),
        (2, 3, 4),
    ]
