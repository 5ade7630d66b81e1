"""Exact support counts for frequent item pairs, over baskets of any size.

Only small baskets are exploded into pairs directly. Large baskets use prefix filtering: each item is
excluded from its ``min_support - 1`` largest baskets during candidate generation. By the pigeonhole
principle, a frequent pair is still generated by the smallest basket its items share, since neither
item can be excluded from that one. Excluded baskets are only probed for candidates generated
elsewhere, so one or two very large baskets cost linear work. The remaining items of large baskets
are split into blocks, so that no task holds a whole basket or generates all of its pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, count, desc, expr, row_number

from tillhouse.operators.joins import lookup
from tillhouse.runtime import materialize, get_shuffle_partitions

BLOCK_ITEMS = 256
PAIR = ["item_a", "item_b"]


def frequent_pairs(
    basket_items: DataFrame, min_support: int, block_size: int = BLOCK_ITEMS
) -> DataFrame:
    """Return the pairs ``item_a`` < ``item_b`` whose ``support`` is at least ``min_support``.

    ``basket_items`` must contain distinct, non-null (``basket``, ``item``) rows. It is scanned
    several times, so it should be cheap to read.
    """
    large = materialize(
        basket_items.groupBy("basket")
        .agg(count("*").alias("size"))
        .filter(f"size > {block_size}")
    )
    if large.isEmpty():
        return _count_support(_small_basket_pairs(basket_items)).filter(
            f"support >= {min_support}"
        )

    sized = materialize(
        lookup(basket_items, large, ["basket"], spread_by="item", how="left")
    )
    large_basket_items = sized.filter("size IS NOT NULL")
    size_window = Window.partitionBy("item").orderBy(desc("size"), "basket")
    excluded = materialize(
        large_basket_items.withColumn("place", row_number().over(size_window))
        .filter(f"place < {min_support}")
        .select("basket", "item")
    )
    included = large_basket_items.join(excluded, ["basket", "item"], "left_anti").drop(
        "size"
    )
    candidates = materialize(
        _count_support(
            _small_basket_pairs(sized.filter("size IS NULL")).unionByName(
                _block_pairs(included, block_size)
            )
        )
    )
    return _add_excluded_support(
        candidates, excluded, large_basket_items, min_support
    ).filter(f"support >= {min_support}")


def _count_support(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy(*PAIR).agg(count("*").alias("support"))


def _small_basket_pairs(basket_items: DataFrame) -> DataFrame:
    return (
        basket_items.repartition("basket")
        .groupBy("basket")
        .agg(collect_list("item").alias("items"))
        .filter("size(items) > 1")
        .selectExpr("explode(items) AS item_a", "items")
        .selectExpr("item_a", "explode(items) AS item_b")
        .filter("item_a < item_b")
    )


def _block_pairs(basket_items: DataFrame, block_size: int) -> DataFrame:
    """Generate item pairs for large baskets with a self-join in which each pair of blocks has its own join key."""
    blocks_per_basket = basket_items.groupBy("basket").agg(
        expr(f"ceil(count(*) / {block_size}) AS blocks")
    )
    blocks = (
        lookup(basket_items, blocks_per_basket, ["basket"], spread_by="item")
        .groupBy("basket", "blocks", expr("pmod(xxhash64(item), blocks) AS block"))
        .agg(collect_list("item").alias("items"))
    )
    lower = blocks.selectExpr(
        "basket",
        "block AS low",
        "explode(sequence(block, blocks - 1)) AS high",
        "items AS xs",
    )
    upper = blocks.selectExpr(
        "basket", "explode(sequence(0, block)) AS low", "block AS high", "items AS ys"
    )
    # Spark estimates these rows as small, but each explodes into many pairs. Force a sort-merge join and
    # a fixed partition count so they are neither broadcast nor coalesced into a few tasks.
    num_partitions = get_shuffle_partitions(basket_items.sparkSession)
    join_keys = ["basket", "low", "high"]
    return (
        lower.repartition(num_partitions, *join_keys)
        .join(upper.repartition(num_partitions, *join_keys).hint("merge"), join_keys)
        .selectExpr("low < high AS apart", "explode(xs) AS x", "ys")
        .selectExpr("apart", "x", "explode(ys) AS y")
        .filter("apart OR x < y")
        .selectExpr("least(x, y) AS item_a", "greatest(x, y) AS item_b")
    )


def _add_excluded_support(
    candidates: DataFrame,
    excluded: DataFrame,
    basket_items: DataFrame,
    min_support: int,
) -> DataFrame:
    """Add to each pair's support the baskets that were excluded for one item and also contain the other."""
    excluded_by_item = excluded.groupBy("item").agg(
        collect_list("basket").alias("baskets")
    )
    pairs = candidates
    for item_col, other_col in (PAIR, PAIR[::-1]):
        excluded_baskets = excluded_by_item.selectExpr(
            f"item AS {item_col}", f"baskets AS aside_{item_col}"
        )
        pairs = lookup(
            pairs,
            excluded_baskets,
            [item_col],
            spread_by=other_col,
            how="left",
            key_source=candidates,
        )
    excluded_a = "coalesce(aside_item_a, array())"
    excluded_b = "coalesce(aside_item_b, array())"
    probes_expr = (
        f"transform({excluded_a}, basket -> struct(basket, item_b AS item)) || "
        f"transform(array_except({excluded_b}, {excluded_a}), basket -> struct(basket, item_a AS item))"
    )
    with_probes = pairs.selectExpr(*PAIR, "support", f"{probes_expr} AS probes")
    viable_pairs = with_probes.filter(f"support + size(probes) >= {min_support}")
    matches = viable_pairs.selectExpr(*PAIR, "inline(probes)").join(
        basket_items, ["basket", "item"], "left_semi"
    )
    return (
        viable_pairs.drop("probes")
        .unionByName(matches.selectExpr(*PAIR, "1L AS support"))
        .groupBy(*PAIR)
        .agg(F.sum("support").alias("support"))
    )
