"""Top-k product recommendations per customer.

Label propagation on the purchase graph groups customers who buy the same products into markets.
Within a market, customers tend to buy from a few sub-categories and favour the popular products in each.
A product's score is the customer's sub-category affinity times the product's share of that sub-category's
buyers in the market. Affinity is the number of products purchased there, smoothed towards the market prior.

This avoids both a customer-catalogue cross join and product pair generation. If a customer has purchased
n products in a ranking, their top k unpurchased products are within its first n + k. The candidate set is
therefore linear in the number of purchases and still contains the exact top k.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, row_number, when

from tillhouse.operators.frames import union_all
from tillhouse.operators.joins import lookup
from tillhouse.operators.ordered import number_rows
from tillhouse.runtime import run_concurrently, materialize, get_shuffle_partitions
from tillhouse.schema import MISSING_TEXT, STAGED_LINES
from tillhouse.sources.tables import read_table

FIRST_UNSEEN_DAY = date(2024, 7, 1)
SUGGESTIONS = 5
# Weight of the market prior, as an equivalent number of purchased products.
PRIOR_PRODUCTS = 10.0
BLOCK_PLACES = 1000
VOTES = 2
# Markets with fewer customers have too little data and are merged into the largest market.
SMALLEST_MARKET = 20


def _build_catalogue(purchases: DataFrame) -> DataFrame:
    """Return each product's number of ``buyers`` and its most frequent sub-category."""
    return (
        purchases.groupBy("product_id", "sub_category")
        .count()
        .groupBy("product_id")
        .agg(
            F.sum("count").alias("buyers"),
            expr(
                "max_by(sub_category, struct(sub_category IS NOT NULL, count, sub_category)) AS sub_category"
            ),
        )
        .fillna({"sub_category": MISSING_TEXT})
    )


def _rank_by_popularity(catalogue: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Add ``place``, each product's rank by descending buyer count within ``group_cols``, or globally if empty."""
    keyed_df = catalogue.withColumn("rarity", -col("buyers"))
    return materialize(
        number_rows(keyed_df, group_cols, ["rarity", "product_id"], "place")
    )


def _assign_markets(interactions: DataFrame, ranking: DataFrame) -> DataFrame:
    """Assign each customer a ``market`` by bipartite label propagation, seeded with their top product's rank."""

    def propagate(labels: DataFrame, src_key: str, dst_key: str) -> DataFrame:
        label_counts = (
            lookup(interactions, labels, [src_key], spread_by=dst_key)
            .groupBy(dst_key, "market")
            .count()
        )
        return materialize(
            label_counts.groupBy(dst_key).agg(
                expr("max_by(market, struct(count, -market)) AS market")
            )
        )

    markets = propagate(
        ranking.selectExpr("product_id", "place AS market"), "product_id", "customer_id"
    )
    for _ in range(VOTES):
        markets = propagate(
            propagate(markets, "customer_id", "product_id"), "product_id", "customer_id"
        )
    sizes_df = materialize(markets.groupBy("market").count())
    largest_market = sizes_df.selectExpr(
        "max_by(market, struct(count, -market))"
    ).first()[0]
    market = when(col("count") >= SMALLEST_MARKET, col("market")).otherwise(
        largest_market
    )
    return lookup(markets, sizes_df, ["market"], spread_by="customer_id").select(
        "customer_id", market.alias("market")
    )


def _generate_candidates(
    interactions: DataFrame, ranking: DataFrame, group_cols: Sequence[str], k: int
) -> DataFrame:
    """Return the top ``count + k`` products per customer and group, where ``count`` is the number already purchased.

    Ranks are repartitioned in blocks so that no single task generates all candidates for a high-volume customer.
    """
    ranks_df = (
        interactions.groupBy("customer_id", *group_cols)
        .count()
        .selectExpr("*", f"explode(sequence(1, count + {k}, {BLOCK_PLACES})) AS block")
        .repartition(
            get_shuffle_partitions(interactions.sparkSession), "customer_id", "block"
        )
        .selectExpr(
            "*",
            f"explode(sequence(block, least(block + {BLOCK_PLACES - 1}, count + {k}))) AS place",
        )
    )
    return lookup(ranks_df, ranking, [*group_cols, "place"], spread_by="customer_id")


def _top_k_per_customer(candidates: DataFrame, k: int) -> DataFrame:
    """Keep the top ``k`` per customer. Spark also applies this limit in each task before the window's shuffle."""
    score_window = Window.partitionBy("customer_id").orderBy(
        desc("score"), "product_id"
    )
    return candidates.withColumn("rank_no", row_number().over(score_window)).filter(
        col("rank_no") <= k
    )


def recommend(lines: DataFrame, k: int = SUGGESTIONS) -> DataFrame:
    """Return the top ``k`` unpurchased products per customer, drawing both customers and products from ``lines``."""
    purchases = materialize(
        lines.filter("customer_id IS NOT NULL AND product_id IS NOT NULL")
        .groupBy("customer_id", "product_id")
        .agg(F.max("sub_category").alias("sub_category"))
    )
    catalogue = materialize(_build_catalogue(purchases))
    interactions = purchases.drop("sub_category")
    best_sellers = _rank_by_popularity(catalogue, [])
    categorised_df = lookup(
        interactions, catalogue.drop("buyers"), ["product_id"], spread_by="customer_id"
    )
    market_purchases = materialize(
        lookup(
            categorised_df,
            _assign_markets(interactions, best_sellers),
            ["customer_id"],
            spread_by="product_id",
            key_source=interactions,
        )
    )
    market_catalogue = market_purchases.groupBy(
        "market", "sub_category", "product_id"
    ).agg(count("*").alias("buyers"))
    for group_cols, total_col in (
        (["market"], "market_buyers"),
        (["market", "sub_category"], "kind_buyers"),
    ):
        totals_df = market_purchases.groupBy(*group_cols).agg(
            count("*").alias(total_col)
        )
        market_catalogue = materialize(
            lookup(market_catalogue, totals_df, group_cols, spread_by="product_id")
        )

    def score_candidates(group_cols: list[str], affinity_sql: str) -> DataFrame:
        group_candidates = _generate_candidates(
            market_purchases,
            _rank_by_popularity(market_catalogue, group_cols),
            group_cols,
            k,
        )
        return group_candidates.selectExpr(
            "customer_id", "product_id", f"buyers * ({affinity_sql}) AS score"
        )

    def score_fallback() -> DataFrame:
        return _generate_candidates(interactions, best_sellers, [], k).selectExpr(
            "customer_id", "product_id", "-1D * place AS score"
        )

    prior_sql = f"{PRIOR_PRODUCTS}D / market_buyers"
    score_by_popularity = partial(score_candidates, ["market"], prior_sql)
    score_by_affinity = partial(
        score_candidates,
        ["market", "sub_category"],
        f"{prior_sql} + count / kind_buyers",
    )
    candidates = union_all(
        run_concurrently(
            lines.sparkSession, [score_by_popularity, score_by_affinity, score_fallback]
        )
    )
    unpurchased_df = candidates.join(
        interactions, ["customer_id", "product_id"], "left_anti"
    )
    # A product can appear in all three rankings, so the top 3k candidates contain the top k distinct products.
    deduplicated_df = (
        _top_k_per_customer(unpurchased_df, 3 * k)
        .groupBy("customer_id", "product_id")
        .agg(F.max("score").alias("score"))
    )
    return _top_k_per_customer(deduplicated_df, k).select(
        "customer_id", "rank_no", "product_id"
    )


def product_recommendations(
    spark: SparkSession, data_dir: str, before: date = FIRST_UNSEEN_DAY
) -> DataFrame:
    """Recommend five unpurchased products per customer from staged lines ordered earlier than ``before``."""
    return recommend(
        read_table(spark, data_dir, STAGED_LINES).filter(col("order_date") < before)
    )
