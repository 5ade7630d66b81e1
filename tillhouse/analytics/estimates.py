"""Approximate aggregations that use fixed-size, mergeable sketches to avoid shuffling every key."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    trunc,
    xxhash64,
)

from tillhouse.functions.text import is_known_id
from tillhouse.operators.frequent import MERGE_GROUP, frequent_values
from tillhouse.operators.joins import lookup
from tillhouse.schema import (
    DIM_CUSTOMER,
    FACT_CUSTOMER_BEHAVIOR,
    FACT_SALES,
    MONEY,
    STAGED_LINES,
)
from tillhouse.sources.tables import read_table, read_tables

# 2^14 registers give a standard error of 0.8%.
HLL_BITS = 14
# A KLL sketch of this size has a rank error below 0.1% with 99% confidence.
KLL_SIZE = 4096
PERCENTILES = (50, 90, 99)
# Allowing for sketch error, this threshold reports every key above 0.5% of the lines and none below 0.4%.
FREQUENT_KEY_MIN_SHARE = 0.0045


def estimate_buyers(sales: DataFrame) -> DataFrame:
    """Estimate distinct customers per region and month. A null region or month marks a subtotal row.

    Each fact row is added to one HyperLogLog sketch, and subtotals are computed by merging those sketches.
    """
    return (
        sales.filter(
            is_known_id("customer_id")
            & isnotnull("region_id")
            & isnotnull("order_date")
        )
        .groupBy("region_id", trunc("order_date", "month").alias("month_start"))
        # Hash the ID because the sketch ignores empty strings.
        .agg(
            count("*").alias("orders"),
            hll_sketch_agg(xxhash64("customer_id"), HLL_BITS).alias("buyers"),
        )
        .cube("region_id", "month_start")
        .agg(
            F.sum("orders").alias("order_count"),
            hll_sketch_estimate(hll_union_agg("buyers")).alias("approx_customers"),
        )
    )


def estimate_order_value_quantiles(
    behavior: DataFrame, customers: DataFrame
) -> DataFrame:
    """Estimate order value quantiles per segment and year.

    Amounts are scaled by 10,000 and sketched as integers, so each quantile exactly matches an order amount.
    """
    orders = behavior.filter("sales IS NOT NULL AND date_id IS NOT NULL")
    quantile_exprs = (
        f"CAST(kll_sketch_get_quantile_bigint(amounts, {percentile / 100}D) * 0.0001 AS {MONEY}) AS p{percentile}_sales"
        for percentile in PERCENTILES
    )
    return (
        lookup(
            orders,
            customers.select("customer_id", "segment"),
            ["customer_id"],
            spread_by="order_id",
        )
        .selectExpr(
            "segment",
            "year(date_id) AS year",
            "bigint(sales * 10000) AS amount",
            MERGE_GROUP,
        )
        .groupBy("segment", "year", "merge_group")
        .agg(
            count("*").alias("orders"),
            kll_sketch_agg_bigint("amount", KLL_SIZE).alias("amounts"),
        )
        .groupBy("segment", "year")
        .agg(
            F.sum("orders").alias("order_count"),
            kll_merge_agg_bigint("amounts", KLL_SIZE).alias("amounts"),
        )
        .selectExpr("segment", "year", "order_count", *quantile_exprs)
    )


def find_frequent_keys(
    lines: DataFrame, min_share: float = FREQUENT_KEY_MIN_SHARE
) -> DataFrame:
    """Find customer and product IDs estimated to make up at least ``min_share`` of their column's non-null values."""
    frequent_keys = frequent_values(lines, ["customer_id", "product_id"], min_share)
    return frequent_keys.selectExpr(
        "column_name", "value AS key_value", "approx_rows AS approx_lines"
    )


def approx_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct customer counts per region and month, including non-additive subtotals."""
    return estimate_buyers(read_table(spark, data_dir, FACT_SALES))


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate p50, p90 and p99 order values per customer segment and year."""
    return estimate_order_value_quantiles(
        *read_tables(spark, data_dir, FACT_CUSTOMER_BEHAVIOR, DIM_CUSTOMER)
    )


def approx_frequent_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent customer and product IDs in the staged lines, with approximate line counts."""
    return find_frequent_keys(read_table(spark, data_dir, STAGED_LINES))
