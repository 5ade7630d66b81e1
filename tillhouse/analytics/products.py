"""Product performance reports for inventory planning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    expr,
    isnotnull,
    lit,
    row_number,
    unix_date,
    when,
    year,
)

from tillhouse.functions.money import money_sum, safe_divide
from tillhouse.functions.text import is_known_id
from tillhouse.operators.joins import lookup
from tillhouse.operators.metrics import TOP_PRODUCT_COUNT
from tillhouse.operators.ordered import add_running_totals
from tillhouse.operators.pairs import frequent_pairs
from tillhouse.runtime import run_concurrently, materialize
from tillhouse.schema import DIM_PRODUCT, FACT_SALES, MONEY_TOTAL, STAGED_LINES
from tillhouse.sources.tables import read_table, read_tables

# A product gets the first class for which higher-ranked products make up less than this percentage of sales.
ABC_THRESHOLDS = {"A": 80, "B": 95}
DEFAULT_ABC_CLASS = "C"
DEMAND_WINDOW_DAYS = 28
MIN_SHARED_BASKETS = 3


def rank_regional_products(
    sales: DataFrame, products: DataFrame, k: int = TOP_PRODUCT_COUNT
) -> DataFrame:
    """Return the top ``k`` product names by sales for each region and year.

    Spark also applies the rank limit before the window shuffle, so a large region shuffles only ``k`` rows per task.
    """
    rank_window = Window.partitionBy("region_id", "year").orderBy(
        desc("total_sales"), "product_name"
    )
    return (
        sales.filter(
            "region_id IS NOT NULL AND order_date IS NOT NULL AND sales IS NOT NULL"
        )
        .groupBy("product_id", "region_id", year("order_date").alias("year"))
        .agg(F.sum("sales").alias("sales"), count("*").alias("orders"))
        .join(products, "product_id")
        .groupBy("region_id", "year", "product_name")
        .agg(
            money_sum("sales").alias("total_sales"),
            F.sum("orders").alias("order_count"),
        )
        .withColumn("sales_rank", row_number().over(rank_window))
        .filter(col("sales_rank") <= k)
        .select(
            "region_id",
            "year",
            "sales_rank",
            "product_name",
            "total_sales",
            "order_count",
        )
    )


def classify_products(sales: DataFrame) -> DataFrame:
    """Compute the rank, cumulative sales share and ABC class of each product with positive total sales."""
    product_totals = materialize(
        sales.filter(is_known_id("product_id"))
        .groupBy("product_id")
        .agg(F.sum("sales").alias("total_sales"))
        .filter("total_sales > 0")
    )
    grand_total = lit(product_totals.agg(money_sum("total_sales")).first()[0]).cast(
        MONEY_TOTAL
    )
    ranked = add_running_totals(
        product_totals.withColumn("descending_sales", -col("total_sales")),
        keys=[],
        order_by=["descending_sales", "product_id"],
        amounts={"sales_rank": lit(1), "sales_so_far": col("total_sales")},
    )
    preceding_sales = expr(f"CAST(sales_so_far - total_sales AS {MONEY_TOTAL})")
    class_exprs = (
        when(preceding_sales * 100 < grand_total * pct, label)
        for label, pct in ABC_THRESHOLDS.items()
    )
    return ranked.select(
        "product_id",
        "total_sales",
        "sales_rank",
        safe_divide("sales_so_far", grand_total).alias("cumulative_share"),
        coalesce(*class_exprs, lit(DEFAULT_ABC_CLASS)).alias("abc_class"),
    )


def compute_rolling_demand(
    sales: DataFrame, days: int = DEMAND_WINDOW_DAYS
) -> DataFrame:
    """Compute daily quantity per product, plus rolling quantity and sales for the ``days`` days ending on each date.

    The window runs over daily aggregates, so even a high-volume product's partition has at most one row per day.
    """
    rolling_window = (
        Window.partitionBy("product_id")
        .orderBy(unix_date("order_date"))
        .rangeBetween(1 - days, 0)
    )
    return (
        sales.filter(is_known_id("product_id") & isnotnull("order_date"))
        .groupBy("product_id", "order_date")
        .agg(
            expr("coalesce(sum(quantity), 0) AS day_quantity"),
            expr("coalesce(sum(sales), 0) AS day_sales"),
        )
        .select(
            "product_id",
            "order_date",
            "day_quantity",
            F.sum("day_quantity").over(rolling_window).alias(f"quantity_{days}d"),
            F.sum("day_sales")
            .over(rolling_window)
            .cast(MONEY_TOTAL)
            .alias(f"sales_{days}d"),
        )
    )


def find_frequent_product_pairs(
    lines: DataFrame, min_baskets: int = MIN_SHARED_BASKETS
) -> DataFrame:
    """Find product pairs that co-occur in at least ``min_baskets`` orders, with their confidence and lift."""
    basket_items = materialize(
        lines.selectExpr("order_id AS basket", "product_id AS item").dropna().distinct()
    )
    pair_counts, item_counts, num_baskets = run_concurrently(
        lines.sparkSession,
        [
            lambda: materialize(frequent_pairs(basket_items, min_baskets)),
            lambda: materialize(basket_items.groupBy("item").count()),
            basket_items.select("basket").distinct().count,
        ],
    )
    pairs = pair_counts = pair_counts.toDF("product_a", "product_b", "pair_orders")
    for side, other_side in ("ab", "ba"):
        counts = item_counts.toDF(f"product_{side}", f"orders_{side}")
        pairs = lookup(
            pairs,
            counts,
            [f"product_{side}"],
            spread_by=f"product_{other_side}",
            key_source=pair_counts,
        )
    return pairs.selectExpr(
        "product_a",
        "product_b",
        "pair_orders",
        "orders_a",
        "orders_b",
        "pair_orders / orders_a AS confidence",
        f"double(pair_orders) * {num_baskets} / (double(orders_a) * orders_b) AS lift",
    )


def top_products_per_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten best-selling product names for each region and year."""
    return rank_regional_products(
        *read_tables(spark, data_dir, FACT_SALES, DIM_PRODUCT)
    )


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by sales and assign ABC classes: A for the first 80% of sales, B the next 15% and C the rest."""
    return classify_products(read_table(spark, data_dir, FACT_SALES))


def rolling_product_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's daily and rolling 28-day demand, net of returns."""
    return compute_rolling_demand(read_table(spark, data_dir, FACT_SALES))


def basket_product_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of products that are frequently bought together.

    Reads the staged lines because the fact tables keep only one product per order.
    """
    return find_frequent_product_pairs(read_table(spark, data_dir, STAGED_LINES))
