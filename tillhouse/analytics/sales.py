"""Sales reports by period, region and discount."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    expr,
    grouping_id,
    month,
    year,
)

from tillhouse.functions.money import money_sum, safe_divide
from tillhouse.operators.joins import lookup
from tillhouse.schema import (
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_PRODUCT,
    DIM_REGION,
    FACT_SALES,
    MONEY_TOTAL,
)
from tillhouse.sources.tables import read_table, read_tables

CUBE_DIMENSIONS = ("year", "region", "category", "segment")


def build_cube(
    sales: DataFrame,
    dates: DataFrame,
    regions: DataFrame,
    products: DataFrame,
    customers: DataFrame,
) -> DataFrame:
    """Aggregate sales for every combination of the cube dimensions.

    ``rolled_up`` is the grouping ID, with a bit set for each rolled-up dimension. Facts are pre-aggregated
    at the finest grain, so only the aggregated rows are expanded into the 16 grouping sets.
    """
    dimensions_by_key = {
        "order_date": dates.selectExpr("date_id AS order_date", "year"),
        "region_id": regions.select("region_id", "region"),
        "product_id": products.select("product_id", "category"),
        "customer_id": customers.select("customer_id", "segment"),
    }
    enriched_sales = sales
    for join_key, dimension in dimensions_by_key.items():
        enriched_sales = lookup(
            enriched_sales,
            dimension,
            [join_key],
            spread_by="order_id",
            key_source=sales,
        )
    return (
        enriched_sales.groupBy(*CUBE_DIMENSIONS)
        .agg(
            count("*").alias("orders"),
            *(F.sum(name).alias(name) for name in ("sales", "quantity", "profit")),
        )
        .cube(*CUBE_DIMENSIONS)
        .agg(
            grouping_id().cast("int").alias("rolled_up"),
            F.sum("orders").alias("order_count"),
            money_sum("sales").alias("total_sales"),
            F.sum("quantity").alias("total_quantity"),
            money_sum("profit").alias("total_profit"),
        )
        .select(
            "rolled_up",
            *CUBE_DIMENSIONS,
            "order_count",
            "total_sales",
            "total_quantity",
            "total_profit",
        )
    )


def compute_regional_growth(sales: DataFrame) -> DataFrame:
    """Compute monthly and year-to-date sales per region, with month-over-month and year-over-year growth."""
    month_window = Window.partitionBy("region_id").orderBy(expr("year * 12 + month"))

    def growth(lag_months: int) -> Column:
        prior_sales = F.max("total_sales").over(
            month_window.rangeBetween(-lag_months, -lag_months)
        )
        return safe_divide(col("total_sales") - prior_sales, prior_sales)

    year_to_date = F.sum("total_sales").over(
        Window.partitionBy("region_id", "year").orderBy("month")
    )
    return (
        sales.filter(
            "region_id IS NOT NULL AND order_date IS NOT NULL AND sales IS NOT NULL"
        )
        .groupBy(
            "region_id",
            year("order_date").alias("year"),
            month("order_date").alias("month"),
        )
        .agg(F.sum("sales").alias("total_sales"))
        .withColumns(
            {
                "month_growth": growth(1),
                "year_growth": growth(12),
                "year_to_date": year_to_date.cast(MONEY_TOTAL),
            }
        )
    )


def pivot_sales_by_quarter(sales: DataFrame, dates: DataFrame) -> DataFrame:
    """Count orders per year and weekday, and pivot their sales into one column per quarter."""
    return (
        sales.groupBy(col("order_date").alias("date_id"))
        .agg(count("*").alias("orders"), F.sum("sales").alias("sales"))
        .join(dates, "date_id")
        .groupBy("year", "weekday")
        .agg(
            F.sum("orders").alias("order_count"),
            *(
                money_sum(expr(f"if(quarter = {n}, sales, NULL)")).alias(f"q{n}_sales")
                for n in (1, 2, 3, 4)
            ),
        )
    )


def compute_discount_margins(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Compute the order count, loss-making order count and profit margin per sub-category and discount."""
    return (
        sales.filter(
            "sales IS NOT NULL AND discount IS NOT NULL AND profit IS NOT NULL"
        )
        .groupBy("product_id", "discount")
        .agg(
            count("*").alias("orders"),
            expr("count_if(profit < 0) AS losses"),
            F.sum("sales").alias("sales"),
            F.sum("profit").alias("profit"),
        )
        .join(products, "product_id")
        .groupBy("sub_category", "discount")
        .agg(
            F.sum("orders").alias("order_count"),
            F.sum("losses").alias("loss_orders"),
            money_sum("sales").alias("total_sales"),
            money_sum("profit").alias("total_profit"),
        )
        .withColumn("margin", safe_divide("total_profit", "total_sales"))
    )


def aggregate_cross_region_sales(
    sales: DataFrame, customers: DataFrame, regions: DataFrame
) -> DataFrame:
    """Aggregate orders, distinct customers and sales by customer home region and order region."""
    return (
        sales.groupBy("customer_id", "region_id")
        .agg(count("*").alias("orders"), F.sum("sales").alias("sales"))
        .transform(
            lookup,
            regions.selectExpr("region_id", "region AS order_region"),
            ["region_id"],
            spread_by="customer_id",
            key_source=sales,
        )
        .join(
            customers.selectExpr("customer_id", "region AS home_region"), "customer_id"
        )
        .groupBy("home_region", "order_region")
        .agg(
            F.sum("orders").alias("order_count"),
            count_distinct("customer_id").alias("customer_count"),
            money_sum("sales").alias("total_sales"),
        )
    )


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales, units and profit by year, region, category and segment, with every subtotal."""
    return build_cube(
        *read_tables(
            spark, data_dir, FACT_SALES, DIM_DATE, DIM_REGION, DIM_PRODUCT, DIM_CUSTOMER
        )
    )


def monthly_growth_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-over-month and year-over-year sales growth by region."""
    return compute_regional_growth(read_table(spark, data_dir, FACT_SALES))


def weekday_quarter_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales by year, weekday and quarter, for seasonality analysis."""
    return pivot_sales_by_quarter(*read_tables(spark, data_dir, FACT_SALES, DIM_DATE))


def discount_profit_by_sub_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profit margin by sub-category and discount, showing where discounts become unprofitable."""
    return compute_discount_margins(
        *read_tables(spark, data_dir, FACT_SALES, DIM_PRODUCT)
    )


def cross_region_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales by customer home region and order destination region."""
    return aggregate_cross_region_sales(
        *read_tables(spark, data_dir, FACT_SALES, DIM_CUSTOMER, DIM_REGION)
    )
