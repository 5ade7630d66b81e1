"""Audits of the data dropped by the insert-only, first-line-per-order load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, min_by, month, year

from tillhouse.operators.cleaning import stringify
from tillhouse.operators.keyed import (
    first_per_key,
    last_per_key,
    latest_non_null_per_key,
)
from tillhouse.schema import (
    DIM_CUSTOMER,
    DIM_PRODUCT,
    FACT_SALES,
    MEASURES,
    MONEY_TOTAL,
    STAGED_LINES,
    Table,
)
from tillhouse.sources.tables import read_table, read_tables

ORDER_PRODUCT_KEYS = ["order_id", "product_id"]
LATE_AFTER_DAYS = 7


def find_ignored_corrections(lines: DataFrame, sales: DataFrame) -> DataFrame:
    """Return stored orders whose latest resent line has different measures, listing the changed columns."""
    latest_lines = last_per_key(
        lines.select(*ORDER_PRODUCT_KEYS, "line_id", *MEASURES), ORDER_PRODUCT_KEYS
    )
    changed_cols_sql = ", ".join(
        f"if(stored.{name} <=> offered.{name}, NULL, '{name}')" for name in MEASURES
    )
    return (
        sales.alias("stored")
        .join(latest_lines.alias("offered"), ORDER_PRODUCT_KEYS)
        .selectExpr(
            "order_id",
            "line_id",
            f"concat_ws(',', {changed_cols_sql}) AS changed_columns",
            "stored.sales AS stored_sales",
            "offered.sales AS offered_sales",
        )
        .filter("changed_columns != ''")
    )


def find_stale_attributes(
    lines: DataFrame, existing: DataFrame, dimension: Table
) -> DataFrame:
    """Return the dimension attributes that differ from their latest non-null value in ``lines``."""
    stack_args = ", ".join(
        f"'{name}', stored.{name}, latest.{name}" for name in dimension.attributes
    )
    return (
        existing.alias("stored")
        .join(
            latest_non_null_per_key(lines, dimension.key, dimension.attributes).alias(
                "latest"
            ),
            dimension.key,
        )
        .selectExpr(
            f"'{dimension.name}' AS table_name",
            f"{dimension.key} AS key_value",
            f"stack({len(dimension.attributes)}, {stack_args}) AS (attribute, stored_value, latest_value)",
        )
        .filter(
            "latest_value IS NOT NULL AND latest_value IS DISTINCT FROM stored_value"
        )
    )


def measure_first_line_loss(lines: DataFrame) -> DataFrame:
    """Compare monthly sales across all distinct order lines with sales from each order's first line."""
    keyed_lines = stringify(
        lines.select(*ORDER_PRODUCT_KEYS, "line_id", "order_date", "sales"),
        ORDER_PRODUCT_KEYS,
    )
    deduped = first_per_key(keyed_lines, ORDER_PRODUCT_KEYS).selectExpr(
        "order_date", "sales", "false AS is_first"
    )
    first_lines = first_per_key(
        keyed_lines.drop("product_id"), ["order_id"]
    ).selectExpr("order_date", "sales", "true")
    return (
        deduped.union(first_lines)
        .groupBy(year("order_date").alias("year"), month("order_date").alias("month"))
        .agg(
            expr("count_if(NOT is_first) AS line_count"),
            expr("count_if(is_first) AS first_lines"),
            expr("coalesce(sum(sales) FILTER (WHERE NOT is_first), 0) AS all_sales"),
            expr("coalesce(sum(sales) FILTER (WHERE is_first), 0) AS kept_sales"),
        )
        .selectExpr("*", f"CAST(all_sales - kept_sales AS {MONEY_TOTAL}) AS lost_sales")
        .selectExpr(
            "*", "try_divide(double(lost_sales), double(all_sales)) AS lost_share"
        )
    )


def audit_deliveries(
    lines: DataFrame, sales: DataFrame, late_after_days: int = LATE_AFTER_DAYS
) -> DataFrame:
    """Count, per received date, the lines that belong to stored orders, create new orders or are dropped.

    Lines are pre-aggregated by order and day, so an order's window partition has at most one row per day.
    """
    order_days = (
        stringify(lines, ["order_id"])
        .groupBy("order_id", "received_on")
        .agg(
            count("*").alias("lines"),
            F.min("line_id").alias("line_id"),
            min_by("order_date", "line_id").alias("order_date"),
            min_by("sales", "line_id").alias("sales"),
        )
    )
    return (
        order_days.join(
            sales.selectExpr("order_id", "true AS is_stored"), "order_id", "left"
        )
        .selectExpr(
            "*",
            "is_stored IS NULL AND line_id = min(line_id) OVER (PARTITION BY order_id) AS is_new",
        )
        .groupBy("received_on")
        .agg(
            expr("sum(lines) AS line_count"),
            expr("sum(if(is_stored, lines, 0)) AS stored_order_lines"),
            expr("count_if(is_new) AS new_orders"),
            expr("sum(if(is_stored, 0, lines)) - count_if(is_new) AS further_lines"),
            expr(
                f"count_if(is_new AND datediff(received_on, order_date) > {late_after_days:d}) AS late_orders"
            ),
            expr("sum(sales) FILTER (WHERE is_new) AS added_sales"),
        )
    )


def ignored_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report corrections to stored orders that the insert-only load ignores."""
    return find_ignored_corrections(
        *read_tables(spark, data_dir, STAGED_LINES, FACT_SALES)
    )


def stale_dimension_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report stored customer and product attributes that differ from the latest staged values."""
    lines, customers, products = read_tables(
        spark, data_dir, STAGED_LINES, DIM_CUSTOMER, DIM_PRODUCT
    )
    return find_stale_attributes(lines, customers, DIM_CUSTOMER).unionByName(
        find_stale_attributes(lines, products, DIM_PRODUCT)
    )


def first_line_sales_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the monthly sales missing from the fact tables because they keep only one line per order."""
    return measure_first_line_loss(read_table(spark, data_dir, STAGED_LINES))


def daily_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report load outcomes for each day's staged lines, including the number of late-arriving new orders."""
    return audit_deliveries(*read_tables(spark, data_dir, STAGED_LINES, FACT_SALES))
