"""Shipping reports on delivery times and the open order backlog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr, lead, sequence

from tillhouse.functions.dates import delivery_time, month_number
from tillhouse.operators.percentiles import cumulate, percentile
from tillhouse.schema import DIM_DATE, FACT_SALES, FACT_SHIPPING, MONEY_TOTAL
from tillhouse.sources.tables import read_tables

PERCENTILES = (50, 90, 99)


def compute_delivery_percentiles(shipping: DataFrame, sales: DataFrame) -> DataFrame:
    """Compute exact delivery time percentiles per ship mode and region from a histogram."""
    group_keys = ["ship_mode_id", "region_id"]
    return (
        shipping.filter("order_date IS NOT NULL AND ship_date IS NOT NULL")
        .select("order_id", "ship_mode_id", delivery_time().alias("time"))
        .join(sales.select("order_id", "region_id"), "order_id")
        .groupBy(*group_keys, "time")
        .count()
        .transform(cumulate, group_keys, "time")
        .groupBy(*group_keys)
        .agg(
            F.sum("count").alias("order_count"),
            *(
                percentile("time", percent).alias(f"p{percent}_time")
                for percent in PERCENTILES
            ),
            F.max("time").alias("max_time"),
            expr("sum(if(time < 0, count, 0)) AS shipped_early"),
        )
    )


def compute_daily_backlog(shipping: DataFrame, dates: DataFrame) -> DataFrame:
    """Compute the count and sales value of open orders per ship mode at the end of each day in ``dates``.

    Each order emits a positive delta on its order date and a negative delta on its ship date. The running
    total is valid until the next delta, which avoids exploding each order into one row per open day.
    """
    date_window = Window.partitionBy("ship_mode_id").orderBy("since")
    intervals = (
        shipping.filter("order_date < ship_date")
        .selectExpr(
            "ship_mode_id",
            "stack(2, order_date, 1, sales, ship_date, -1, -sales) AS (since, orders, sales)",
        )
        .groupBy("ship_mode_id", "since")
        .agg(F.sum("orders").alias("orders"), expr("coalesce(sum(sales), 0) AS sales"))
        .select(
            "ship_mode_id",
            "since",
            lead("since").over(date_window).alias("until"),
            F.sum("orders").over(date_window).alias("open_orders"),
            F.sum("sales").over(date_window).cast(MONEY_TOTAL).alias("open_sales"),
        )
        .filter("open_orders > 0")
    )
    return (
        intervals.withColumn(
            "month_no", explode(sequence(month_number("since"), month_number("until")))
        )
        .join(
            dates.select("date_id", month_number("date_id").alias("month_no")),
            "month_no",
        )
        .filter("since <= date_id AND date_id < until")
        .select("date_id", "ship_mode_id", "open_orders", "open_sales")
    )


def delivery_time_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and tail percentiles of delivery time per ship mode and region, showing delays that averages hide."""
    return compute_delivery_percentiles(
        *read_tables(spark, data_dir, FACT_SHIPPING, FACT_SALES)
    )


def open_order_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """End-of-day count and sales value of unshipped orders per ship mode."""
    return compute_daily_backlog(*read_tables(spark, data_dir, FACT_SHIPPING, DIM_DATE))
