"""Top-down demand forecasting.

Most products' sales are too sparse to show seasonality or trend, but aggregate demand shows both clearly.
Total units are therefore forecast first and then allocated by each product's share of recent orders.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Mapping, Sequence
from datetime import date
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr

from tillhouse.functions.dates import month_number
from tillhouse.functions.text import is_known_id
from tillhouse.schema import FACT_SALES
from tillhouse.sources.tables import read_table

FIRST_FORECAST_MONTH = date(2021, 10, 1)
HORIZON_MONTHS = 3
# Monthly exponential decay factor for weighting historical orders.
DECAY = 0.9
# Order size is smoothed with a prior of this many average orders, so one bulk order can't dominate a forecast.
PRIOR_ORDERS = 50
# Leading or trailing months below this share of a typical month's orders are treated as date entry errors.
MIN_VOLUME_SHARE = 0.1


def select_demand_orders(sales: DataFrame) -> DataFrame:
    """Select dated orders with a known product and positive quantity, and add ``month_no``. Excludes returns."""
    orders = sales.filter(is_known_id("product_id")).filter(
        "quantity > 0 AND order_date IS NOT NULL"
    )
    return orders.withColumn("month_no", month_number("order_date"))


def get_active_months(order_counts: Mapping[int, int]) -> range:
    """Return the range from the first to the last month with significant volume, given monthly order counts.

    Typical volume is the order-weighted median of the counts, which is robust to many low-volume outlier months.
    """
    if not order_counts:
        return range(0)
    sorted_counts = sorted(order_counts.values())
    weighted_median = sorted_counts[
        bisect_left(list(accumulate(sorted_counts)), sum(sorted_counts) / 2)
    ]
    active_months = [
        month
        for month, count in order_counts.items()
        if count >= MIN_VOLUME_SHARE * weighted_median
    ]
    return range(min(active_months), max(active_months) + 1)


def forecast_total_demand(
    units: Mapping[int, int], start_month: int, horizon: int
) -> list[float]:
    """Forecast total units for ``horizon`` months from month number ``start_month``, given earlier monthly units.

    Each month's ratio to the twelve months before the start is assumed to match prior years, which captures
    both seasonality and growth. Falls back to a seasonal naive forecast with under two years of history,
    and to the mean with under one.
    """

    def sum_trailing_year(month: int) -> int:
        return sum(
            units.get(prior_month, 0) for prior_month in range(month - 12, month)
        )

    if not 0 < horizon <= 12:
        raise ValueError("the horizon must be between 1 and 12 months")
    first_month = min(units, default=start_month)
    prior_starts = range(start_month - 12, first_month + 11, -12)
    baseline_units = sum(map(sum_trailing_year, prior_starts))
    if baseline_units:
        scale = sum_trailing_year(start_month) / baseline_units
        return [
            scale * sum(units.get(month + offset, 0) for month in prior_starts)
            for offset in range(horizon)
        ]
    if start_month - first_month >= 12:
        return [
            float(units.get(start_month + offset - 12, 0)) for offset in range(horizon)
        ]
    return [
        sum_trailing_year(start_month) / max(start_month - first_month, 1)
    ] * horizon


def forecast_demand(
    orders: DataFrame, keys: Sequence[str], start_month: int, horizon: int
) -> DataFrame:
    """Forecast demand per key from ``select_demand_orders`` output, using only months before ``start_month``.

    ``forecasts`` holds the units for each of the ``horizon`` months. ``variance_per_unit`` is the demand
    variance per expected unit assuming Poisson order arrivals, and increases with order size.
    """
    history_df = orders.filter(f"month_no < {start_month:d}").withColumn(
        "weight", expr(f"pow({DECAY}, {start_month} - month_no)")
    )
    weighted_aggs = [
        expr("sum(weight) AS orders"),
        expr("sum(weight * quantity) AS units"),
        expr("sum(weight * quantity * quantity) AS squares"),
    ]
    unweighted_aggs = [F.count("*").alias("placed"), F.sum("quantity").alias("sold")]
    monthly_stats = sorted(
        history_df.groupBy("month_no").agg(*unweighted_aggs, *weighted_aggs).collect()
    )
    first_active_month = get_active_months(
        {row.month_no: row.placed for row in monthly_stats}
    ).start
    monthly_units = {
        row.month_no: row.sold
        for row in monthly_stats
        if row.month_no >= first_active_month
    }
    total_forecast = forecast_total_demand(monthly_units, start_month, horizon)
    total_orders, total_units, total_squares = (
        sum(row[name] for row in monthly_stats) or 1.0
        for name in ("orders", "units", "squares")
    )

    smoothed_units = col("units") + PRIOR_ORDERS * total_units / total_orders
    smoothed_squares = col("squares") + PRIOR_ORDERS * total_squares / total_orders
    share = (
        col("orders") * smoothed_units / (col("orders") + PRIOR_ORDERS) / total_units
    )
    return (
        history_df.groupBy(*keys)
        .agg(*weighted_aggs)
        .select(
            *keys,
            array(*(share * units for units in total_forecast)).alias("forecasts"),
            (smoothed_squares / smoothed_units).alias("variance_per_unit"),
        )
    )


def backtest_demand(
    sales: DataFrame,
    start_date: date = FIRST_FORECAST_MONTH,
    horizon: int = HORIZON_MONTHS,
) -> DataFrame:
    """Return forecast and actual units per product for ``horizon`` months from the month of ``start_date``."""
    start_month = start_date.year * 12 + start_date.month - 1
    orders = select_demand_orders(sales)
    actuals_df = (
        orders.filter(f"month_no BETWEEN {start_month} AND {start_month + horizon - 1}")
        .groupBy("product_id", expr(f"month_no - {start_month} AS ahead"))
        .agg(F.sum("quantity").alias("units"))
    )
    return (
        forecast_demand(orders, ["product_id"], start_month, horizon)
        .selectExpr("product_id", "posexplode(forecasts) AS (ahead, forecast_units)")
        .join(actuals_df, ["product_id", "ahead"], "left")
        .selectExpr(
            "product_id",
            f"add_months(DATE '{start_date.replace(day=1)}', ahead) AS month_start",
            "coalesce(units, 0) AS actual_units",
            "forecast_units",
        )
    )


def product_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual units per product for October to December 2021, trained on earlier orders."""
    return backtest_demand(read_table(spark, data_dir, FACT_SALES))
