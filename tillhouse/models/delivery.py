"""Delivery time prediction from features available at order time.

The prediction is the median of the most specific group with enough historical orders. The median
minimises absolute error and is robust to outliers, such as ship dates a year late or before the order date.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, weekday

from tillhouse.functions.dates import delivery_time
from tillhouse.operators.joins import lookup
from tillhouse.operators.percentiles import cumulate, percentile
from tillhouse.runtime import materialize
from tillhouse.schema import FACT_SALES, FACT_SHIPPING
from tillhouse.sources.tables import read_tables

FIRST_PREDICTED_DAY = date(2021, 1, 1)
# Ordered from most to least predictive. Predictions back off by dropping trailing features.
FEATURES = ("ship_mode_id", "weekday", "region_id")
MIN_ORDERS = 10


def _with_features(shipping: DataFrame, sales: DataFrame) -> DataFrame:
    shipped_df = shipping.filter("ship_date IS NOT NULL").select(
        "order_id",
        "ship_mode_id",
        weekday("order_date").alias("weekday"),
        delivery_time().alias("actual_time"),
    )
    return shipped_df.join(sales.select("order_id", "region_id"), "order_id", "left")


def fit_medians(orders: DataFrame) -> DataFrame:
    """Compute the ``median`` delivery time for each combination of the first ``depth`` features with enough orders."""
    group_cols = ["depth", *FEATURES]
    grouping_sets = [
        ["actual_time", *FEATURES[:depth]] for depth in range(len(FEATURES) + 1)
    ]
    return (
        orders.groupBy("actual_time", *FEATURES)
        .count()
        .groupingSets(grouping_sets, "actual_time", *FEATURES)
        .agg(
            expr(f"{len(FEATURES)} - bit_count(grouping_id()) AS depth"),
            F.sum("count").alias("count"),
        )
        .transform(cumulate, group_cols, "actual_time")
        .filter(f"group_count >= {MIN_ORDERS} OR depth = 0")
        .groupBy(*group_cols)
        .agg(percentile("actual_time", 50).alias("median"))
    )


def predict_times(orders: DataFrame, medians: DataFrame) -> DataFrame:
    """Add ``predicted_time``. A null or unseen feature value falls back to a coarser median."""
    global_row = medians.filter("depth = 0").first()
    depths = range(len(FEATURES), 0, -1)
    joined_df = orders
    for depth in depths:
        level_df = medians.filter(f"depth = {depth}").selectExpr(
            *FEATURES[:depth], f"median AS median_{depth}"
        )
        joined_df = lookup(
            joined_df,
            level_df,
            FEATURES[:depth],
            spread_by="order_id",
            how="left",
            key_source=orders,
        )
    prediction = coalesce(
        *(f"median_{depth}" for depth in depths),
        lit(global_row.median if global_row else 0.0),
    )
    return joined_df.select(*orders.columns, prediction.alias("predicted_time"))


def backtest_delivery(
    shipping: DataFrame, sales: DataFrame, cutoff_date: date = FIRST_PREDICTED_DAY
) -> DataFrame:
    """Train on orders before ``cutoff_date`` and predict shipped orders placed on or after it."""
    is_train = col("order_date") < cutoff_date
    medians = materialize(fit_medians(_with_features(shipping.filter(is_train), sales)))
    predictions_df = predict_times(
        _with_features(shipping.filter(~is_train), sales), medians
    )
    return predictions_df.select("order_id", "actual_time", "predicted_time")


def delivery_time_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted and actual delivery times for orders from 2021 onwards."""
    return backtest_delivery(*read_tables(spark, data_dir, FACT_SHIPPING, FACT_SALES))
