"""Supplier order quantities based on stock counts and lead times.

Uses a periodic review policy with an order-up-to level. Each order must cover demand until the next
order arrives, which is one review period plus one lead time later.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    expr,
    floor,
    greatest,
    least,
    lit,
    rint,
    zeroifnull,
)

from tillhouse.analytics.products import DEFAULT_ABC_CLASS
from tillhouse.functions.dates import DAYS_PER_YEAR, month_number
from tillhouse.functions.text import normalize_text, is_known_id
from tillhouse.models.demand import (
    HORIZON_MONTHS,
    select_demand_orders,
    forecast_demand,
)
from tillhouse.models.stock import (
    compute_abc_classes,
    get_first_planned_month,
    safety_units,
)
from tillhouse.operators.joins import lookup
from tillhouse.runtime import materialize
from tillhouse.schema import FACT_SALES, STOCK_COUNTS
from tillhouse.sources.tables import read_tables

REGION_PRODUCT_KEYS = ["region_id", "product_id"]


def get_latest_counts(counts: DataFrame) -> DataFrame:
    """Return the latest ``on_hand`` (with its ``counted_on``) and latest ``lead_time_days`` per region and product.

    Records are ordered by count date, then entry order, so a recount takes precedence but a late-arriving
    older count does not. Undated counts, nulls and negative values are skipped in favour of the last valid value.
    """

    def get_latest_valid(column: str, measure_col: str) -> Column:
        return expr(
            f"max_by({column}, (counted_on, count_id)) FILTER (WHERE {measure_col} >= 0) AS {column}"
        )

    measure_cols = {
        "counted_on": "on_hand",
        "on_hand": "on_hand",
        "lead_time_days": "lead_time_days",
    }
    return (
        counts.filter("counted_on IS NOT NULL")
        .groupBy(*REGION_PRODUCT_KEYS)
        .agg(*map(get_latest_valid, measure_cols, measure_cols.values()))
    )


def estimate_remaining_stock(latest_counts: DataFrame, sales: DataFrame) -> DataFrame:
    """Add ``stock_units``: ``on_hand`` minus net units sold after the count date. Later deliveries are unknown."""
    daily_df = sales.groupBy(*REGION_PRODUCT_KEYS, "order_date").agg(
        F.sum("quantity").alias("units")
    )
    sold_df = (
        daily_df.join(latest_counts, REGION_PRODUCT_KEYS)
        .filter("order_date > counted_on")
        .groupBy(*REGION_PRODUCT_KEYS)
        .agg(F.sum("units").alias("sold"))
    )
    remaining_sql = "if(on_hand IS NULL, NULL, greatest(on_hand - coalesce(sold, 0), 0)) AS stock_units"
    return latest_counts.join(sold_df, REGION_PRODUCT_KEYS, "left").selectExpr(
        *latest_counts.columns, remaining_sql
    )


def compute_known_demand_share(
    orders: DataFrame, start_month: int, lookback_months: int
) -> float:
    """Return the share of units in the ``lookback_months`` before ``start_month`` from pairs with earlier demand.

    The forecast allocates all demand to known region-product pairs. In practice some of it goes to new pairs,
    so ordering the full forecast would overstock the known ones.
    """
    is_recent = f"month_no >= {start_month - lookback_months:d}"
    pairs_df = (
        orders.filter(f"month_no < {start_month:d}")
        .groupBy(*REGION_PRODUCT_KEYS)
        .agg(
            expr(f"sum(quantity) FILTER (WHERE {is_recent}) AS units"),
            expr(f"every({is_recent}) AS is_new"),
        )
    )
    return (
        pairs_df.selectExpr(
            "sum(units) FILTER (WHERE NOT is_new) / sum(units)"
        ).first()[0]
        or 1.0
    )


def plan_orders(
    sales: DataFrame,
    counts: DataFrame,
    review_months: int = HORIZON_MONTHS,
    as_of: date | None = None,
) -> DataFrame:
    """Compute the ``order_units`` needed to reach ``target_units`` per region and product at the ``as_of`` month end.

    Later sales and counts are ignored, and ``as_of`` defaults to the last month with significant volume. IDs are
    trimmed and lowercased for both joins and output. Every pair with demand or a stock count is included. A missing
    lead time defaults to the regional mean, and a pair without a count is treated as out of stock.

    ``status`` is ``uncounted``, ``runs_out`` (stockout within the lead time), ``reorder`` or ``enough``.
    """
    sales = _normalize_ids(sales)
    orders = select_demand_orders(sales)
    start_month = get_first_planned_month(orders, as_of)
    latest_counts = materialize(
        get_latest_counts(
            _normalize_ids(counts).filter(month_number("counted_on") < start_month)
        )
    )
    stock_df = estimate_remaining_stock(
        latest_counts, sales.filter(month_number("order_date") < start_month)
    )
    pairs_df = materialize(
        forecast_demand(orders, REGION_PRODUCT_KEYS, start_month, 12).join(
            stock_df, REGION_PRODUCT_KEYS, "full"
        )
    )
    avg_lead_times = latest_counts.groupBy("region_id").agg(
        ceil(avg("lead_time_days")).cast("int").alias("usual_days")
    )

    known_share = compute_known_demand_share(orders, start_month, review_months)
    lead_months = col("lead_time_days") / DAYS_PER_YEAR * 12
    status_sql = """CASE WHEN stock_units IS NULL THEN 'uncounted' WHEN order_units = 0 THEN 'enough'
                     WHEN stock_units < rint(lead_time_units) THEN 'runs_out' ELSE 'reorder' END"""
    return (
        lookup(
            pairs_df, avg_lead_times, ["region_id"], spread_by="product_id", how="left"
        )
        .join(compute_abc_classes(sales, start_month), "product_id", "left")
        .fillna({"abc_class": DEFAULT_ABC_CLASS, "variance_per_unit": 0.0})
        .withColumn("lead_time_days", coalesce("lead_time_days", "usual_days", lit(0)))
        .withColumn("lead_time_units", known_share * _cumulative_demand(lead_months))
        .withColumn(
            "expected_units",
            known_share * _cumulative_demand(lead_months + review_months),
        )
        .withColumn(
            "target_units", rint(col("expected_units") + safety_units()).cast("long")
        )
        .withColumn(
            "order_units", expr("greatest(target_units - coalesce(stock_units, 0), 0)")
        )
        .selectExpr(
            *REGION_PRODUCT_KEYS,
            "abc_class",
            f"make_date({start_month // 12}, {start_month % 12 + 1}, 1) AS order_on",
            *("counted_on", "on_hand", "stock_units", "lead_time_days"),
            *("expected_units", "target_units", "order_units"),
            f"{status_sql} AS status",
        )
    )


def _normalize_ids(df: DataFrame) -> DataFrame:
    normalized_df = df.withColumns(
        {name: normalize_text(name) for name in REGION_PRODUCT_KEYS}
    )
    return normalized_df.filter(is_known_id("region_id") & is_known_id("product_id"))


def _cumulative_demand(months: Column) -> Column:
    """Sum forecast demand over ``months``, which may be fractional. The twelve ``forecasts`` repeat annually."""

    def get_month_weight(offset: int) -> Column:
        return floor(months / 12) + least(
            greatest(months % 12 - offset, lit(0.0)), lit(1.0)
        )

    return sum(
        zeroifnull(col("forecasts")[offset]) * get_month_weight(offset)
        for offset in range(12)
    )


def stock_replenishment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute order quantities per region and product from forecast demand, stock counts and supplier lead times."""
    return plan_orders(*read_tables(spark, data_dir, FACT_SALES, STOCK_COUNTS))
