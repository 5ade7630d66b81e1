"""Target stock levels per region and product."""

from __future__ import annotations

from datetime import date
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from tillhouse.analytics.products import DEFAULT_ABC_CLASS, classify_products
from tillhouse.functions.dates import month_number
from tillhouse.models.demand import (
    HORIZON_MONTHS,
    select_demand_orders,
    forecast_demand,
    get_active_months,
)
from tillhouse.operators.joins import lookup
from tillhouse.schema import DIM_PRODUCT, DIM_REGION, FACT_SALES
from tillhouse.sources.tables import read_tables

# Target probability of avoiding a stockout, by ABC class. Class C covers expected demand with no safety stock.
SERVICE_LEVELS = {"A": 0.95, "B": 0.85, "C": 0.5}


def get_first_planned_month(orders: DataFrame, as_of: date | None) -> int:
    """Return the number of the month after ``as_of``, or after the last month with significant volume if unset."""
    if as_of:
        return as_of.year * 12 + as_of.month
    return get_active_months(dict(orders.groupBy("month_no").count().collect())).stop


def compute_abc_classes(sales: DataFrame, start_month: int) -> DataFrame:
    """Compute each product's ``abc_class`` from sales in the twelve months before month number ``start_month``."""
    trailing_year_df = sales.filter(
        month_number("order_date").between(start_month - 12, start_month - 1)
    )
    return classify_products(trailing_year_df).select("product_id", "abc_class")


def safety_units() -> Column:
    """Return the safety stock needed on top of ``expected_units`` to meet the ``abc_class`` service level."""
    z_scores = ", ".join(
        f"'{name}', {NormalDist().inv_cdf(level)}D"
        for name, level in SERVICE_LEVELS.items()
    )
    return expr(
        f"map({z_scores})[abc_class] * sqrt(expected_units * variance_per_unit)"
    )


def plan_stock(
    sales: DataFrame,
    products: DataFrame,
    regions: DataFrame,
    cover_months: int = HORIZON_MONTHS,
    as_of: date | None = None,
) -> DataFrame:
    """Compute target stock per region and product for the ``cover_months`` after the month of ``as_of``.

    ``as_of`` defaults to the last month with significant volume, so a mistyped date doesn't shift the plan.
    ``stock_units`` is ``expected_units`` plus ``safety_units``, rounded. Safety stock is the standard deviation
    of demand times the z-score for the product's ABC class, based on trailing twelve-month sales. Every pair
    with prior demand is included, with 0 units if it is no longer worth stocking. See ``replenishment``
    for order quantities that account for stock on hand.
    """
    orders = select_demand_orders(sales).filter("region_id IS NOT NULL")
    start_month = get_first_planned_month(orders, as_of)
    forecast_df = forecast_demand(
        orders, ["region_id", "product_id"], start_month, cover_months
    )
    return (
        lookup(
            forecast_df,
            regions,
            ["region_id"],
            spread_by="product_id",
            how="left",
            key_source=orders,
        )
        .join(compute_abc_classes(sales, start_month), "product_id", "left")
        .join(products, "product_id", "left")
        .selectExpr(
            "region_id",
            "region",
            "product_id",
            "product_name",
            "category",
            f"coalesce(abc_class, '{DEFAULT_ABC_CLASS}') AS abc_class",
            f"make_date({start_month // 12}, {start_month % 12 + 1}, 1) AS covers_from",
            "aggregate(forecasts, 0D, (total, units) -> total + units) AS expected_units",
            "variance_per_unit",
        )
        .withColumn("safety_units", safety_units())
        .withColumn("stock_units", expr("bigint(rint(expected_units + safety_units))"))
        .drop("variance_per_unit")
    )


def stock_reorder_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute target stock per region and product for the three months after the last active month."""
    return plan_stock(
        *read_tables(spark, data_dir, FACT_SALES, DIM_PRODUCT, DIM_REGION)
    )
