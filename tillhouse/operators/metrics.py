"""The ten dashboard metrics. Each aggregates one fact measure by attributes of one dimension.

Facts are always pre-aggregated by foreign key before the dimension join. With one row per join key,
a high-volume customer or product can't skew the join and no dimension has to be broadcast.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    count,
    desc_nulls_first,
    expr,
    row_number,
)

from tillhouse.functions.dates import delivery_time
from tillhouse.schema import (
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_PRODUCT,
    DIM_REGION,
    DIM_SHIPMODE,
    FACT_CUSTOMER_BEHAVIOR,
    FACT_SALES,
    FACT_SHIPPING,
    MONEY_TOTAL,
    Table,
)

TOP_PRODUCT_COUNT = 10
MONTH = ("year", "month")


@dataclass(frozen=True)
class DimensionLink:
    """A foreign key from a fact table to a dimension."""

    fact: Table
    column: str
    dimension: Table


@dataclass(frozen=True)
class Metric:
    """The sum or average of ``measure`` grouped by ``labels``, returned as the column ``name``."""

    name: str
    measure: str
    link: DimensionLink
    labels: tuple[str, ...]
    average: bool = False


_SALE_REGION = DimensionLink(FACT_SALES, "region_id", DIM_REGION)
_SALE_DATE = DimensionLink(FACT_SALES, "order_date", DIM_DATE)
_SALE_PRODUCT = DimensionLink(FACT_SALES, "product_id", DIM_PRODUCT)
_BUYER = DimensionLink(FACT_CUSTOMER_BEHAVIOR, "customer_id", DIM_CUSTOMER)
_PURCHASE_DATE = DimensionLink(FACT_CUSTOMER_BEHAVIOR, "date_id", DIM_DATE)
_SHIP_MODE = DimensionLink(FACT_SHIPPING, "ship_mode_id", DIM_SHIPMODE)

SALES_BY_REGION = Metric("total_sales", "sales", _SALE_REGION, ("region",))
MONTHLY_SALES = Metric("total_sales", "sales", _SALE_DATE, MONTH)
SALES_BY_CATEGORY = Metric("total_sales", "sales", _SALE_PRODUCT, ("category",))
QUANTITY_BY_SEGMENT = Metric("total_quantity", "quantity", _BUYER, ("segment",))
MONTHLY_PROFIT = Metric("total_profit", "profit", _PURCHASE_DATE, MONTH)
SALES_BY_SHIP_MODE = Metric("total_sales", "sales", _SHIP_MODE, ("ship_mode",))
PURCHASE_VALUE_BY_SEGMENT = Metric(
    "total_purchase_value", "sales", _BUYER, ("segment",)
)
SALES_BY_PRODUCT = Metric("total_sales", "sales", _SALE_PRODUCT, ("product_name",))
DELIVERY_TIME_BY_SHIP_MODE = Metric(
    "avg_delivery_time", "delivery_time", _SHIP_MODE, ("ship_mode",), average=True
)
PROFIT_BY_SHIP_MODE = Metric(
    "avg_profit", "profit", _SHIP_MODE, ("ship_mode",), average=True
)


def measure_column(measure: str) -> Column:
    """Return the column for a stored measure, or the derived expression for delivery time."""
    return delivery_time() if measure == "delivery_time" else col(measure)


def evaluate_metric(metric: Metric, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute the metric for each label that has facts, excluding facts with no matching dimension row.

    A group with only null measures yields a null sum and is omitted from averages. Monthly
    metrics are sorted chronologically.
    """
    link = metric.link
    measure = measure_column(metric.measure)
    totals = (
        tables[link.fact.name]
        .groupBy(col(link.column).alias(link.dimension.key))
        .agg(F.sum(measure).alias("total"), count(measure).alias("measured"))
        .join(tables[link.dimension.name], link.dimension.key)
        .groupBy(*metric.labels)
        .agg(expr("sum(total) AS total"), expr("sum(measured) AS measured"))
    )
    if metric.average:
        totals = totals.filter("measured > 0")
        value_expr = "double(total) / measured"
    else:
        value_expr = (
            "total" if metric.measure == "quantity" else f"CAST(total AS {MONEY_TOTAL})"
        )
    result = totals.selectExpr(*metric.labels, f"{value_expr} AS {metric.name}")
    return result.orderBy(*MONTH) if metric.labels == MONTH else result


def ranking_order(total_col: str, name_col: str) -> list[Column]:
    """Return the sort order for the product ranking. Null totals sort first, matching database behavior."""
    return [desc_nulls_first(total_col), asc_nulls_first(name_col)]


def rank_products(
    tables: Mapping[str, DataFrame], k: int = TOP_PRODUCT_COUNT
) -> DataFrame:
    """Return the top ``k`` product names by sales. IDs that share a name count as one product."""
    sort_order = ranking_order("total_sales", "product_name")
    top_products = (
        evaluate_metric(SALES_BY_PRODUCT, tables).orderBy(*sort_order).limit(k)
    )
    return top_products.select(
        row_number().over(Window.orderBy(*sort_order)).alias("sales_rank"), "*"
    )
