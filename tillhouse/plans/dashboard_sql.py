"""DuckDB reference queries that the tests use to verify the dashboard results."""

from collections.abc import Callable

from tillhouse.functions.expressions_sql import delivery_time
from tillhouse.operators.series import SERIES
from tillhouse.schema import WAREHOUSE, Table


def _group_by_sql(group_columns: str, agg_expr: str, source: str) -> str:
    return f"SELECT {group_columns}, {agg_expr} FROM {source} GROUP BY ALL ORDER BY ALL"


_SALES = "sum(sales)::DECIMAL(28,4)"
_BY_PRODUCT = "fact_sales JOIN dim_product USING (product_id)"
_BY_CUSTOMER = "fact_customer_behavior JOIN dim_customer USING (customer_id)"
_BY_MODE = "fact_shipping JOIN dim_shipmode USING (ship_mode_id)"
_DELIVERY_TIME = delivery_time("fact_shipping")

SALES_BY_REGION = _group_by_sql(
    "region", f"{_SALES} AS total_sales", "fact_sales JOIN dim_region USING (region_id)"
)
MONTHLY_SALES = _group_by_sql(
    "year, month",
    f"{_SALES} AS total_sales",
    "fact_sales JOIN dim_date ON order_date = date_id",
)
SALES_BY_CATEGORY = _group_by_sql("category", f"{_SALES} AS total_sales", _BY_PRODUCT)
QUANTITY_BY_SEGMENT = _group_by_sql(
    "segment", "sum(quantity)::BIGINT AS total_quantity", _BY_CUSTOMER
)
MONTHLY_PROFIT = _group_by_sql(
    "year, month",
    "sum(profit)::DECIMAL(28,4) AS total_profit",
    "fact_customer_behavior JOIN dim_date USING (date_id)",
)
SALES_BY_SHIP_MODE = _group_by_sql("ship_mode", f"{_SALES} AS total_sales", _BY_MODE)
PURCHASE_VALUE_BY_SEGMENT = _group_by_sql(
    "segment", f"{_SALES} AS total_purchase_value", _BY_CUSTOMER
)
TOP_PRODUCTS = f"""
SELECT row_number() OVER (ORDER BY total_sales DESC NULLS FIRST, product_name NULLS FIRST)::INT AS sales_rank, *
FROM ({_group_by_sql("product_name", f"{_SALES} AS total_sales", _BY_PRODUCT)})
QUALIFY sales_rank <= 10
"""
AVG_DELIVERY_TIME_BY_SHIP_MODE = _group_by_sql(
    "ship_mode",
    f"avg({_DELIVERY_TIME}) AS avg_delivery_time",
    f"{_BY_MODE} WHERE {_DELIVERY_TIME} IS NOT NULL",
)
AVG_PROFIT_BY_SHIP_MODE = _group_by_sql(
    "ship_mode",
    "sum(profit)::DOUBLE / count(*) AS avg_profit",
    f"{_BY_MODE} WHERE profit IS NOT NULL",
)

_MONTH = "printf('%d-%02d', year, month)"
# Each entry is (series name, query, label expression, value column, sort order).
_SERIES = (
    ("region", SALES_BY_REGION, "region", "total_sales", "label, value"),
    ("time", MONTHLY_SALES, _MONTH, "total_sales", "year, month"),
    ("category", SALES_BY_CATEGORY, "category", "total_sales", "label, value"),
    (
        "customer_segment",
        QUANTITY_BY_SEGMENT,
        "segment",
        "total_quantity",
        "label, value",
    ),
    ("profit_time", MONTHLY_PROFIT, _MONTH, "total_profit", "year, month"),
    ("ship_mode", SALES_BY_SHIP_MODE, "ship_mode", "total_sales", "label, value"),
    (
        "purchase_value",
        PURCHASE_VALUE_BY_SEGMENT,
        "segment",
        "total_purchase_value",
        "label, value",
    ),
    ("product", TOP_PRODUCTS, "product_name", "total_sales", "sales_rank"),
    (
        "delivery_time",
        AVG_DELIVERY_TIME_BY_SHIP_MODE,
        "ship_mode",
        "avg_delivery_time",
        "label, value",
    ),
    (
        "profit_by_shipmode",
        AVG_PROFIT_BY_SHIP_MODE,
        "ship_mode",
        "avg_profit",
        "label, value",
    ),
)
DASHBOARD_DATASET = " UNION ALL ".join(
    f"""SELECT '{name}' AS series, row_number() OVER (ORDER BY {order_by})::INT AS position, label, value
        FROM (SELECT *, coalesce({label}, 'None') AS label, coalesce({value}::DOUBLE, 0) AS value FROM ({query}))"""
    for name, query, label, value, order_by in _SERIES
)

DASHBOARD_COVERAGE = " UNION ALL ".join(
    f"""SELECT '{name}' AS series, count(measure) FILTER (is_linked) AS linked_facts,
               count(measure) FILTER (NOT is_linked) AS unlinked_facts,
               (sum(measure) FILTER (NOT is_linked))::DECIMAL(28,4) AS unlinked_total
        FROM (SELECT {_DELIVERY_TIME if metric.measure == "delivery_time" else metric.measure} AS measure,
                     ({metric.link.column} IN (SELECT {metric.link.dimension.key} FROM {metric.link.dimension.name}))
                     IS TRUE AS is_linked
              FROM {metric.link.fact.name})
        HAVING count(*) > 0""" for name, metric in SERIES.items()
)


def build_dashboard_sql(table_sql: Callable[[Table], str]) -> str:
    """Build the dashboard query for a warehouse in which each table is defined by ``table_sql(table)``."""
    table_ctes = ", ".join(
        f"built_{table.name} AS ({table_sql(table)})" for table in WAREHOUSE
    )
    alias_ctes = ", ".join(
        f"{table.name} AS (FROM built_{table.name})" for table in WAREHOUSE
    )
    return f"WITH {table_ctes} SELECT * FROM (WITH {alias_ctes} {DASHBOARD_DATASET})"
