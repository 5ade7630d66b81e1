"""DuckDB reference queries that the tests use to verify the cleaning jobs."""

from tillhouse.functions.expressions_sql import (
    date,
    measure,
    is_missing_sql,
    text_or_null,
)
from tillhouse.schema import DATE_COLUMNS, MEASURES, ORDER_COLUMNS


def _clean_column_sql(column: str) -> str:
    if column in DATE_COLUMNS:
        return date(column)
    return (
        measure(column)
        if column in MEASURES
        else f"coalesce({text_or_null(column)}, 'nan')"
    )


_HAS_DATES = f"{date('order_date')} IS NOT NULL AND {date('ship_date')} IS NOT NULL"

CLEAN_ORDER_LINES = f"""
SELECT line_id, received_on, {", ".join(f"{_clean_column_sql(column)} AS {column}" for column in ORDER_COLUMNS)},
       region AS region_id, {_clean_column_sql("ship_mode")} AS ship_mode_id
FROM order_lines
WHERE {_HAS_DATES} AND NOT {is_missing_sql("region")}
"""

INVALID_ORDER_DATES = f"""
SELECT line_id, {text_or_null("order_id")} AS order_id, order_date AS raw_order_date
FROM order_lines WHERE {date("order_date")} IS NULL
"""

INVALID_REGIONS = f"""
SELECT line_id, {text_or_null("order_id")} AS order_id, region AS raw_region
FROM order_lines WHERE {is_missing_sql("region")}
"""

QUARANTINE_REJECTED_LINES = f"""
SELECT line_id, order_id, order_date, ship_date, region,
       {date("order_date")} IS NULL AS bad_order_date,
       {date("ship_date")} IS NULL AS bad_ship_date,
       {is_missing_sql("region")} AS missing_region
FROM order_lines WHERE bad_order_date OR bad_ship_date OR missing_region
"""

FILL_UNKNOWN_REGION = f"""
SELECT line_id, {_clean_column_sql("order_id")} AS order_id, {date("order_date")} AS order_date,
       coalesce({text_or_null("region")}, 'Unknown') AS region,
       coalesce({text_or_null("region")}, 'Unknown') AS region_id,
       {is_missing_sql("region")} AS defaulted
FROM order_lines WHERE {_HAS_DATES}
"""
