"""DuckDB reference queries that produce the expected results for the data quality tests."""

from tillhouse.functions.expressions_sql import (
    date,
    folded,
    measure,
    is_missing_sql,
    text_or_null,
)
from tillhouse.schema import DATE_COLUMNS, FACTS, MEASURES, ORDER_COLUMNS


def _convert_column_sql(column: str) -> str:
    if column in DATE_COLUMNS:
        return date(column)
    return measure(column) if column in MEASURES else column


RAW_COLUMN_PROFILE = " UNION ALL ".join(
    f"""SELECT '{column}' AS column_name, count(*) AS row_count,
               count(*) FILTER ({is_missing_sql(column)}) AS missing_count,
               count(*) FILTER (NOT {is_missing_sql(column)} AND {_convert_column_sql(column)} IS NULL) AS invalid_count,
               count(DISTINCT {text_or_null(column)}) AS distinct_count,
               max(length({text_or_null(column)}))::INT AS max_length
        FROM order_lines""" for column in ORDER_COLUMNS
)

PRIMARY_KEY_VIOLATIONS = """
SELECT table_name, key_value, count(*) AS offered_rows,
       CASE WHEN key_value IS NULL THEN 'null_key' ELSE 'duplicate_key' END AS violation
FROM (
    SELECT 'fact_sales' AS table_name, order_id AS key_value FROM staged_lines
    UNION ALL SELECT 'dim_customer', customer_id
    FROM (SELECT DISTINCT customer_id, customer_name, segment, state, region FROM staged_lines)
    UNION ALL SELECT 'dim_product', product_id
    FROM (SELECT DISTINCT product_id, product_name, category, sub_category FROM staged_lines)
    UNION ALL SELECT 'dim_region', region FROM (SELECT DISTINCT region, country, state, city FROM staged_lines))
GROUP BY table_name, key_value HAVING key_value IS NULL OR count(*) > 1
"""

FOREIGN_KEY_VIOLATIONS = " UNION ALL ".join(
    f"""SELECT '{fact.name}' AS table_name, '{dimension.key}' AS column_name,
               {dimension.key}::VARCHAR AS key_value, count(*) AS fact_rows
        FROM {fact.name} ANTI JOIN {dimension.name} USING ({dimension.key})
        WHERE {dimension.key} IS NOT NULL GROUP BY {dimension.key}"""
    for fact in FACTS
    for dimension in fact.dimensions
)

FACT_RECONCILIATION = """
SELECT order_id, bool_or(fact = 1) AS in_sales, bool_or(fact = 2) AS in_behavior, bool_or(fact = 3) AS in_shipping,
       count(DISTINCT (customer_id, product_id, order_date, sales, discount, profit)) > 1
       OR count(DISTINCT [quantity]) FILTER (fact < 3) > 1 AS values_differ
FROM (
    SELECT 1 AS fact, * FROM fact_sales
    UNION ALL BY NAME SELECT 2 AS fact, *, date_id AS order_date FROM fact_customer_behavior
    UNION ALL BY NAME SELECT 3 AS fact, * FROM fact_shipping)
GROUP BY order_id HAVING count(*) < 3 OR values_differ
"""

NEAR_DUPLICATE_KEYS = f"""
SELECT *, first_value(spelling) OVER (PARTITION BY column_name, folded ORDER BY line_count DESC, spelling) AS preferred
FROM (
    SELECT column_name, spelling, {folded("spelling")} AS folded, count(*) AS line_count
    FROM staged_lines
    UNPIVOT (spelling FOR column_name IN (order_id, customer_id, product_id, region, ship_mode, segment))
    GROUP BY ALL)
QUALIFY count(*) OVER (PARTITION BY column_name, folded) > 1
"""
