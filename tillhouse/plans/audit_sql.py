"""DuckDB reference queries that the tests use to verify the load audits."""

from tillhouse.plans.load_sql import keyed_lines_sql
from tillhouse.schema import DIM_CUSTOMER, DIM_PRODUCT, MEASURES

_CHANGED = ", ".join(
    f"CASE WHEN f.{name} IS DISTINCT FROM l.{name} THEN '{name}' END"
    for name in MEASURES
)

IGNORED_CORRECTIONS = f"""
SELECT order_id, line_id, concat_ws(',', {_CHANGED}) AS changed_columns,
       f.sales AS stored_sales, l.sales AS offered_sales
FROM fact_sales f JOIN staged_lines l USING (order_id, product_id)
QUALIFY line_id = max(line_id) OVER (PARTITION BY order_id) AND changed_columns != ''
"""

STALE_DIMENSION_ATTRIBUTES = " UNION ALL ".join(
    f"""SELECT '{table.name}' AS table_name, {table.key} AS key_value, '{name}' AS attribute,
               d.{name} AS stored_value, l.{name} AS latest_value
        FROM {table.name} d JOIN staged_lines l USING ({table.key})
        WHERE l.{name} IS NOT NULL
        QUALIFY line_id = max(line_id) OVER (PARTITION BY {table.key}) AND d.{name} IS DISTINCT FROM l.{name}"""
    for table in (DIM_CUSTOMER, DIM_PRODUCT)
    for name in table.attributes
)

FIRST_LINE_SALES_LOSS = f"""
SELECT year, month, count(*) AS line_count, count(*) FILTER (is_first) AS first_lines,
       coalesce(sum(sales), 0)::DECIMAL(28,4) AS all_sales,
       coalesce(sum(sales) FILTER (is_first), 0)::DECIMAL(28,4) AS kept_sales,
       (all_sales - kept_sales)::DECIMAL(28,4) AS lost_sales,
       lost_sales::DOUBLE / nullif(all_sales, 0)::DOUBLE AS lost_share
FROM (
    SELECT *, line_id = min(line_id) OVER (PARTITION BY order_id) AS is_first FROM {keyed_lines_sql()}
    QUALIFY line_id = min(line_id) OVER (PARTITION BY order_id, product_id))
GROUP BY year, month
"""

DAILY_LOAD_AUDIT = f"""
SELECT received_on, count(*) AS line_count,
       count(*) FILTER (fate = 'stored') AS stored_order_lines,
       count(*) FILTER (fate = 'new') AS new_orders,
       count(*) FILTER (fate = 'further') AS further_lines,
       count(*) FILTER (fate = 'new' AND received_on - order_date > 7) AS late_orders,
       (sum(sales) FILTER (fate = 'new'))::DECIMAL(28,4) AS added_sales
FROM (
    SELECT *, CASE WHEN order_id IN (SELECT order_id FROM fact_sales) THEN 'stored'
                   WHEN line_id = min(line_id) OVER (PARTITION BY order_id) THEN 'new'
                   ELSE 'further' END AS fate
    FROM {keyed_lines_sql()})
GROUP BY received_on
"""
