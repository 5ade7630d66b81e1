"""DuckDB reference queries that produce the expected results for the merge job tests."""

from tillhouse.plans.load_sql import LOAD_FACT_SALES, keyed_lines_sql
from tillhouse.schema import DIM_PRODUCT, MEASURES

LOAD_LINE_GRAIN_FACT = f"""
SELECT order_id, product_id, row_number() OVER (PARTITION BY order_id ORDER BY line_id)::INT AS line_no,
       line_id, customer_id, region_id, order_date, sales, quantity, discount, profit
FROM (FROM {keyed_lines_sql()} QUALIFY line_id = min(line_id) OVER (PARTITION BY order_id, product_id))
"""

UPSERT_ORDER_CORRECTIONS = f"""
SELECT b.order_id, b.customer_id, b.product_id, b.region_id, b.order_date,
       {", ".join(f"if(l.line_id IS NULL, b.{name}, l.{name}) AS {name}" for name in MEASURES)},
       CASE WHEN b.order_id NOT IN (SELECT order_id FROM fact_sales) THEN 'inserted'
            WHEN l.line_id IS NULL THEN 'kept'
            WHEN {" OR ".join(f"b.{name} IS DISTINCT FROM l.{name}" for name in MEASURES)} THEN 'updated'
            ELSE 'kept' END AS action
FROM ({LOAD_FACT_SALES}) b LEFT JOIN {keyed_lines_sql()} l USING (order_id, product_id)
QUALIFY row_number() OVER (PARTITION BY b.order_id ORDER BY l.line_id DESC) = 1
"""

_LATEST = ", ".join(
    f"arg_max({name}, line_id) AS {name}" for name in DIM_PRODUCT.attributes
)
_MERGED = ", ".join(
    f"coalesce(l.{name}, if(d.product_id IS NULL, 'nan', d.{name})) AS {name}"
    for name in DIM_PRODUCT.attributes
)
_CHANGED = " OR ".join(
    f"(l.{name} IS NOT NULL AND l.{name} IS DISTINCT FROM d.{name})"
    for name in DIM_PRODUCT.attributes
)
UPSERT_DIM_PRODUCT = f"""
SELECT product_id, {_MERGED},
       CASE WHEN d.product_id IS NULL THEN 'inserted' WHEN {_CHANGED} THEN 'updated' ELSE 'kept' END AS action
FROM dim_product d
FULL JOIN (SELECT product_id, {_LATEST} FROM staged_lines WHERE product_id IS NOT NULL GROUP BY ALL) l
USING (product_id)
"""

CUSTOMER_HISTORY = """
WITH marked AS (
    SELECT *, (customer_name IS DISTINCT FROM lag(customer_name) OVER customer
               OR segment IS DISTINCT FROM lag(segment) OVER customer)::INT AS opens
    FROM staged_lines
    WHERE customer_id IS NOT NULL AND customer_name IS NOT NULL AND segment IS NOT NULL
    WINDOW customer AS (PARTITION BY customer_id ORDER BY line_id)),
versions AS (
    SELECT customer_id, version_no, customer_name, segment,
           arg_min(received_on, line_id) AS valid_from, count(*) AS line_count
    FROM (SELECT *, sum(opens) OVER (PARTITION BY customer_id ORDER BY line_id)::INT AS version_no FROM marked)
    GROUP BY ALL)
SELECT * EXCLUDE (line_count), lead(valid_from) OVER (PARTITION BY customer_id ORDER BY version_no) AS valid_to,
       valid_to IS NULL AS is_current, line_count
FROM versions
"""
