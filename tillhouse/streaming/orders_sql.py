"""DuckDB reference queries that the tests use to verify the final state of the streaming output tables."""

from tillhouse.plans.load_sql import keyed_lines_sql

_FIRST_LINES = f"(FROM {keyed_lines_sql()} QUALIFY line_id = min(line_id) OVER (PARTITION BY order_id))"

STREAM_NEW_ORDERS = f"""
SELECT order_id, line_id, customer_id, product_id, region_id, order_date, sales, quantity, discount, profit
FROM {_FIRST_LINES} ANTI JOIN fact_sales USING (order_id)
"""

STREAM_CUSTOMER_VALUE = f"""
SELECT customer_id, count(*) AS order_count, min(order_date) AS first_order_date, max(order_date) AS last_order_date,
       sum(sales)::DECIMAL(28,4) AS total_sales, sum(profit)::DECIMAL(28,4) AS total_profit
FROM {_FIRST_LINES} GROUP BY ALL
"""

STREAM_SLIDING_CATEGORY_SALES = """
SELECT date_trunc('week', order_date)::DATE - days_back AS window_start, coalesce(p.category, 'nan') AS category,
       count(*) AS line_count, sum(sales)::DECIMAL(28,4) AS total_sales, sum(quantity)::BIGINT AS total_quantity
FROM (SELECT *, unnest([0, 7, 14, 21]) AS days_back FROM staged_lines) LEFT JOIN dim_product p USING (product_id)
GROUP BY 1, 2
"""
