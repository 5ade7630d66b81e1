"""DuckDB reference queries used to test the product reports."""

TOP_PRODUCTS_PER_REGION = """
SELECT region_id, year,
       row_number() OVER (
           PARTITION BY region_id, year ORDER BY total_sales DESC, product_name NULLS FIRST)::INT AS sales_rank,
       product_name, total_sales, order_count
FROM (
    SELECT region_id, year(order_date)::INT AS year, product_name,
           sum(sales)::DECIMAL(28,4) AS total_sales, count(*) AS order_count
    FROM fact_sales JOIN dim_product USING (product_id)
    WHERE region_id IS NOT NULL AND order_date IS NOT NULL AND sales IS NOT NULL GROUP BY ALL)
QUALIFY sales_rank <= 10
"""

PRODUCT_ABC_CLASSES = """
SELECT product_id, total_sales, sales_rank, so_far::DOUBLE / everything::DOUBLE AS cumulative_share,
       CASE WHEN (so_far - total_sales) * 100 < everything * 80 THEN 'A'
            WHEN (so_far - total_sales) * 100 < everything * 95 THEN 'B' ELSE 'C' END AS abc_class
FROM (
    SELECT *, row_number() OVER best AS sales_rank, sum(total_sales) OVER best AS so_far,
           sum(total_sales) OVER () AS everything
    FROM (
        SELECT product_id, sum(sales)::DECIMAL(28,4) AS total_sales FROM fact_sales
        WHERE product_id != 'nan' GROUP BY ALL HAVING sum(sales) > 0)
    WINDOW best AS (ORDER BY total_sales DESC, product_id))
"""

ROLLING_PRODUCT_DEMAND = """
WITH days AS (
    SELECT product_id, order_date, sum(coalesce(quantity, 0))::BIGINT AS units, sum(coalesce(sales, 0)) AS sales
    FROM fact_sales WHERE product_id != 'nan' AND order_date IS NOT NULL GROUP BY ALL)
SELECT d.product_id, d.order_date, d.units AS day_quantity,
       sum(e.units)::BIGINT AS quantity_28d, sum(e.sales)::DECIMAL(28,4) AS sales_28d
FROM days d JOIN days e ON e.product_id = d.product_id AND e.order_date BETWEEN d.order_date - 27 AND d.order_date
GROUP BY ALL
"""

BASKET_PRODUCT_PAIRS = """
WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS orders
    FROM (SELECT DISTINCT order_id, product_id FROM staged_lines WHERE order_id IS NOT NULL AND product_id IS NOT NULL))
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_orders,
       a.orders AS orders_a, b.orders AS orders_b, count(*) / a.orders AS confidence,
       count(*) * (SELECT count(DISTINCT order_id) FROM members) / (a.orders * b.orders) AS lift
FROM members a JOIN members b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.orders, b.orders HAVING count(*) >= 3
"""
