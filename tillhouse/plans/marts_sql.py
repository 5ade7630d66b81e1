"""DuckDB reference queries that the tests use to verify the data marts."""

from tillhouse.plans.load_sql import LOAD_FACT_SALES

ORDER_MART_EXPORT = """
SELECT f.order_id, f.order_date, year, quarter, weekday, f.customer_id, customer_name, segment,
       f.product_id, product_name, category, sub_category, r.region, ship_mode, ship_date,
       f.sales, f.quantity, f.discount, f.profit
FROM fact_sales f
LEFT JOIN dim_date d ON d.date_id = f.order_date
LEFT JOIN dim_customer c ON c.customer_id = f.customer_id
LEFT JOIN dim_product p ON p.product_id = f.product_id
LEFT JOIN dim_region r ON r.region_id = f.region_id
LEFT JOIN fact_shipping s ON s.order_id = f.order_id
LEFT JOIN dim_shipmode m ON m.ship_mode_id = s.ship_mode_id
"""

REFRESH_MONTHLY_SUMMARY = f"""
SELECT date_trunc('month', order_date)::DATE AS month_start, region_id, count(*) AS order_count,
       count(*) FILTER (is_new) AS new_orders,
       sum(sales)::DECIMAL(28,4) AS total_sales, sum(profit)::DECIMAL(28,4) AS total_profit
FROM (SELECT *, order_id NOT IN (SELECT order_id FROM fact_sales) AS is_new FROM ({LOAD_FACT_SALES}))
WHERE order_date IS NOT NULL GROUP BY ALL
"""
