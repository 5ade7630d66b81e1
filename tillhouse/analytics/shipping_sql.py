"""DuckDB reference queries used to test the shipping reports."""

from tillhouse.functions.expressions_sql import delivery_time

DELIVERY_TIME_PERCENTILES = f"""
SELECT ship_mode_id, region_id, n AS order_count,
       {", ".join(f"times[({percent} * n + 99) // 100] AS p{percent}_time" for percent in (50, 90, 99))},
       times[n] AS max_time, shipped_early
FROM (
    SELECT ship_mode_id, region_id, count(*) AS n, list_sort(list({delivery_time("s")})) AS times,
           count(*) FILTER (s.ship_date < s.order_date) AS shipped_early
    FROM fact_shipping s JOIN fact_sales USING (order_id)
    WHERE s.order_date IS NOT NULL AND s.ship_date IS NOT NULL GROUP BY ALL)
"""

OPEN_ORDER_BACKLOG = """
SELECT date_id, ship_mode_id, count(*) AS open_orders, coalesce(sum(sales), 0)::DECIMAL(28,4) AS open_sales
FROM fact_shipping JOIN dim_date ON order_date <= date_id AND date_id < ship_date GROUP BY ALL
"""
