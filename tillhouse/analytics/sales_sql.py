"""DuckDB reference queries used to test the sales reports."""

SALES_CUBE = """
SELECT grouping(year, r.region, category, segment)::INT AS rolled_up, year, r.region, category, segment,
       count(*) AS order_count, sum(sales)::DECIMAL(28,4) AS total_sales,
       sum(quantity)::BIGINT AS total_quantity, sum(profit)::DECIMAL(28,4) AS total_profit
FROM fact_sales
JOIN dim_date ON order_date = date_id JOIN dim_region r USING (region_id)
JOIN dim_product USING (product_id) JOIN dim_customer USING (customer_id)
GROUP BY CUBE (year, r.region, category, segment) HAVING count(*) > 0
"""

MONTHLY_GROWTH_BY_REGION = """
WITH months AS (
    SELECT region_id, date_trunc('month', order_date) AS start, sum(sales)::DECIMAL(28,4) AS total
    FROM fact_sales WHERE region_id IS NOT NULL AND order_date IS NOT NULL AND sales IS NOT NULL GROUP BY ALL)
SELECT m.region_id, year(m.start)::INT AS year, month(m.start)::INT AS month, m.total AS total_sales,
       (m.total - a.total)::DOUBLE / nullif(a.total, 0)::DOUBLE AS month_growth,
       (m.total - b.total)::DOUBLE / nullif(b.total, 0)::DOUBLE AS year_growth,
       sum(m.total) OVER (PARTITION BY m.region_id, year(m.start) ORDER BY m.start)::DECIMAL(28,4) AS year_to_date
FROM months m
LEFT JOIN months a ON a.region_id = m.region_id AND a.start = m.start - INTERVAL 1 MONTH
LEFT JOIN months b ON b.region_id = m.region_id AND b.start = m.start - INTERVAL 1 YEAR
"""

WEEKDAY_QUARTER_SALES = f"""
SELECT year, weekday, count(*) AS order_count,
       {", ".join(f"(sum(sales) FILTER (quarter = {n}))::DECIMAL(28,4) AS q{n}_sales" for n in (1, 2, 3, 4))}
FROM fact_sales JOIN dim_date ON order_date = date_id GROUP BY ALL
"""

DISCOUNT_PROFIT_BY_SUB_CATEGORY = """
SELECT sub_category, discount, count(*) AS order_count, count(*) FILTER (profit < 0) AS loss_orders,
       sum(sales)::DECIMAL(28,4) AS total_sales, sum(profit)::DECIMAL(28,4) AS total_profit,
       total_profit::DOUBLE / nullif(total_sales, 0)::DOUBLE AS margin
FROM fact_sales JOIN dim_product USING (product_id)
WHERE sales IS NOT NULL AND discount IS NOT NULL AND profit IS NOT NULL GROUP BY sub_category, discount
"""

CROSS_REGION_SALES = """
SELECT c.region AS home_region, r.region AS order_region, count(*) AS order_count,
       count(DISTINCT customer_id) AS customer_count, sum(sales)::DECIMAL(28,4) AS total_sales
FROM fact_sales JOIN dim_customer c USING (customer_id) JOIN dim_region r USING (region_id) GROUP BY ALL
"""
