"""DuckDB reference queries used to test the customer reports."""

_PURCHASES_SQL = (
    "(FROM fact_customer_behavior WHERE customer_id != 'nan' AND date_id IS NOT NULL)"
)

CUSTOMER_RFM_SCORES = f"""
SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER ())::INT AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY total_sales) - 1) // count(*) OVER ())::INT AS value_score
FROM (
    SELECT customer_id, (max(max(date_id)) OVER () - max(date_id))::INT AS recency_days,
           count(*) AS order_count, coalesce(sum(sales), 0)::DECIMAL(28,4) AS total_sales
    FROM {_PURCHASES_SQL} GROUP BY customer_id)
"""

CUSTOMER_COHORT_RETENTION = f"""
WITH cohorts AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_month) AS cohort_size
    FROM (SELECT customer_id, date_trunc('month', min(date_id))::DATE AS cohort_month FROM {_PURCHASES_SQL} GROUP BY 1))
SELECT cohort_month, date_diff('month', cohort_month, date_id)::INT AS months_since,
       count(DISTINCT customer_id) AS active_customers, cohort_size,
       count(DISTINCT customer_id) / cohort_size AS retention, sum(sales)::DECIMAL(28,4) AS total_sales
FROM {_PURCHASES_SQL} JOIN cohorts USING (customer_id) GROUP BY cohort_month, months_since, cohort_size
"""
