"""Tests that sketch-based estimates stay within their documented error bounds."""

import pytest

from tests.support import run_sql
from tillhouse.analytics.estimates import (
    approx_distinct_customers,
    approx_frequent_keys,
    approx_order_value_quantiles,
)


@pytest.fixture(params=["small_dir", "large_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_distinct_customers(spark_at_scale, data_dir):
    _, exact = run_sql(
        data_dir,
        """SELECT region_id, date_trunc('month', order_date)::DATE AS month, count(*), count(DISTINCT customer_id)
           FROM fact_sales WHERE region_id IS NOT NULL AND order_date IS NOT NULL AND customer_id != 'nan'
           GROUP BY CUBE (region_id, month)""",
    )
    estimates = {
        row[:2]: row
        for row in approx_distinct_customers(spark_at_scale, data_dir).collect()
    }
    assert len(estimates) == len(exact)
    for region, month, order_count, customer_count in exact:
        assert estimates[region, month].order_count == order_count
        assert estimates[region, month].approx_customers == pytest.approx(
            customer_count, rel=0.05, abs=2
        )


def test_order_value_quantiles(spark_at_scale, data_dir):
    _, exact = run_sql(
        data_dir,
        """SELECT segment, year(date_id), list_sort(list(sales))
           FROM fact_customer_behavior JOIN dim_customer USING (customer_id)
           WHERE sales IS NOT NULL AND date_id IS NOT NULL GROUP BY ALL""",
    )
    estimates = {
        row[:2]: row[2:]
        for row in approx_order_value_quantiles(spark_at_scale, data_dir).collect()
    }
    assert len(estimates) == len(exact)
    for segment, year, amounts in exact:
        count, *quantiles = estimates[segment, year]
        assert count == len(amounts) and quantiles == sorted(quantiles)
        for probability, quantile in zip((0.5, 0.9, 0.99), quantiles):
            ranks = [
                rank
                for rank, amount in enumerate(amounts, start=1)
                if amount == quantile
            ]
            assert (
                min(abs(rank - probability * count) for rank in ranks)
                <= 0.005 * count + 1
            )


def test_frequent_keys(spark, data_dir):
    rows = approx_frequent_keys(spark, data_dir).collect()
    for column in ("customer_id", "product_id"):
        counts_sql = f"SELECT {column}, count(*) FROM staged_lines WHERE {column} IS NOT NULL GROUP BY 1"
        exact = dict(run_sql(data_dir, counts_sql)[1])
        total = sum(exact.values())
        estimates = {
            row.key_value: row.approx_lines for row in rows if row.column_name == column
        }
        assert {
            key for key, line_count in exact.items() if line_count >= 0.005 * total
        } <= set(estimates)
        for key, line_count in estimates.items():
            assert (
                exact[key] >= 0.004 * total
                and abs(line_count - exact[key]) <= 0.001 * total
            )
