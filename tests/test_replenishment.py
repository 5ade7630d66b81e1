"""Validate replenishment orders against a hand-calculated example and against actual holdout demand."""

from datetime import date

import pytest
from pyspark.sql.functions import expr

from tests.support import make_df, rows_of
from tillhouse.functions.text import normalize_text
from tillhouse.models.replenishment import REGION_PRODUCT_KEYS, plan_orders
from tillhouse.models.stock import SERVICE_LEVELS
from tillhouse.schema import FACT_SALES, STOCK_COUNTS
from tillhouse.sources.tables import read_tables


def test_orders_replenish_stock_to_cover_demand_until_next_delivery(spark_at_scale):
    sales = [
        {
            "product_id": product,
            "region_id": "North",
            "order_date": date(year, month, 9),
            "quantity": 2,
            "sales": 10,
        }
        for year in (2019, 2020, 2021)
        for month in range(1, 13)
        for product in "AAAAAAAABC"
    ]
    stock_counts = [
        (1, date(2021, 12, 1), "A", "North", 99, 61),
        (2, date(2021, 12, 1), "a ", "NORTH", 20, None),
        (3, date(2021, 6, 1), "A", "North", 500, 5),
        (4, date(2021, 12, 20), "A", "North", -3, -1),
        (5, date(2031, 1, 1), "A", "North", 700, 1),
        (6, None, "B", "North", 800, 1),
        (7, date(2021, 12, 9), "C", "North", 5, 0),
        (8, date(2021, 3, 1), "Unsold", "North", 4, 731),
        (9, date(2021, 3, 1), "nan", "North", 4, 1),
        (10, date(2021, 3, 1), "A", None, 4, 1),
    ]
    plan_df = plan_orders(
        make_df(spark_at_scale, FACT_SALES, sales),
        make_df(
            spark_at_scale,
            STOCK_COUNTS,
            [dict(zip(STOCK_COUNTS.columns, row)) for row in stock_counts],
        ),
    )
    # A: 16 a month for 3 + 2 months, plus 1.645 * sqrt(80 * 2). B: 2 a month for 3 + 8.7 months, plus 1.036 * 6.8.
    assert rows_of(
        plan_df,
        "product_id",
        "stock_units",
        "lead_time_days",
        "target_units",
        "order_units",
        "status",
    ) == [
        ("a", 4, 61, 101, 97, "runs_out"),
        ("b", None, 264, 30, 30, "uncounted"),
        ("c", 5, 0, 10, 5, "reorder"),
        ("unsold", 4, 731, 0, 0, "enough"),
    ]


def test_target_stock_meets_service_levels_within_tolerance(spark, large_dir):
    sales_df, stock_counts_df = read_tables(spark, large_dir, FACT_SALES, STOCK_COUNTS)
    plan_df = plan_orders(sales_df, stock_counts_df, as_of=date(2021, 6, 30))
    holdout_df = sales_df.where(
        "quantity > 0 AND order_date >= '2021-07-01'"
    ).withColumns({key: normalize_text(key) for key in REGION_PRODUCT_KEYS})
    sold_expr = expr(
        "coalesce(sum(quantity) FILTER (WHERE order_date < DATE '2021-10-01' + lead_time_days), 0) AS sold"
    )
    result_pdf = (
        plan_df.join(holdout_df, REGION_PRODUCT_KEYS, "left")
        .groupBy(*plan_df.columns)
        .agg(sold_expr)
        .toPandas()
    )

    assert not result_pdf.duplicated(
        REGION_PRODUCT_KEYS
    ).any() and result_pdf.counted_on.dropna().max() < date(2021, 7, 1)
    assert result_pdf.expected_units.sum() == pytest.approx(
        result_pdf.sold.sum(), rel=0.15
    )
    achieved_levels = (
        (result_pdf.sold <= result_pdf.target_units)
        .groupby(result_pdf.abc_class)
        .mean()
    )
    assert all(
        achieved_levels[abc_class] >= target_level - 0.05
        for abc_class, target_level in SERVICE_LEVELS.items()
    )
