"""Each model recovers a known pattern from a small synthetic dataset that includes edge cases."""

import random
from collections import Counter
from datetime import date, timedelta
from decimal import Decimal

import pytest

from tests.support import make_df, line, rows_of
from tillhouse.models import clusters, delivery, demand, losses, recommendations, stock
from tillhouse.schema import (
    DIM_PRODUCT,
    DIM_REGION,
    FACT_CUSTOMER_BEHAVIOR,
    FACT_SALES,
    FACT_SHIPPING,
    STAGED_LINES,
)

PAST, FUTURE = date(2020, 6, 1), date(2021, 6, 7)


def test_clustering_recovers_four_customer_segments(spark):
    # Per segment: days since the last order, order count, sales per order.
    segments = {1: (900, 1, 5), 2: (3, 1, 50), 3: (700, 20, 50), 4: (2, 20, 900)}
    rows = [
        {
            "customer_id": f"{segment}-{n}",
            "date_id": FUTURE - timedelta(recency_days + n % 2),
            "sales": amount + n % 3,
        }
        for segment, (recency_days, order_count, amount) in segments.items()
        for n in range(15)
        for _ in range(order_count)
    ]
    rows += [
        {"customer_id": "nan", "date_id": FUTURE, "sales": 1},
        {"customer_id": "undated", "sales": 1},
    ]
    result_df = clusters.cluster_customers(make_df(spark, FACT_CUSTOMER_BEHAVIOR, rows))
    assert rows_of(result_df, "customer_id", "cluster_no") == sorted(
        (f"{s}-{n}", s) for s in segments for n in range(15)
    )


def make_seasonal_orders(spark):
    """Build three years of orders where A sells four times as much as B and demand for both triples in December."""
    rows = [
        {
            "product_id": product,
            "region_id": "North",
            "order_date": date(year, month, 9),
            "quantity": 2,
            "sales": 10,
        }
        for year in (2019, 2020, 2021)
        for month in range(1, 13)
        for product in "AAAAB" * (3 if month == 12 else 1)
    ]
    edge_cases = [
        {"quantity": -50, "sales": None},
        {"quantity": None},
        {"product_id": "nan"},
        {"order_date": None},
    ]
    return make_df(
        spark, FACT_SALES, rows + [rows[0] | overrides for overrides in edge_cases]
    )


def test_forecast_recovers_stable_seasonality(spark):
    result_rows = rows_of(demand.backtest_demand(make_seasonal_orders(spark)))
    assert [actual for _, _, actual, _ in result_rows] == [8, 8, 24, 2, 2, 6]
    assert [forecast for _, _, _, forecast in result_rows] == pytest.approx(
        [8, 8, 24, 2, 2, 6]
    )


def test_planned_stock_is_demand_plus_safety_stock_by_abc_class(spark):
    products_df = make_df(
        spark, DIM_PRODUCT, [{"product_id": "A", "product_name": "Lamp"}]
    )
    plan_df = stock.plan_stock(
        make_seasonal_orders(spark), products_df, make_df(spark, DIM_REGION, [])
    )
    # 24 + 1.645 * sqrt(24 * 2) and 6 + 1.036 * sqrt(6 * 2)
    assert rows_of(
        plan_df, "product_id", "product_name", "abc_class", "covers_from", "stock_units"
    ) == [
        ("A", "Lamp", "A", date(2022, 1, 1), 35),
        ("B", None, "B", date(2022, 1, 1), 10),
    ]


def test_delivery_prediction_falls_back_for_sparse_or_unseen_groups(spark):
    history = (
        [("Road", "North", 5)] * 30
        + [("Road", "Isles", 9)] * 12
        + [("Road", "North", 400), ("Road", "Rare", 1)]
    )
    history += [("Air", "North", 2)] * 60
    expected = {("Road", "North"): 5, ("Road", "Isles"): 9, ("Road", "Rare"): 5}
    expected |= {("Road", None): 5, ("Boat", "North"): 2}
    orders = [(PAST, *order) for order in history] + [
        (FUTURE, mode, region, -1) for mode, region in expected
    ]
    rows = [
        {
            "order_id": f"{n:03}",
            "ship_mode_id": mode,
            "region_id": region,
            "order_date": order_date,
        }
        | {"ship_date": order_date + timedelta(delivery_days)}
        for n, (order_date, mode, region, delivery_days) in enumerate(orders)
    ]
    sales_df = make_df(spark, FACT_SALES, [row for row in rows if row["region_id"]])
    result_rows = rows_of(
        delivery.backtest_delivery(make_df(spark, FACT_SHIPPING, rows), sales_df)
    )
    assert [row[1:] for row in result_rows] == [
        (-1, predicted_days) for predicted_days in expected.values()
    ]


def test_loss_model_learns_margin_per_sub_category(spark):
    margins = {"thin": 15, "wide": 45}
    rows = [
        {
            "order_date": order_date,
            "product_id": product,
            "discount": Decimal(discount_pct) / 100,
        }
        | {"sales": sign * 100, "profit": sign * (margin - discount_pct)}
        for order_date in [PAST] * 5 + [FUTURE]
        for product, margin in margins.items()
        for discount_pct in range(0, 80, 10)
        for sign in (1, -1)
    ]
    products_df = make_df(
        spark,
        DIM_PRODUCT,
        [{"product_id": name, "sub_category": name} for name in margins],
    )
    result_df = losses.backtest_losses(
        make_df(spark, FACT_SALES, [*rows, {"order_date": PAST, "profit": 1}]),
        products_df,
    )
    assert [
        row.is_loss == (row.loss_probability > 0.5) for row in result_df.collect()
    ] == [True] * 32


def test_recommendations_match_brute_force_scoring(spark_at_scale, monkeypatch):
    monkeypatch.setattr(recommendations, "BLOCK_PLACES", 4)
    rng = random.Random(4)
    sub_categories = {
        f"P{n:02}": rng.choice(["Lamps", "Pens", "Mugs", None]) for n in range(60)
    }
    purchases = {
        f"C{n}": set(rng.sample(sorted(sub_categories), rng.choice([1, 3, 8, 57])))
        for n in range(40)
    }
    buyer_counts = Counter(
        product for products in purchases.values() for product in products
    )
    sub_category_counts = Counter(
        sub_categories[product] for product in buyer_counts.elements()
    )
    prior = recommendations.PRIOR_PRODUCTS / buyer_counts.total()

    expected = []
    for customer, products in sorted(purchases.items()):
        affinity = Counter(sub_categories[product] for product in products)
        scores = {
            p: buyer_counts[p]
            * (
                prior
                + affinity[sub_categories[p]] / sub_category_counts[sub_categories[p]]
            )
            for p in set(buyer_counts) - products
        }
        top_products = sorted(scores, key=lambda product: (-scores[product], product))[
            :5
        ]
        expected += [
            (customer, rank, product)
            for rank, product in enumerate(top_products, start=1)
        ]

    rows = [
        line(0, customer_id=c, product_id=p, sub_category=sub_categories[p])
        for c in purchases
        for p in purchases[c]
    ]
    rows += rows[:50] + [line(0, customer_id=None), line(0, product_id=None)]
    assert (
        rows_of(recommendations.recommend(make_df(spark_at_scale, STAGED_LINES, rows)))
        == expected
    )
