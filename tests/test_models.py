"""The models outperform simple baselines on held-out orders, without data leakage."""

from collections import Counter, defaultdict
from datetime import date
from itertools import islice

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tests.support import (
    assert_same_rows,
    make_df,
    line,
    read_rows,
    rows_of,
    run_sql,
    write_data_folder,
)
from tillhouse.functions.expressions_sql import delivery_time
from tillhouse.models import clusters, delivery, demand, losses, recommendations, stock
from tillhouse.schema import (
    DIM_PRODUCT,
    DIM_REGION,
    FACT_CUSTOMER_BEHAVIOR,
    FACT_SALES,
    FACT_SHIPPING,
    STAGED_LINES,
)
from tillhouse.sources.tables import read_table, read_tables


@pytest.fixture(params=["sf0.01", "sf0.1"])
def data_dir(request, data_root):
    return f"{data_root}/{request.param}"


def test_clusters_have_lower_inertia_than_sales_quartiles(spark, data_dir):
    result_pdf = (
        clusters.customer_value_clusters(spark, data_dir)
        .toPandas()
        .astype({"total_sales": float})
    )
    result_pdf = result_pdf.sort_values(
        ["total_sales", "customer_id"], ignore_index=True
    )
    features = np.log1p(result_pdf[list(clusters.FEATURES)])
    features = (features - features.mean()) / features.std(ddof=0)

    def compute_inertia(labels):
        return (
            ((features - features.groupby(labels).transform("mean")) ** 2)
            .to_numpy()
            .sum()
        )

    mean_sales = result_pdf.groupby("cluster_no").total_sales.mean()
    assert list(mean_sales.index) == [1, 2, 3, 4] and mean_sales.is_monotonic_increasing
    assert compute_inertia(result_pdf.cluster_no) <= 0.85 * compute_inertia(
        result_pdf.index * 4 // len(result_pdf)
    )


@pytest.mark.parametrize(
    ("amounts", "expected"),
    [([5], [1]), ([5, 5, 5], [1, 1, 1]), ([9, 5, 9, 5], [2, 1, 2, 1])],
)
def test_customers_with_identical_features_share_a_cluster(spark, amounts, expected):
    rows = [
        {"customer_id": f"C{n}", "date_id": date(2021, 1, 1), "sales": sales}
        for n, sales in enumerate(amounts)
    ]
    result_df = clusters.cluster_customers(make_df(spark, FACT_CUSTOMER_BEHAVIOR, rows))
    assert [
        cluster_no for _, cluster_no in rows_of(result_df, "customer_id", "cluster_no")
    ] == expected


def test_forecast_beats_prior_year_mean_baseline(spark, data_dir):
    result_pdf = demand.product_demand_forecast(spark, data_dir).toPandas()
    _, monthly_means = run_sql(
        data_dir,
        """SELECT product_id, coalesce(sum(quantity) FILTER (order_date >= '2020-10-01'), 0) / 12 FROM fact_sales
           WHERE quantity > 0 AND product_id != 'nan' AND order_date < '2021-10-01' GROUP BY 1""",
    )
    baseline = result_pdf.product_id.map(dict(monthly_means))
    assert (
        len(result_pdf) == 3 * len(monthly_means)
        and (result_pdf.forecast_units >= 0).all()
    )
    assert result_pdf.forecast_units.sum() == pytest.approx(
        result_pdf.actual_units.sum(), rel=0.25
    )
    assert ((result_pdf.forecast_units - result_pdf.actual_units) ** 2).sum() < (
        (baseline - result_pdf.actual_units) ** 2
    ).sum()


def test_total_demand_forecast_adapts_to_history_length():
    monthly_units = [10] * 11 + [50]
    three_year_history = dict(
        enumerate(units * growth for growth in (1, 2, 4) for units in monthly_units)
    )
    assert demand.forecast_total_demand(three_year_history, 36, 12) == pytest.approx(
        [units * 8 for units in monthly_units]
    )
    assert (
        demand.forecast_total_demand(dict(enumerate(monthly_units)), 12, 12)
        == monthly_units
    )
    assert demand.forecast_total_demand({5: 10, 6: 20}, 7, 2) == [15, 15]
    assert demand.forecast_total_demand({}, 7, 1) == [0]


def test_delivery_model_beats_global_median_baseline(spark, data_dir):
    result_pdf = delivery.delivery_time_model(spark, data_dir).toPandas()
    _, [(median,)] = run_sql(
        data_dir,
        f"SELECT median({delivery_time('s')}) FROM fact_shipping s WHERE order_date < '2021-01-01'",
    )
    assert (result_pdf.predicted_time - result_pdf.actual_time).abs().mean() <= 0.7 * (
        median - result_pdf.actual_time
    ).abs().mean()


def test_loss_model_meets_roc_auc_threshold(spark, data_dir):
    result_pdf = losses.loss_order_model(spark, data_dir).toPandas()
    n_pos = result_pdf.is_loss.sum()
    n_neg = (~result_pdf.is_loss).sum()
    auc = (
        result_pdf.loss_probability.rank()[result_pdf.is_loss].sum()
        - n_pos * (n_pos + 1) / 2
    ) / (n_pos * n_neg)
    assert auc >= 0.95


def test_holdout_labels_do_not_leak_into_predictions(spark_at_scale, awkward_dir):
    sales_df, shipping_df, products_df = read_tables(
        spark_at_scale, awkward_dir, FACT_SALES, FACT_SHIPPING, DIM_PRODUCT
    )

    def perturb_holdout(df, column, value_expr, cutoff_date):
        return df.withColumn(
            column, expr(f"if(order_date >= '{cutoff_date}', {value_expr}, {column})")
        )

    def assert_same_predictions(before_df, after_df, label_col):
        assert rows_of(before_df, label_col) != rows_of(after_df, label_col)
        assert_same_rows(after_df.drop(label_col), before_df.drop(label_col).collect())

    changed_quantity_df = perturb_holdout(
        sales_df, "quantity", "7", demand.FIRST_FORECAST_MONTH
    )
    assert_same_predictions(
        demand.backtest_demand(sales_df),
        demand.backtest_demand(changed_quantity_df),
        "actual_units",
    )
    delayed_df = perturb_holdout(
        shipping_df, "ship_date", "ship_date + 9", delivery.FIRST_PREDICTED_DAY
    )
    assert_same_predictions(
        *(delivery.backtest_delivery(df, sales_df) for df in (shipping_df, delayed_df)),
        "actual_time",
    )
    negated_profit_df = perturb_holdout(
        sales_df, "profit", "-profit", losses.FIRST_SCORED_DAY
    )
    assert_same_predictions(
        losses.backtest_losses(sales_df, products_df),
        losses.backtest_losses(negated_profit_df, products_df),
        "is_loss",
    )


@pytest.mark.parametrize(
    ("query", "known_part"),
    [
        (
            delivery.delivery_time_model,
            f"""SELECT order_id, {delivery_time("s")} FROM fact_shipping s
                WHERE order_date >= '2021-01-01' AND ship_date IS NOT NULL""",
        ),
        (
            losses.loss_order_model,
            "SELECT order_id, profit < 0 FROM fact_sales WHERE order_date >= '2021-01-01' AND profit IS NOT NULL",
        ),
        (
            clusters.customer_value_clusters,
            """SELECT customer_id, max(max(date_id)) OVER () - max(date_id), count(*), sum(sales)
               FROM fact_customer_behavior
               WHERE date_id IS NOT NULL AND sales > 0 AND customer_id != 'nan' GROUP BY 1""",
        ),
        (
            demand.product_demand_forecast,
            """SELECT product_id, month, sum(if(date_trunc('month', order_date) = month, quantity, 0))
               FROM (SELECT *, make_date(2021, unnest([10, 11, 12]), 1) AS month FROM fact_sales)
               WHERE quantity > 0 AND product_id != 'nan' GROUP BY ALL HAVING min(order_date) < '2021-10-01'""",
        ),
    ],
    ids=["delivery", "losses", "clusters", "demand"],
)
def test_eligible_edge_case_rows_get_finite_predictions(
    spark_at_scale, awkward_dir, query, known_part
):
    result_df = query(spark_at_scale, awkward_dir)
    assert_same_rows(
        result_df.select(result_df.columns[:-1]), run_sql(awkward_dir, known_part)[1]
    )
    assert np.isfinite(result_df.toPandas().iloc[:, -1]).all()


def split_purchases_at_cutoff(data_dir):
    """Split each customer's purchased products into training (before the cutoff) and holdout sets."""
    train = defaultdict(set)
    holdout = defaultdict(set)
    for row in read_rows(data_dir, STAGED_LINES):
        if row["customer_id"] is not None and row["product_id"] is not None:
            split = (
                train
                if row["order_date"] < recommendations.FIRST_UNSEEN_DAY
                else holdout
            )
            split[row["customer_id"]].add(row["product_id"])
    return train, holdout


def validate_recommendations(result_df, purchases):
    catalog = set().union(*purchases.values())
    recommended = defaultdict(list)
    for customer, rank, product in rows_of(result_df):
        recommended[customer].append(product)
        assert (
            rank == len(recommended[customer])
            and product in catalog
            and product not in purchases[customer]
        )
    for customer, products in purchases.items():
        assert (
            len(set(recommended[customer]))
            == len(recommended[customer])
            == min(5, len(catalog) - len(products))
        )
    return recommended


def count_hits(spark, data_dir):
    """Count customers with a top-5 hit in the holdout period, for the model and for the popularity baseline."""
    train, holdout = split_purchases_at_cutoff(data_dir)
    recommended = validate_recommendations(
        recommendations.product_recommendations(spark, data_dir), train
    )
    buyer_counts = Counter(
        product for products in train.values() for product in products
    )
    best_sellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    hits = sum(
        not holdout[customer].isdisjoint(recommended[customer]) for customer in train
    )
    baseline_hits = sum(
        not holdout[customer].isdisjoint(
            islice((p for p in best_sellers if p not in products), 5)
        )
        for customer, products in train.items()
    )
    return hits, baseline_hits


def test_recommendations_beat_popularity_baseline(spark, data_dir):
    hits, baseline_hits = count_hits(spark, data_dir)
    assert hits > baseline_hits


def test_edge_case_customers_get_complete_recommendations(spark_at_scale, awkward_dir):
    validate_recommendations(
        recommendations.product_recommendations(spark_at_scale, awkward_dir),
        split_purchases_at_cutoff(awkward_dir)[0],
    )


def test_recommends_remaining_products_when_fewer_than_k_are_unpurchased(spark):
    purchases = {"all": range(30), "most": range(28), "one": [0]}
    rows = [
        line(0, customer_id=customer, product_id=f"P{n:02}")
        for customer in purchases
        for n in purchases[customer]
    ]
    result_df = recommendations.recommend(make_df(spark, STAGED_LINES, rows), k=3)
    assert rows_of(result_df.where("customer_id != 'one'")) == [
        ("most", 1, "P28"),
        ("most", 2, "P29"),
    ]


def test_stock_plan_meets_service_levels_within_tolerance(spark, large_dir):
    sales_df, products_df, regions_df = read_tables(
        spark, large_dir, FACT_SALES, DIM_PRODUCT, DIM_REGION
    )
    plan_pdf = stock.plan_stock(
        sales_df.where("order_date < '2021-10-01'"), products_df, regions_df
    ).toPandas()
    _, holdout_rows = run_sql(
        large_dir,
        """SELECT (region_id, product_id), sum(quantity) FROM fact_sales
           WHERE quantity > 0 AND order_date >= '2021-10-01' GROUP BY region_id, product_id""",
    )
    units_sold = Counter(dict(holdout_rows))
    plan_pdf["sold"] = [
        units_sold[pair] for pair in zip(plan_pdf.region_id, plan_pdf.product_id)
    ]
    achieved_levels = (
        pd.Series(plan_pdf.sold <= plan_pdf.stock_units)
        .groupby(plan_pdf.abc_class)
        .mean()
    )

    assert not plan_pdf.duplicated(["region_id", "product_id"]).any() and set(
        plan_pdf.covers_from
    ) == {date(2021, 10, 1)}
    assert plan_pdf.expected_units.sum() == pytest.approx(units_sold.total(), rel=0.15)
    for abc_class, target_level in stock.SERVICE_LEVELS.items():
        assert achieved_levels[abc_class] >= target_level - 0.05


def test_stock_plan_covers_every_region_product_pair_with_demand(
    spark_at_scale, awkward_dir
):
    plan_df = stock.stock_reorder_plan(spark_at_scale, awkward_dir)
    orders_df = demand.select_demand_orders(
        read_table(spark_at_scale, awkward_dir, FACT_SALES)
    )
    assert rows_of(plan_df, "region_id", "product_id") == rows_of(
        orders_df["region_id", "product_id"].dropna().distinct()
    )
    assert all(units >= 0 for (units,) in rows_of(plan_df, "stock_units"))


@pytest.mark.parametrize(
    "stray", [date(2001, 3, 1), date(2022, 6, 1), date(2031, 3, 1)]
)
def test_stock_plan_and_forecast_are_robust_to_single_outlier_date(
    spark, data_root, stray
):
    sales_df, products_df, regions_df = read_tables(
        spark, f"{data_root}/sf0.01", FACT_SALES, DIM_PRODUCT, DIM_REGION
    )
    outlier = {
        "order_id": "stray",
        "product_id": "P",
        "region_id": "R",
        "order_date": stray,
        "quantity": 1,
        "sales": 1,
    }

    def compute_totals(df):
        plan_df = stock.plan_stock(df, products_df, regions_df)
        forecast_df = demand.backtest_demand(df)
        return (
            plan_df.agg(F.sum("stock_units")).first()[0],
            forecast_df.agg(F.sum("forecast_units")).first()[0],
        )

    assert compute_totals(
        sales_df.union(make_df(spark, FACT_SALES, [outlier]))
    ) == pytest.approx(compute_totals(sales_df), rel=0.01)


def test_recommendations_beat_popularity_baseline_in_disjoint_markets(
    spark, data_root, tmp_path
):
    rows = [
        row
        for row in read_rows(f"{data_root}/sf0.01", STAGED_LINES)
        if row["customer_id"] and row["product_id"]
    ]
    lines = [
        row | {key: f"{m}:{row[key]}" for key in ("customer_id", "product_id")}
        for m in range(5)
        for row in rows
    ]
    hits, baseline_hits = count_hits(
        spark, write_data_folder(tmp_path, {STAGED_LINES: lines})
    )
    assert hits > 1.5 * baseline_hits
