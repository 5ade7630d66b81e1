"""Customer RFM (recency, frequency, monetary value) scoring and cohort retention."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, expr, isnotnull, lit, trunc

from tillhouse.functions.dates import month_number
from tillhouse.functions.money import money_sum
from tillhouse.functions.text import is_known_id
from tillhouse.operators.ordered import add_running_totals
from tillhouse.runtime import materialize
from tillhouse.schema import FACT_CUSTOMER_BEHAVIOR, MONEY_TOTAL
from tillhouse.sources.tables import read_table

SCORE_LEVELS = 5
# Metric expression for each score. Recency is negated so that higher is always better.
_RFM_METRICS = {
    "recency_score": "-recency_days",
    "frequency_score": "order_count",
    "value_score": "total_sales",
}


def filter_valid_purchases(behavior: DataFrame) -> DataFrame:
    """Return fact rows with a known customer ID and a non-null date."""
    return behavior.filter(is_known_id("customer_id") & isnotnull("date_id"))


def compute_rfm_metrics(purchases: DataFrame) -> DataFrame:
    """Compute recency, order count and total sales per customer.

    Recency is the number of days from the customer's last order to the latest order in the dataset.
    """
    customer_totals = materialize(
        purchases.groupBy("customer_id").agg(
            F.max("date_id").alias("last_date"),
            count("*").alias("order_count"),
            expr("coalesce(sum(sales), 0) AS total_sales"),
        )
    )
    latest_date = lit(customer_totals.agg(F.max("last_date")).first()[0]).cast("date")
    return customer_totals.select(
        "customer_id",
        datediff(latest_date, "last_date").alias("recency_days"),
        "order_count",
        "total_sales",
    )


def score_customers(behavior: DataFrame, num_levels: int = SCORE_LEVELS) -> DataFrame:
    """Assign RFM scores based on the fraction of customers that rank strictly lower on each metric.

    Ties get the same score. The exact lower bound of each score is computed from the distinct metric
    values and inlined as a literal, so applying these few thresholds to customers needs no shuffle.
    """
    rfm_metrics = compute_rfm_metrics(filter_valid_purchases(behavior))
    stack_args = ", ".join(
        f"'{score}', CAST({metric} AS {MONEY_TOTAL})"
        for score, metric in _RFM_METRICS.items()
    )
    unpivoted = rfm_metrics.selectExpr(
        f"stack({len(_RFM_METRICS)}, {stack_args}) AS (score, merit)"
    )
    histogram = unpivoted.groupBy("score", "merit").count()
    thresholds = (
        add_running_totals(
            histogram,
            ["score"],
            ["merit"],
            {"not_better": col("count")},
            cut_source=unpivoted,
        )
        .groupBy(
            "score",
            expr(
                f"1 + {num_levels:d} * (not_better - count) div {rfm_metrics.count()} AS level"
            ),
        )
        .agg(F.min("merit").alias("merit"))
        .collect()
    )

    def build_score_expr(score: str) -> str:
        cases = [
            f"if({_RFM_METRICS[score]} >= {row.merit:f}, {row.level}, 1)"
            for row in thresholds
            if row.score == score
        ]
        return f"array_max(array({', '.join(['1', *cases])})) AS {score}"

    return rfm_metrics.selectExpr("*", *map(build_score_expr, _RFM_METRICS))


def compute_cohort_retention(behavior: DataFrame) -> DataFrame:
    """Compute active customers, retention and sales by first-order month and months since that order.

    Both windows run over monthly aggregates, so each window partition has at most one row per month.
    """
    return (
        filter_valid_purchases(behavior)
        .groupBy("customer_id", trunc("date_id", "month").alias("month"))
        .agg(F.sum("sales").alias("sales"))
        .selectExpr(
            "month",
            "sales",
            "min(month) OVER (PARTITION BY customer_id) AS cohort_month",
        )
        .groupBy(
            "cohort_month",
            (month_number("month") - month_number("cohort_month")).alias(
                "months_since"
            ),
        )
        .agg(
            count("*").alias("active_customers"),
            money_sum("sales").alias("total_sales"),
        )
        .withColumn(
            "cohort_size",
            expr("max(active_customers) OVER (PARTITION BY cohort_month)"),
        )
        .selectExpr(
            "cohort_month",
            "months_since",
            "active_customers",
            "cohort_size",
            "active_customers / cohort_size AS retention",
            "total_sales",
        )
    )


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's recency, frequency and monetary value, scored from 1 to 5."""
    return score_customers(read_table(spark, data_dir, FACT_CUSTOMER_BEHAVIOR))


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly customer retention, with cohorts defined by first-order month."""
    return compute_cohort_retention(read_table(spark, data_dir, FACT_CUSTOMER_BEHAVIOR))
