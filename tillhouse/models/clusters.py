"""Customer segmentation by K-means clustering on recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_position, col, lit, log1p

from tillhouse.analytics.customers import filter_valid_purchases, compute_rfm_metrics
from tillhouse.runtime import cached, run_concurrently
from tillhouse.schema import FACT_CUSTOMER_BEHAVIOR
from tillhouse.sources.tables import read_table

CLUSTERS = 4
FEATURES = ("recency_days", "order_count", "total_sales")
# A single initialisation can waste a cluster on an outlier such as a walk-in account, so keep the best of several.
SEEDS = (1, 2, 3)


def cluster_customers(behavior: DataFrame, k: int = CLUSTERS) -> DataFrame:
    """Return each paying customer's RFM metrics and ``cluster_no``, numbered from 1 by ascending mean sales.

    Features are log-transformed and standardised before K-means because all three are long-tailed.
    """
    rfm_df = compute_rfm_metrics(filter_valid_purchases(behavior).filter("sales > 0"))
    stats_df = rfm_df.selectExpr(
        *(f"array(avg(log1p({name})), stddev_pop(log1p({name})))" for name in FEATURES)
    )
    scaled_features = [
        (log1p(name) - mean) / stddev
        for name, (mean, stddev) in zip(FEATURES, stats_df.first())
        if stddev
    ]
    if not scaled_features:
        return rfm_df.withColumn("cluster_no", lit(1))

    features_df = rfm_df.withColumn(
        "features", array_to_vector(array(*scaled_features))
    )
    with cached(features_df.select("features")) as train_df:
        fit_tasks = (
            partial(KMeans(k=k, seed=seed, tol=1e-2).fit, train_df) for seed in SEEDS
        )
        model = min(
            run_concurrently(behavior.sparkSession, fit_tasks),
            key=lambda fitted: fitted.summary.trainingCost,
        )

    clustered_df = model.transform(features_df)
    sorted_clusters = sorted(
        clustered_df.groupBy("prediction").avg("total_sales").collect(),
        key=lambda row: row[::-1],
    )
    cluster_no = array_position(
        lit([row.prediction for row in sorted_clusters]), col("prediction")
    )
    return clustered_df.select(
        "customer_id", *FEATURES, cluster_no.cast("int").alias("cluster_no")
    )


def customer_value_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment customers into four clusters, numbered from lowest to highest value."""
    return cluster_customers(read_table(spark, data_dir, FACT_CUSTOMER_BEHAVIOR))
