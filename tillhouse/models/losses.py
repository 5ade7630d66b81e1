"""Loss probability model for orders.

An order is unprofitable when its discount exceeds the margin for its product type, which is modelled by
logistic regression on discount and sub-category. A return reverses a sale, so it is a loss exactly when
that sale would have been profitable. Labels and predictions are therefore inverted for returns.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tillhouse.operators.joins import lookup
from tillhouse.runtime import materialize
from tillhouse.schema import DIM_PRODUCT, FACT_SALES
from tillhouse.sources.tables import read_tables

FIRST_SCORED_DAY = date(2021, 1, 1)

# Features are deliberately coarse so that orders with identical values aggregate into one weighted training row.
FEATURES = {
    "discount_rate": "double(CAST(least(greatest(discount, 0), 1) AS decimal(3,2)))",
    "discount_unknown": "discount IS NULL",
    "amount_scale": "double(floor(log10(1 + abs(coalesce(sales, 0)))))",
    "direction": "string(sign(coalesce(sales, quantity, 1)))",
    "category": "category",
    "sub_category": "sub_category",
}


def _with_features(sales: DataFrame, products: DataFrame) -> DataFrame:
    categories_df = products.select("product_id", "category", "sub_category")
    return lookup(
        sales, categories_df, ["product_id"], spread_by="order_id", how="left"
    ).selectExpr(
        "order_id",
        "profit < 0 AS is_loss",
        "coalesce(sales, quantity, 1) < 0 AS is_return",
        *(f"{expr} AS {name}" for name, expr in FEATURES.items()),
    )


def backtest_losses(
    sales: DataFrame, products: DataFrame, cutoff_date: date = FIRST_SCORED_DAY
) -> DataFrame:
    """Train on orders before ``cutoff_date`` and score those on or after it. Excludes orders with null profit."""
    labelled_df = sales.filter("profit IS NOT NULL")
    is_train = col("order_date") < cutoff_date
    train_df = materialize(
        _with_features(labelled_df.filter(is_train), products)
        .groupBy(*FEATURES, F.expr("double(is_loss != is_return) AS label"))
        .count()
    )
    test_df = _with_features(labelled_df.filter(~is_train), products)
    if train_df.isEmpty():
        return test_df.selectExpr("order_id", "is_loss", "0.5D AS loss_probability")

    stages = [
        FeatureHasher(inputCols=list(FEATURES), outputCol="features", numFeatures=4096),
        LogisticRegression(
            family="binomial", weightCol="count", regParam=1e-4, maxIter=30, tol=1e-4
        ),
    ]
    sale_loss_probability = vector_to_array("probability")[1]
    probability = when(col("is_return"), 1 - sale_loss_probability).otherwise(
        sale_loss_probability
    )
    scored_df = Pipeline(stages=stages).fit(train_df).transform(test_df)
    return scored_df.select(
        "order_id", "is_loss", probability.alias("loss_probability")
    )


def loss_order_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted loss probability and actual outcome for each order from 2021 onwards."""
    return backtest_losses(*read_tables(spark, data_dir, FACT_SALES, DIM_PRODUCT))
