"""Streaming jobs that incrementally update tables from staged lines, which must arrive in ``line_id`` order."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, date_sub, explode

from tillhouse.functions.money import money_sum
from tillhouse.operators.keyed import first_per_key, find_new_rows
from tillhouse.operators.star import add_dimension_keys
from tillhouse.runtime import create_scratch_folder
from tillhouse.schema import DIM_PRODUCT, FACT_SALES, MISSING_TEXT, STAGED_LINES, Table
from tillhouse.sources.shards import merge_aggregates
from tillhouse.sources.store import TableStore, Transaction
from tillhouse.sources.tables import read_table
from tillhouse.streaming.replay import DEFAULT_NUM_BATCHES, replay
from tillhouse.streaming.runner import create_exactly_once_writer, run_streams

NEW_ORDERS = Table("new_orders", ("order_id", "line_id", *FACT_SALES.attributes))
CUSTOMER_VALUE = "customer_value"
CATEGORY_WINDOWS = "category_windows"
WINDOW_WEEKS = 4


def _append_new_orders(
    batch: DataFrame, change: Transaction, known: DataFrame | None = None
) -> DataFrame:
    """Append and return the first line of each order not already in ``NEW_ORDERS`` or ``known``."""
    change.create([NEW_ORDERS])
    snapshot = change.tables()
    existing_ids = snapshot[NEW_ORDERS.name].select("order_id")
    if known is not None:
        existing_ids = existing_ids.unionByName(known.select("order_id"))
    change.append(
        NEW_ORDERS.name,
        find_new_rows(first_per_key(batch, ["order_id"]), existing_ids, ["order_id"]),
    )
    return change.tables().since(snapshot)[NEW_ORDERS.name]


def _union_with_stored(
    df: DataFrame, change: Transaction, table_name: str
) -> DataFrame:
    stored_df = change.tables().get(table_name)
    return df if stored_df is None else df.unionByName(stored_df)


def pass_new_orders(
    lines: DataFrame,
    store: TableStore,
    checkpoint: str,
    sales: DataFrame,
    poll_seconds: int | None = None,
) -> None:
    """Append orders missing from ``sales`` to ``new_orders``, deduplicated to the first line of each order."""
    orders = add_dimension_keys(lines).select(*NEW_ORDERS.columns)
    run_streams(
        {
            checkpoint: create_exactly_once_writer(
                orders, store, partial(_append_new_orders, known=sales)
            )
        },
        poll_seconds,
    )


def track_customer_value(
    lines: DataFrame,
    store: TableStore,
    checkpoint: str,
    poll_seconds: int | None = None,
) -> None:
    """Upsert running totals per customer into ``customer_value``, using only the first line of each order."""

    def aggregate_by_customer(df: DataFrame) -> DataFrame:
        return df.groupBy("customer_id").agg(
            F.sum("order_count").alias("order_count"),
            F.min("first_order_date").alias("first_order_date"),
            F.max("last_order_date").alias("last_order_date"),
            money_sum("total_sales").alias("total_sales"),
            money_sum("total_profit").alias("total_profit"),
        )

    def process_batch(batch: DataFrame, change: Transaction) -> None:
        updates_df = _append_new_orders(batch, change).selectExpr(
            "customer_id",
            "1L AS order_count",
            "order_date AS first_order_date",
            "order_date AS last_order_date",
            "sales AS total_sales",
            "profit AS total_profit",
        )
        merge_aggregates(
            change, CUSTOMER_VALUE, updates_df, ["customer_id"], aggregate_by_customer
        )

    orders = add_dimension_keys(lines).select(*NEW_ORDERS.columns)
    run_streams(
        {checkpoint: create_exactly_once_writer(orders, store, process_batch)},
        poll_seconds,
    )


def track_category_windows(
    lines: DataFrame,
    store: TableStore,
    checkpoint: str,
    products: DataFrame,
    poll_seconds: int | None = None,
) -> None:
    """Maintain sales per category in ``category_windows``, over ``WINDOW_WEEKS``-week windows starting each Monday.

    There is no watermark, so late lines are always included. Each micro-batch is pre-aggregated by product and
    week before the product join, then by category and week before being exploded into sliding windows.
    """
    agg_exprs = [
        F.sum("line_count").alias("line_count"),
        money_sum("total_sales").alias("total_sales"),
        F.sum("total_quantity").alias("total_quantity"),
    ]
    window_starts = array(
        *(date_sub("monday", 7 * week_offset) for week_offset in range(WINDOW_WEEKS))
    )

    def process_batch(batch: DataFrame, change: Transaction) -> None:
        updates_df = (
            batch.groupBy("product_id", "monday")
            .agg(*agg_exprs)
            .join(products.select("product_id", "category"), "product_id", "left")
            .fillna({"category": MISSING_TEXT})
            .groupBy("category", "monday")
            .agg(*agg_exprs)
            .withColumn("window_start", explode(window_starts))
            .drop("monday")
        )
        grouped = _union_with_stored(updates_df, change, CATEGORY_WINDOWS).groupBy(
            "window_start", "category"
        )
        change.replace(CATEGORY_WINDOWS, grouped.agg(*agg_exprs))

    line_metrics = lines.selectExpr(
        "product_id",
        "date_sub(order_date, weekday(order_date)) AS monday",
        "1L AS line_count",
        "sales AS total_sales",
        "quantity AS total_quantity",
    )
    run_streams(
        {checkpoint: create_exactly_once_writer(line_metrics, store, process_batch)},
        poll_seconds,
    )


def _replay_and_read_table(
    spark: SparkSession,
    data_dir: str,
    job: Callable[..., None],
    table_name: str,
    num_batches: int,
) -> DataFrame:
    work_dir = create_scratch_folder(spark, "stream")
    store = TableStore(spark, f"{work_dir}/tables")
    run_job = partial(job, store=store, checkpoint=f"{work_dir}/checkpoint")
    replay(
        read_table(spark, data_dir, STAGED_LINES), STAGED_LINES, run_job, num_batches
    )
    return store.tables()[table_name]


def stream_new_orders(
    spark: SparkSession, data_dir: str, num_batches: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Replay the staged lines and return the orders missing from the sales fact table."""
    job = partial(pass_new_orders, sales=read_table(spark, data_dir, FACT_SALES))
    return _replay_and_read_table(spark, data_dir, job, NEW_ORDERS.name, num_batches)


def stream_customer_value(
    spark: SparkSession, data_dir: str, num_batches: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Replay the staged lines and return the running purchase aggregates for each customer."""
    return _replay_and_read_table(
        spark, data_dir, track_customer_value, CUSTOMER_VALUE, num_batches
    )


def stream_sliding_category_sales(
    spark: SparkSession, data_dir: str, num_batches: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Replay the staged lines and return sales per category over sliding four-week windows."""
    job = partial(
        track_category_windows, products=read_table(spark, data_dir, DIM_PRODUCT)
    )
    return _replay_and_read_table(spark, data_dir, job, CATEGORY_WINDOWS, num_batches)
