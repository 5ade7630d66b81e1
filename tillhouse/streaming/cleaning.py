"""Clean a stream of raw order lines."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_if, expr

from tillhouse.operators.cleaning import clean_lines, rejected_lines
from tillhouse.plans.clean import QUARANTINE, STAGING
from tillhouse.runtime import create_scratch_folder
from tillhouse.schema import ORDER_LINES
from tillhouse.sources.tables import read_table
from tillhouse.streaming.replay import DEFAULT_NUM_BATCHES, replay
from tillhouse.streaming.runner import run_streams


def clean_stream(
    raw: DataFrame, work_dir: str, poll_seconds: int | None = None
) -> None:
    """Append valid order lines to ``staging`` and rejected lines to ``quarantine``, both under ``work_dir``.

    Each table is written by its own streaming query. The commit log of Spark's file sink prevents
    duplicate writes after a restart.
    """
    outputs = {STAGING: clean_lines(raw), QUARANTINE: rejected_lines(raw)}
    writers = {
        f"{work_dir}/checkpoints/{name}": df.writeStream.format("parquet").option(
            "path", f"{work_dir}/{name}"
        )
        for name, df in outputs.items()
    }
    run_streams(writers, poll_seconds)


def get_daily_counts(spark: SparkSession, work_dir: str) -> DataFrame:
    """Count staged lines, quarantined lines and each type of validation error by date received."""
    error_columns = ("bad_order_date", "bad_ship_date", "missing_region")
    staged_df = spark.read.parquet(f"{work_dir}/{STAGING}").selectExpr(
        "received_on", "true AS is_staged"
    )
    rejected_df = spark.read.parquet(f"{work_dir}/{QUARANTINE}").selectExpr(
        "received_on", "false AS is_staged", *error_columns
    )
    return (
        staged_df.unionByName(rejected_df, allowMissingColumns=True)
        .groupBy("received_on")
        .agg(
            expr("count_if(is_staged) AS staged_count"),
            expr("count_if(NOT is_staged) AS quarantined_count"),
            *(count_if(column).alias(f"{column}s") for column in error_columns),
        )
    )


def stream_clean_and_quarantine(
    spark: SparkSession, data_dir: str, num_batches: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Replay raw order lines through the cleaning stream, and count both outputs by date received."""
    work_dir = create_scratch_folder(spark, "stream")
    replay(
        read_table(spark, data_dir, ORDER_LINES),
        ORDER_LINES,
        partial(clean_stream, work_dir=work_dir),
        num_batches,
    )
    return get_daily_counts(spark, work_dir)
