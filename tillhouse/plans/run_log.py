"""Daily audit log of the files and lines processed by the extract and clean jobs."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, zeroifnull

from tillhouse.operators.cleaning import rejected_lines
from tillhouse.plans.clean import clean
from tillhouse.plans.extract import ARCHIVE_ORDER, REJECTED_FILES, extract
from tillhouse.runtime import create_scratch_folder
from tillhouse.schema import ORDER_FILES
from tillhouse.sources.tables import read_output, read_table, write_table

log = logging.getLogger(__name__)

_REJECTION_COUNT_COLUMNS = {
    "bad_order_date": "bad_order_dates",
    "bad_ship_date": "bad_ship_dates",
    "missing_region": "missing_regions",
}


def stage_with_log(files: DataFrame, work_dir: str) -> DataFrame:
    """Extract and clean the source files, and write one row per day to ``reports/run_log``.

    Logs a warning for each day with no staged lines.
    """
    records = extract(files, work_dir)
    staged_counts = (
        clean(records, work_dir, ARCHIVE_ORDER)
        .groupBy("file_id")
        .agg(count("*").alias("staged_count"))
    )
    dropped_counts = (
        rejected_lines(records)
        .groupBy("file_id")
        .agg(
            count("*").alias("dropped_count"),
            *(
                count_if(flag).alias(name)
                for flag, name in _REJECTION_COUNT_COLUMNS.items()
            ),
        )
    )
    rejected = read_output(
        files.sparkSession, f"{work_dir}/{REJECTED_FILES}"
    ).selectExpr("file_id", "1 AS refused")
    count_columns = (
        "refused",
        "staged_count",
        "dropped_count",
        *_REJECTION_COUNT_COLUMNS.values(),
    )
    daily_summary = (
        files.select("file_id", "received_on")
        .join(rejected, "file_id", "left")
        .join(staged_counts, "file_id", "left")
        .join(dropped_counts, "file_id", "left")
        .groupBy("received_on")
        .agg(
            count("*").alias("file_count"),
            *(zeroifnull(F.sum(name)).alias(name) for name in count_columns),
        )
        .selectExpr(
            "received_on",
            "file_count",
            "refused AS rejected_files",
            "staged_count + dropped_count AS record_count",
            *count_columns[1:],
            """CASE WHEN staged_count = 0 THEN 'nothing_staged'
                    WHEN refused + dropped_count > 0 THEN 'incomplete' ELSE 'complete' END AS status""",
        )
    )
    run_log = write_table(daily_summary, f"{work_dir}/reports/run_log")
    for (day,) in (
        run_log.filter("staged_count = 0")
        .select("received_on")
        .orderBy("received_on")
        .collect()
    ):
        log.warning("nothing was staged from the files received on %s", day)
    return run_log


def daily_run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected files, staged lines and dropped lines (by reason) for each received date."""
    return stage_with_log(
        read_table(spark, data_dir, ORDER_FILES),
        create_scratch_folder(spark, "run-log"),
    )
