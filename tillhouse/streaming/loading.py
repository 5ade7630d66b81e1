"""Streaming jobs that load the warehouse from a CSV landing folder or from staged order lines."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.text import LATIN_1
from tillhouse.operators.cleaning import clean_lines
from tillhouse.plans.dashboard import read_dashboard, refresh_dashboard
from tillhouse.plans.extract import (
    FOLDER_ORDER,
    REJECTED_FILES,
    extract_valid_files,
    report_unread_files,
)
from tillhouse.plans.load import (
    load_atomically,
    compute_table_totals,
    create_working_copy,
)
from tillhouse.runtime import (
    cached,
    materialize,
    create_scratch_folder,
    temporary_folder,
)
from tillhouse.schema import ORDER_FILES, STAGED_LINES, WAREHOUSE
from tillhouse.sources.deliveries import batch_files_by_name, read_delivery_folder
from tillhouse.sources.store import TableStore
from tillhouse.sources.tables import read_table
from tillhouse.sources.warehouse import TransactionalWarehouse
from tillhouse.streaming.replay import (
    DEFAULT_NUM_BATCHES,
    in_parts,
    write_landing_files,
    replay,
)
from tillhouse.streaming.runner import create_file_stream_reader, run_streams


def load_landing_folder(
    landing: str,
    warehouse: TransactionalWarehouse,
    work_dir: str,
    encoding: str = LATIN_1,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> None:
    """Extract, clean and load each new CSV file in ``landing``, with one atomic load per batch.

    Files must be moved into the folder by an atomic rename. Files discovered in the same trigger are ordered by
    name, regardless of ``files_per_batch``. Files missing a required header are reported per batch under
    ``reports/rejected_files``, and skipped entries under ``reports/unread_files``. Loads are idempotent, so
    retrying a batch after a crash adds no duplicates.
    """
    spark = warehouse.spark

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Spark's maxFilesPerTrigger would batch files by modification time rather than by name.
        for index, files_df in enumerate(
            batch_files_by_name(batch_df, files_per_batch)
            if files_per_batch
            else [batch_df]
        ):
            batch_name = f"batch-{batch_id}-{index}" if index else f"batch-{batch_id}"
            records_df = extract_valid_files(
                files_df, f"{work_dir}/{REJECTED_FILES}/{batch_name}", encoding
            )
            with temporary_folder(spark, "batch") as temp_dir:
                load_atomically(
                    materialize(clean_lines(records_df), temp_dir),
                    warehouse,
                    FOLDER_ORDER,
                )
        if poll_seconds:
            report_unread_files(spark, landing, work_dir)

    warehouse.create(WAREHOUSE)
    deliveries_df = read_delivery_folder(create_file_stream_reader(spark), landing)
    report_unread_files(spark, landing, work_dir)
    run_streams(
        {
            f"{work_dir}/checkpoint": deliveries_df.writeStream.foreachBatch(
                process_batch
            )
        },
        poll_seconds,
    )


def keep_dashboard_current(
    lines: DataFrame, store: TableStore, work_dir: str, poll_seconds: int | None = None
) -> None:
    """Load each micro-batch of staged order lines, then refresh the dashboard export.

    Both steps derive their pending work from the store, so a retried batch is not double-counted.
    """

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with cached(batch_df):
            load_atomically(batch_df, store)
        refresh_dashboard(store, work_dir)

    run_streams(
        {f"{work_dir}/checkpoint": lines.writeStream.foreachBatch(process_batch)},
        poll_seconds,
    )


def stream_landing_folder_load(
    spark: SparkSession, data_dir: str, num_batches: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Replay the delivered files through a landing folder into an empty warehouse, and return per-table totals."""
    landing_dir = create_scratch_folder(spark, "landing")
    work_dir = create_scratch_folder(spark, "stream")
    store = TableStore(spark, f"{work_dir}/warehouse")
    for files_df in in_parts(
        read_table(spark, data_dir, ORDER_FILES), ORDER_FILES.key, num_batches
    ):
        write_landing_files(files_df, landing_dir)
        load_landing_folder(landing_dir, store, work_dir)
    return compute_table_totals({"loaded": store.tables()}).drop("state")


def stream_dashboard_refresh(
    spark: SparkSession, data_dir: str, num_batches: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Replay the staged order lines into a copy of the warehouse, and return the latest dashboard export."""
    store = create_working_copy(spark, data_dir)
    work_dir = create_scratch_folder(spark, "stream")
    job = partial(keep_dashboard_current, store=store, work_dir=work_dir)
    replay(read_table(spark, data_dir, STAGED_LINES), STAGED_LINES, job, num_batches)
    return read_dashboard(spark, work_dir)
