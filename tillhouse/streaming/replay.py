"""Replay a stored table through a streaming job, for backfills and testing.

The table is split into batches in source order. After each batch is written, the job processes all available
data and stops, so every batch after the first restarts the job from its checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

from pyarrow import RecordBatch
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, percentile_approx

from tillhouse.runtime import create_scratch_folder
from tillhouse.schema import Table
from tillhouse.streaming.runner import create_file_stream_reader

DEFAULT_NUM_BATCHES = 2


def read_parquet_stream(spark: SparkSession, input_dir: str, table: Table) -> DataFrame:
    """Read the Parquet files arriving in ``input_dir`` as a stream, using the table's declared schema."""
    return create_file_stream_reader(spark).schema(table.ddl).parquet(input_dir)


def in_parts(df: DataFrame, order_col: str, num_batches: int) -> Iterator[DataFrame]:
    """Split ``df`` into at most ``num_batches`` consecutive ``order_col`` ranges of roughly equal size."""
    quantiles = [i / num_batches for i in range(1, num_batches)]
    boundaries = (
        df.agg(percentile_approx(order_col, quantiles, 100)).first()[0]
        if quantiles
        else None
    )
    for lower_bound, upper_bound in pairwise(
        [None, *sorted(set(boundaries or ())), None]
    ):
        batch_df = (
            df if lower_bound is None else df.filter(col(order_col) > lower_bound)
        )
        yield (
            batch_df
            if upper_bound is None
            else batch_df.filter(col(order_col) <= upper_bound)
        )


def replay(
    df: DataFrame,
    table: Table,
    job: Callable[[DataFrame], None],
    num_batches: int = DEFAULT_NUM_BATCHES,
) -> None:
    """Replay ``df`` in batches through ``job``, which takes a stream and returns after processing available data."""
    input_dir = create_scratch_folder(df.sparkSession, "inbox")
    for batch_df in in_parts(df, table.key, num_batches):
        batch_df.write.parquet(input_dir, mode="append")
        job(read_parquet_stream(df.sparkSession, input_dir, table))


def write_landing_files(files_df: DataFrame, landing_dir: str) -> None:
    """Write each row's ``content`` to ``landing_dir`` as a CSV file, with names that sort in ``file_id`` order.

    Spark has no writer for raw bytes, so the executors write through Arrow's file systems, which read
    credentials from the environment. A directory that Arrow can't resolve raises before any task starts. Task
    retries are idempotent: they write the same bytes to the same paths.
    """
    uri = landing_dir.replace("s3a://", "s3://", 1)
    FileSystem.from_uri(uri)

    def write_partition(batches: Iterator[RecordBatch]) -> Iterator[RecordBatch]:
        filesystem, path = FileSystem.from_uri(uri)
        for batch in batches:
            for file_id, content in zip(
                batch["file_id"].to_pylist(), batch["content"].fill_null(b"")
            ):
                # The 2**63 offset makes every bigint non-negative, so zero-padded names sort in numeric order.
                with filesystem.open_output_stream(
                    f"{path}/{file_id + 2**63:020d}.csv"
                ) as output_stream:
                    output_stream.write(content.as_buffer())
            yield batch.select(["file_id"])

    files_df.select("file_id", "content").mapInArrow(
        write_partition, "file_id bigint"
    ).write.save(format="noop", mode="append")
