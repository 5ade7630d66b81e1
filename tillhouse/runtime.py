"""Shared runtime utilities: scratch storage, materialization, caching and concurrent Spark actions."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

T = TypeVar("T")


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode, with all tasks in the driver process."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. It must be configured except in local mode."""
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if not is_local(spark):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tillhouse-"))
    return spark.sparkContext.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a folder on shared storage that exists for the lifetime of the application."""
    folder = (
        f"{get_shared_folder(spark).rstrip('/')}/tillhouse-{purpose}-{uuid.uuid4().hex}"
    )
    files.make_temporary_folder(spark, folder)
    return folder


@contextmanager
def temporary_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a scratch folder and delete it on exit, so folders don't accumulate in long-running applications."""
    folder = create_scratch_folder(spark, purpose)
    try:
        yield folder
    finally:
        files.delete_temporary_folder(spark, folder)


def materialize(rows: DataFrame, scratch_dir: str | None = None) -> DataFrame:
    """Write ``rows`` to Parquet on shared storage, under ``scratch_dir`` or a new scratch folder, and read them back.

    This truncates lineage, protects against executor loss and gives the join planner accurate size statistics.
    """
    path = f"{scratch_dir or create_scratch_folder(rows.sparkSession, 'step')}/{uuid.uuid4().hex}"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` within the context and unpersist on exit. Lost partitions are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently. An exception is raised only after all of them have finished."""
    thread_targets = [inheritable_thread_target(spark)(action) for action in actions]
    with ThreadPoolExecutor(max(len(thread_targets), 1)) as pool:
        futures = [pool.submit(action) for action in thread_targets]
    return [future.result() for future in futures]


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
