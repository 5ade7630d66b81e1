"""Read and write bucketed Parquet folders, which can be joined on the bucket key without being shuffled.

Spark supports bucketing only for catalog tables, so each operation registers a short-lived one. These are
external tables, so dropping them leaves the data files intact, and no external metastore is required.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.quoting import literal


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"tillhouse_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def write_buckets(
    df: DataFrame, folder: str, key: str, buckets: int, partition_by: str | None = None
) -> None:
    """Write ``df`` to a new folder, bucketed by ``key``, with at most one file per bucket and partition."""
    writer = df.repartition(buckets, key).write.bucketBy(buckets, key)
    with _temp_table_name(df.sparkSession) as table_name:
        writer.saveAsTable(table_name, "parquet", partitionBy=partition_by, path=folder)


@contextmanager
def read_buckets(
    spark: SparkSession, folders: Sequence[str], schema: str, key: str, buckets: int
) -> Iterator[DataFrame]:
    """Read sibling folders written by ``write_buckets`` as one bucketed table, valid only within the context."""
    with _temp_table_name(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({schema}, folder int) USING parquet PARTITIONED BY (folder) "
            f"CLUSTERED BY ({key}) INTO {buckets} BUCKETS LOCATION {literal(folders[0].rpartition('/')[0])}"
        )
        partition_specs = (
            f"PARTITION (folder = {i}) LOCATION {literal(folder)}"
            for i, folder in enumerate(folders)
        )
        spark.sql(f"ALTER TABLE {table_name} ADD {' '.join(partition_specs)}")
        yield spark.table(table_name).drop("folder")
