"""Read and write Parquet tables. A data folder either holds each table as ``<name>.parquet`` or is a ``TableStore``."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.schema import WAREHOUSE, Table, require_columns
from tillhouse.sources.outputs import (
    get_current_output_path,
    publish_output,
    replace_output,
)
from tillhouse.sources.store import TableStore


def table_path(data_dir: str, table: Table) -> str:
    return f"{data_dir}/{table.name}.parquet"


def read_tables(spark: SparkSession, data_dir: str, *tables: Table) -> list[DataFrame]:
    """Read tables from a data folder, in the order given. Tables in a store are all read from the same snapshot."""
    snapshot = TableStore(spark, data_dir).tables()
    return [
        (
            snapshot[table.name]
            if table.name in snapshot
            else _read_file(spark, data_dir, table)
        )
        for table in tables
    ]


def _read_file(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    if not table.raw:
        return spark.read.schema(table.ddl).parquet(table_path(data_dir, table))
    # Raw data comes from external sources, and an explicit schema would silently fill missing columns with nulls.
    df = spark.read.parquet(table_path(data_dir, table))
    require_columns(df.columns, table.columns)
    return df.selectExpr(*table.columns)


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read one table from a data folder."""
    return read_tables(spark, data_dir, table)[0]


def read_warehouse(
    spark: SparkSession, data_dir: str, tables: Sequence[Table] = WAREHOUSE
) -> dict[str, DataFrame]:
    """Read the star schema tables from a data folder, keyed by table name."""
    return {
        table.name: df
        for table, df in zip(tables, read_tables(spark, data_dir, *tables))
    }


def write_table(
    rows: DataFrame,
    location: str,
    partition_by: str | None = None,
    view: str | None = None,
) -> DataFrame:
    """Replace a job's Parquet output with ``rows``, publish it as ``view`` if given, and return the written data."""
    folder = replace_output(
        rows.sparkSession,
        location,
        partial(rows.write.parquet, partitionBy=partition_by),
    )
    if view:
        publish_output(rows.sparkSession, location, view)
    output_df = rows.sparkSession.read.schema(rows.schema).parquet(folder)
    return output_df.select(*rows.columns) if partition_by else output_df


def read_output(spark: SparkSession, location: str) -> DataFrame:
    """Read the latest output written by ``write_table``."""
    return spark.read.parquet(get_current_output_path(spark, location))
