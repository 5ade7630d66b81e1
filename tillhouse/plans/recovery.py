"""Fault injection jobs that interrupt a load, retry it and inspect the resulting warehouse."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_distinct

from tillhouse.operators.frames import union_all
from tillhouse.plans.load import (
    load_atomically,
    load_lines,
    compute_table_totals,
    create_working_copy,
)
from tillhouse.schema import FACT_SALES, FACT_SHIPPING, STAGED_LINES, WAREHOUSE, Table
from tillhouse.sources.store import TableStore
from tillhouse.sources.tables import read_table
from tillhouse.sources.warehouse import Warehouse


class LoadInterrupted(RuntimeError):
    """Raised to simulate a failure during a load."""


class InterruptedWarehouse:
    """Warehouse wrapper that raises ``LoadInterrupted`` on an append to any table in ``stop_at``."""

    def __init__(self, warehouse: Warehouse, stop_at: Iterable[Table]):
        self._warehouse = warehouse
        self._stop_at = {table.name for table in stop_at}

    def create(self, tables: Iterable[Table]) -> None:
        self._warehouse.create(tables)

    def tables(self) -> Mapping[str, DataFrame]:
        return self._warehouse.tables()

    def append(self, name: str, rows: DataFrame) -> None:
        if name in self._stop_at:
            raise LoadInterrupted(f"stopped before writing {name}")
        self._warehouse.append(name, rows)


def _count_distinct_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    keys = union_all(
        tables[table.name].selectExpr(
            f"'{table.name}' AS table_name", f"string({table.key}) AS key"
        )
        for table in WAREHOUSE
    )
    return keys.groupBy("table_name").agg(count_distinct("key").alias("distinct_keys"))


def load_restart_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt a non-atomic load before its last two fact tables, retry it, and count rows and distinct keys.

    The retry relies only on persisted state. It skips the completed tables and loads the rest.
    """
    lines = read_table(spark, data_dir, STAGED_LINES)
    store = create_working_copy(spark, data_dir)
    with suppress(LoadInterrupted):
        load_lines(
            lines, InterruptedWarehouse(store, stop_at=(FACT_SALES, FACT_SHIPPING))
        )

    reopened_store = TableStore(spark, store.location)
    load_lines(lines, reopened_store)
    tables = reopened_store.tables()
    return (
        compute_table_totals({"restarted": tables})
        .join(_count_distinct_keys(tables), "table_name", "left")
        .selectExpr(
            "table_name",
            "row_count",
            "coalesce(distinct_keys, 0) AS distinct_keys",
            "total_sales",
        )
    )


def atomic_load_commit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the table totals a reader sees after an atomic load fails on its eighth table, and after the retry."""
    lines = read_table(spark, data_dir, STAGED_LINES)
    store = create_working_copy(spark, data_dir)
    reader = TableStore(spark, store.location)
    with suppress(LoadInterrupted), store.transaction() as txn:
        load_lines(lines, InterruptedWarehouse(txn, stop_at=[FACT_SHIPPING]))
        raise LoadInterrupted(
            "the eighth table had nothing to write, so the failure comes just before the commit"
        )
    after_failure = reader.tables()

    load_atomically(lines, store)
    snapshots = {"after_failure": after_failure, "after_commit": reader.tables()}
    return compute_table_totals(snapshots).withColumnRenamed("state", "phase")
