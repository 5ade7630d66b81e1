"""Warehouse migration and compaction."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame

from tillhouse.runtime import run_concurrently
from tillhouse.schema import DIMENSIONS, FACTS, WAREHOUSE, Table
from tillhouse.sources.months import append_by_month
from tillhouse.sources.store import TableStore
from tillhouse.sources.warehouse import TransactionalWarehouse

MAX_FOLDERS = 32
SMALL_FOLDER_BYTES = 1024**3


def adopt(tables: Mapping[str, DataFrame], warehouse: TransactionalWarehouse) -> None:
    """Migrate the eight tables of an existing warehouse into an empty one in a single commit.

    If the target is a ``TableStore``, the migrated facts are partitioned by order month.
    """

    def copy_table(table: Table) -> None:
        if table in FACTS and isinstance(warehouse, TableStore):
            append_by_month(warehouse, txn, table, tables[table.name])
        else:
            txn.append(table.name, tables[table.name])

    with warehouse.transaction() as txn:
        txn.create(WAREHOUSE)
        non_empty_tables = [
            name for name, df in txn.tables().items() if not df.isEmpty()
        ]
        if non_empty_tables:
            raise ValueError(
                f"the warehouse already holds rows in {', '.join(non_empty_tables)}"
            )
        for table_group in (DIMENSIONS, FACTS):
            run_concurrently(
                warehouse.spark, (partial(copy_table, table) for table in table_group)
            )


def compact(
    store: TableStore,
    max_folders: int = MAX_FOLDERS,
    small_folder_bytes: int = SMALL_FOLDER_BYTES,
) -> list[str]:
    """Compact each table that has more than ``max_folders`` small folders, and return the compacted table names.

    Every load and micro-batch adds a folder, and every read lists them all. Large folders are skipped,
    so the cost doesn't grow with table size. The replaced folders remain on disk for active readers.
    """
    with store.transaction() as txn:
        return [
            name
            for name in txn.tables()
            if txn.merge_small_folders(name, small_folder_bytes, max_folders)
        ]
