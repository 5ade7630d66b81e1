"""Partition order history by month, so a correction rewrites only the affected month."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillhouse.functions.dates import month_number
from tillhouse.schema import Table, column_type
from tillhouse.sources import files
from tillhouse.sources.store import TableStore, Transaction


def append_by_month(
    store: TableStore, txn: Transaction, fact_table: Table, df: DataFrame
) -> None:
    """Append rows to a fact table, partitioned by the month of its first date column (the order date).

    Rows with a null date share one partition.
    """
    order_date_column = next(
        name for name in fact_table.columns if column_type(name) == "date"
    )
    folder = store.write_folder(
        fact_table.name,
        df.withColumn("part", month_number(order_date_column)),
        txn.version,
        "part",
    )
    partitions = files.list_names(store.spark, f"{store.location}/{folder}", "part=*")
    txn.include(
        fact_table.name,
        df,
        [f"{folder}/{partition}" for partition in sorted(partitions)],
    )


def is_month(folder: str) -> bool:
    """Return whether a fact table folder is a monthly history partition rather than the output of a load."""
    return "/part=" in folder
