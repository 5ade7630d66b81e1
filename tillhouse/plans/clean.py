"""Clean stage: parse raw text lines into the typed staging table and report rejected lines."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if, isnull

from tillhouse.functions.parsing import null_if_missing
from tillhouse.operators.cleaning import (
    ESSENTIAL_COLUMNS,
    clean_lines,
    order_date_report,
    region_report,
    rejected_lines,
)
from tillhouse.operators.keyed import LINE_ORDER, find_new_rows
from tillhouse.runtime import cached, run_concurrently, create_scratch_folder
from tillhouse.schema import ORDER_LINES
from tillhouse.sources.store import TableStore, Transaction
from tillhouse.sources.tables import read_output, read_table, write_table

log = logging.getLogger(__name__)

STAGING = "staging"
QUARANTINE = "quarantine"


def clean(
    raw: DataFrame,
    work_dir: str,
    id_cols: Sequence[str] = LINE_ORDER,
    view: str | None = None,
) -> DataFrame:
    """Overwrite both rejection reports and then ``staging`` under ``work_dir``; return the staged lines.

    ``id_cols`` identify each source line in the reports. Counts of dropped lines are logged as a warning.
    If ``view`` is given, the staged lines are registered under that name.
    """
    lines = clean_lines(raw)
    # Cache a narrow projection so both reports share one scan of the raw lines.
    with cached(
        rejected_lines(raw.select(*id_cols, "order_id", *ESSENTIAL_COLUMNS))
    ) as rejected:
        counts = rejected.select(
            count("*"),
            *map(count_if, ("bad_order_date", "bad_ship_date", "missing_region")),
        )
        dropped_counts, *_ = run_concurrently(
            raw.sparkSession,
            [
                counts.first,
                partial(
                    write_table,
                    order_date_report(rejected, id_cols),
                    f"{work_dir}/reports/invalid_order_dates",
                ),
                partial(
                    write_table,
                    region_report(rejected, id_cols),
                    f"{work_dir}/reports/invalid_regions",
                ),
            ],
        )
    if dropped_counts[0]:
        log.warning(
            "%d lines dropped: %d bad order dates, %d bad ship dates, %d missing regions",
            *dropped_counts,
        )
    return write_table(lines, f"{work_dir}/{STAGING}", view=view)


def read_staging(spark: SparkSession, work_dir: str) -> DataFrame:
    """Read the staging table that ``clean`` last wrote under ``work_dir``."""
    return read_output(spark, f"{work_dir}/{STAGING}")


def append_new_lines(
    txn: Transaction, table_name: str, lines: DataFrame, id_cols: Sequence[str]
) -> None:
    """Append the lines whose ``id_cols`` values are not yet in the table, creating the table if needed."""
    existing = txn.tables().get(table_name)
    txn.append(
        table_name,
        lines if existing is None else find_new_rows(lines, existing, id_cols),
    )


def quarantine(
    raw: DataFrame, store: TableStore, id_cols: Sequence[str] = LINE_ORDER
) -> DataFrame:
    """Idempotently append rejected lines to the store's quarantine table and return that table."""
    with store.transaction() as txn:
        append_new_lines(txn, QUARANTINE, rejected_lines(raw), id_cols)
    return store.tables()[QUARANTINE]


def clean_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse and stage the raw order lines, dropping those with an invalid date or a missing region."""
    return clean(
        read_table(spark, data_dir, ORDER_LINES), create_scratch_folder(spark, "clean")
    )


def invalid_order_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the raw lines whose order date is missing or unparseable."""
    return order_date_report(read_table(spark, data_dir, ORDER_LINES))


def invalid_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the raw lines whose region is missing."""
    return region_report(read_table(spark, data_dir, ORDER_LINES))


def quarantine_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rejected lines and return them with all rejection reasons. No other report lists bad ship dates."""
    store = TableStore(spark, create_scratch_folder(spark, QUARANTINE))
    return quarantine(read_table(spark, data_dir, ORDER_LINES), store).select(
        "line_id",
        "order_id",
        "order_date",
        "ship_date",
        "region",
        "bad_order_date",
        "bad_ship_date",
        "missing_region",
    )


def fill_unknown_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw lines, defaulting missing regions to ``Unknown`` and flagging those rows as ``defaulted``."""
    raw = read_table(spark, data_dir, ORDER_LINES).withColumn(
        "defaulted", isnull(null_if_missing("region"))
    )
    return clean_lines(raw, keep_unknown_regions=True).select(
        "line_id", "order_id", "order_date", "region", "region_id", "defaulted"
    )
