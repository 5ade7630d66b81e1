"""End-to-end pipelines: source files to warehouse, and raw lines to dashboard."""

from __future__ import annotations

import logging
from collections import ChainMap
from collections.abc import Collection, Mapping
from enum import Enum

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.text import LATIN_1
from tillhouse.operators.joins import lookup
from tillhouse.operators.keyed import prefilter_by_batch_keys
from tillhouse.plans.clean import clean, read_staging
from tillhouse.plans.dashboard import export_dashboard
from tillhouse.plans.extract import (
    ARCHIVE_ORDER,
    FOLDER_ORDER,
    extract,
    extract_bulk,
    read_extracted,
    report_unread_files,
)
from tillhouse.plans.load import open_for_key_join, load_atomically, create_working_copy
from tillhouse.runtime import materialize, create_scratch_folder
from tillhouse.schema import FACT_SALES, FACT_SHIPPING, ORDER_FILES, ORDER_LINES
from tillhouse.sources.csv_files import SCAN_ORDER
from tillhouse.sources.database import CONNECTIONS
from tillhouse.sources.deliveries import read_delivery_folder
from tillhouse.sources.store import TableStore
from tillhouse.sources.tables import read_table, table_path
from tillhouse.sources.warehouse import open_warehouse

log = logging.getLogger(__name__)

STAGES = ("extract", "clean", "load")


class SourceKind(Enum):
    """The type of CSV source, which determines how the daily job reads it."""

    # Files with any column layout, each small enough to fit in task memory, ordered by file name.
    DELIVERIES = "deliveries"
    # Like DELIVERIES, but stored as rows of a Parquet table and ordered by ID.
    ARCHIVE = "archive"
    # Files with any column layout and of any size, each streamed by a single task.
    BULK = "bulk"
    # Like BULK, but without multiline fields, so each file can be split across tasks.
    SPLITTABLE = "splittable"


def run_daily(
    spark: SparkSession,
    source: str,
    work_dir: str,
    warehouse: str,
    encoding: str = LATIN_1,
    kind: SourceKind = SourceKind.DELIVERIES,
    stages: Collection[str] = STAGES,
    staging_view: str | None = None,
    connections: int = CONNECTIONS,
) -> None:
    """Extract, clean and load the CSV files at ``source`` into ``warehouse``, a directory or a JDBC URL.

    Stages exchange data only through ``work_dir``, so each can be rerun independently. A failed stage
    raises and later stages do not run. Each stage, and the job as a whole, is idempotent.
    """
    unknown_stages = set(stages) - set(STAGES)
    if unknown_stages:
        raise ValueError(f"unknown stages: {', '.join(sorted(unknown_stages))}")
    id_cols = {
        SourceKind.DELIVERIES: FOLDER_ORDER,
        SourceKind.ARCHIVE: ARCHIVE_ORDER,
    }.get(kind, SCAN_ORDER)

    if "extract" in stages:
        log.info("extracting %s", source)
        if kind is SourceKind.DELIVERIES:
            extract(read_delivery_folder(spark.read, source), work_dir, encoding)
            report_unread_files(spark, source, work_dir)
        elif kind is SourceKind.ARCHIVE:
            extract(
                spark.read.schema(ORDER_FILES.ddl).parquet(source), work_dir, encoding
            )
        else:
            extract_bulk(
                spark,
                source,
                work_dir,
                encoding,
                quoted_line_breaks=kind is SourceKind.BULK,
            )
            report_unread_files(spark, source, work_dir, pattern="*")
    if "clean" in stages:
        log.info("cleaning the extracted records")
        clean(read_extracted(spark, work_dir, id_cols), work_dir, id_cols, staging_view)
    if "load" in stages:
        log.info("loading the staged lines")
        load_atomically(
            read_staging(spark, work_dir),
            open_warehouse(spark, warehouse, connections),
            id_cols,
        )


def enrich_orders(orders: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Enrich sales fact rows with shipping, customer, product and weekday attributes from the warehouse."""
    customers = tables["dim_customer"].select("customer_id", "customer_name", "segment")
    products = tables["dim_product"].select("product_id", "product_name", "category")
    dates = tables["dim_date"].selectExpr("date_id AS order_date", "weekday")
    shipping = tables["fact_shipping"].select("order_id", "ship_mode_id", "ship_date")
    enriched = orders.join(
        prefilter_by_batch_keys(shipping, orders, ["order_id"]), "order_id", "left"
    )
    for key, dimension in (
        ("customer_id", customers),
        ("product_id", products),
        ("order_date", dates),
    ):
        filtered_dimension = prefilter_by_batch_keys(dimension, orders, [key])
        enriched = lookup(
            enriched,
            filtered_dimension,
            [key],
            spread_by="order_id",
            how="left",
            key_source=orders,
        )
    detail_cols = (
        "ship_mode_id",
        "ship_date",
        "customer_name",
        "segment",
        "product_name",
        "category",
        "weekday",
    )
    return enriched.select(*FACT_SALES.columns, *detail_cols)


def daily_etl_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job on the source files against a copy of the warehouse; return the inserted orders."""
    store = create_working_copy(spark, data_dir)
    snapshot_before = store.tables()
    archive_path = table_path(data_dir, ORDER_FILES)
    run_daily(
        spark,
        archive_path,
        create_scratch_folder(spark, "daily"),
        store.location,
        kind=SourceKind.ARCHIVE,
    )
    snapshot_after = store.tables()
    with open_for_key_join(snapshot_after, FACT_SHIPPING) as shipping:
        tables = ChainMap({FACT_SHIPPING.name: shipping}, snapshot_after)
        return materialize(
            enrich_orders(
                snapshot_after.since(snapshot_before)[FACT_SALES.name], tables
            )
        )


def raw_lines_to_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw lines, load them into a new, empty warehouse and export its dashboard."""
    work_dir = create_scratch_folder(spark, "rebuild")
    store = TableStore(spark, f"{work_dir}/warehouse")
    load_atomically(clean(read_table(spark, data_dir, ORDER_LINES), work_dir), store)
    return export_dashboard(store.tables(), work_dir)
