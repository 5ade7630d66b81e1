"""Alternatives to the insert-only load: a line-grain fact table, upserts, and SCD Type 2 attribute history."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, input_file_name, lit, regexp_extract

from tillhouse.functions.quoting import literal
from tillhouse.operators.joins import lookup
from tillhouse.operators.keyed import (
    LINE_ORDER,
    first_per_key,
    last_per_key,
    latest_non_null_per_key,
    prefilter_by_batch_keys,
    find_new_rows,
)
from tillhouse.operators.ordered import number_rows, number_runs
from tillhouse.operators.star import add_dimension_keys, build_table_rows
from tillhouse.plans.load import create_working_copy
from tillhouse.runtime import materialize, create_scratch_folder, temporary_folder
from tillhouse.schema import (
    DIM_PRODUCT,
    FACT_SALES,
    MEASURES,
    MISSING_TEXT,
    STAGED_LINES,
    Table,
)
from tillhouse.sources.months import append_by_month, is_month
from tillhouse.sources.store import TableStore, Transaction
from tillhouse.sources.tables import read_table, write_table

ORDER_PRODUCT_KEYS = ["order_id", "product_id"]
FACT_ORDER_LINE = Table(
    "fact_order_line",
    (
        *ORDER_PRODUCT_KEYS,
        "line_no",
        "line_id",
        "customer_id",
        "region_id",
        "order_date",
        *MEASURES,
    ),
)
TRACKED_ATTRIBUTES = ("customer_name", "segment")


def load_order_lines(lines: DataFrame, store: TableStore) -> DataFrame:
    """Insert new (order, product) pairs into the line-grain fact table and return it.

    Each pair is deduplicated to its first line; later lines are treated as resends. Products added to an
    order in a later load are numbered after its existing lines.
    """
    keyed_lines = add_dimension_keys(lines).select(
        *(name for name in FACT_ORDER_LINE.columns if name != "line_no")
    )
    with store.transaction() as txn, temporary_folder(
        store.spark, "order-lines"
    ) as scratch_dir:
        txn.create([FACT_ORDER_LINE])
        incoming = materialize(
            first_per_key(keyed_lines, ORDER_PRODUCT_KEYS), scratch_dir
        )
        stored = txn.tables()[FACT_ORDER_LINE.name].select(
            *ORDER_PRODUCT_KEYS, "line_no"
        )
        existing_lines = materialize(
            prefilter_by_batch_keys(stored, incoming, ["order_id"]).join(
                incoming, "order_id", "semi"
            ),
            scratch_dir,
        )
        new_lines = incoming.join(existing_lines, ORDER_PRODUCT_KEYS, "anti")
        numbered_lines = number_rows(
            new_lines, ["order_id"], LINE_ORDER, "new_line_no", cut_source=incoming
        )
        max_line_numbers = existing_lines.groupBy("order_id").agg(
            F.max("line_no").alias("last_line_no")
        )
        txn.append(
            FACT_ORDER_LINE.name,
            lookup(
                numbered_lines,
                max_line_numbers,
                ["order_id"],
                spread_by="line_id",
                how="left",
                key_source=incoming,
            )
            .withColumn(
                "line_no", F.expr("int(coalesce(last_line_no, 0) + new_line_no)")
            )
            .select(*FACT_ORDER_LINE.columns),
        )
    return store.tables()[FACT_ORDER_LINE.name]


def _merge_action_sql(is_new: str, merge_exprs: dict[str, str]) -> str:
    """Return SQL that classifies a row as inserted, updated or kept, given each column's merge expression."""
    is_changed = " OR ".join(
        f"{expr} IS DISTINCT FROM stored.{name}" for name, expr in merge_exprs.items()
    )
    return f"CASE WHEN {is_new} THEN 'inserted' WHEN {is_changed} THEN 'updated' ELSE 'kept' END AS action"


def corrected_orders(stored: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the sales fact with new orders inserted and measures taken from the latest line per (order, product)."""
    keyed_lines = add_dimension_keys(lines)
    new_orders = find_new_rows(
        build_table_rows(keyed_lines, FACT_SALES), stored, [FACT_SALES.key]
    )
    orders = stored.withColumn("is_new", lit(False)).unionByName(
        new_orders.withColumn("is_new", lit(True))
    )
    latest_lines = last_per_key(
        keyed_lines.select(*ORDER_PRODUCT_KEYS, "line_id", *MEASURES),
        ORDER_PRODUCT_KEYS,
    )
    merge_exprs = {
        name: f"if(line_id IS NULL, stored.{name}, resent.{name})" for name in MEASURES
    }
    return (
        orders.alias("stored")
        .join(latest_lines.alias("resent"), ORDER_PRODUCT_KEYS, "left")
        .selectExpr(
            *(
                f"{merge_exprs.get(name, name)} AS {name}"
                for name in FACT_SALES.columns
            ),
            _merge_action_sql("is_new", merge_exprs),
        )
    )


def current_products(stored: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the product dimension with each attribute's latest non-null value. Nulls never overwrite a value."""
    latest = latest_non_null_per_key(lines, DIM_PRODUCT.key, DIM_PRODUCT.attributes)
    merge_exprs = {
        name: f"coalesce(latest.{name}, if(is_stored, stored.{name}, {literal(MISSING_TEXT)}))"
        for name in DIM_PRODUCT.attributes
    }
    return (
        stored.withColumn("is_stored", lit(True))
        .alias("stored")
        .join(latest.alias("latest"), DIM_PRODUCT.key, "full")
        .selectExpr(
            *(
                f"{merge_exprs.get(name, name)} AS {name}"
                for name in DIM_PRODUCT.columns
            ),
            _merge_action_sql("is_stored IS NULL", merge_exprs),
        )
    )


def merge_into(
    store: TableStore,
    table: Table,
    lines: DataFrame,
    merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    """Upsert ``merge_fn(stored, lines)`` into a table in one commit, and return the table with each row's ``action``.

    Inserted rows are appended. Each load and each month of migrated history has its own folder, and only
    folders that contain an updated row are rewritten.
    """
    with store.transaction() as txn:
        txn.create([table])
        stored = txn.tables()[table.name]
        candidates = prefilter_by_batch_keys(
            stored, add_dimension_keys(lines), [table.key]
        )
        changes = materialize(merge_fn(candidates, lines).filter("action != 'kept'"))
        inserts, updates = (
            changes.filter(col("action") == action).drop("action")
            for action in ("inserted", "updated")
        )

        affected_folders = _find_affected_folders(stored, table, updates)
        month_folders = set(filter(is_month, affected_folders))
        if month_folders:
            append_by_month(
                store,
                txn,
                table,
                _detach_and_update_folders(txn, table, month_folders, updates),
            )
        if affected_folders - month_folders or not inserts.isEmpty():
            txn.append(
                table.name,
                inserts.unionByName(
                    _detach_and_update_folders(
                        txn, table, affected_folders - month_folders, updates
                    )
                ),
            )
    merged = store.tables()[table.name].join(
        changes.select(table.key, "action"), table.key, "left"
    )
    return merged.fillna({"action": "kept"})


def _find_affected_folders(
    stored: DataFrame, table: Table, updates: DataFrame
) -> set[str]:
    folder_col = regexp_extract(
        input_file_name(), f"/({table.name}/[^/]+(?:/part=[^/]+)?)/[^/]+$", 1
    )
    folders = (
        stored.select(table.key, folder_col)
        .join(updates, table.key, "semi")
        .drop(table.key)
        .distinct()
    )
    return {name for (name,) in folders.collect()}


def _detach_and_update_folders(
    txn: Transaction, table: Table, folders: set[str], updates: DataFrame
) -> DataFrame:
    """Remove folders from the table's manifest and return their rows with updates applied. No files are deleted."""
    before = txn.tables()
    txn.version.folders[table.name] = [
        folder for folder in txn.version.folders[table.name] if folder not in folders
    ]
    detached_rows = before.since(txn.tables())[table.name]
    return detached_rows.join(updates, table.key, "anti").unionByName(
        updates.join(detached_rows, table.key, "semi")
    )


def build_attribute_history(
    lines: DataFrame, key: str, attributes: Sequence[str]
) -> DataFrame:
    """Build SCD Type 2 history, with one version per run of a key's consecutive lines with identical attributes.

    Lines with a null key or attribute are skipped rather than treated as changes.
    """
    valid_lines = lines.select(key, *attributes, "line_id", "received_on").dropna(
        subset=[key, *attributes]
    )
    versions = (
        number_runs(valid_lines, [key], LINE_ORDER, attributes, "run_no")
        .groupBy(key, F.expr("int(run_no) AS version_no"), *attributes)
        .agg(
            F.expr("max(received_on) FILTER (WHERE opens_run) AS valid_from"),
            count("*").alias("line_count"),
        )
    )
    # Emit each valid_from as the previous version's valid_to, avoiding a window over all versions of a key.
    return (
        versions.selectExpr(
            "*", "explode(if(version_no > 1, array(0, 1), array(0))) AS back"
        )
        .groupBy(key, F.expr("version_no - back AS version_no"))
        .agg(
            *(
                F.expr(f"min_by({name}, back) AS {name}")
                for name in (*attributes, "valid_from")
            ),
            F.expr("max(valid_from) FILTER (WHERE back = 1) AS valid_to"),
            F.expr("max(back) = 0 AS is_current"),
            F.expr("min_by(line_count, back) AS line_count"),
        )
    )


def load_line_grain_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a sales fact with one row per (order, product). The star schema keeps only an order's first product."""
    store = TableStore(spark, create_scratch_folder(spark, "order-lines"))
    return load_order_lines(read_table(spark, data_dir, STAGED_LINES), store)


def upsert_order_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the staged lines into a copy of the sales fact, correcting stored measures from resent lines."""
    store = create_working_copy(spark, data_dir, [FACT_SALES])
    return merge_into(
        store, FACT_SALES, read_table(spark, data_dir, STAGED_LINES), corrected_orders
    )


def upsert_dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest names and categories into a copy of the product dimension (SCD Type 1)."""
    store = create_working_copy(spark, data_dir, [DIM_PRODUCT])
    return merge_into(
        store, DIM_PRODUCT, read_table(spark, data_dir, STAGED_LINES), current_products
    )


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the SCD Type 2 history of customer names and segments, and return the written table."""
    history = build_attribute_history(
        read_table(spark, data_dir, STAGED_LINES), "customer_id", TRACKED_ATTRIBUTES
    )
    return write_table(history, create_scratch_folder(spark, "history"))
