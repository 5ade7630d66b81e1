"""Load: insert staged lines into five dimension tables and three fact tables.

Loads are insert-only, and each table is checked for new keys independently. This makes them idempotent:
reloading the same lines inserts nothing, and retrying an interrupted load inserts only the missing rows.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from contextlib import AbstractContextManager, ExitStack, nullcontext
from datetime import date
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.quoting import literal
from tillhouse.operators.frames import union_all
from tillhouse.operators.integrity import check_keys
from tillhouse.operators.keyed import LINE_ORDER, get_candidate_keys, find_new_rows
from tillhouse.operators.sizing import is_estimated_small
from tillhouse.operators.star import first_lines, add_dimension_keys, build_table_rows
from tillhouse.runtime import (
    run_concurrently,
    materialize,
    create_scratch_folder,
    temporary_folder,
)
from tillhouse.schema import (
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_PRODUCT,
    DIM_REGION,
    DIM_SHIPMODE,
    DIMENSIONS,
    FACT_CUSTOMER_BEHAVIOR,
    FACT_SALES,
    FACT_SHIPPING,
    FACTS,
    MONEY,
    MONEY_TOTAL,
    STAGED_LINES,
    WAREHOUSE,
    Table,
)
from tillhouse.sources.store import Snapshot, TableStore
from tillhouse.sources.tables import read_table, read_warehouse
from tillhouse.sources.warehouse import TransactionalWarehouse, Warehouse

log = logging.getLogger(__name__)

# Inclusive ``received_on`` cutoff for each run of ``incremental_load``.
RUN_CUTOFFS = (date(2022, 12, 31), date(2023, 12, 31), date.max)


def load_lines(
    lines: DataFrame, warehouse: Warehouse, order_by: Sequence[str] = LINE_ORDER
) -> dict[str, int]:
    """Insert rows for the new keys in ``lines`` into all eight tables and return the insert count per table.

    Missing tables are created. New rows must pass the key checks before any are written, and all
    dimensions are written before the facts. ``order_by`` is the source order used to pick the first row per key.
    """
    spark = lines.sparkSession
    warehouse.create(WAREHOUSE)
    stored = warehouse.tables()
    with temporary_folder(spark, "load") as scratch_dir:
        orders, dimensions = _find_new_rows(
            add_dimension_keys(lines), stored, order_by, scratch_dir
        )
        facts = {
            fact.name: orders.filter(f"in_{fact.name} IS NULL").selectExpr(
                *fact.columns
            )
            for fact in FACTS
        }

        fact_counts_df = orders.selectExpr(
            *(f"count_if(in_{name} IS NULL) AS {name}" for name in facts)
        )
        key_counts, fact_counts = run_concurrently(
            spark,
            [partial(check_keys, orders, dimensions, stored), fact_counts_df.first],
        )
        rows_added = {
            table.name: key_counts[table.key] for table in DIMENSIONS
        } | fact_counts.asDict()

        for table_group in (dimensions, facts):
            run_concurrently(
                spark,
                (
                    partial(warehouse.append, name, df)
                    for name, df in table_group.items()
                    if rows_added[name]
                ),
            )
    log.info("rows added: %s", rows_added)
    return rows_added


def _find_new_rows(
    keyed_lines: DataFrame,
    stored: Mapping[str, DataFrame],
    order_by: Sequence[str],
    scratch_dir: str,
) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Materialize the new orders and new dimension rows once so the key checks and writes can reuse them."""

    def materialize_new_orders() -> DataFrame:
        with ExitStack() as stack:
            facts = {
                fact.name: stack.enter_context(open_for_key_join(stored, fact))
                for fact in FACTS
            }
            return materialize(
                orders_to_add(first_lines(keyed_lines, FACTS, order_by), facts),
                scratch_dir,
            )

    def materialize_new_rows(table: Table) -> DataFrame:
        return materialize(
            find_new_rows(
                build_table_rows(keyed_lines, table, order_by),
                stored[table.name],
                [table.key],
            ),
            scratch_dir,
        )

    orders, *dimension_dfs = run_concurrently(
        keyed_lines.sparkSession,
        [
            materialize_new_orders,
            *(partial(materialize_new_rows, table) for table in DIMENSIONS),
        ],
    )
    return orders, {table.name: df for table, df in zip(DIMENSIONS, dimension_dfs)}


def open_for_key_join(
    stored: Mapping[str, DataFrame], table: Table
) -> AbstractContextManager[DataFrame]:
    """Open a table as a context manager, using a bucketed read if it has buckets and too many keys to broadcast."""
    if isinstance(stored, Snapshot) and not is_estimated_small(
        stored[table.name].select(table.key)
    ):
        return stored.by_bucket(table.name)
    return nullcontext(stored[table.name])


def orders_to_add(orders: DataFrame, stored: Mapping[str, DataFrame]) -> DataFrame:
    """Return orders missing from any fact table, with a presence flag per table. Bucketed facts aren't shuffled."""
    flagged_orders = orders
    for fact in FACTS:
        stored_keys = get_candidate_keys(stored[fact.name], orders, [fact.key])
        flagged_orders = flagged_orders.join(
            stored_keys.selectExpr("*", f"true AS in_{fact.name}"), fact.key, "left"
        )
    return flagged_orders.filter(
        " OR ".join(f"in_{fact.name} IS NULL" for fact in FACTS)
    )


def load_atomically(
    lines: DataFrame,
    warehouse: TransactionalWarehouse,
    order_by: Sequence[str] = LINE_ORDER,
) -> dict[str, int]:
    """Load all eight tables in one transaction so that readers never see a partial load."""
    with warehouse.transaction() as txn:
        return load_lines(lines, txn, order_by)


def load_table(
    lines: DataFrame,
    warehouse: Warehouse,
    table: Table,
    order_by: Sequence[str] = LINE_ORDER,
) -> None:
    """Insert rows for the new keys in ``lines`` into a single table."""
    warehouse.create([table])
    incoming = build_table_rows(add_dimension_keys(lines), table, order_by)
    with open_for_key_join(warehouse.tables(), table) as stored:
        warehouse.append(table.name, find_new_rows(incoming, stored, [table.key]))


def copy_tables(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse,
    tables: Sequence[Table] = WAREHOUSE,
) -> None:
    """Copy the stored tables from ``data_dir`` into an empty warehouse."""
    warehouse.create(tables)
    stored = read_warehouse(spark, data_dir, tables)
    run_concurrently(
        spark, (partial(warehouse.append, name, df) for name, df in stored.items())
    )


def create_working_copy(
    spark: SparkSession, data_dir: str, tables: Sequence[Table] = WAREHOUSE
) -> TableStore:
    """Copy the stored tables into a scratch store so that jobs never modify the originals."""
    store = TableStore(spark, create_scratch_folder(spark, "warehouse"))
    with store.transaction() as txn:
        copy_tables(spark, data_dir, txn, tables)
    return store


def compute_table_totals(states: Mapping[str, Mapping[str, DataFrame]]) -> DataFrame:
    """Compute ``row_count`` and ``total_sales`` per ``table_name`` for each named warehouse ``state``."""
    all_rows = union_all(
        tables[table.name].selectExpr(
            f"{literal(state)} AS state",
            f"'{table.name}' AS table_name",
            "1 AS weight",
            "sales" if table in FACTS else f"CAST(NULL AS {MONEY}) AS sales",
        )
        for state, tables in states.items()
        for table in WAREHOUSE
    )
    # Add a zero-weight placeholder row per state and table so that empty tables appear in the result.
    placeholders = ", ".join(
        f"({literal(state)}, '{table.name}', 0, NULL)"
        for state in states
        for table in WAREHOUSE
    )
    return (
        all_rows.union(all_rows.sparkSession.sql(f"VALUES {placeholders}"))
        .groupBy("state", "table_name")
        .agg(F.sum("weight").alias("row_count"), F.sum("sales").alias("total_sales"))
    )


def build_growth_report(snapshots: Sequence[Snapshot]) -> DataFrame:
    """Report each table's growth per run, from snapshots taken before the first run and after every run.

    Each row is counted once, under the run that wrote it.
    """
    increments = [
        snapshots[0],
        *(after.since(before) for before, after in pairwise(snapshots)),
    ]
    cumulative_window = "OVER (PARTITION BY table_name ORDER BY int(state))"
    return (
        compute_table_totals(
            {str(run_no): tables for run_no, tables in enumerate(increments)}
        )
        .selectExpr(
            "int(state) AS run_no",
            "table_name",
            f"sum(row_count) {cumulative_window} - row_count AS rows_before",
            "row_count AS rows_added",
            f"sum(row_count) {cumulative_window} AS rows_after",
            f"CAST(sum(total_sales) {cumulative_window} AS {MONEY_TOTAL}) AS total_sales",
        )
        .filter("run_no > 0")
    )


def load_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the staged lines into a copy of the stored warehouse and report the rows added per table."""
    store = create_working_copy(spark, data_dir)
    before = store.tables()
    load_atomically(read_table(spark, data_dir, STAGED_LINES), store)
    return build_growth_report([before, store.tables()]).drop("run_no")


def incremental_load(
    spark: SparkSession, data_dir: str, cutoffs: Sequence[date] = RUN_CUTOFFS
) -> DataFrame:
    """For each cutoff, load all lines received on or before that date, then report the rows added per run."""
    lines = read_table(spark, data_dir, STAGED_LINES)
    store = create_working_copy(spark, data_dir)
    snapshots = [store.tables()]
    for cutoff in cutoffs:
        load_atomically(lines.filter(f"received_on <= DATE '{cutoff}'"), store)
        snapshots.append(store.tables())
    return build_growth_report(snapshots).drop("rows_before")


def _load_into_copy(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    store = create_working_copy(spark, data_dir, [table])
    load_table(read_table(spark, data_dir, STAGED_LINES), store, table)
    return store.tables()[table.name]


def load_dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the customer dimension. New customers take their attributes from their first line."""
    return _load_into_copy(spark, data_dir, DIM_CUSTOMER)


def load_dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the product dimension. New products take their name and categories from their first line."""
    return _load_into_copy(spark, data_dir, DIM_PRODUCT)


def load_dim_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the region dimension. New regions take their location from their first line."""
    return _load_into_copy(spark, data_dir, DIM_REGION)


def load_dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the date dimension, deriving calendar fields for new order dates."""
    return _load_into_copy(spark, data_dir, DIM_DATE)


def load_dim_shipmode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the ship mode dimension."""
    return _load_into_copy(spark, data_dir, DIM_SHIPMODE)


def load_fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the sales fact, adding each new order's first line with customer, product and region keys."""
    return _load_into_copy(spark, data_dir, FACT_SALES)


def load_fact_customer_behavior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the behavior fact, adding each new order's first line with customer, product and date keys."""
    return _load_into_copy(spark, data_dir, FACT_CUSTOMER_BEHAVIOR)


def load_fact_shipping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return the shipping fact, adding each new order's first line with ship mode, order and ship dates."""
    return _load_into_copy(spark, data_dir, FACT_SHIPPING)
