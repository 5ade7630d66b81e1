"""Repair jobs that recover rejected lines and backfill fact and dimension rows missing after interrupted loads."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct

from tillhouse.functions.dates import calendar_fields
from tillhouse.functions.text import is_known_id
from tillhouse.operators import cleaning
from tillhouse.operators.frames import union_all
from tillhouse.operators.integrity import IntegrityError, broken_keys, orphan_keys
from tillhouse.operators.joins import lookup
from tillhouse.operators.keyed import LINE_ORDER, first_per_key
from tillhouse.plans.clean import QUARANTINE, STAGING, append_new_lines
from tillhouse.plans.load import create_working_copy
from tillhouse.runtime import run_concurrently, materialize, create_scratch_folder
from tillhouse.schema import (
    DIM_DATE,
    DIMENSIONS,
    FACT_CUSTOMER_BEHAVIOR,
    FACT_SALES,
    FACT_SHIPPING,
    FACTS,
    MEASURES,
    MISSING_TEXT,
    ORDER_LINES,
    TEXT_COLUMNS,
    WAREHOUSE,
    Table,
)
from tillhouse.sources.store import TableStore
from tillhouse.sources.tables import read_table

# Source tables for backfilling a missing order's values, highest precedence first.
FACT_PRECEDENCE = (FACT_SALES, FACT_CUSTOMER_BEHAVIOR, FACT_SHIPPING)


def recover_lines(raw_df: DataFrame, store: TableStore) -> DataFrame:
    """Stage valid lines and any rejected lines whose order has a valid line; quarantine the rest.

    Only missing dates and regions are imputed, using the order's first valid line as the donor. Returns every
    rejected line, cleaned, with its ``donor_line_id`` (null if not recovered). Reruns do not create duplicates.
    """
    valid = cleaning.clean_lines(raw_df)
    rejected = materialize(cleaning.rejected_lines(raw_df))
    required = cleaning.ESSENTIAL_COLUMNS
    donors = first_per_key(
        valid.filter(is_known_id("order_id")).select("order_id", "line_id", *required),
        ["order_id"],
    )
    donors = donors.withColumnsRenamed(
        {name: f"donor_{name}" for name in ("line_id", *required)}
    )
    parsed = cleaning.coerce_numbers(
        cleaning.coerce_dates(cleaning.normalize_nulls(rejected, TEXT_COLUMNS))
    )
    imputed = materialize(
        lookup(parsed, donors, ["order_id"], spread_by="line_id", how="left")
        .withColumns({name: coalesce(name, f"donor_{name}") for name in required})
        .transform(
            cleaning.stringify, [name for name in TEXT_COLUMNS if name not in required]
        )
        .transform(cleaning.derive_keys)
        .select(*valid.columns, "donor_line_id")
    )
    recovered = imputed.filter("donor_line_id IS NOT NULL").drop("donor_line_id")
    with store.transaction() as txn:
        append_new_lines(txn, STAGING, valid.union(recovered), LINE_ORDER)
        append_new_lines(
            txn, QUARANTINE, rejected.join(recovered, "line_id", "anti"), LINE_ORDER
        )
    return imputed


def repair(store: TableStore) -> Mapping[str, DataFrame]:
    """Backfill missing orders from the other fact tables, and add dimension rows for orphaned foreign keys.

    Existing rows are never modified. Commits only if all key constraints hold afterwards. Returns the inserted rows.
    """
    before = store.tables()
    incomplete_orders = materialize(_find_incomplete_orders(before))
    facts = {
        fact.name: incomplete_orders.filter(f"NOT in_{fact.name}").select(*fact.columns)
        for fact in FACTS
    }
    orphans = materialize(
        orphan_keys(
            {**before, **{name: before[name].union(df) for name, df in facts.items()}}
        )
    )
    dimensions = {
        table.name: _build_placeholder_rows(orphans, table) for table in DIMENSIONS
    }
    if incomplete_orders.isEmpty() and orphans.isEmpty():
        return before.since(before)

    with store.transaction() as txn:
        for table_group in (dimensions, facts):
            run_concurrently(
                store.spark,
                (partial(txn.append, name, df) for name, df in table_group.items()),
            )
        after = txn.tables()
        invalid_pks = union_all(
            broken_keys(after[table.name], table.name, table.key) for table in WAREHOUSE
        )
        violations = [
            row
            for row in run_concurrently(
                store.spark, [invalid_pks.first, orphan_keys(after).first]
            )
            if row
        ]
        if violations:
            raise IntegrityError(
                f"{violations[0].table_name} still has the faulty key {violations[0].key_value!r}"
            )
    return store.tables().since(before)


def _find_incomplete_orders(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Find orders missing from at least one fact table.

    Each value comes from the highest-precedence fact table that has both the order and the column.
    """
    facts = {
        fact.name: tables[fact.name].withColumnRenamed("date_id", "order_date")
        for fact in FACT_PRECEDENCE
    }

    def build_precedence_expr(column: str) -> str:
        sources = [name for name, df in facts.items() if column in df.columns]
        return f"CASE {' '.join(f'WHEN {name} IS NOT NULL THEN {name}.{column}' for name in sources)} END AS {column}"

    struct_dfs = [
        df.select("order_id", struct("*").alias(name)) for name, df in facts.items()
    ]
    return (
        reduce(lambda left, right: left.join(right, "order_id", "full"), struct_dfs)
        .filter(" OR ".join(f"{name} IS NULL" for name in facts))
        .selectExpr(
            *map(
                build_precedence_expr,
                dict.fromkeys(column for df in facts.values() for column in df.columns),
            ),
            *(f"{name} IS NOT NULL AS in_{name}" for name in facts),
        )
        .withColumn("date_id", col("order_date"))
    )


def _build_placeholder_rows(orphans: DataFrame, dimension: Table) -> DataFrame:
    keys = (
        orphans.filter(col("column_name") == dimension.key)
        .select("key_value")
        .distinct()
    )
    if dimension == DIM_DATE:
        return keys.selectExpr("date(key_value) AS date_id").withColumns(
            calendar_fields("date_id")
        )
    key_cols = (dimension.key, dimension.key.removesuffix("_id"))
    return keys.select(
        *(
            (col("key_value") if name in key_cols else lit(MISSING_TEXT)).alias(name)
            for name in dimension.columns
        )
    )


def recover_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all rejected lines, imputing missing dates and regions from a valid line of the same order, if any."""
    store = TableStore(spark, create_scratch_folder(spark, "recovery"))
    return recover_lines(read_table(spark, data_dir, ORDER_LINES), store).selectExpr(
        "line_id",
        "donor_line_id IS NOT NULL AS recovered",
        "donor_line_id",
        "order_id",
        *cleaning.ESSENTIAL_COLUMNS,
        "customer_id",
        "product_id",
        *MEASURES,
    )


def repair_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair a copy of the stored warehouse and return the inserted rows."""
    inserted = repair(create_working_copy(spark, data_dir))

    def build_table_report(table: Table) -> DataFrame:
        df = inserted[table.name].withColumn("key_value", col(table.key).cast("string"))
        df = df.withColumnRenamed("date_id", "order_date")
        detail_exprs = [
            name if table in FACTS and name in df.columns else f"NULL AS {name}"
            for name in ("customer_id", "product_id", "order_date", *MEASURES)
        ]
        return df.selectExpr(
            f"'{table.name}' AS table_name", "key_value", *detail_exprs
        )

    return union_all(map(build_table_report, WAREHOUSE))
