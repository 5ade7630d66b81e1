"""Data quality checks: column profiling, key violations and fact table reconciliation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, count, explode, expr, isnull, lit, when

from tillhouse.functions.parsing import null_if_missing, parse_date, parse_number
from tillhouse.functions.text import normalize_text
from tillhouse.operators.frames import union_all
from tillhouse.operators.integrity import broken_keys, orphan_keys
from tillhouse.schema import (
    DATE_COLUMNS,
    DIM_CUSTOMER,
    DIM_PRODUCT,
    DIM_REGION,
    FACT_CUSTOMER_BEHAVIOR,
    FACT_SALES,
    FACT_SHIPPING,
    MEASURES,
    MONEY,
    ORDER_COLUMNS,
    ORDER_LINES,
    STAGED_LINES,
)
from tillhouse.sources.tables import read_table, read_tables, read_warehouse

KEY_COLUMNS = (
    "order_id",
    "customer_id",
    "product_id",
    "region",
    "ship_mode",
    "segment",
)


def profile_columns(raw_df: DataFrame) -> DataFrame:
    """Count the missing, invalid and distinct values in each order column.

    Values are aggregated before parsing, so each distinct value is parsed only once.
    """
    value_counts = (
        raw_df.unpivot([], list(ORDER_COLUMNS), "column_name", "text")
        .groupBy("column_name", "text")
        .count()
    )
    # Add a zero-count row per column so that every column is profiled even when the input is empty.
    placeholders = raw_df.sparkSession.range(0, 1, numPartitions=1).select(
        explode(lit(list(ORDER_COLUMNS))).alias("column_name"),
        lit(None).alias("text"),
        lit(0).alias("count"),
    )
    column = col("column_name")
    is_invalid = (
        when(column.isin(*DATE_COLUMNS), isnull(parse_date("text")))
        .when(column == "quantity", isnull(parse_number("text", "int")))
        .when(column.isin(*MEASURES), isnull(parse_number("text", MONEY)))
    )
    return (
        value_counts.unionByName(placeholders)
        .withColumn("text", null_if_missing("text"))
        .withColumn("is_unreadable", is_invalid)
        .groupBy("column_name")
        .agg(
            expr("sum(count) AS row_count"),
            expr("sum(if(text IS NULL, count, 0)) AS missing_count"),
            expr(
                "sum(if(text IS NOT NULL AND is_unreadable, count, 0)) AS invalid_count"
            ),
            expr("count(text) AS distinct_count"),
            expr("max(length(text)) AS max_length"),
        )
    )


def find_incoming_key_violations(lines: DataFrame) -> DataFrame:
    """Find null and duplicate primary keys in the rows derived from ``lines``, before keep-first deduplication."""
    lines = lines.withColumn("region_id", col("region"))
    incoming_by_table = {FACT_SALES: lines}
    for dimension in (DIM_CUSTOMER, DIM_PRODUCT, DIM_REGION):
        incoming_by_table[dimension] = lines.select(*dimension.columns).distinct()
    return union_all(
        broken_keys(df, table.name, table.key)
        for table, df in incoming_by_table.items()
    )


def reconcile_facts(
    sales: DataFrame, behavior: DataFrame, shipping: DataFrame
) -> DataFrame:
    """Find orders that are missing from a fact table or whose values differ between fact tables.

    Grouping identical rows across the three tables reconciles nearly every order in a single
    shuffle. Only the mismatches are aggregated again by order.
    """
    shared_columns = (
        "order_id",
        "customer_id",
        "product_id",
        "order_date",
        "sales",
        "discount",
        "profit",
    )
    facts = (
        sales,
        behavior.withColumnRenamed("date_id", "order_date"),
        shipping.withColumn("quantity", lit(None)),
    )
    return (
        union_all(
            df.selectExpr(*shared_columns, "quantity", f"{1 << bit} AS holders")
            for bit, df in enumerate(facts)
        )
        .groupBy(*shared_columns)
        .agg(
            expr("bit_or(holders) AS holders"),
            expr("max(quantity) FILTER (WHERE holders = 1) AS sales_quantity"),
            expr("max(quantity) FILTER (WHERE holders = 2) AS behavior_quantity"),
        )
        .selectExpr(
            "order_id",
            "holders & 1 > 0 AS in_sales",
            "holders & 2 > 0 AS in_behavior",
            "holders & 4 > 0 AS in_shipping",
            "holders & 3 = 3 AND sales_quantity IS DISTINCT FROM behavior_quantity AS quantity_differs",
        )
        .filter("quantity_differs OR NOT (in_sales AND in_behavior AND in_shipping)")
        .groupBy("order_id")
        .agg(
            *(
                bool_or(flag).alias(flag)
                for flag in ("in_sales", "in_behavior", "in_shipping")
            ),
            expr("count(*) > 1 OR bool_or(quantity_differs) AS values_differ"),
        )
    )


def find_spelling_variants(
    lines: DataFrame, columns: Sequence[str] = KEY_COLUMNS
) -> DataFrame:
    """Find values that differ only in case or surrounding spaces, along with their most frequent spelling."""
    spelling_counts = (
        lines.unpivot([], list(columns), "column_name", "spelling")
        .filter("spelling IS NOT NULL")
        .groupBy("column_name", "spelling")
        .agg(count("*").alias("line_count"))
        .withColumn("folded", normalize_text("spelling"))
    )
    variant_groups = (
        spelling_counts.groupBy("column_name", "folded")
        .agg(
            count("*").alias("variants"),
            expr("min_by(spelling, struct(-line_count, spelling)) AS preferred"),
        )
        .filter("variants > 1")
    )
    return spelling_counts.join(variant_groups, ["column_name", "folded"]).select(
        "column_name", "spelling", "folded", "line_count", "preferred"
    )


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw column, counting the values that cleaning would silently convert to null."""
    return profile_columns(read_table(spark, data_dir, ORDER_LINES))


def primary_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report null and duplicate primary keys in the staged lines, by target table."""
    return find_incoming_key_violations(read_table(spark, data_dir, STAGED_LINES))


def foreign_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report values of the nine foreign keys with no matching dimension row. A consistent warehouse has none."""
    return orphan_keys(read_warehouse(spark, data_dir))


def fact_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report orders that are inconsistent across the three fact tables, for example after an interrupted load."""
    return reconcile_facts(
        *read_tables(spark, data_dir, FACT_SALES, FACT_CUSTOMER_BEHAVIOR, FACT_SHIPPING)
    )


def near_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report staged IDs and labels whose spelling variants would become separate warehouse keys."""
    return find_spelling_variants(read_table(spark, data_dir, STAGED_LINES))
