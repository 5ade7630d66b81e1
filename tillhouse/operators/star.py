"""Build the star schema's fact and dimension rows from cleaned order lines.

A fact table has one row per order, taken from the order's *first* line; later lines are dropped,
not summed. Dimensions are built from all lines and keep the first-seen attributes for each key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillhouse.functions.dates import calendar_fields
from tillhouse.operators.cleaning import derive_keys, narrow_measures, stringify
from tillhouse.operators.keyed import LINE_ORDER, first_per_key
from tillhouse.schema import DIM_DATE, DIM_SHIPMODE, FACTS, Table


def add_dimension_keys(lines: DataFrame) -> DataFrame:
    """Convert typed lines to the warehouse format, with ``nan`` for missing text, and add all dimension keys."""
    return derive_keys(stringify(narrow_measures(lines))).withColumn(
        "date_id", col("order_date")
    )


def first_lines(
    keyed_lines: DataFrame,
    facts: Sequence[Table] = FACTS,
    order_by: Sequence[str] = LINE_ORDER,
) -> DataFrame:
    """Return the first line of each order, projected to the columns of ``facts``."""
    columns = dict.fromkeys(
        [*(name for fact in facts for name in fact.columns), *order_by]
    )
    return first_per_key(keyed_lines.selectExpr(*columns), ["order_id"], order_by).drop(
        *order_by
    )


def build_table_rows(
    keyed_lines: DataFrame, table: Table, order_by: Sequence[str] = LINE_ORDER
) -> DataFrame:
    """Build one row per key of a dimension or fact table from the output of ``add_dimension_keys``."""
    if table in FACTS:
        return first_lines(keyed_lines, [table], order_by)
    if table == DIM_DATE:
        return (
            keyed_lines.select("date_id")
            .distinct()
            .withColumns(calendar_fields("date_id"))
        )
    if table == DIM_SHIPMODE:
        return (
            keyed_lines.select("ship_mode_id")
            .distinct()
            .withColumn("ship_mode", col("ship_mode_id"))
        )
    # A single numeric buffer allows hash aggregation, reducing each key to a few versions per file before the sort.
    *file_cols, position_col = order_by
    versions = keyed_lines.groupBy(*table.columns, *file_cols).agg(
        F.min(position_col).alias(position_col)
    )
    return first_per_key(versions, [table.key], order_by).drop(*order_by)
