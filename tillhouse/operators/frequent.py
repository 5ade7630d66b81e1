"""Approximate frequent items (heavy hitters), computed in a single pass without counting every key."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from tillhouse.functions.quoting import identifier, literal

# This many counters bounds the frequent-items sketch error at 0.03% of the row count.
TRACKED_VALUES = 10_000
# Per-task sketches are merged within these groups first, so no single task receives them all.
MERGE_GROUP = "spark_partition_id() % 256 AS merge_group"


def frequent_values(
    df: DataFrame, columns: Sequence[str], min_share: float
) -> DataFrame:
    """Find values estimated to account for at least ``min_share`` of a column's non-null rows.

    All columns must have the same type. Returns ``column_name``, ``value``, ``approx_rows`` and ``share``.
    At most about ``1 / min_share`` values per column can qualify, and twice that many are read from the sketch.
    """
    top_k = math.ceil(2 / min_share)
    partial_aggs, merge_aggs, stack_args = [], [], []
    for index, name in enumerate(columns):
        column = identifier(name)
        sketch_col = f"sketch_{index}"
        count_col = f"filled_{index}"
        partial_aggs += [
            f"approx_top_k_accumulate({column}, {TRACKED_VALUES}) FILTER (WHERE {column} IS NOT NULL) AS {sketch_col}",
            f"count({column}) AS {count_col}",
        ]
        merge_aggs += [
            f"approx_top_k_combine({sketch_col}, {TRACKED_VALUES}) AS {sketch_col}",
            f"sum({count_col}) AS {count_col}",
        ]
        stack_args.append(f"{literal(name)}, {sketch_col}, {count_col}")
    return (
        df.selectExpr(*map(identifier, columns), MERGE_GROUP)
        .groupBy("merge_group")
        .agg(*map(expr, partial_aggs))
        # Group by a constant so that empty input, which has no sketch to merge, produces no rows.
        .groupBy(lit(True))
        .agg(*map(expr, merge_aggs))
        .selectExpr(
            f"stack({len(columns)}, {', '.join(stack_args)}) AS (column_name, sketch, filled)"
        )
        .selectExpr(
            "column_name",
            "filled",
            f"inline(approx_top_k_estimate(sketch, {top_k})) AS (value, approx_rows)",
        )
        .selectExpr(
            "column_name", "value", "approx_rows", "approx_rows / filled AS share"
        )
        .filter(col("share") >= min_share)
    )
