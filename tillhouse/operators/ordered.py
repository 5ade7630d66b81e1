"""Skew-resistant running totals, row numbers and run numbers (gaps and islands).

A window function processes each group in a single task. To avoid that, rows are range-partitioned
on (group, order) into slices of roughly equal size, and the window runs per group and slice. Only
groups that contain a cut point span multiple slices, so the carry-over state is at most two rows per
slice and is broadcast. Cut points are literals in the plan, so retried tasks see the same slices.

Group and order columns sort ascending and must not be null; together they must uniquely identify a row.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    count_if,
    expr,
    from_json,
    lag,
    lit,
    max_by,
    min_by,
    struct,
    try_element_at,
    when,
    zeroifnull,
)
from pyspark.sql.types import ArrayType

from tillhouse.runtime import get_shuffle_partitions

# Slices are hashed to partitions, so several per partition are needed to balance the load.
SLICES_PER_PARTITION = 16
MAX_SLICES = 8192
SAMPLES_PER_SLICE = 32


@dataclass(frozen=True)
class _SliceExpressions:
    """Expressions for a row's slice number and whether its group may span multiple slices."""

    number: Column
    is_cut_group: Column


def _compute_slices(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> _SliceExpressions:
    """Choose cut points from a bounded sample. They affect only load balancing, never the result."""

    def group_hash(prefix: str = "") -> str:
        return f"xxhash64({', '.join(['0', *(prefix + key for key in keys)])})"

    target_slices = min(
        SLICES_PER_PARTITION * get_shuffle_partitions(df.sparkSession), MAX_SLICES
    )
    sort_keys = df.select(*keys, *order_by)
    fraction = min(1.0, target_slices * SAMPLES_PER_SLICE / max(sort_keys.count(), 1))
    cut_points_expr = f"filter(sort_array(collect_list(struct(*))), (cut, i) -> (i + 1) % {SAMPLES_PER_SLICE} = 0)"
    cut_points_json, group_hashes = (
        sort_keys.sample(fraction, seed=0)
        .selectExpr(f"{cut_points_expr} AS cuts")
        .selectExpr("to_json(cuts)", f"transform(cuts, cut -> {group_hash('cut.')})")
        .first()
    )
    if not group_hashes:
        return _SliceExpressions(lit(0), lit(False))

    cut_points = from_json(lit(cut_points_json), ArrayType(sort_keys.schema))
    slice_number = _count_at_most(
        cut_points, len(group_hashes), struct(*keys, *order_by)
    )
    is_cut_group = expr(
        f"{group_hash()} IN ({', '.join(f'{value}L' for value in set(group_hashes))})"
    )
    return _SliceExpressions(
        when(is_cut_group, slice_number).otherwise(0), is_cut_group
    )


def _count_at_most(sorted_array: Column, size: int, value: Column) -> Column:
    """Count the elements of an ascending array that are at most ``value``, using binary search."""

    def advance(count: Column, step: Column) -> Column:
        return when(
            try_element_at(sorted_array, count + step) <= value, count + step
        ).otherwise(count)

    return aggregate(
        lit([1 << bit for bit in reversed(range(size.bit_length()))]), lit(0), advance
    )


def add_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    amounts: Mapping[str, Column],
    cut_source: DataFrame | None = None,
) -> DataFrame:
    """Add a per-group cumulative sum, including the current row, for each entry in ``amounts``.

    ``cut_source`` is an optional DataFrame that is cheaper to sample and contains all sort keys of ``df``.
    """
    slices = _compute_slices(df if cut_source is None else cut_source, keys, order_by)
    sliced = df.withColumn("_slice", slices.number)
    offset_window = (
        Window.partitionBy(*keys)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        sliced.filter(slices.is_cut_group)
        .groupBy(*keys, "_slice")
        .agg(*(F.sum(amount).alias(name) for name, amount in amounts.items()))
        .select(
            *keys,
            "_slice",
            *(
                F.sum(name).over(offset_window).alias(f"_carried_{name}")
                for name in amounts
            ),
        )
    )
    running_window = (
        Window.partitionBy(*keys, "_slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return sliced.join(broadcast(offsets), [*keys, "_slice"], "left").select(
        *df.columns,
        *(
            (F.sum(amount).over(running_window) + zeroifnull(f"_carried_{name}")).alias(
                name
            )
            for name, amount in amounts.items()
        ),
    )


def number_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    output_col: str,
    cut_source: DataFrame | None = None,
) -> DataFrame:
    """Add ``output_col`` with the 1-based row number within each group."""
    return add_running_totals(df, keys, order_by, {output_col: lit(1)}, cut_source)


def number_runs(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_cols: Sequence[str],
    output_col: str,
) -> DataFrame:
    """Add ``output_col``, which numbers each group's runs of consecutive equal ``value_cols`` from 1.

    Also adds ``opens_run``, which flags the first row of each run.
    """
    slices = _compute_slices(df, keys, order_by)
    value = struct(*value_cols)
    sort_key = struct(*order_by)
    slice_window = Window.partitionBy(*keys, "_slice").orderBy(*order_by)
    # A slice's first row has no lag value, so its flag is null until it is resolved by the offsets join.
    flagged = df.withColumn("_slice", slices.number).withColumn(
        "_changed", value != lag(value).over(slice_window)
    )

    offset_window = Window.partitionBy(*keys).orderBy("_slice")
    new_runs = col("changes") + col("_slice_opens").cast("int")
    offsets = (
        flagged.filter(slices.is_cut_group)
        .groupBy(*keys, "_slice")
        .agg(
            count_if("_changed").alias("changes"),
            min_by(value, sort_key).alias("first_value"),
            max_by(value, sort_key).alias("last_value"),
        )
        .withColumn(
            "_slice_opens",
            ~col("first_value").eqNullSafe(lag("last_value").over(offset_window)),
        )
        .select(
            *keys,
            "_slice",
            "_slice_opens",
            (F.sum(new_runs).over(offset_window) - new_runs).alias("_carried"),
        )
    )
    local_run_number = count_if("opens_run").over(
        slice_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        flagged.join(broadcast(offsets), [*keys, "_slice"], "left")
        .withColumn("opens_run", coalesce("_changed", "_slice_opens", lit(True)))
        .select(
            *df.columns,
            "opens_run",
            (local_run_number + zeroifnull("_carried")).alias(output_col),
        )
    )
