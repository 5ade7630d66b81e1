"""Key-based deduplication within a batch and against existing rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr

from tillhouse.functions.quoting import identifier
from tillhouse.operators.sizing import fits_broadcast, is_estimated_small
from tillhouse.schema import MONEY

LINE_ORDER = ("line_id",)

_FIXED_WIDTH = ("int", "bigint", "date", MONEY)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = LINE_ORDER
) -> DataFrame:
    """Return the earliest row per key, preserving nulls. ``order_by`` must be unique within each key.

    Uses an aggregation, so each task shuffles at most one row per key regardless of skew.
    """
    return _pick_per_key(df, keys, order_by, "min_by")


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = LINE_ORDER
) -> DataFrame:
    """Return the latest row per key, preserving nulls."""
    return _pick_per_key(df, keys, order_by, "max_by")


def _pick_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], agg_func: str
) -> DataFrame:
    dtypes = dict(df.dtypes)
    value_cols = [identifier(name) for name in dtypes if name not in keys]
    sort_key = f"({', '.join(map(identifier, order_by))})"
    # Hash aggregation needs fixed-width buffers. Otherwise Spark uses sort aggregation, which is fastest on one struct.
    if len(order_by) == 1 and all(
        dtypes[name] in _FIXED_WIDTH for name in dtypes if name not in keys
    ):
        deduped = df.groupBy(*keys).agg(
            *(expr(f"{agg_func}({name}, {sort_key}) AS {name}") for name in value_cols)
        )
        return deduped.selectExpr(*map(identifier, dtypes))
    deduped = df.groupBy(*keys).agg(
        expr(f"{agg_func}(struct({', '.join(value_cols)}), {sort_key}) AS picked")
    )
    return deduped.selectExpr(
        *(
            identifier(name) if name in keys else f"picked.{identifier(name)}"
            for name in dtypes
        )
    )


def latest_non_null_per_key(
    lines: DataFrame, key: str, attributes: Sequence[str]
) -> DataFrame:
    """Return the latest non-null value of each attribute, chosen independently, for each non-null key."""
    versions = (
        lines.filter(f"{identifier(key)} IS NOT NULL")
        .groupBy(key, *attributes)
        .agg(F.max("line_id").alias("line_id"))
    )
    return versions.groupBy(key).agg(
        *(
            expr(f"max_by({name}, line_id) FILTER (WHERE {name} IS NOT NULL) AS {name}")
            for name in map(identifier, attributes)
        )
    )


def prefilter_by_batch_keys(
    existing: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter a large table to a small batch's keys with a broadcast semi join; otherwise return it unfiltered."""
    batch_keys = batch.select(*keys)
    if not is_estimated_small(existing) and fits_broadcast(batch_keys):
        return existing.join(broadcast(batch_keys), list(keys), "left_semi").select(
            *existing.columns
        )
    return existing


def get_candidate_keys(
    existing: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the existing keys that may match the batch."""
    return prefilter_by_batch_keys(existing.select(*keys), batch, keys)


def find_new_rows(
    batch: DataFrame, existing: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the batch rows whose key is not in ``existing``."""
    return batch.join(
        get_candidate_keys(existing, batch, keys), list(keys), "left_anti"
    )


def insert_if_absent(
    existing: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str] = LINE_ORDER,
) -> DataFrame:
    """Return the result of an insert-only merge: all existing rows plus the first row for each new key."""
    columns = existing.columns
    deduped = first_per_key(
        batch.select(*dict.fromkeys([*columns, *order_by])), keys, order_by
    )
    return existing.unionByName(find_new_rows(deduped, existing, keys).select(*columns))
