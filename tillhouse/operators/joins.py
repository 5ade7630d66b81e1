"""Many-to-one joins that handle skewed join keys."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tillhouse.functions.quoting import identifier
from tillhouse.operators.frequent import frequent_values
from tillhouse.operators.sizing import fits_broadcast, is_estimated_small
from tillhouse.runtime import get_shuffle_partitions

# Keys with at least this share of the rows are salted. Milder skew is left to adaptive query execution (AQE).
HOT_KEY_SHARE = 0.002
# Salts hash to arbitrary partitions, so several per partition are needed to balance the load.
SALTS_PER_PARTITION = 32
# Inputs up to this multiple of the broadcast threshold fit in a single task, regardless of skew.
SINGLE_TASK_SIZE_FACTOR = 8


def lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    *,
    spread_by: str,
    how: str = "inner",
    key_source: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows`` to a lookup ``table`` with one row per key, using an ``inner`` or ``left`` join.

    The table is broadcast if its uncompressed size is small enough. Otherwise, unless the input is small, a single
    scan detects hot keys, including null. Their rows are salted with a hash of the ``spread_by`` column, and only
    the matching table rows are replicated. When chaining lookups, pass the pre-join DataFrame as ``key_source``
    to make that scan cheaper. Join keys must have the same types on both sides.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"a lookup is an inner or a left join, not {how!r}")
    if fits_broadcast(table):
        return rows.join(broadcast(table), list(keys), how)
    if is_estimated_small(table):
        # Force a sort-merge join, or Spark would broadcast the table based on its compressed size.
        table = table.hint("merge")
    key_source = rows if key_source is None else key_source
    if is_estimated_small(key_source, SINGLE_TASK_SIZE_FACTOR):
        return rows.join(table, list(keys), how)

    key_hash = f"xxhash64({', '.join(map(identifier, keys))})"
    hashes_df = key_source.selectExpr(f"{key_hash} AS key_hash")
    hot_keys = frequent_values(hashes_df, ["key_hash"], HOT_KEY_SHARE).collect()
    if not hot_keys:
        return rows.join(table, list(keys), how)

    # Allocate salts in proportion to each key's row count to bound replication regardless of the number of hot keys.
    total_salts = SALTS_PER_PARTITION * get_shuffle_partitions(rows.sparkSession)
    hot_keys_sql = ", ".join(f"{key.value}L" for key in hot_keys)
    salt_counts_sql = ", ".join(
        f"{key.value}L, {math.ceil(key.share * total_salts)}L" for key in hot_keys
    )
    num_salts = expr(
        f"if({key_hash} IN ({hot_keys_sql}), map({salt_counts_sql})[{key_hash}], 1L)"
    )
    salted_df = rows.withColumn("_salt", pmod(xxhash64(spread_by), num_salts))
    replicated_df = table.withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")
