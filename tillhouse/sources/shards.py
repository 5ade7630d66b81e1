"""Incremental aggregates in a table store, hash-sharded by key so a batch rewrites only the affected shards."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from tillhouse.runtime import cached, get_shuffle_partitions
from tillhouse.sources.store import Transaction

SHARD_COLUMN = "shard"


def merge_aggregates(
    txn: Transaction,
    table_name: str,
    batch_df: DataFrame,
    keys: Sequence[str],
    agg_fn: Callable[[DataFrame], DataFrame],
) -> None:
    """Merge a batch into an aggregate table. ``agg_fn`` must return one row per key and accept its own output."""
    num_shards = txn.version.marks.setdefault(
        f"{table_name}_shards", get_shuffle_partitions(batch_df.sparkSession)
    )
    shard_expr = pmod(F.hash(*keys), lit(num_shards))
    with cached(agg_fn(batch_df)) as batch_agg_df:
        # The shard column is stored in the files but omitted from the table schema to hide it from other readers.
        schema = txn.version.schemas.setdefault(
            table_name, batch_agg_df.schema.toNullable().toDDL()
        )
        folders = txn.version.folders.setdefault(table_name, [])
        affected_shards = [
            shard_id
            for (shard_id,) in batch_agg_df.select(shard_expr).distinct().collect()
        ]
        existing_df = txn.tables().read(table_name, f"{schema}, {SHARD_COLUMN} int")
        merged_df = agg_fn(
            batch_agg_df.unionByName(
                existing_df.filter(
                    existing_df[SHARD_COLUMN].isin(affected_shards)
                    | existing_df[SHARD_COLUMN].isNull()
                ).drop(SHARD_COLUMN)
            )
        )
        # Any unsharded aggregates were fully merged above, so drop their folders from the table.
        folders[:] = [folder for folder in folders if "/part=" in folder]
        txn.replace_partitions(
            table_name,
            merged_df.withColumn(SHARD_COLUMN, shard_expr).repartitionById(
                num_shards, SHARD_COLUMN
            ),
            SHARD_COLUMN,
        )
