"""Bin-pack document pieces into as few training sequences as the search can find (see ``bin_completion``).

Pieces are hash-partitioned into shards of bounded size. Each shard follows the corpus's length distribution, so
packing it independently wastes little beyond the unused capacity of its least-filled sequence. These underfilled
sequences are pooled and repacked in a second pass. The search uses only row ids and lengths.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)

from tillhouse.llm.bin_completion import pack_bins
from tillhouse.llm.rows import alias_passthrough_columns
from tillhouse.runtime import materialize, get_shuffle_partitions

POOLED_SHARDS = 64


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    *,
    shard_pieces: int = 8192,
    steps_per_piece: int = 20,
) -> DataFrame:
    """Add each piece's ``sequence_id`` and its ``offset`` in that sequence, placing pieces contiguously from 0.

    Only ``length`` is read; ``ValueError`` is raised if it is null or outside 1 to ``capacity``. When a shard
    exhausts its ``steps_per_piece`` search budget, the best packing found so far is used. Pieces of equal length
    are interchangeable, and duplicate rows are each placed once. Empty input produces empty output. Existing
    ``sequence_id`` and ``offset`` columns are overwritten.
    """
    passthrough_cols, restored_cols = alias_passthrough_columns(
        pieces, ["sequence_id", "offset"]
    )
    rows = materialize(
        pieces.select(
            *passthrough_cols,
            col("length").cast("long").alias("size"),
            monotonically_increasing_id().alias("row"),
        )
    )
    is_partial = col("size") < capacity
    total_count, valid_count, partial_count = rows.agg(
        count("*"), count_if(col("size").between(1, capacity)), count_if(is_partial)
    ).first()
    if valid_count < total_count:
        raise ValueError(
            f"{total_count - valid_count} pieces have no length from 1 to {capacity}"
        )

    def pack_shard(shard: pa.Table) -> pa.Table:
        return _pack_shard(
            shard, capacity, steps_per_piece * max(len(shard), shard_pieces)
        )

    def repack_pool(pool: pa.Table) -> pa.Table:
        return min(
            pool.drop_columns("group"),
            pack_shard(pool),
            key=lambda packing: len(packing["first_row"].unique()),
        )

    def pack_by_group(
        df: DataFrame,
        key: str,
        num_groups: int,
        pack_fn: Callable[[pa.Table], pa.Table],
    ) -> DataFrame:
        return (
            df.withColumn("group", pmod(xxhash64(key), lit(num_groups)))
            # The data is small but CPU-intensive: an explicit partition count prevents AQE from coalescing it.
            .repartition(
                min(num_groups, get_shuffle_partitions(pieces.sparkSession)), "group"
            )
            .groupBy("group")
            .applyInArrow(
                pack_fn,
                "row long, size long, first_row long, place long, is_loose boolean",
            )
        )

    num_shards = partial_count // shard_pieces + 1
    packed = materialize(
        pack_by_group(
            rows.filter(is_partial).select("row", "size"), "row", num_shards, pack_shard
        )
    )
    repacked = pack_by_group(
        packed.filter("is_loose"),
        "first_row",
        num_shards // POOLED_SHARDS + 1,
        repack_pool,
    )
    assignments = (
        packed.filter("NOT is_loose")
        .union(repacked)
        .select("row", "first_row", "place")
    )
    # A full-length piece forms its own sequence. The sequence id is the row id of its first piece.
    return rows.join(assignments, "row", "left").select(
        *restored_cols,
        coalesce("first_row", "row").alias("sequence_id"),
        zeroifnull("place").alias("offset"),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate the pieces' ``ids`` for each ``sequence_id`` and collect their ``doc_ids`` and ``offsets``."""
    return (
        packed.groupBy("sequence_id")
        .agg(
            sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces")
        )
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )


def _pack_shard(shard: pa.Table, capacity: int, max_steps: int) -> pa.Table:
    sizes = shard["size"].to_pylist()
    rows_by_size = defaultdict(list)
    for row_id, size in sorted(zip(shard["row"].to_pylist(), sizes)):
        rows_by_size[size].append(row_id)

    sequences = sorted(pack_bins(sizes, capacity, max_steps), key=sum)
    assignments = []
    for index, sequence in enumerate(sequences):
        first_row = rows_by_size[sequence[0]][-1]
        offset = 0
        for size in sequence:
            assignments.append(
                (rows_by_size[size].pop(), size, first_row, offset, index == 0)
            )
            offset += size
    return pa.table(
        list(map(list, zip(*assignments))),
        ["row", "size", "first_row", "place", "is_loose"],
    )
