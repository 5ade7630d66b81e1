"""Exact deduplication using deterministic block naming (Karp, Miller and Rosenberg, 1972).

Texts are split into fixed-size blocks, which are sorted to assign each distinct block a unique integer ID
(the ``name`` column). Adjacent IDs are paired and assigned new IDs in the same way until each document has a
single root ID, so equality depends only on byte comparisons. The text is shuffled once, and each subsequent
level is half the size of the previous one.

The sort is range-partitioned by value and then by document to avoid skew: a block that makes up a third of the
corpus is spread over a third of the tasks. Hashes are only used for partitioning, so collisions are harmless.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    greatest,
    inline,
    length,
    lit,
    monotonically_increasing_id,
    sequence,
    sha2,
    shiftright,
    spark_partition_id,
    struct,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.types import LongType, StructField, StructType

from tillhouse.llm.expressions import bind, text_or_empty
from tillhouse.llm.rows import ROW_KEY_COLUMNS, row_key, select_rows_by_key
from tillhouse.operators.frames import union_all
from tillhouse.operators.joins import lookup
from tillhouse.runtime import materialize

# An ID holds the partition ID in its high bits and the value's rank within the partition in this many low bits.
RANK_BITS = 40


def find_exact_duplicate_groups(
    documents: DataFrame, *, block_bytes: int = 8192
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256`` and the row key for each row.

    Texts are compared byte for byte, with null treated as empty. In each group, the row with the largest
    ``doc_id`` is marked ``kept``; null IDs sort lowest, and exactly one row is kept among identical rows. The
    digest only serves as a stable label across runs. Other columns are ignored. Empty input gives empty output.
    """
    blocks = assign_value_ids(_split_into_blocks(documents, block_bytes))
    max_blocks = blocks.agg(F.max("blocks")).first()[0] or 1

    level, root_dfs = blocks, [blocks.limit(0)]
    for height in range((max_blocks - 1).bit_length()):
        level = assign_value_ids(
            _pair_adjacent_ids(level.filter(col("blocks") > 2**height))
        )
        root_dfs.append(level.filter(col("blocks") <= 2 ** (height + 1)))
    roots = union_all(
        df.select(*ROW_KEY_COLUMNS, col("name").alias("root")) for df in root_dfs
    )

    # Texts with the same block count finish on the same level, so these two columns uniquely identify a text.
    group_keys = ["blocks", "root"]
    rows = materialize(
        blocks.filter("position = 0")
        .join(roots, ROW_KEY_COLUMNS, "left")
        .select(
            *ROW_KEY_COLUMNS,
            "doc_id",
            "digest",
            "blocks",
            coalesce("root", "name").alias("root"),
        )
        .withColumn("row", monotonically_increasing_id())
    )
    duplicate_groups = (
        rows.groupBy(*group_keys)
        .agg(
            F.max(struct("doc_id", "content_key", "row")).alias("keeper"),
            count("*").alias("members"),
        )
        .filter("members > 1")
    )
    return lookup(
        rows, duplicate_groups, group_keys, spread_by="row", how="left"
    ).selectExpr(
        "doc_id",
        "coalesce(keeper.doc_id, doc_id) AS keep_id",
        "coalesce(members, 1L) AS group_size",
        "coalesce(keeper.row = row, true) AS kept",
        "lower(hex(digest)) AS text_sha256",
        *ROW_KEY_COLUMNS,
    )


def drop_exact_duplicates(
    documents: DataFrame, *, block_bytes: int = 8192
) -> DataFrame:
    """Return the rows that ``find_exact_duplicate_groups`` marks as ``kept``, with all their columns."""
    return select_rows_by_key(
        documents,
        find_exact_duplicate_groups(documents, block_bytes=block_bytes).filter("kept"),
    )


def _split_into_blocks(documents: DataFrame, size: int) -> DataFrame:
    """Explode texts into one row per block, with the digest on the first. An empty text has one empty block."""

    def build_blocks(content: Column) -> Column:
        starts = sequence(lit(1), greatest(length(content), lit(1)), lit(size))
        return transform(
            starts,
            lambda start, position: struct(
                position.alias("position"),
                greatest(ceil(length(content) / size), lit(1)).alias("blocks"),
                when(position == 0, unhex(sha2(content, 256))).alias("digest"),
                substring(content, start, size).alias("value"),
            ),
        )

    keyed = documents.select(*row_key(), "doc_id", "text")
    return keyed.select(
        *ROW_KEY_COLUMNS,
        "doc_id",
        inline(bind(text_or_empty().cast("binary"), build_blocks)),
    )


def _pair_adjacent_ids(level: DataFrame) -> DataFrame:
    """Build the next level by concatenating each even-position ID with the next ID. The last may be unpaired."""
    pair_ids = [
        F.max(when(col("position") % 2 == parity, col("name"))) for parity in (0, 1)
    ]
    return (
        level.groupBy(
            *ROW_KEY_COLUMNS, "blocks", shiftright("position", 1).alias("pair")
        )
        .agg(concat_ws(" ", *pair_ids).cast("binary").alias("value"))
        .withColumnRenamed("pair", "position")
    )


def placement(value: str) -> Column:
    """Hash a column into a range-partitioning key. Partitioning on raw blocks would make Spark's sample huge."""
    return xxhash64(value)


def assign_value_ids(df: DataFrame) -> DataFrame:
    """Replace the binary ``value`` column with ``name``, an integer ID that is unique per distinct value."""
    sorted_df = (
        df.withColumns({"place": placement("value"), "origin": spark_partition_id()})
        .repartitionByRange("place", *ROW_KEY_COLUMNS, "position", "origin")
        .sortWithinPartitions("place", "value")
        .drop("origin")
    )
    fields = [StructField(field.name, field.dataType) for field in df.schema]
    ranked = materialize(
        sorted_df.mapInArrow(
            _rank_sorted_partition,
            StructType([*fields, StructField("name", LongType())]),
        )
    )

    # A value that spans partitions gets an ID in each. There are about two such boundary rows per partition.
    id_mapping = (
        ranked.filter("value IS NOT NULL")
        .select(
            "name", F.min("name").over(Window.partitionBy("value")).alias("first_name")
        )
        .filter("name != first_name")
    )
    return (
        ranked.filter("position IS NOT NULL")
        .join(broadcast(id_mapping), "name", "left")
        .withColumn("name", coalesce("first_name", "name"))
        .drop("value", "first_name")
    )


def _rank_sorted_partition(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Dense-rank a sorted partition's values, then emit boundary rows for its first and last ``place``."""
    last_id = TaskContext.get().partitionId() << RANK_BITS
    last_value = None
    first_hash, boundary_rows = None, []
    for batch in batches:
        values = batch["value"]
        hashes = batch["place"].to_numpy()
        changes = pc.not_equal(values[1:], values[:-1]).to_numpy(zero_copy_only=False)
        is_new = np.append(values[0].as_py() != last_value, changes)
        ids = last_id + np.cumsum(is_new)
        last_id, last_value = ids[-1], values[-1].as_py()

        first_hash = hashes[0] if first_hash is None else first_hash
        boundary_hashes = (first_hash, hashes[-1])
        boundary_rows = [
            entry for entry in boundary_rows if entry["place"] in boundary_hashes
        ]
        for row in np.flatnonzero(is_new & np.isin(hashes, boundary_hashes)):
            boundary_rows.append(
                {"place": hashes[row], "value": values[row].as_py(), "name": ids[row]}
            )

        batch = batch.set_column(
            batch.schema.get_field_index("value"),
            "value",
            pa.nulls(len(batch), values.type),
        )
        batch = batch.drop_columns("place").append_column("name", pa.array(ids))
        schema = pa.schema(field.with_nullable(True) for field in batch.schema)
        yield pa.RecordBatch.from_arrays(batch.columns, schema=schema)
    if boundary_rows:
        yield pa.RecordBatch.from_pylist(boundary_rows, schema)
