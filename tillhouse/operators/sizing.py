"""Size-based broadcast and repartitioning heuristics. They affect query plans, never results."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, col, lit, octet_length, zeroifnull
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from tillhouse.functions.quoting import identifier

# Up to this size a table may be a single Parquet row group, which only one task can read.
ROW_GROUP_BYTES = 128 * 1024 * 1024
MIN_BYTES_PER_TASK = 256 * 1024


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate. It triggers no job but is based on compressed file sizes."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def get_broadcast_threshold(rows: DataFrame) -> int:
    return (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def is_estimated_small(rows: DataFrame, multiplier: int = 1) -> bool:
    """Check whether the estimated size is at most ``multiplier`` times the broadcast threshold."""
    return estimate_size_bytes(rows) <= multiplier * get_broadcast_threshold(rows)


def fits_broadcast(rows: DataFrame) -> bool:
    """Check whether the decoded size fits the broadcast threshold. Scans the data only if it is estimated small."""
    if not is_estimated_small(rows):
        return False
    row_bytes = sum(
        _decoded_bytes(col(identifier(field.name)), field.dataType)
        for field in rows.schema
    )
    return (rows.agg(F.sum(row_bytes)).first()[0] or 0) <= get_broadcast_threshold(rows)


def _decoded_bytes(value: Column, kind: DataType) -> Column:
    if isinstance(kind, StructType):
        return sum(_decoded_bytes(value[field.name], field.dataType) for field in kind)
    slot_bytes = lit(8).cast("long")
    if isinstance(kind, ArrayType):
        return zeroifnull(
            aggregate(
                value,
                slot_bytes,
                lambda acc, x: acc + _decoded_bytes(x, kind.elementType),
            )
        )
    return (
        slot_bytes + zeroifnull(octet_length(value))
        if isinstance(kind, StringType | BinaryType)
        else slot_bytes
    )


def repartition_if_small(rows: DataFrame, key: str) -> DataFrame:
    """Repartition a small table to parallelize expensive per-row work. Large tables are never shuffled."""
    size_bytes = estimate_size_bytes(rows)
    num_partitions = min(
        math.ceil(size_bytes / MIN_BYTES_PER_TASK),
        rows.sparkSession.sparkContext.defaultParallelism,
    )
    return (
        rows.repartition(num_partitions, key)
        if size_bytes <= ROW_GROUP_BYTES and num_partitions > 1
        else rows
    )
