"""Row keys that identify documents, and helpers for joining operator results back to them.

Operators work on narrow tables that identify a document by ``ROW_KEY_COLUMNS``. Ids may be null or duplicated,
so the key combines the id with a content hash; rows that match on both are treated as one document.
Keys sort by id, nulls last. This ordering determines which of two documents is considered earlier.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, nullif, xxhash64

from tillhouse.functions.quoting import identifier

ROW_KEY_COLUMNS = ["id_key", "content_key"]
NULL_ID_KEY = 2**63 - 1


def row_key(*extra_columns: str) -> list[Column]:
    """Build the row key columns. ``extra_columns`` are the columns besides text that affect the operator's result."""
    content_columns = ["text", *extra_columns]
    return [
        coalesce(col("doc_id").cast("long"), lit(NULL_ID_KEY)).alias("id_key"),
        xxhash64(*content_columns, *map(isnull, ["doc_id", *content_columns])).alias(
            "content_key"
        ),
    ]


def doc_id_from_key(id_key: str) -> Column:
    """Convert an ``id_key`` back to its ``doc_id``."""
    return nullif(col(id_key), lit(NULL_ID_KEY))


def alias_passthrough_columns(
    df: DataFrame, exclude: Iterable[str] = ()
) -> tuple[list[Column], list[Column]]:
    """Return two projections: one aliases input columns to avoid name collisions, the other restores their names."""
    names = [name for name in df.columns if name.lower() not in exclude]
    return (
        [
            col(identifier(name)).alias(f"own_{index}")
            for index, name in enumerate(names)
        ],
        [col(f"own_{index}").alias(name) for index, name in enumerate(names)],
    )


def join_on_row_key(
    documents: DataFrame, results: DataFrame, *extra_columns: str
) -> DataFrame:
    """Left join ``results``, which must have at most one row per key, replacing columns of the same name."""
    result_columns = [name for name in results.columns if name not in ROW_KEY_COLUMNS]
    aliased, restored = alias_passthrough_columns(documents, result_columns)
    return (
        documents.select(*row_key(*extra_columns), *aliased)
        .join(results, ROW_KEY_COLUMNS, "left")
        .select(*restored, *result_columns)
    )


def select_rows_by_key(
    documents: DataFrame, selected_keys: DataFrame, *extra_columns: str
) -> DataFrame:
    """Deduplicate documents by row key and return each once per occurrence of its key in ``selected_keys``."""
    aliased, restored = alias_passthrough_columns(documents)
    tiebreakers = [
        col(identifier(name)).cast("string")
        for name in documents.columns
        if name != "text"
    ]
    # Spark applies a window group limit before and after the shuffle, so duplicate keys don't cause skew.
    row_number = F.row_number().over(
        Window.partitionBy(*ROW_KEY_COLUMNS).orderBy("tie")
    )
    return (
        documents.select(
            *row_key(*extra_columns), xxhash64(*tiebreakers).alias("tie"), *aliased
        )
        .withColumn("repeat", row_number)
        .filter("repeat = 1")
        .join(selected_keys.select(*ROW_KEY_COLUMNS), ROW_KEY_COLUMNS)
        .select(*restored)
    )
