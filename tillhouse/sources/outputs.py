"""Versioned job outputs that are replaced on each run.

An output is a folder of numbered versions, and the highest complete version is current. Each run writes
the next version. Readers therefore never see an empty or partially written output, a failed run leaves
the previous version current, and existing data is never deleted.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import SparkSession

from tillhouse.functions.quoting import identifier, literal
from tillhouse.sources import files

_VERSION_DIGITS = 8
_SUCCESS_MARKER = "_SUCCESS"


def _list_versions(spark: SparkSession, location: str) -> list[str]:
    return sorted(
        files.list_names(spark, location, "[0-9]" * _VERSION_DIGITS), reverse=True
    )


def replace_output(
    spark: SparkSession, location: str, write_fn: Callable[[str], None]
) -> str:
    """Write the next output version with ``write_fn``, mark it complete, and return its folder."""
    next_version = max(map(int, _list_versions(spark, location)), default=0) + 1
    folder = f"{location}/{next_version:0{_VERSION_DIGITS}d}"
    write_fn(folder)
    # Spark writes the success marker itself unless it is disabled in the cluster configuration.
    if not files.exists(spark, f"{folder}/{_SUCCESS_MARKER}"):
        files.create_text_file_atomically(spark, f"{folder}/{_SUCCESS_MARKER}", "")
    return folder


def get_current_output_path(spark: SparkSession, location: str) -> str:
    """Return the folder written by the last successful run."""
    for version in _list_versions(spark, location):
        if files.exists(spark, f"{location}/{version}/{_SUCCESS_MARKER}"):
            return f"{location}/{version}"
    raise FileNotFoundError(f"no job has finished writing {location}")


def publish_output(
    spark: SparkSession, location: str, view: str, file_format: str = "parquet"
) -> None:
    """Point a catalog view at the current version, so Spark readers can query the latest output by a stable name."""
    quoted_path = identifier(
        files.qualify_path(spark, get_current_output_path(spark, location))
    )
    spark.sql(
        f"CREATE OR REPLACE VIEW IDENTIFIER({literal(view)}) AS SELECT * FROM {file_format}.{quoted_path}"
    )
