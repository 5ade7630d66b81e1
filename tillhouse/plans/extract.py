"""Extract: normalize source files of any layout to UTF-8 CSV with a single schema that records source order."""

from __future__ import annotations

import logging
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import nullif

from tillhouse.functions.text import LATIN_1, WINDOWS_1252
from tillhouse.operators.joins import lookup
from tillhouse.operators.sizing import repartition_if_small
from tillhouse.runtime import cached, materialize, create_scratch_folder
from tillhouse.schema import ORDER_COLUMNS, ORDER_FILES, Table
from tillhouse.sources.csv_files import SCAN_ORDER, read_csv, scan_layouts, write_csv
from tillhouse.sources.deliveries import (
    FILE_PATTERN,
    inspect_files,
    read_records,
    find_skipped_entries,
)
from tillhouse.sources.layouts import group_files_by_layout
from tillhouse.sources.tables import read_table, write_table

log = logging.getLogger(__name__)

# Columns that define source order for files read from a table and from a folder, respectively.
ARCHIVE_ORDER = ("file_id", "record_no")
FOLDER_ORDER = ("file_path", "record_no")
EXTRACTED = "extracted"
REJECTED_FILES = "reports/rejected_files"
UNREAD_FILES = "reports/unread_files"
# A file larger than both this threshold and the input bytes per core would be a straggler if parsed in one task.
SMALL_FILE_BYTES = 1024 * 1024

_REJECTED_SCHEMA = pa.schema(
    {"file_path": pa.string(), "missing_headers": pa.list_(pa.string())}
)
_REJECTED_WARNING = "%d files lack a required header and were set aside, see %s"


def report_unread_files(
    spark: SparkSession, folder: str, work_dir: str, pattern: str = FILE_PATTERN
) -> None:
    """Replace ``reports/unread_files`` by the folder's entries that aren't read, and warn if there are any."""
    report_path = f"{work_dir}/{UNREAD_FILES}"
    if skipped_count := write_table(
        find_skipped_entries(spark, folder, pattern), report_path
    ).count():
        log.warning(
            "%d entries of %s are not read, see %s", skipped_count, folder, report_path
        )


def extract_valid_files(
    files: DataFrame, report_path: str, encoding: str = LATIN_1
) -> DataFrame:
    """Report files that are missing a required header, and return the records from the remaining files."""
    metadata_columns = [name for name in files.columns if name != "content"]
    headers = inspect_files(files, encoding).selectExpr(
        *metadata_columns, "missing_headers", "length(content) AS bytes"
    )
    with cached(headers):
        write_table(
            headers.filter("size(missing_headers) > 0").drop("bytes"), report_path
        )
        stats = headers.selectExpr(
            "count_if(size(missing_headers) > 0) AS rejected",
            "coalesce(max(bytes), 0) AS largest",
            f"coalesce(sum(bytes), 0) / {files.sparkSession.sparkContext.defaultParallelism} AS bytes_per_core",
        ).first()
    if stats.rejected:
        log.warning(_REJECTED_WARNING, stats.rejected, report_path)
    if stats.largest > max(stats.bytes_per_core, SMALL_FILE_BYTES):
        return read_records(files, encoding, deal_out=True)
    return read_records(repartition_if_small(files, metadata_columns[0]), encoding)


def extract(files: DataFrame, work_dir: str, encoding: str = LATIN_1) -> DataFrame:
    """Replace ``extracted`` and ``reports/rejected_files`` under ``work_dir``; return the records as written."""
    records = extract_valid_files(files, f"{work_dir}/{REJECTED_FILES}", encoding)
    write_csv(records, f"{work_dir}/{EXTRACTED}")
    return read_extracted(files.sparkSession, work_dir, (files.columns[0], "record_no"))


def extract_bulk(
    spark: SparkSession,
    source: str,
    work_dir: str,
    encoding: str = LATIN_1,
    quoted_line_breaks: bool = True,
) -> DataFrame:
    """Like ``extract``, but supports files of any size. Source order is defined by ``SCAN_ORDER``."""
    accepted, rejected = {}, []
    for layout, paths in group_files_by_layout(spark, source, encoding).items():
        if layout.missing_headers:
            rejected += [
                {"file_path": path, "missing_headers": layout.missing_headers}
                for path in paths
            ]
        else:
            accepted[layout] = paths
    report_path = f"{work_dir}/{REJECTED_FILES}"
    write_table(
        spark.createDataFrame(pa.Table.from_pylist(rejected, _REJECTED_SCHEMA)),
        report_path,
    )
    if rejected:
        log.warning(_REJECTED_WARNING, len(rejected), report_path)
    write_csv(
        scan_layouts(spark, accepted, encoding, quoted_line_breaks),
        f"{work_dir}/{EXTRACTED}",
    )
    return read_extracted(spark, work_dir, SCAN_ORDER)


def read_extracted(
    spark: SparkSession, work_dir: str, source_order: Sequence[str]
) -> DataFrame:
    """Read the latest extract under ``work_dir``. ``source_order`` names the columns that record source order."""
    return read_csv(
        spark,
        f"{work_dir}/{EXTRACTED}",
        Table(EXTRACTED, (*source_order, *ORDER_COLUMNS), raw=True).ddl,
    )


def build_intake_report(files: DataFrame) -> DataFrame:
    """Return one row per file with its header errors, record count and the earlier file it duplicates, if any.

    Files are compared by SHA-256 to avoid shuffling their content.
    """
    file_stats = materialize(
        inspect_files(files).selectExpr(
            "file_id",
            "file_name",
            "size(missing_headers) = 0 AS accepted",
            "size(missing_headers) AS missing_headers",
            "extra_headers",
            "records",
            "sha2(content, 256) AS digest",
        )
    )
    originals = file_stats.groupBy("digest").agg(F.min("file_id").alias("original"))
    return (
        lookup(file_stats, originals, ["digest"], spread_by="file_id")
        .withColumn("duplicate_of", nullif("original", "file_id"))
        .drop("digest", "original")
    )


def extract_order_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the Latin-1 source files to UTF-8 CSV and return the written records."""
    return extract(
        read_table(spark, data_dir, ORDER_FILES),
        create_scratch_folder(spark, "extract"),
    )


def extract_windows_1252(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the source files as Windows-1252, which restores curly quotes, dashes and currency signs."""
    return extract(
        read_table(spark, data_dir, ORDER_FILES),
        create_scratch_folder(spark, "extract"),
        WINDOWS_1252,
    )


def file_intake_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the header errors, record count and duplicate status of each source file."""
    return build_intake_report(read_table(spark, data_dir, ORDER_FILES))
