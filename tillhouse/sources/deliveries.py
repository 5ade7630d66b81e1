"""Parse delivered CSV files, loaded one file per row, each with its own column layout.

Spark's CSV reader applies one layout to all files. This module instead resolves the order columns from
each file's header and parses the fields by position with ``from_csv``. The first column of a delivery
identifies the file and sorts in source order, and ``content`` holds its bytes. For files too large to
fit in a single value, see ``csv_files.scan_layouts``.
"""

from __future__ import annotations

import codecs
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    explode_outer,
    expr,
    from_csv,
    transform,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from tillhouse.functions.quoting import literal
from tillhouse.functions.text import LATIN_1, finish_decoding, spark_charset
from tillhouse.runtime import get_shuffle_partitions
from tillhouse.schema import MISSING_MARKERS, ORDER_COLUMNS, ORDER_HEADERS
from tillhouse.sources.csv_files import QUOTED_PART, READ_OPTIONS
from tillhouse.sources.files import escape_glob, list_entries

FILE_PATTERN = "*.[cC][sS][vV]"
# Records are padded to this many fields for parsing. Records of wider files are first pruned to the order columns.
PARSED_FIELDS = 24
_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"

# A field is an optional quoted part, which may span lines, followed by any text up to the next delimiter.
_FIELD = rf"(?:{QUOTED_PART})?+[^,\r\n]*+"
_RECORDS = literal(rf"(?=[^\r\n]){_FIELD}(?:,{_FIELD})*+")
_FIELD_WITH_DELIMITER = literal(f"({_FIELD}),")
_QUOTED_FIELD = literal(r'(?s)\A"(.*)"\z')
_BYTE_ORDER_MARK = literal(codecs.BOM_UTF8.decode())
_REQUIRED_HEADERS = f"array({', '.join(map(literal, ORDER_HEADERS))})"


def read_delivery_folder(
    reader: DataFrameReader | DataStreamReader, folder: str | list[str]
) -> DataFrame:
    """Read a folder's CSV files as one row per file, with ``file_path`` as the identifier and sort key.

    Use ``find_skipped_entries`` to list the entries that are not read.
    """
    files_df = (
        reader.format("binaryFile")
        .schema(_FILE_SCHEMA)
        .option("pathGlobFilter", FILE_PATTERN)
        .load(folder)
    )
    return files_df.selectExpr("path AS file_path", "content")


def batch_files_by_name(files_df: DataFrame, batch_size: int) -> Iterator[DataFrame]:
    """Yield batches of up to ``batch_size`` files in path order. Each batch scans only its own files."""
    paths = [
        escape_glob(path) for (path,) in sorted(files_df.select("file_path").collect())
    ]
    for start in range(0, len(paths), batch_size):
        yield read_delivery_folder(
            files_df.sparkSession.read, paths[start : start + batch_size]
        )


def find_skipped_entries(
    spark: SparkSession, folder: str, pattern: str = FILE_PATTERN
) -> DataFrame:
    """Return the ``file_path`` and ``reason`` for each entry that Spark's readers silently skip."""
    entries_df = spark.createDataFrame(
        pa.table({"path": pa.array(list_entries(spark, folder), pa.string())})
    )
    readable_df = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", pattern)
        .load(folder)
        .select("path")
    )
    reason_sql = """CASE WHEN path RLIKE '/[._][^/]*$' THEN 'hidden name'
                     WHEN path ILIKE '%.csv' THEN 'no content' ELSE 'not a CSV file' END"""
    return entries_df.join(readable_df, "path", "anti").selectExpr(
        "path AS file_path", f"{reason_sql} AS reason"
    )


def _parse_header(files_df: DataFrame, encoding: str) -> DataFrame:
    charset = spark_charset(encoding)
    text_sql = f"decode(content, '{charset}')"
    if charset == "UTF-8":
        text_sql = f"trim(LEADING {_BYTE_ORDER_MARK} FROM {text_sql})"
    fields_sql = f"regexp_extract_all(regexp_substr(text, {_RECORDS}) || ',', {_FIELD_WITH_DELIMITER})"
    return (
        files_df.selectExpr("*", f"{text_sql} AS text")
        .selectExpr(
            "*",
            f"coalesce(transform({fields_sql}, f -> regexp_replace(f, {_QUOTED_FIELD}, '$1')), array()) AS header",
        )
        .selectExpr(
            "*", f"array_except({_REQUIRED_HEADERS}, header) AS missing_headers"
        )
    )


def inspect_files(files_df: DataFrame, encoding: str = LATIN_1) -> DataFrame:
    """Add each file's ``missing_headers`` and its counts of fields, extra headers and records."""
    return _parse_header(files_df, encoding).selectExpr(
        *files_df.columns,
        "missing_headers",
        "size(header) AS fields",
        f"size(filter(header, name -> NOT array_contains({_REQUIRED_HEADERS}, name))) AS extra_headers",
        f"bigint(greatest(regexp_count(text, {_RECORDS}) - 1, 0)) AS records",
    )


def read_records(
    files_df: DataFrame, encoding: str, deal_out: bool = False
) -> DataFrame:
    """Parse each data record into a row of untrimmed strings, skipping files that lack a required header.

    ``record_no`` is the 1-based position of a data record in its file. Missing-value markers and fields absent
    from a short record become null. Set ``deal_out`` to repartition the records before parsing their fields.
    """
    file_key = files_df.columns[0]
    records_df = (
        _parse_header(files_df, encoding)
        .selectExpr(
            file_key,
            "size(header) AS fields",
            f"transform({_REQUIRED_HEADERS}, name -> int(array_position(header, name)) - 1) AS positions",
            "if(size(missing_headers) = 0, text, '') AS text",
        )
        .selectExpr(
            file_key,
            "fields",
            "positions",
            f"posexplode(regexp_extract_all(text, {_RECORDS}, 0)) AS (record_no, record)",
        )
        .filter("record_no > 0")
    )
    if deal_out:
        records_df = records_df.repartition(
            get_shuffle_partitions(files_df.sparkSession), file_key, "record_no"
        )

    schema = ", ".join(f"field_{index} string" for index in range(PARSED_FIELDS))
    is_wide = f"fields > {PARSED_FIELDS}"
    num_columns = len(ORDER_COLUMNS)
    fields_sql = f"array(regexp_extract_all(record || ',', {_FIELD_WITH_DELIMITER}))"
    pruned_sql = f"array_join(transform({fields_sql}, own -> transform(positions, at -> get(own, at)))[0], ',', '')"
    # Pad to the schema's width to avoid the parser's slow path for malformed records.
    padded_record = expr(
        f"if({is_wide}, {pruned_sql}, record) || repeat(',', {PARSED_FIELDS} - if({is_wide}, {num_columns}, fields))"
    )
    values = col("texts")
    positions = expr(f"if({is_wide}, sequence(0, {num_columns - 1}), positions)")
    ordered_values = transform(
        positions, lambda pos: when(~values[pos].isin(*MISSING_MARKERS), values[pos])
    )
    return (
        records_df.withColumn("record", finish_decoding("record", encoding))
        .withColumn("parsed", from_csv(padded_record, schema, READ_OPTIONS))
        .withColumn("texts", expr("array(parsed.*)"))
        # The generator blocks predicate pushdown. With a plain projection, Spark would push downstream
        # filters through and re-parse the record for every field reference.
        .withColumn("in_order", explode_outer(array(ordered_values)))
        .selectExpr(
            file_key,
            "bigint(record_no) AS record_no",
            *(
                f"get(in_order, {index}) AS {name}"
                for index, name in enumerate(ORDER_COLUMNS)
            ),
        )
    )
