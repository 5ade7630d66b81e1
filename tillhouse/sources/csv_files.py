"""Read and write CSV files of any size with Spark's native CSV reader and writer.

Quotes are escaped by doubling, backslashes are literal characters, and fields are not trimmed.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse.functions.text import LATIN_1, finish_decoding, spark_charset
from tillhouse.operators.cleaning import normalize_nulls, project_columns
from tillhouse.operators.frames import union_all
from tillhouse.schema import ORDER_COLUMNS, ORDER_HEADERS
from tillhouse.sources.files import escape_glob
from tillhouse.sources.layouts import CsvLayout
from tillhouse.sources.outputs import get_current_output_path, replace_output

# Sort columns that restore the original file order of scanned rows.
SCAN_ORDER = ("file_path", "block_start", "scan_position")
# Multiline CSV files are not splittable on read, so cap the size of output files.
RECORDS_PER_FILE = 1_000_000
# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
QUOTED_PART = '"(?:[^"]++|"")*+"'

_DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# If unset, charToEscapeQuoteEscaping defaults to NUL, which the reader then drops from quoted fields.
READ_OPTIONS = _DIALECT | {"charToEscapeQuoteEscaping": "\uffff"}
# An explicit lineSep preserves CRLF inside a field when the files are read back.
_WRITE_OPTIONS = {"header": "true", "encoding": "UTF-8", "lineSep": "\n"}


def scan_order_csv(
    spark: SparkSession,
    path: str,
    encoding: str = LATIN_1,
    quoted_line_breaks: bool = True,
    also: Sequence[str] = (),
) -> DataFrame:
    """Read raw order lines by header name, including the ``SCAN_ORDER`` columns and any extra columns in ``also``.

    The scan fails if the files differ in header or line separator. Set ``quoted_line_breaks=False`` to split
    large files across tasks; a validation pass then runs first and raises if any field spans multiple lines.
    """
    options = {
        "encoding": spark_charset(encoding),
        "header": True,
        "enforceSchema": False,
        **READ_OPTIONS,
    }
    if quoted_line_breaks:
        # Spark's line separator auto-detection would convert a quoted CRLF to LF.
        df = spark.read.csv(path, multiLine=True, lineSep="\n", **options)
        if any(name.endswith("\r") for name in df.columns):
            df = spark.read.csv(path, multiLine=True, lineSep="\r\n", **options)
    else:
        _reject_multiline_fields(spark, path)
        df = spark.read.csv(path, **options)
    return _decode_order_lines(df, encoding, also)


def scan_layouts(
    spark: SparkSession,
    paths_by_layout: Mapping[CsvLayout, Sequence[str]],
    encoding: str = LATIN_1,
    quoted_line_breaks: bool = True,
) -> DataFrame:
    """Read raw order lines like ``scan_order_csv``, from files with different layouts.

    Every layout must have all required headers. Returns an empty DataFrame if there are no files.
    """

    def scan_layout(layout: CsvLayout, paths: Sequence[str]) -> DataFrame:
        escaped_paths = list(map(escape_glob, paths))
        reader = spark.read.schema(layout.schema).options(
            encoding=spark_charset(encoding), header=True, **READ_OPTIONS
        )
        if quoted_line_breaks:
            reader = reader.options(multiLine=True, lineSep=layout.line_end)
        else:
            _reject_multiline_fields(spark, escaped_paths)
        return _decode_order_lines(reader.csv(escaped_paths), encoding)

    return union_all(
        scan_layout(layout, paths)
        for layout, paths in (paths_by_layout or {CsvLayout(): []}).items()
    )


def _decode_order_lines(
    df: DataFrame, encoding: str, also: Sequence[str] = ()
) -> DataFrame:
    df = df.selectExpr(
        "*",
        "_metadata.file_path AS file_path",
        "_metadata.file_block_start AS block_start",
        # Assigned before any shuffle, so the IDs are stable across task retries.
        "monotonically_increasing_id() AS scan_position",
    )
    df = project_columns(
        df, {name: name for name in (*SCAN_ORDER, *also)} | ORDER_HEADERS
    )
    return normalize_nulls(
        df.withColumns(
            {name: finish_decoding(name, encoding) for name in ORDER_COLUMNS}
        )
    )


def _reject_multiline_fields(spark: SparkSession, path: str | list[str]) -> None:
    field_pattern = f'(?:{QUOTED_PART}|(?!"))[^,]*+'
    line = col("value")
    invalid_df = spark.read.text(path).filter(
        line.contains('"') & ~line.rlike(rf"\A{field_pattern}(?:,{field_pattern})*+\z")
    )
    if invalid_row := invalid_df.select("_metadata.file_path").first():
        raise ValueError(
            f"{invalid_row.file_path} has a quoted field that spans lines, so it can't be split"
        )


def write_csv(df: DataFrame, location: str) -> str:
    """Replace a job's output with ``df`` as UTF-8 CSV with a header, and return the output folder."""
    writer = df.write.options(
        maxRecordsPerFile=RECORDS_PER_FILE, **_WRITE_OPTIONS, **_DIALECT
    )
    return replace_output(df.sparkSession, location, writer.csv)


def read_csv(spark: SparkSession, location: str, schema: str) -> DataFrame:
    """Read the latest output written by ``write_csv``."""
    reader = spark.read.options(
        multiLine=True,
        enforceSchema=False,
        mode="FAILFAST",
        **_WRITE_OPTIONS,
        **READ_OPTIONS,
    )
    return reader.csv(get_current_output_path(spark, location), schema)
