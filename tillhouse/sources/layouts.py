"""Group large CSV files by header layout, so Spark's native reader can read each layout in one scan.

Only the start of each file is read. This suits a small number of large files; for many small files,
use ``deliveries`` instead.
"""

from __future__ import annotations

import codecs
import csv
import re
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from tillhouse.functions.text import spark_charset
from tillhouse.schema import ORDER_HEADERS
from tillhouse.sources.files import read_first_bytes

INITIAL_READ_BYTES = 16 * 1024
MAX_CONCURRENT_READS = 16

_FIELD = r'(?:"(?:[^"]|"")*(?:"|\Z))?[^,\r\n]*'
_FIRST_RECORD = re.compile(rf"[\r\n]*({_FIELD}(?:,{_FIELD})*)(\r\n|\r|\n|)")


@dataclass(frozen=True)
class CsvLayout:
    """The header names and line separator of a CSV file."""

    headers: tuple[str, ...] = tuple(ORDER_HEADERS)
    line_end: str = "\n"

    @property
    def missing_headers(self) -> list[str]:
        return [header for header in ORDER_HEADERS if header not in self.headers]

    @property
    def schema(self) -> StructType:
        """A schema with one string column per field. A duplicated required header maps to its first occurrence."""
        names_by_index = {
            self.headers.index(header): header for header in ORDER_HEADERS
        }
        return StructType(
            [
                StructField(names_by_index.get(i, f"extra_{i}"), StringType())
                for i in range(len(self.headers))
            ]
        )


def group_files_by_layout(
    spark: SparkSession, source: str, encoding: str
) -> dict[CsvLayout, list[str]]:
    """Return the paths of the files that Spark would read at ``source``, grouped by layout."""
    paths = sorted(
        row.path
        for row in spark.read.format("binaryFile").load(source).select("path").collect()
    )
    paths_by_layout = defaultdict(list)
    with ThreadPoolExecutor(MAX_CONCURRENT_READS) as pool:
        for path, layout in zip(
            paths, pool.map(lambda path: _read_layout(spark, path, encoding), paths)
        ):
            paths_by_layout[layout].append(path)
    return dict(paths_by_layout)


def _read_layout(
    spark: SparkSession, path: str, encoding: str, num_bytes: int = INITIAL_READ_BYTES
) -> CsvLayout:
    head = read_first_bytes(spark, path, num_bytes)
    # The required headers are ASCII, and Latin-1 decoding succeeds even if the read truncated a multibyte character.
    text = (
        head.removeprefix(codecs.BOM_UTF8)
        if spark_charset(encoding) == "UTF-8"
        else head
    ).decode("latin-1")
    header_match = _FIRST_RECORD.match(text)
    if header_match.end() == len(text) and len(head) == num_bytes:
        return _read_layout(spark, path, encoding, 4 * num_bytes)
    return CsvLayout(
        tuple(next(csv.reader([header_match[1]]))), header_match[2] or "\n"
    )
