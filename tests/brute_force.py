"""Pure-Python, record-by-record reference implementation of extraction, used to verify the Spark jobs."""

import csv
import io
from datetime import date

from tests.support import read_rows, write_data_folder
from tillhouse.schema import (
    MISSING_MARKERS,
    ORDER_FILES,
    ORDER_HEADERS,
    ORDER_LINES,
    WAREHOUSE,
)

csv.field_size_limit(2**30)


def parse_file(content, encoding="latin-1"):
    """Parse an order file into its header and data records."""
    text = "".join(
        bytes([byte]).decode(encoding, "ignore") or chr(byte) for byte in content
    )
    header, *records = [
        record for record in csv.reader(io.StringIO(text, newline="")) if record
    ] or [[]]
    return header, records


def extract_records(files, encoding="latin-1"):
    """Return the extracted records as tuples, in source order."""
    extracted = []
    for file in sorted(files, key=lambda file: file["file_id"]):
        header, records = parse_file(file["content"], encoding)
        if set(ORDER_HEADERS) <= set(header):
            for record_number, record in enumerate(records, start=1):
                fields = {
                    name: text
                    for name, text in zip(header, record)
                    if text not in MISSING_MARKERS
                }
                extracted.append(
                    (file["file_id"], record_number, *map(fields.get, ORDER_HEADERS))
                )
    return extracted


def copy_with_extracted_lines(data_dir, output_dir):
    """Copy a data directory, replacing its raw lines with the records from its order files, for downstream SQL."""
    records = extract_records(read_rows(data_dir, ORDER_FILES))
    lines = [
        dict(zip(ORDER_LINES.columns, (n, date(2026, 1, 1), *record[2:])))
        for n, record in enumerate(records)
    ]
    return write_data_folder(
        output_dir,
        {ORDER_LINES: lines}
        | {table: read_rows(data_dir, table) for table in WAREHOUSE},
    )
