"""Tests for CSV extraction. The malformed fields and files are synthetic test data."""

import csv
import random

import pytest

from tests.brute_force import extract_records, parse_file
from tests.support import (
    assert_same_rows,
    csv_bytes,
    get_executed_plan,
    make_df,
    read_rows,
    rows_of,
)
from tillhouse.operators import sizing
from tillhouse.operators.cleaning import clean_lines
from tillhouse.plans import steps
from tillhouse.plans.extract import (
    extract_valid_files,
    extract,
    extract_order_files,
    extract_windows_1252,
    file_intake_report,
)
from tillhouse.schema import (
    ORDER_COLUMNS,
    ORDER_FILES,
    ORDER_HEADERS,
    MissingColumnsError,
)
from tillhouse.sources.csv_files import SCAN_ORDER, scan_order_csv
from tillhouse.sources.deliveries import read_delivery_folder, read_records
from tillhouse.sources.tables import read_output, read_table

HEADER = ",".join(ORDER_HEADERS).encode()


def deliveries(*contents):
    return [
        {"file_id": n, "file_name": f"{n}.csv", "content": content}
        for n, content in enumerate(contents)
    ]


@pytest.mark.parametrize("folder", ["small_dir", "awkward_dir"])
@pytest.mark.parametrize(
    ("query", "encoding"),
    [
        (extract_order_files, "latin-1"),
        (extract_windows_1252, "cp1252"),
        (steps.csv_scan, "latin-1"),
        (steps.csv_scan_cp1252, "cp1252"),
    ],
)
def test_extract_matches_reference_csv_reader(spark, request, folder, query, encoding):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(
        query(spark, data_dir),
        extract_records(read_rows(data_dir, ORDER_FILES), encoding),
    )


def test_transcoding_preserves_records_and_order_across_partitions(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(sizing, "MIN_BYTES_PER_TASK", 1)
    assert_same_rows(
        steps.csv_transcode(spark, awkward_dir),
        extract_records(read_rows(awkward_dir, ORDER_FILES)),
    )


@pytest.mark.parametrize("encoding", ["latin-1", "cp1252"])
def test_arbitrary_fields_round_trip(spark, tmp_path, encoding):
    rng = random.Random(2)
    fragments = [
        '"',
        '""',
        ",",
        "\n",
        "\r\n",
        "\r",
        "\\",
        " ",
        "\t",
        "#",
        "\0",
        "a",
        "NA",
        "\x80",
        "\x81",
        "\x85",
        "\xff",
    ]
    records = [
        {
            name: "".join(rng.choices(fragments, k=rng.randrange(5)))
            for name in ORDER_COLUMNS
        }
        for _ in range(600)
    ]
    records += [
        {
            "order_id": bytes(range(256)).decode("latin-1"),
            "product_name": '"x,\n' * 50_000,
        }
    ]
    wide_headers = rng.sample([*ORDER_HEADERS, *map(str, range(2000))], 2019)
    files = deliveries(
        csv_bytes(records),
        csv_bytes(records, quoting=csv.QUOTE_ALL, lineterminator="\n"),
        csv_bytes(records, wide_headers) + b"short,record",
    )
    extracted_df = extract(make_df(spark, ORDER_FILES, files), str(tmp_path), encoding)
    assert_same_rows(extracted_df, extract_records(files, encoding))


def test_keeps_short_records_and_skips_empty_lines(spark, tmp_path):
    files = deliveries(
        b"\n\r\n" + HEADER + b'\r\n\r\nO1,1/5/2021\n\n \n""\n,,\nO2,24" oak\nO3'
    )
    extracted_df = extract(make_df(spark, ORDER_FILES, files), str(tmp_path))
    assert rows_of(extracted_df, "record_no", "order_id", "order_date") == [
        (1, "O1", "1/5/2021"),
        (2, " ", None),
        (3, None, None),
        (4, None, None),
        (5, "O2", '24" oak'),
        (6, "O3", None),
    ]


def test_reports_files_with_missing_headers_and_overwrites_output(spark, tmp_path):
    extract(make_df(spark, ORDER_FILES, deliveries(HEADER + b"\nold")), str(tmp_path))
    files = deliveries(
        HEADER.replace(b"Region", b"region") + b"\nO1", b"", HEADER + b"\nRen\xe9"
    )
    assert rows_of(
        extract(make_df(spark, ORDER_FILES, files), str(tmp_path)), "order_id"
    ) == [("René",)]
    assert rows_of(
        read_output(spark, f"{tmp_path}/reports/rejected_files").drop("received_on")
    ) == [
        (0, "0.csv", ["Region"]),
        (1, "1.csv", list(ORDER_HEADERS)),
    ]
    output_csv = "".join(
        path.read_text("utf-8")
        for path in sorted(tmp_path.glob("extracted/00000002/*.csv"))
    )
    assert (
        output_csv.startswith("file_id,record_no,order_id,")
        and "2,1,René," in output_csv
    )


def test_accepts_utf_8_byte_order_mark(spark, tmp_path):
    files = deliveries(f"{HEADER.decode()}\n€".encode("utf-8-sig"))
    assert rows_of(
        extract(make_df(spark, ORDER_FILES, files), str(tmp_path), "utf-8"), "order_id"
    ) == [("€",)]


def test_repartitions_records_when_file_sizes_are_skewed(spark, tmp_path):
    files = deliveries(
        csv_bytes({"order_id": f"O{n}", "city": "x" * 1000} for n in range(2000)),
        b"," * 50_000,
    )
    records_df = extract_valid_files(make_df(spark, ORDER_FILES, files), str(tmp_path))
    assert_same_rows(records_df, extract_records(files))
    assert records_df.selectExpr("spark_partition_id()").distinct().count() > 1


def test_downstream_filter_does_not_reparse_records(spark, small_dir):
    records_df = read_records(read_table(spark, small_dir, ORDER_FILES), "latin-1")
    assert get_executed_plan(clean_lines(records_df)).count("from_csv") == 1


@pytest.mark.parametrize("folder", ["small_dir", "awkward_dir"])
def test_intake_report(spark_at_scale, request, folder):
    data_dir = request.getfixturevalue(folder)
    files = read_rows(data_dir, ORDER_FILES)
    expected = []
    for file in files:
        header, records = parse_file(file["content"])
        missing_count = len(set(ORDER_HEADERS) - set(header))
        extra_count = sum(name not in ORDER_HEADERS for name in header)
        prior_duplicate_ids = [
            f["file_id"]
            for f in files
            if f["content"] == file["content"] and f["file_id"] < file["file_id"]
        ]
        counts = (missing_count, extra_count, len(records))
        expected.append(
            (
                file["file_id"],
                file["file_name"],
                not missing_count,
                *counts,
                min(prior_duplicate_ids, default=None),
            )
        )
    assert_same_rows(file_intake_report(spark_at_scale, data_dir), expected)


def test_reads_only_csv_files_from_folder(spark, tmp_path):
    for name in ("B.CSV", "a.csv", "notes.txt"):
        (tmp_path / name).write_text(name)
    assert rows_of(read_delivery_folder(spark.read, str(tmp_path)), "content") == [
        (b"B.CSV",),
        (b"a.csv",),
    ]


def test_scan_preserves_record_order_across_file_splits(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    ids = [f"O{n}\x92" for n in range(3000)]
    (tmp_path / "a.csv").write_bytes(
        csv_bytes({"order_id": order_id} for order_id in ids[:2000])
    )
    (tmp_path / "b.csv").write_bytes(
        csv_bytes({"order_id": order_id} for order_id in ids[2000:])
    )
    lines_df = scan_order_csv(
        session, str(tmp_path), "windows-1252", quoted_line_breaks=False
    )
    assert lines_df.select("block_start").distinct().count() > 5
    assert [row.order_id for row in lines_df.orderBy(*SCAN_ORDER).collect()] == [
        f"O{n}’" for n in range(3000)
    ]


def test_bulk_scan_fails_fast_on_missing_required_header(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(HEADER.replace(b",Profit", b"") + b"\nO1")
    with pytest.raises(MissingColumnsError, match="Profit"):
        scan_order_csv(spark, str(tmp_path))
