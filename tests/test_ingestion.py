"""Ingestion results are independent of file size, file name and batch size. All orders are synthetic."""

import gzip
import logging
import os
from datetime import date

import pytest

from tests.support import collect_warehouse_rows, csv_bytes, make_df, rows_of
from tillhouse.plans.daily import SourceKind, run_daily
from tillhouse.plans.dashboard import export_dashboard
from tillhouse.plans.marts import export_order_mart
from tillhouse.plans.run_log import stage_with_log
from tillhouse.schema import ORDER_FILES, ORDER_HEADERS
from tillhouse.sources.store import TableStore
from tillhouse.sources.tables import read_output, read_warehouse
from tillhouse.streaming.loading import load_landing_folder

ORDER = {
    "order_id": "O1",
    "order_date": "1/5/2021",
    "ship_date": "1/6/2021",
    "region": "North",
    "profit": "1",
}
FOLDER_KINDS = [SourceKind.DELIVERIES, SourceKind.BULK, SourceKind.SPLITTABLE]


def write_source_files(tmp_path, files):
    (tmp_path / "in").mkdir(exist_ok=True)
    for index, (name, content) in enumerate(files.items()):
        (tmp_path / "in" / name).write_bytes(content)
        os.utime(tmp_path / "in" / name, (0, 1_700_000_000 - 1000 * index))
    return f"{tmp_path}/in"


def stage(spark, tmp_path, **options):
    run_daily(
        spark,
        f"{tmp_path}/in",
        str(tmp_path),
        "unused",
        stages=["extract", "clean"],
        **options,
    )
    return read_output(spark, f"{tmp_path}/staging")


@pytest.mark.parametrize("kind", [SourceKind.DELIVERIES, SourceKind.BULK])
@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_preserves_multiline_fields_with_lf_or_crlf_line_endings(
    spark, tmp_path, kind, line_end
):
    names = ["a\nb", "a\r\nb", "a\rb", 'é"\r\n']
    write_source_files(
        tmp_path,
        {
            "1.csv": csv_bytes(
                [ORDER | {"product_name": name} for name in names],
                lineterminator=line_end,
            )
        },
    )
    assert rows_of(stage(spark, tmp_path, kind=kind), "product_name", "profit") == [
        (name, 1) for name in names
    ]


@pytest.mark.parametrize("kind", FOLDER_KINDS)
def test_reads_mixed_layouts_and_rejects_file_with_missing_column(
    spark, tmp_path, kind
):
    headers = tuple(ORDER_HEADERS)
    layouts = {
        "1.csv": (headers, "\n"),
        "2 [a],{b} 5%.csv": (headers, "\r\n"),
        "3.csv": (headers[::-1], "\r"),
        "4.csv": ((*(f"Note, part {n}" for n in range(2000)), *headers, "Sales"), "\n"),
        "5.csv": (headers[:-1], "\n"),
    }
    files = {
        name: csv_bytes(
            [ORDER | {"order_id": name, "product_name": 'é "x"'}],
            columns,
            lineterminator=line_end,
        )
        for name, (columns, line_end) in layouts.items()
    }
    source_dir = write_source_files(tmp_path, files | {"6.csv": csv_bytes([]).rstrip()})
    staged_rows = rows_of(
        stage(spark, tmp_path, kind=kind), "order_id", "product_name", "profit"
    )
    assert staged_rows == [(name, 'é "x"', 1) for name in files if name != "5.csv"]
    assert rows_of(read_output(spark, f"{tmp_path}/reports/rejected_files")) == [
        (f"file:{source_dir}/5.csv", ["Profit"])
    ]


@pytest.mark.parametrize("kind", FOLDER_KINDS)
def test_staging_is_empty_when_all_files_are_rejected(spark, tmp_path, kind):
    write_source_files(tmp_path, {"1.csv": b"Order ID\nO1\n"})
    assert stage(spark, tmp_path, kind=kind).isEmpty()


@pytest.mark.parametrize("kind", [SourceKind.BULK, SourceKind.SPLITTABLE])
def test_large_file_readers_support_gzip_and_byte_order_mark(spark, tmp_path, kind):
    content = (
        csv_bytes([ORDER | {"product_name": "é"}]).decode("latin-1").encode("utf-8-sig")
    )
    write_source_files(tmp_path, {"1.csv.gz": gzip.compress(content)})
    assert rows_of(
        stage(spark, tmp_path, kind=kind, encoding="utf-8"), "order_id", "product_name"
    ) == [("O1", "é")]


def test_splittable_reader_raises_on_multiline_field(spark, tmp_path):
    write_source_files(
        tmp_path, {"1.csv": csv_bytes([ORDER | {"product_name": "é\r\nb"}])}
    )
    with pytest.raises(ValueError, match="1.csv has a quoted field"):
        stage(spark, tmp_path, kind=SourceKind.SPLITTABLE)


@pytest.mark.parametrize("job", ["daily", "landing"])
def test_every_source_file_is_loaded_or_reported(spark, tmp_path, job):
    files = {
        name: csv_bytes([ORDER | {"order_id": name}])
        for name in ("1 a.csv", "4.Csv", "_5.csv", "6.txt")
    }
    source_dir = write_source_files(tmp_path, files | {"2.csv": b""})
    store = TableStore(spark, f"{tmp_path}/warehouse")
    if job == "daily":
        run_daily(spark, source_dir, str(tmp_path), store.location)
    else:
        load_landing_folder(source_dir, store, str(tmp_path))
    assert rows_of(store.tables()["fact_sales"], "order_id") == [
        ("1 a.csv",),
        ("4.Csv",),
    ]
    assert rows_of(read_output(spark, f"{tmp_path}/reports/unread_files")) == [
        (f"file:{source_dir}/2.csv", "no content"),
        (f"file:{source_dir}/6.txt", "not a CSV file"),
        (f"file:{source_dir}/_5.csv", "hidden name"),
    ]


def test_deduplication_is_independent_of_batch_size(spark, tmp_path):
    source_dir = write_source_files(
        tmp_path,
        {f"[{n}] {{a}}*.csv": csv_bytes([ORDER | {"sales": str(n)}]) for n in (1, 2)},
    )
    stores = {
        batch_size: TableStore(spark, f"{tmp_path}/{batch_size}/warehouse")
        for batch_size in (None, 1)
    }
    for batch_size, store in stores.items():
        load_landing_folder(
            source_dir, store, f"{tmp_path}/{batch_size}", files_per_batch=batch_size
        )
    assert collect_warehouse_rows(stores[1]) == collect_warehouse_rows(stores[None])
    assert rows_of(stores[1].tables()["fact_sales"], "sales") == [(1,)]


def test_views_expose_only_latest_run_to_new_session(
    spark, tmp_path, small_dir, awkward_dir
):
    for order_id, data_dir in (("first", small_dir), ("second", awkward_dir)):
        write_source_files(
            tmp_path, {"1.csv": csv_bytes([ORDER | {"order_id": order_id}])}
        )
        stage(spark, tmp_path, staging_view="staging")
        mart_df = export_order_mart(
            read_warehouse(spark, data_dir), str(tmp_path), "default.mart"
        )
        dashboard_df = export_dashboard(
            read_warehouse(spark, data_dir), str(tmp_path), "dashboard"
        )
    reader_session = spark.newSession()
    assert rows_of(reader_session.table("staging"), "order_id") == [("second",)]
    assert rows_of(reader_session.table("mart"), *mart_df.columns) == rows_of(mart_df)
    assert rows_of(
        reader_session.sql("SELECT series, explode(labels) FROM dashboard")
    ) == rows_of(dashboard_df, "series", "label")


def test_run_log_counts_and_warns_about_rejected_files_and_lines(
    spark, tmp_path, caplog
):
    def make_files_df(*deliveries):
        rows = [
            {"file_id": n, "received_on": date(2026, 1, d), "content": c}
            for n, (d, c) in enumerate(deliveries)
        ]
        return make_df(spark, ORDER_FILES, rows)

    caplog.set_level(logging.WARNING, "tillhouse")
    valid_csv = csv_bytes([ORDER] * 2)
    mixed_csv = csv_bytes([ORDER, ORDER | {"ship_date": "soon", "region": "NA"}])
    assert rows_of(
        stage_with_log(make_files_df((1, valid_csv)), str(tmp_path)), "status"
    ) == [("complete",)]
    assert not caplog.messages

    log_df = stage_with_log(
        make_files_df(
            (1, valid_csv), (1, valid_csv), (2, mixed_csv), (3, b""), (3, csv_bytes([]))
        ),
        str(tmp_path),
    )
    assert rows_of(log_df) == [
        (date(2026, 1, 1), 2, 0, 4, 4, 0, 0, 0, 0, "complete"),
        (date(2026, 1, 2), 1, 0, 2, 1, 1, 0, 1, 1, "incomplete"),
        (date(2026, 1, 3), 2, 1, 0, 0, 0, 0, 0, 0, "nothing_staged"),
    ]
    assert caplog.messages[0].startswith("1 files lack") and caplog.messages[1:] == [
        "1 lines dropped: 0 bad order dates, 1 bad ship dates, 1 missing regions",
        "nothing was staged from the files received on 2026-01-03",
    ]
