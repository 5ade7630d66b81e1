import os
import time
from concurrent.futures import ThreadPoolExecutor
from functools import partial

import pytest

from tests.brute_force import copy_with_extracted_lines
from tests.support import (
    assert_matches_sql,
    csv_bytes,
    line,
    read_rows,
    rows_of,
    write_rows,
)
from tillhouse.plans.clean_sql import CLEAN_ORDER_LINES
from tillhouse.plans.dashboard import read_dashboard
from tillhouse.plans.load_sql import offered, total_sales
from tillhouse.schema import (
    DIM_PRODUCT,
    FACT_SALES,
    ORDER_LINES,
    STAGED_LINES,
    WAREHOUSE,
)
from tillhouse.sources.store import TableStore
from tillhouse.sources.tables import read_output, read_table
from tillhouse.streaming import cleaning_sql, orders, orders_sql
from tillhouse.streaming.cleaning import clean_stream, get_daily_counts
from tillhouse.streaming.loading import (
    keep_dashboard_current,
    load_landing_folder,
    stream_landing_folder_load,
)
from tillhouse.streaming.replay import read_parquet_stream


def uncommit_last_batch(checkpoint):
    """Delete the last checkpoint commit to simulate a crash after processing, so the batch is replayed."""
    last_commit = max(
        checkpoint.glob("commits/[0-9]*"), key=lambda path: int(path.name)
    )
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink()


@pytest.mark.parametrize(
    ("job", "inputs", "table", "sql"),
    [
        (
            orders.pass_new_orders,
            [FACT_SALES],
            orders.NEW_ORDERS.name,
            orders_sql.STREAM_NEW_ORDERS,
        ),
        (
            orders.track_customer_value,
            [],
            orders.CUSTOMER_VALUE,
            orders_sql.STREAM_CUSTOMER_VALUE,
        ),
        (
            orders.track_category_windows,
            [DIM_PRODUCT],
            orders.CATEGORY_WINDOWS,
            orders_sql.STREAM_SLIDING_CATEGORY_SALES,
        ),
    ],
    ids=["new orders", "customer value", "category windows"],
)
def test_streaming_jobs_are_idempotent_on_batch_replay(
    spark, awkward_dir, tmp_path, job, inputs, table, sql
):
    lines = sorted(read_rows(awkward_dir, STAGED_LINES), key=lambda row: row["line_id"])
    store = TableStore(spark, f"{tmp_path}/tables")
    static_dfs = [read_table(spark, awkward_dir, src) for src in inputs]

    def run_job():
        job(
            read_parquet_stream(spark, f"{tmp_path}/inbox", STAGED_LINES),
            store,
            f"{tmp_path}/checkpoint",
            *static_dfs,
        )

    for batch_id, batch in enumerate([lines[:1], lines[1:700], lines[700:]]):
        write_rows(tmp_path / f"inbox/{batch_id}.parquet", STAGED_LINES, batch)
        run_job()
        uncommit_last_batch(tmp_path / "checkpoint")
    run_job()
    assert_matches_sql(store.tables()[table], awkward_dir, sql)


def test_new_stream_is_not_treated_as_replay(spark, tmp_path):
    store = TableStore(spark, f"{tmp_path}/tables")
    for stream_number in (1, 2):
        write_rows(
            tmp_path / f"inbox{stream_number}/lines.parquet",
            STAGED_LINES,
            [line(stream_number)],
        )
        lines = read_parquet_stream(
            spark, f"{tmp_path}/inbox{stream_number}", STAGED_LINES
        )
        orders.track_customer_value(
            lines, store, f"{tmp_path}/checkpoint{stream_number}"
        )
    assert rows_of(
        store.tables()[orders.CUSTOMER_VALUE], "customer_id", "order_count"
    ) == [("C1", 2)]


def test_file_with_old_modification_time_is_not_skipped(spark, tmp_path):
    store = TableStore(spark, f"{tmp_path}/tables")
    for file_number, mtime in enumerate([time.time(), time.time() - 400 * 86400]):
        write_rows(
            tmp_path / f"inbox/{file_number}.parquet", STAGED_LINES, [line(file_number)]
        )
        os.utime(tmp_path / f"inbox/{file_number}.parquet", (mtime, mtime))
        lines = read_parquet_stream(spark, f"{tmp_path}/inbox", STAGED_LINES)
        orders.track_customer_value(lines, store, f"{tmp_path}/checkpoint")
    assert rows_of(store.tables()[orders.CUSTOMER_VALUE], "order_count") == [(2,)]


def test_polling_stream_processes_new_files_until_stopped(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    store = TableStore(spark, f"{tmp_path}/tables")
    lines = read_parquet_stream(spark, f"{tmp_path}/inbox", STAGED_LINES)
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            orders.track_customer_value,
            lines,
            store,
            f"{tmp_path}/checkpoint",
            poll_seconds=1,
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        [query] = spark.streams.active
        try:
            for file_number in (1, 2):
                write_rows(
                    tmp_path / "arriving.parquet", STAGED_LINES, [line(file_number)]
                )
                (tmp_path / "arriving.parquet").rename(
                    tmp_path / f"inbox/{file_number}.parquet"
                )
                query.processAllAvailable()
                assert rows_of(
                    store.tables()[orders.CUSTOMER_VALUE], "order_count"
                ) == [(file_number,)]
        finally:
            query.stop()
    future.result()


def test_clean_stream_writes_no_duplicates_on_batch_replay(
    spark, awkward_dir, tmp_path
):
    raw_rows = read_rows(awkward_dir, ORDER_LINES)
    for batch_id, batch in enumerate([raw_rows[:100], raw_rows[100:]]):
        write_rows(tmp_path / f"inbox/{batch_id}.parquet", ORDER_LINES, batch)
        clean_stream(
            read_parquet_stream(spark, f"{tmp_path}/inbox", ORDER_LINES), str(tmp_path)
        )
        for checkpoint in tmp_path.glob("checkpoints/*"):
            uncommit_last_batch(checkpoint)
    assert_matches_sql(
        get_daily_counts(spark, str(tmp_path)),
        awkward_dir,
        cleaning_sql.STREAM_CLEAN_AND_QUARANTINE,
    )
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/staging"), awkward_dir, CLEAN_ORDER_LINES
    )


def test_dashboard_is_refreshed_after_each_batch(spark, tmp_path):
    store = TableStore(spark, f"{tmp_path}/warehouse")
    for file_number in (1, 2):
        write_rows(
            tmp_path / f"inbox/{file_number}.parquet", STAGED_LINES, [line(file_number)]
        )
        keep_dashboard_current(
            read_parquet_stream(spark, f"{tmp_path}/inbox", STAGED_LINES),
            store,
            str(tmp_path),
        )
        assert ("region", 1, "North", 10.0 * file_number) in rows_of(
            read_dashboard(spark, str(tmp_path))
        )
        uncommit_last_batch(tmp_path / "checkpoint")


@pytest.mark.parametrize(("folder", "parts"), [("small_dir", 2), ("awkward_dir", 3)])
def test_incremental_load_matches_full_load(spark, request, tmp_path, folder, parts):
    data_dir = request.getfixturevalue(folder)
    counts_sql = " UNION ALL ".join(
        f"SELECT '{table.name}' AS table_name, count(*) AS row_count, {total_sales(table)} FROM ({offered(table, 'l')})"
        for table in WAREHOUSE
    )
    assert_matches_sql(
        stream_landing_folder_load(spark, data_dir, parts),
        copy_with_extracted_lines(data_dir, tmp_path),
        f"WITH l AS ({CLEAN_ORDER_LINES}) {counts_sql}",
    )


def test_landing_load_rejects_invalid_file_and_is_idempotent(spark, tmp_path):
    order = {
        "order_id": "O1",
        "order_date": "1/5/2021",
        "ship_date": "1/6/2021",
        "region": "North",
    }
    (tmp_path / "landing").mkdir()
    (tmp_path / "landing/2.csv").write_bytes(csv_bytes([order | {"sales": "2"}]))
    (tmp_path / "landing/1.csv").write_bytes(csv_bytes([order | {"sales": "1"}]))
    (tmp_path / "landing/0.csv").write_bytes(csv_bytes([order], headers=["Order ID"]))
    store = TableStore(spark, f"{tmp_path}/warehouse")
    run_load = partial(load_landing_folder, f"{tmp_path}/landing", store, str(tmp_path))

    run_load()
    version = store.latest_version()
    uncommit_last_batch(tmp_path / "checkpoint")
    run_load()
    assert store.latest_version() == version
    assert rows_of(store.tables()["fact_sales"], "order_id", "sales") == [("O1", 1)]
    [(rejected_path,)] = rows_of(
        read_output(spark, f"{tmp_path}/reports/rejected_files/batch-0"), "file_path"
    )
    assert rejected_path.endswith("/0.csv")
