"""Tests that a batch shuffles and rewrites only the affected data, not the whole warehouse."""

from datetime import date

import pytest

from tests.support import get_executed_plan, make_df, line, rows_of, write_rows
from tillhouse.plans import load
from tillhouse.plans.dashboard import DASHBOARD_TOTALS, refresh_dashboard
from tillhouse.plans.maintenance import adopt
from tillhouse.plans.merges import corrected_orders, load_order_lines, merge_into
from tillhouse.schema import FACT_SALES, STAGED_LINES, WAREHOUSE
from tillhouse.sources.store import TableStore
from tillhouse.streaming.orders import CUSTOMER_VALUE, track_customer_value
from tillhouse.streaming.replay import read_parquet_stream


def folders(store, table_name):
    return set(store.latest_version().folders[table_name])


@pytest.fixture
def store(spark_at_scale, tmp_path):
    """Return a warehouse loaded with two batches of 50 orders."""
    warehouse = TableStore(spark_at_scale, f"{tmp_path}/a 100% store")
    for start_id in (0, 50):
        lines = [line(n, customer_id=f"C{n}") for n in range(start_id, start_id + 50)]
        load.load_atomically(make_df(spark_at_scale, STAGED_LINES, lines), warehouse)
    return warehouse


def test_stored_facts_are_not_shuffled_with_broadcast_disabled(store, monkeypatch):
    plans = []
    original_orders_to_add = load.orders_to_add

    def capture_plan(*args):
        plans.append(get_executed_plan(original_orders_to_add(*args)))
        return original_orders_to_add(*args)

    monkeypatch.setattr(load, "orders_to_add", capture_plan)
    assert (
        load.load_atomically(
            make_df(store.spark, STAGED_LINES, map(line, range(103))), store
        )["fact_sales"]
        == 3
    )
    assert plans[0].count("Bucketed: true") == 3 and plans[0].count("Exchange") == 1
    assert not [
        table
        for table in store.spark.catalog.listTables()
        if table.name.startswith("tillhouse_")
    ]


def test_merge_rewrites_only_folders_with_updated_rows(store):
    first_folder, second_folder = store.latest_version().folders[FACT_SALES.name]
    merge_into(
        store,
        FACT_SALES,
        make_df(store.spark, STAGED_LINES, [line(1), line(200)]),
        corrected_orders,
    )
    assert folders(store, FACT_SALES.name) > {first_folder, second_folder}
    merged_df = merge_into(
        store,
        FACT_SALES,
        make_df(store.spark, STAGED_LINES, [line(70, quantity=9)]),
        corrected_orders,
    )
    assert folders(store, FACT_SALES.name) & {first_folder, second_folder} == {
        first_folder
    }
    assert rows_of(merged_df.groupBy("action", "quantity").count()) == [
        ("kept", 1, 100),
        ("updated", 9, 1),
    ]


def test_correction_to_imported_history_rewrites_one_monthly_partition(
    spark_at_scale, tmp_path
):
    store = TableStore(spark_at_scale, f"{tmp_path}/a 100% store")
    history = [
        line(n, order_date=date(2021, n % 4, 1 + n) if n % 4 else None)
        for n in range(20)
    ]
    adopt(
        {
            table.name: make_df(
                store.spark, table, history if table is FACT_SALES else []
            )
            for table in WAREHOUSE
        },
        store,
    )
    for quantity in (8, 9):
        before = folders(store, FACT_SALES.name)
        correction = [line(5, quantity=quantity)]
        merged_df = merge_into(
            store,
            FACT_SALES,
            make_df(store.spark, STAGED_LINES, correction),
            corrected_orders,
        )
        after = folders(store, FACT_SALES.name)
        assert (len(before), len(after), len(before & after)) == (4, 4, 3)
    assert rows_of(merged_df.groupBy("action", "quantity").count()) == [
        ("kept", 1, 19),
        ("updated", 9, 1),
    ]
    assert (
        load.load_atomically(
            make_df(store.spark, STAGED_LINES, map(line, range(22))), store
        )["fact_sales"]
        == 2
    )


def test_refresh_without_new_facts_does_not_rewrite_totals(store, tmp_path):
    refresh_dashboard(store, str(tmp_path))
    before = folders(store, DASHBOARD_TOTALS)
    refresh_dashboard(store, str(tmp_path))
    assert len(before) > 1 and folders(store, DASHBOARD_TOTALS) == before


def test_single_customer_batch_rewrites_one_shard(spark, tmp_path):
    totals_store = TableStore(spark, f"{tmp_path}/totals")
    snapshots = []
    for name, line_ids in (("a", range(100)), ("b", [100])):
        write_rows(
            f"{tmp_path}/in/{name}.parquet",
            STAGED_LINES,
            [line(n, customer_id=f"C{n % 100}") for n in line_ids],
        )
        track_customer_value(
            read_parquet_stream(spark, f"{tmp_path}/in", STAGED_LINES),
            totals_store,
            f"{tmp_path}/checkpoint",
        )
        snapshots.append(folders(totals_store, CUSTOMER_VALUE))
    assert len(snapshots[0]) == 8 and len(snapshots[0] - snapshots[1]) == 1
    assert rows_of(
        totals_store.tables()[CUSTOMER_VALUE].groupBy("order_count").count()
    ) == [(1, 99), (2, 1)]


def test_line_grain_load_reads_input_once(spark_at_scale, tmp_path):
    rows_read = spark_at_scale.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    lines_df = make_df(spark_at_scale, STAGED_LINES, map(line, range(20))).mapInArrow(
        count_rows, STAGED_LINES.ddl
    )
    assert (
        load_order_lines(lines_df, TableStore(spark_at_scale, str(tmp_path))).count()
        == rows_read.value
        == 20
    )
