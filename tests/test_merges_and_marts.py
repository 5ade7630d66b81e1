from datetime import date
from pathlib import Path

import pytest

from tests.support import make_df, line, rows_of
from tillhouse.plans.load import create_working_copy
from tillhouse.plans.maintenance import compact
from tillhouse.plans.marts import (
    SUMMARIZED_ORDERS,
    MONTHLY_SUMMARY,
    build_summary,
    export_order_mart,
    refresh_summary,
)
from tillhouse.plans.merges import (
    corrected_orders,
    current_products,
    load_order_lines,
    merge_into,
)
from tillhouse.schema import DIM_PRODUCT, FACT_SALES, STAGED_LINES
from tillhouse.sources.outputs import get_current_output_path
from tillhouse.sources.store import TableStore
from tillhouse.sources.tables import read_table, read_warehouse


@pytest.mark.parametrize(
    ("table", "merge"),
    [(FACT_SALES, corrected_orders), (DIM_PRODUCT, current_products)],
)
def test_merge_is_idempotent(spark, awkward_dir, table, merge):
    store = create_working_copy(spark, awkward_dir, [table])
    lines_df = read_table(spark, awkward_dir, STAGED_LINES)
    first_df = merge_into(store, table, lines_df, merge)
    second_df = merge_into(store, table, lines_df, merge)
    assert set(rows_of(first_df, "action")) >= {("inserted",), ("updated",)}
    assert set(rows_of(second_df, "action")) == {("kept",)}
    assert rows_of(store.tables()[table.name]) == rows_of(first_df.drop("action"))


def test_late_arriving_products_continue_order_line_numbering(spark_at_scale, tmp_path):
    store = TableStore(spark_at_scale, str(tmp_path))
    product_by_line_id = {20: "B", 10: "A", 30: "A", 5: "C", 40: "D"}
    lines = [
        line(line_id, order_id="O", product_id=product)
        for line_id, product in product_by_line_id.items()
    ]
    load_order_lines(make_df(spark_at_scale, STAGED_LINES, lines[:3]), store)
    for _ in range(2):
        fact_df = load_order_lines(make_df(spark_at_scale, STAGED_LINES, lines), store)
        numbered_rows = rows_of(fact_df, "line_no", "product_id", "line_id")
        assert numbered_rows == [(1, "A", 10), (2, "B", 20), (3, "C", 5), (4, "D", 40)]


def test_refresh_rewrites_only_affected_partitions_without_double_counting(
    spark, tmp_path
):
    def make_orders_df(**months):
        rows = [
            {"order_id": key, "order_date": date(2021, month, 9), "sales": 10}
            for key, month in months.items()
        ]
        return make_df(spark, FACT_SALES, rows)

    def get_partition_dirs():
        return set(store.latest_version().folders[MONTHLY_SUMMARY])

    store = TableStore(spark, str(tmp_path))
    build_summary(store, make_orders_df(A=1, B=2))
    initial_dirs = get_partition_dirs()
    refresh_summary(store, make_orders_df(C=2, D=3))
    refreshed_dirs = get_partition_dirs()
    assert [path.rpartition("=")[2] for path in initial_dirs & refreshed_dirs] == [
        "2021-01-01"
    ]

    refresh_summary(store, make_orders_df(C=2, D=3))
    assert compact(store, max_folders=1) == [SUMMARIZED_ORDERS.name]
    assert get_partition_dirs() == refreshed_dirs
    refresh_summary(store, make_orders_df(D=3, E=3))
    assert rows_of(
        store.tables()[MONTHLY_SUMMARY],
        "month_start",
        "order_count",
        "new_orders",
        "total_sales",
    ) == [
        (date(2021, 1, 1), 1, 0, 10),
        (date(2021, 2, 1), 2, 1, 20),
        (date(2021, 3, 1), 2, 2, 20),
    ]


def test_mart_export_partitions_by_year_and_replaces_old_partitions(
    spark, small_dir, awkward_dir, tmp_path
):
    export_order_mart(read_warehouse(spark, small_dir), str(tmp_path))
    export_order_mart(read_warehouse(spark, awkward_dir), str(tmp_path))
    mart_dir = Path(get_current_output_path(spark, f"{tmp_path}/order_mart"))
    years = sorted(path.name.removeprefix("year=") for path in mart_dir.glob("year=*"))
    assert years == ["2019", "2020", "2021", "__HIVE_DEFAULT_PARTITION__"]
