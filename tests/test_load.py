from decimal import Decimal

import pytest

from tests.support import (
    collect_warehouse_rows,
    make_df,
    line,
    read_rows,
    rows_of,
    write_data_folder,
)
from tillhouse.plans.load import load_atomically, load_lines
from tillhouse.plans.recovery import (
    InterruptedWarehouse,
    LoadInterrupted,
    atomic_load_commit,
)
from tillhouse.schema import (
    DIM_CUSTOMER,
    DIM_PRODUCT,
    DIMENSIONS,
    FACT_SALES,
    FACT_SHIPPING,
    FACTS,
    STAGED_LINES,
    WAREHOUSE,
)
from tillhouse.sources.store import TableStore
from tillhouse.sources.tables import read_table


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path))


@pytest.fixture(scope="module")
def lines(spark, awkward_dir):
    return read_table(spark, awkward_dir, STAGED_LINES)


@pytest.fixture(scope="module")
def one_load(spark, lines, tmp_path_factory):
    store = TableStore(spark, str(tmp_path_factory.mktemp("one_load")))
    load_atomically(lines, store)
    return collect_warehouse_rows(store)


def test_facts_keep_first_line_per_order_and_dimensions_use_all_lines(spark, store):
    input_rows = [
        line(9, order_id="A", product_id="P2"),
        line(2, order_id="A", sales=None),
        line(5, order_id=None),
    ]
    inserted_counts = load_atomically(make_df(spark, STAGED_LINES, input_rows), store)
    tables = store.tables()
    assert rows_of(tables["fact_sales"], "order_id", "product_id", "sales") == [
        ("A", "P1", None),
        ("nan", "P1", 10),
    ]
    assert rows_of(tables["dim_product"], "product_id", "category") == [
        ("P1", "nan"),
        ("P2", "nan"),
    ]
    assert (inserted_counts["fact_shipping"], inserted_counts["dim_date"]) == (2, 1)


def test_measures_are_cast_to_schema_types(spark, store):
    input_df = make_df(spark, STAGED_LINES, [line(1)]).drop("sales", "quantity")
    load_atomically(
        input_df.selectExpr("*", "1.23456D AS sales", "3.7D AS quantity"), store
    )
    assert rows_of(store.tables()["fact_sales"], "sales", "quantity") == [
        (Decimal("1.2346"), 3)
    ]


def test_incremental_load_into_large_tables_matches_full_load(
    spark, awkward_dir, store, one_load, tmp_path_factory
):
    rows = sorted(read_rows(awkward_dir, STAGED_LINES), key=lambda row: row["line_id"])
    filler_df = spark.range(200_000).selectExpr(
        *(f"'filler' || id AS {key}" for key in ("order_id", "customer_id"))
    )
    for table in (DIM_CUSTOMER, *FACTS):
        store.append(
            table.name,
            make_df(spark, table, []).unionByName(filler_df.select(table.key), True),
        )

    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "50k")
    for batch in (rows[:500], rows[400:]):
        batch_dir = write_data_folder(
            tmp_path_factory.mktemp("batch"), {STAGED_LINES: batch}
        )
        load_atomically(
            read_table(session, batch_dir, STAGED_LINES),
            TableStore(session, store.location),
        )
    for table in WAREHOUSE:
        assert (
            rows_of(
                store.tables()[table.name].filter(f"{table.key} NOT LIKE 'filler%'")
            )
            == one_load[table.name]
        )


def test_failed_atomic_load_commits_no_rows(lines, store, one_load, tmp_path):
    store.create(WAREHOUSE)
    with pytest.raises(LoadInterrupted), store.transaction() as transaction:
        load_lines(lines, InterruptedWarehouse(transaction, [FACT_SHIPPING]))
    assert len({path.parts[-3] for path in tmp_path.glob("*/*/*.parquet")}) == 7
    assert not any(collect_warehouse_rows(store).values())

    previous_version = store.latest_version().number
    load_atomically(lines, store)
    assert store.latest_version().number == previous_version + 1
    assert collect_warehouse_rows(store) == one_load


def test_atomic_load_commit_injects_failure_even_without_new_fact_rows(spark, tmp_path):
    tables = (
        dict.fromkeys(DIMENSIONS, [])
        | dict.fromkeys(FACTS, [{"order_id": "O1"}])
        | {STAGED_LINES: [line(1)]}
    )
    customer_counts_df = atomic_load_commit(
        spark, write_data_folder(tmp_path, tables)
    ).filter("table_name = 'dim_customer'")
    assert rows_of(customer_counts_df, "phase", "row_count") == [
        ("after_commit", 1),
        ("after_failure", 0),
    ]
