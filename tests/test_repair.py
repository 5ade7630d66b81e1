from datetime import date

from tests.support import collect_warehouse_rows, make_df, rows_of, write_data_folder
from tillhouse.plans.load import create_working_copy
from tillhouse.plans.repair import recover_lines, repair
from tillhouse.schema import (
    DIM_CUSTOMER,
    FACT_CUSTOMER_BEHAVIOR,
    FACT_SALES,
    FACT_SHIPPING,
    ORDER_LINES,
    WAREHOUSE,
)
from tillhouse.sources.store import TableStore


def test_recovery_imputes_only_invalid_fields_from_first_valid_line_of_order(
    spark, tmp_path
):
    rows = [
        (1, "A", "bad", "1/9/2021", "NA"),
        (2, "A", "1/2/2021", "1/3/2021", "East"),
        (3, "A", "1/4/2021", "1/5/2021", "West"),
        (4, "a", "1/2/2021", "bad", None),
        (5, "nan", "1/2/2021", "1/3/2021", "East"),
        (6, None, "bad", "1/3/2021", "East"),
    ]
    columns = ("line_id", "order_id", "order_date", "ship_date", "region")
    raw_df = make_df(spark, ORDER_LINES, [dict(zip(columns, row)) for row in rows])
    store = TableStore(spark, str(tmp_path))
    for _ in range(2):
        assert rows_of(recover_lines(raw_df, store), *columns, "donor_line_id") == [
            (1, "A", date(2021, 1, 2), date(2021, 1, 9), "East", 2),
            (4, "a", date(2021, 1, 2), None, None, None),
            (6, "nan", None, date(2021, 1, 3), "East", None),
        ]
        staged_rows = rows_of(store.tables()["staging"], "line_id", "region_id")
        assert staged_rows == [(1, "East"), (2, "East"), (3, "West"), (5, "East")]
        assert rows_of(store.tables()["quarantine"], *columns) == [rows[3], rows[5]]


def test_repair_backfills_missing_fact_and_dimension_rows_idempotently(spark, tmp_path):
    order_date = date(2021, 12, 31)
    tables = dict.fromkeys(WAREHOUSE, []) | {
        DIM_CUSTOMER: [{"customer_id": "C"}],
        FACT_SALES: [{"order_id": "A", "region_id": "N", "customer_id": "C"}],
        FACT_CUSTOMER_BEHAVIOR: [{"order_id": "A", "sales": 5, "customer_id": "c"}],
        FACT_SHIPPING: [
            {
                "order_id": "B",
                "order_date": order_date,
                "sales": 7,
                "ship_mode_id": "Air",
            }
        ],
    }
    store = create_working_copy(spark, write_data_folder(tmp_path, tables))
    assert {
        name: rows_of(inserted_df) for name, inserted_df in repair(store).items()
    } == {
        "dim_customer": [("c", "nan", "nan", "nan", "nan")],
        "dim_product": [],
        "dim_date": [(order_date, 2021, 12, 4, "Friday")],
        "dim_region": [("N", "nan", "N", "nan", "nan")],
        "dim_shipmode": [("Air", "Air")],
        "fact_customer_behavior": [("B", None, None, order_date, 7, None, None, None)],
        "fact_sales": [("B", None, None, None, order_date, 7, None, None, None)],
        "fact_shipping": [("A", "C", *[None] * 7)],
    }
    repaired_rows = collect_warehouse_rows(store)
    assert (
        not any(map(rows_of, repair(store).values()))
        and collect_warehouse_rows(store) == repaired_rows
    )
