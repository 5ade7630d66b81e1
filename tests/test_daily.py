"""Tests for the daily job, using a hand-calculated example and generated source files."""

import json
from decimal import Decimal

import pytest
from pyspark.errors import AnalysisException

from tests.brute_force import copy_with_extracted_lines
from tests.support import assert_matches_sql, collect_warehouse_rows, rows_of
from tillhouse import schema
from tillhouse.cli import main
from tillhouse.plans import steps
from tillhouse.plans.clean_sql import CLEAN_ORDER_LINES
from tillhouse.plans.daily import daily_etl_run, run_daily
from tillhouse.plans.load_sql import loaded
from tillhouse.sources.store import TableStore
from tillhouse.sources.tables import read_output

# The orders, customers and data quality errors are synthetic test data.
FIRST_DAY_CSV = """\
O1,1/5/2021,1/9/2021,Standard,C1,René Roux,Consumer,US,Austin,Texas,Central,P1,Furniture,Chairs,"Chair, 24"" oak",\
100.50,2,0,20.25
O1,1/5/2021,1/9/2021,Standard,C1,René Roux,Consumer,US,Austin,Texas,Central,P2,Technology,Phones,Phone,900,1,0.2,90
O2,01/31/2021,03/01/2021,Express,C1,René Roux,Corporate,US,Reno,Nevada,West,P1,Furniture,Chairs,Renamed,50,3.7,0.1,-5
O3,2/30/2021,3/2/2021,Standard,C2,Ada Lim,Corporate,US,Salem,Oregon,West,P2,Technology,Phones,Phone,700,1,0,70
O3,2/10/2021,2/10/2021,Same Day,C2,Ada Lim,Corporate,US,Salem,Oregon,West,P5,Office,Paper,Paper,abc,1,0,
O4,2/11/2021,2021-02-15,Standard,C4,Bo Tan,Consumer,US,Miami,Florida,South,P2,Technology,Phones,Phone,40,1,0,4
O5,2/12/2021,2/14/2021,Standard,C4,Bo Tan,Consumer,US,Miami,Florida,NA,P2,Technology,Phones,Phone,60,1,0,6
O6,4/5/2021,2/20/2021,,C3,,Home Office,US,Albany,New York,East,P3,Office,Tools,Stapler,30,4,0,6
,4/6/2021,4/8/2021,Express,C3,Cy Oak,Home Office,US,Albany,New York,East,P4,Office,Tools,Stapler,10,1,0,1
,4/7/2021,4/8/2021,Express,C3,Cy Oak,Home Office,US,Albany,New York,East,P4,Office,Tools,Stapler,20,1,0,2
"""
SECOND_DAY_CSV = """\
O1,1/5/2021,1/9/2021,Standard,C1,René Roux,Consumer,US,Austin,Texas,Central,P1,Furniture,Chairs,Chair,999,9,0,99
O7,5/3/2021,5/6/2021,Standard,C1,René Roux,Corporate,US,Miami,Florida,South,P2,Technology,Phones,Phone,200,1,0,20
"""
FIRST_DAY_SERIES = {
    "region": {"Central": 100.5, "East": 40.0, "West": 50.0},
    "time": {"2021-01": 150.5, "2021-02": 0.0, "2021-04": 40.0},
    "category": {"Furniture": 150.5, "Office": 40.0},
    "customer_segment": {"Consumer": 5.0, "Corporate": 1.0, "Home Office": 5.0},
    "profit_time": {"2021-01": 15.25, "2021-02": 0.0, "2021-04": 7.0},
    "ship_mode": {"Express": 60.0, "Same Day": 0.0, "Standard": 100.5, "nan": 30.0},
    "purchase_value": {"Consumer": 150.5, "Corporate": 0.0, "Home Office": 40.0},
    "product": {"Paper": 0.0, 'Chair, 24" oak': 150.5, "Stapler": 40.0},
    "delivery_time": {"Express": 16.5, "Same Day": 0.0, "Standard": 4.0, "nan": -43.0},
    "profit_by_shipmode": {"Express": -2.0, "Standard": 20.25, "nan": 6.0},
}


def write_source_file(tmp_path, name, records):
    (tmp_path / "source").mkdir(exist_ok=True)
    (tmp_path / "source" / name).write_bytes(
        f"{','.join(schema.ORDER_HEADERS)}\n{records}".encode("latin-1")
    )


def run(spark, tmp_path, **options):
    run_daily(
        spark,
        f"{tmp_path}/source",
        f"{tmp_path}/work",
        f"{tmp_path}/warehouse",
        **options,
    )
    return TableStore(spark, f"{tmp_path}/warehouse")


def sizes(store):
    return [len(rows) for rows in collect_warehouse_rows(store).values()]


@pytest.mark.parametrize("kind", ["deliveries", "bulk", "splittable"])
def test_cli_builds_dashboard_from_source_file(spark, tmp_path, capsys, kind):
    write_source_file(tmp_path, "day1.csv", FIRST_DAY_CSV)
    path_args = [
        "--warehouse",
        f"{tmp_path}/warehouse",
        "--work-dir",
        f"{tmp_path}/work",
    ]
    main(["daily", "--source", f"{tmp_path}/source", "--kind", kind, *path_args])
    main(["dashboard", *path_args])
    main(["query", "sales_by_region", "--data-dir", f"{tmp_path}/warehouse"])
    assert "100.5000" in capsys.readouterr().out
    main(
        [
            "sql",
            "SELECT sum(sales) FROM fact_sales",
            "--warehouse",
            f"{tmp_path}/warehouse",
        ]
    )
    assert "190.5000" in capsys.readouterr().out

    lines = [
        line
        for path in tmp_path.glob("work/dashboard/*/*.json")
        for line in path.read_text().splitlines()
    ]
    exported = {
        chart["series"]: list(zip(chart["labels"], chart["values"]))
        for chart in map(json.loads, lines)
    }
    assert exported == {
        name: list(points.items()) for name, points in FIRST_DAY_SERIES.items()
    }


def test_cli_reports_invalid_warehouse(spark, tmp_path):
    with pytest.raises(SystemExit, match="no tables"):
        main(
            [
                "dashboard",
                "--warehouse",
                f"{tmp_path}/nowhere",
                "--work-dir",
                str(tmp_path),
            ]
        )
    with pytest.raises(SystemExit, match="in a folder"):
        main(["compact", "--warehouse", "jdbc:derby:sales"])


def test_incremental_run_inserts_only_new_keys(spark, tmp_path):
    write_source_file(tmp_path, "day1.csv", FIRST_DAY_CSV)
    assert sizes(run(spark, tmp_path)) == [3, 5, 6, 3, 4, 5, 5, 5]
    invalid_dates_df = read_output(
        spark, f"{tmp_path}/work/reports/invalid_order_dates"
    )
    assert rows_of(invalid_dates_df) == [
        (f"file:{tmp_path}/source/day1.csv", 4, "O3", "2/30/2021")
    ]
    assert rows_of(
        read_output(spark, f"{tmp_path}/work/reports/invalid_regions"), "order_id"
    ) == [("O5",)]

    write_source_file(tmp_path, "day2.csv", SECOND_DAY_CSV)
    store = run(spark, tmp_path)
    assert sizes(store) == [3, 5, 7, 4, 4, 6, 6, 6]
    assert ("O1", Decimal("100.5")) in rows_of(
        store.tables()["fact_sales"], "order_id", "sales"
    )
    assert ("C3", "nan") in rows_of(
        store.tables()["dim_customer"], "customer_id", "customer_name"
    )

    version = store.latest_version()
    assert run(spark, tmp_path).latest_version() == version


def test_each_stage_runs_independently_from_upstream_output(spark, tmp_path):
    write_source_file(tmp_path, "day1.csv", FIRST_DAY_CSV)
    run(spark, tmp_path, stages=["extract"])
    write_source_file(tmp_path, "day2.csv", SECOND_DAY_CSV)
    assert not run(spark, tmp_path, stages=["clean"]).tables()
    assert sizes(run(spark, tmp_path, stages=["load"])) == [3, 5, 6, 3, 4, 5, 5, 5]


def test_stage_failure_skips_downstream_stages(spark, tmp_path):
    write_source_file(tmp_path, "day1.csv", FIRST_DAY_CSV)
    run(spark, tmp_path, stages=["extract"])
    with pytest.raises(AnalysisException):
        run_daily(
            spark, f"{tmp_path}/nowhere", f"{tmp_path}/work", f"{tmp_path}/warehouse"
        )
    assert (
        not (tmp_path / "work/staging").exists()
        and not (tmp_path / "warehouse").exists()
    )


def test_rejects_unknown_stages(spark, tmp_path):
    with pytest.raises(ValueError, match="transform"):
        run(spark, tmp_path, stages=["transform"])


@pytest.mark.parametrize("folder", ["small_dir", "awkward_dir"])
def test_inserted_orders_match_brute_force_reference(
    spark_at_scale, request, tmp_path, folder
):
    data_dir = request.getfixturevalue(folder)
    expected_sql = f"""
        WITH lines AS ({CLEAN_ORDER_LINES})
        SELECT f.*, s.ship_mode_id, s.ship_date, customer_name, segment, product_name, category, weekday
        FROM ({loaded(schema.FACT_SALES, "lines")}) f
        JOIN ({loaded(schema.FACT_SHIPPING, "lines")}) s ON s.order_id = f.order_id
        JOIN ({loaded(schema.DIM_CUSTOMER, "lines")}) c ON c.customer_id = f.customer_id
        JOIN ({loaded(schema.DIM_PRODUCT, "lines")}) p ON p.product_id = f.product_id
        JOIN ({loaded(schema.DIM_DATE, "lines")}) d ON d.date_id = f.order_date
        WHERE f.order_id NOT IN (SELECT order_id FROM fact_sales)"""
    reference_dir = copy_with_extracted_lines(data_dir, tmp_path)
    assert_matches_sql(
        daily_etl_run(spark_at_scale, data_dir), reference_dir, expected_sql
    )


def test_staged_lines_match_brute_force_reference(spark, awkward_dir, tmp_path):
    assert_matches_sql(
        steps.stage(spark, awkward_dir).drop("file_id", "record_no"),
        copy_with_extracted_lines(awkward_dir, tmp_path),
        f"SELECT * EXCLUDE (line_id, received_on) FROM ({CLEAN_ORDER_LINES})",
    )
