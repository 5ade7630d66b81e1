"""Helpers for building small test inputs and comparing results."""

import csv
import io
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tillhouse.schema import (
    MONEY,
    ORDER_FILES,
    ORDER_HEADERS,
    ORDER_LINES,
    STAGED_LINES,
    STOCK_COUNTS,
    WAREHOUSE,
)

ALL_TABLES = (ORDER_FILES, ORDER_LINES, STAGED_LINES, STOCK_COUNTS, *WAREHOUSE)

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    MONEY: pa.decimal128(18, 4),
}


def line(line_id, **values):
    """Build a staged order line, using defaults for fields not given in ``values``."""
    return {
        "line_id": line_id,
        "received_on": date(2022, 1, 10),
        "order_id": f"O{line_id}",
        "order_date": date(2022, 1, 3),
        "ship_date": date(2022, 1, 5),
        "ship_mode": "Road",
        "customer_id": "C1",
        "region": "North",
        "product_id": "P1",
        "sales": Decimal(10),
        "quantity": 1,
    } | values


def make_df(spark, table, rows):
    """Build a DataFrame with the table's schema from dicts. Missing columns are null."""
    return spark.createDataFrame(_to_arrow_table(table, rows), table.ddl)


def _to_arrow_table(table, rows):
    fields = [field.split(" ") for field in table.ddl.split(", ")]
    return pa.Table.from_pylist(
        list(rows),
        pa.schema([(name, _ARROW_TYPES[data_type]) for name, data_type in fields]),
    )


def write_rows(path, table, rows):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(table, rows), path)


def write_data_folder(folder, tables):
    for table, rows in tables.items():
        write_rows(f"{folder}/{table.name}.parquet", table, rows)
    return str(folder)


def read_rows(data_dir, table):
    return pq.read_table(f"{data_dir}/{table.name}.parquet").to_pylist()


def csv_bytes(records, headers=tuple(ORDER_HEADERS), **dialect):
    """Serialize dicts keyed by column name to Latin-1 CSV bytes."""
    buffer = io.StringIO()
    writer = csv.writer(buffer, **dialect)
    writer.writerow(headers)
    writer.writerows(
        [record.get(ORDER_HEADERS.get(header)) for header in headers]
        for record in records
    )
    return buffer.getvalue().encode("latin-1", "replace")


def run_sql(data_dir, sql):
    """Run a DuckDB query over the Parquet files in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        result = connection.execute(sql)
        return [column[0] for column in result.description], result.fetchall()


def in_order(rows):
    def sort_key(row):
        return [
            (value is None, round(value, 6) if isinstance(value, float) else value)
            for value in row
        ]

    return sorted(map(tuple, rows), key=sort_key)


def rows_of(result, *columns):
    """Collect a DataFrame's rows as sorted tuples."""
    return in_order((result.select(*columns) if columns else result).collect())


def assert_same_rows(result, expected):
    """Assert that rows match in any order, comparing doubles with a tolerance and all other values exactly."""
    approx_rows = [
        tuple(
            pytest.approx(value, rel=1e-12) if isinstance(value, float) else value
            for value in row
        )
        for row in in_order(expected)
    ]
    assert rows_of(result) == approx_rows


def assert_matches_sql(result, data_dir, sql):
    columns, expected = run_sql(data_dir, sql)
    assert result.columns == columns
    assert_same_rows(result, expected)


def run_checks_concurrently(request, check):
    """Run ``check(name)`` for each selected test that uses the calling fixture, in a thread pool to save time."""
    names = [
        item.callspec.params["name"]
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(check, name) for name in names}


def collect_warehouse_rows(warehouse):
    """Collect the rows of all eight warehouse tables, keyed by table name."""
    tables = warehouse.tables()
    return {table.name: rows_of(tables[table.name]) for table in WAREHOUSE}


def get_executed_plan(result):
    return result._jdf.queryExecution().executedPlan().toString()
