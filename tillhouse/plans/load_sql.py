"""DuckDB reference queries that the tests use to verify the load results."""

from tillhouse import schema
from tillhouse.schema import FACTS, TEXT_COLUMNS, WAREHOUSE, Table


def keyed_lines_sql(lines: str = "staged_lines") -> str:
    """Return a subquery over ``lines`` with every column that the warehouse tables need."""
    return f"""(
        SELECT * REPLACE ({", ".join(f"coalesce({column}, 'nan') AS {column}" for column in TEXT_COLUMNS)}),
               region AS region_id, coalesce(ship_mode, 'nan') AS ship_mode_id, order_date AS date_id,
               year(order_date)::INT AS year, month(order_date)::INT AS month,
               quarter(order_date)::INT AS quarter, dayname(order_date) AS weekday
        FROM {lines})"""


def offered(table: Table, lines: str = "staged_lines") -> str:
    """Return SQL that builds ``table`` from ``lines`` alone, keeping the first line per key."""
    return f"""SELECT {", ".join(table.columns)} FROM {keyed_lines_sql(lines)}
               QUALIFY row_number() OVER (PARTITION BY {table.key} ORDER BY line_id) = 1"""


def loaded(table: Table, lines: str = "staged_lines", stored: str | None = None) -> str:
    """Return SQL for the contents of ``table`` after an insert-only load of ``lines``."""
    stored = stored or table.name
    return f"""SELECT * FROM {stored} UNION ALL
               SELECT * FROM ({offered(table, lines)}) ANTI JOIN {stored} USING ({table.key})"""


def total_sales(table: Table) -> str:
    return f"CAST({'sum(sales)' if table in FACTS else 'NULL'} AS DECIMAL(28,4)) AS total_sales"


def _incremental_load_sql(table: Table) -> str:
    ctes = [f"run_0 AS (FROM {table.name})"]
    report_queries = []
    for run_no, cutoff in enumerate(
        ("2022-12-31", "2023-12-31", "9999-12-31"), start=1
    ):
        lines = f"(FROM staged_lines WHERE received_on <= DATE '{cutoff}')"
        ctes.append(f"run_{run_no} AS ({loaded(table, lines, f'run_{run_no - 1}')})")
        report_queries.append(
            f"""SELECT {run_no} AS run_no, '{table.name}' AS table_name,
                       count(*) - (SELECT count(*) FROM run_{run_no - 1}) AS rows_added,
                       count(*) AS rows_after, {total_sales(table)}
                FROM run_{run_no}"""
        )
    return f"(WITH {', '.join(ctes)} {' UNION ALL '.join(report_queries)})"


LOAD_WAREHOUSE = " UNION ALL ".join(
    f"""SELECT '{table.name}' AS table_name, (SELECT count(*) FROM {table.name}) AS rows_before,
               count(*) - (SELECT count(*) FROM {table.name}) AS rows_added,
               count(*) AS rows_after, {total_sales(table)}
        FROM ({loaded(table)})"""
    for table in WAREHOUSE
)
INCREMENTAL_LOAD = " UNION ALL ".join(map(_incremental_load_sql, WAREHOUSE))

LOAD_DIM_CUSTOMER = loaded(schema.DIM_CUSTOMER)
LOAD_DIM_PRODUCT = loaded(schema.DIM_PRODUCT)
LOAD_DIM_REGION = loaded(schema.DIM_REGION)
LOAD_DIM_DATE = loaded(schema.DIM_DATE)
LOAD_DIM_SHIPMODE = loaded(schema.DIM_SHIPMODE)
LOAD_FACT_SALES = loaded(schema.FACT_SALES)
LOAD_FACT_CUSTOMER_BEHAVIOR = loaded(schema.FACT_CUSTOMER_BEHAVIOR)
LOAD_FACT_SHIPPING = loaded(schema.FACT_SHIPPING)
