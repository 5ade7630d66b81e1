"""DuckDB reference queries that produce the expected results for the pipeline step tests."""

from collections.abc import Callable, Iterable

from tillhouse import schema
from tillhouse.functions.expressions_sql import date, measure, number, text_or_null
from tillhouse.plans.clean_sql import CLEAN_ORDER_LINES
from tillhouse.plans.dashboard_sql import DASHBOARD_DATASET
from tillhouse.plans.load_sql import LOAD_FACT_SALES, keyed_lines_sql, offered


def _convert_columns_sql(convert: Callable[[str], str], columns: Iterable[str]) -> str:
    return ", ".join(f"{convert(column)} AS {column}" for column in columns)


_HEADER_ALIASES = ", ".join(
    f'{column} AS "{header}"' for header, column in schema.ORDER_HEADERS.items()
)

PROJECT_COLUMNS = f"SELECT {_HEADER_ALIASES} FROM order_lines"
NORMALIZE_NULLS = f"SELECT line_id, received_on, {_convert_columns_sql(text_or_null, schema.ORDER_COLUMNS)} FROM order_lines"
COERCE_DATES = f"SELECT line_id, {_convert_columns_sql(date, schema.DATE_COLUMNS)} FROM order_lines"
COERCE_NUMBERS = (
    f"SELECT line_id, {_convert_columns_sql(number, schema.MEASURES)} FROM order_lines"
)
NARROW_MEASURES = (
    f"SELECT line_id, {_convert_columns_sql(measure, schema.MEASURES)} FROM order_lines"
)
DROP_INCOMPLETE = (
    f"SELECT line_id, order_date, ship_date, region FROM ({CLEAN_ORDER_LINES})"
)
FILL_DEFAULTS = f"SELECT line_id, coalesce({text_or_null('region')}, 'Unknown') AS region FROM order_lines"
STRINGIFY = f"SELECT line_id, {', '.join(schema.TEXT_COLUMNS)} FROM {keyed_lines_sql()}"
DERIVE_KEYS = f"SELECT line_id, region_id, ship_mode_id FROM {keyed_lines_sql()}"

CREATE_WAREHOUSE = " UNION ALL ".join(
    f"""SELECT '{table.name}' AS table_name, '{column}' AS column_name,
               '{schema.column_type(column)}' AS data_type, count({column}) AS filled_rows
        FROM {table.name}""" for table in schema.WAREHOUSE for column in table.columns
)
FIRST_PER_KEY = "SELECT * FROM staged_lines QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY line_id) = 1"
INSERT_IF_ABSENT = LOAD_FACT_SALES

DIM_CUSTOMER = offered(schema.DIM_CUSTOMER)
DIM_PRODUCT = offered(schema.DIM_PRODUCT)
DIM_REGION = offered(schema.DIM_REGION)
DIM_DATE = offered(schema.DIM_DATE)
DIM_SHIPMODE = offered(schema.DIM_SHIPMODE)
FACT_CUSTOMER_BEHAVIOR = offered(schema.FACT_CUSTOMER_BEHAVIOR)
FACT_SALES = offered(schema.FACT_SALES)
FACT_SHIPPING = offered(schema.FACT_SHIPPING)

CHART_SERIES = f"SELECT * FROM ({DASHBOARD_DATASET}) WHERE series = 'time'"
