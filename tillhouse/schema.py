"""Order line columns and star schema table definitions."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

# Maps each required source file header to its column name.
ORDER_HEADERS = {
    "Order ID": "order_id",
    "Order Date": "order_date",
    "Ship Date": "ship_date",
    "Ship Mode": "ship_mode",
    "Customer ID": "customer_id",
    "Customer Name": "customer_name",
    "Segment": "segment",
    "Country": "country",
    "City": "city",
    "State": "state",
    "Region": "region",
    "Product ID": "product_id",
    "Category": "category",
    "Sub-Category": "sub_category",
    "Product Name": "product_name",
    "Sales": "sales",
    "Quantity": "quantity",
    "Discount": "discount",
    "Profit": "profit",
}
ORDER_COLUMNS = tuple(ORDER_HEADERS.values())
DATE_COLUMNS = ("order_date", "ship_date")
MEASURES = ("sales", "quantity", "discount", "profit")
TEXT_COLUMNS = tuple(
    name for name in ORDER_COLUMNS if name not in DATE_COLUMNS + MEASURES
)

# Missing-value markers written by spreadsheets and export tools. Only exact matches count.
MISSING_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)
# Sentinel stored in the warehouse for a missing ID or attribute. It is treated as a regular key.
MISSING_TEXT = "nan"
UNKNOWN_REGION = "Unknown"

MONEY = "decimal(18,4)"
MONEY_TOTAL = "decimal(28,4)"

# A column has the same type in every table. Columns not listed here are strings.
_COLUMN_TYPES = {
    "file_id": "bigint",
    "record_no": "bigint",
    "block_start": "bigint",
    "scan_position": "bigint",
    "line_id": "bigint",
    "line_no": "int",
    "count_id": "bigint",
    "counted_on": "date",
    "on_hand": "int",
    "lead_time_days": "int",
    "content": "binary",
    "received_on": "date",
    "order_date": "date",
    "ship_date": "date",
    "date_id": "date",
    "year": "int",
    "month": "int",
    "quarter": "int",
    "sales": MONEY,
    "quantity": "int",
    "discount": MONEY,
    "profit": MONEY,
}


def column_type(name: str) -> str:
    """Return the Spark SQL type of a cleaned or stored column."""
    return _COLUMN_TYPES.get(name, "string")


@dataclass(frozen=True)
class Table:
    """A table definition. The first column is the primary key.

    ``dimensions`` lists the tables referenced by foreign keys; each foreign key has the same name as the
    primary key it references. In a ``raw`` table, all order columns are unparsed strings.
    """

    name: str
    columns: tuple[str, ...]
    dimensions: tuple[Table, ...] = ()
    raw: bool = False

    @property
    def key(self) -> str:
        return self.columns[0]

    @property
    def attributes(self) -> tuple[str, ...]:
        return self.columns[1:]

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{name} {'string' if self.raw and name in ORDER_COLUMNS else column_type(name)}"
            for name in self.columns
        )


ORDER_FILES = Table("order_files", ("file_id", "file_name", "received_on", "content"))
ORDER_LINES = Table("order_lines", ("line_id", "received_on", *ORDER_COLUMNS), raw=True)
STAGED_LINES = Table("staged_lines", ("line_id", "received_on", *ORDER_COLUMNS))
STOCK_COUNTS = Table(
    "stock_counts",
    ("count_id", "counted_on", "product_id", "region_id", "on_hand", "lead_time_days"),
)

DIM_CUSTOMER = Table(
    "dim_customer", ("customer_id", "customer_name", "segment", "state", "region")
)
DIM_PRODUCT = Table(
    "dim_product", ("product_id", "product_name", "category", "sub_category")
)
DIM_DATE = Table("dim_date", ("date_id", "year", "month", "quarter", "weekday"))
DIM_REGION = Table("dim_region", ("region_id", "country", "region", "state", "city"))
DIM_SHIPMODE = Table("dim_shipmode", ("ship_mode_id", "ship_mode"))

FACT_CUSTOMER_BEHAVIOR = Table(
    "fact_customer_behavior",
    ("order_id", "customer_id", "product_id", "date_id", *MEASURES),
    dimensions=(DIM_CUSTOMER, DIM_PRODUCT, DIM_DATE),
)
FACT_SALES = Table(
    "fact_sales",
    ("order_id", "customer_id", "product_id", "region_id", "order_date", *MEASURES),
    dimensions=(DIM_CUSTOMER, DIM_PRODUCT, DIM_REGION),
)
FACT_SHIPPING = Table(
    "fact_shipping",
    (
        "order_id",
        "customer_id",
        "product_id",
        "ship_mode_id",
        *DATE_COLUMNS,
        "sales",
        "discount",
        "profit",
    ),
    dimensions=(DIM_CUSTOMER, DIM_PRODUCT, DIM_SHIPMODE),
)

DIMENSIONS = (DIM_CUSTOMER, DIM_PRODUCT, DIM_DATE, DIM_REGION, DIM_SHIPMODE)
FACTS = (FACT_CUSTOMER_BEHAVIOR, FACT_SALES, FACT_SHIPPING)
WAREHOUSE = DIMENSIONS + FACTS


class MissingColumnsError(ValueError):
    """Raised when the input is missing required columns."""


def require_columns(available: Iterable[str], required: Iterable[str]) -> None:
    """Fail fast if any required columns are missing, listing all of them in the error."""
    available = set(available)
    missing = [name for name in required if name not in available]
    if missing:
        raise MissingColumnsError(f"required columns are absent: {', '.join(missing)}")
