"""Entry points that run individual pipeline steps on a data directory to inspect their output on real data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.parsing import parse_truncated_number
from tillhouse.functions.text import LATIN_1, UTF_8, WINDOWS_1252
from tillhouse.operators import cleaning, keyed
from tillhouse.operators.frames import union_all
from tillhouse.operators.series import SERIES, dashboard_points
from tillhouse.operators.star import add_dimension_keys, build_table_rows
from tillhouse.plans.extract import ARCHIVE_ORDER, extract_valid_files
from tillhouse.plans.load import create_working_copy
from tillhouse.runtime import create_scratch_folder
from tillhouse.schema import (
    DATE_COLUMNS,
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_PRODUCT,
    DIM_REGION,
    DIM_SHIPMODE,
    FACT_CUSTOMER_BEHAVIOR,
    FACT_SALES,
    FACT_SHIPPING,
    MEASURES,
    ORDER_COLUMNS,
    ORDER_FILES,
    ORDER_HEADERS,
    ORDER_LINES,
    STAGED_LINES,
    TEXT_COLUMNS,
    Table,
)
from tillhouse.sources.csv_files import scan_order_csv, write_csv
from tillhouse.sources.tables import (
    read_table,
    read_tables,
    read_warehouse,
    write_table,
)

_COLUMN_TO_HEADER = {column: header for header, column in ORDER_HEADERS.items()}


def csv_scan(spark: SparkSession, data_dir: str, encoding: str = LATIN_1) -> DataFrame:
    """Parse the binary content of the source files into records with string values."""
    return extract_valid_files(
        read_table(spark, data_dir, ORDER_FILES),
        create_scratch_folder(spark, "rejected"),
        encoding,
    )


def csv_scan_cp1252(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the source files using the Windows-1252 encoding."""
    return csv_scan(spark, data_dir, WINDOWS_1252)


def csv_transcode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the source records through UTF-8 CSV, preserving their original headers and ordering columns."""
    headers = {name: name for name in ARCHIVE_ORDER} | _COLUMN_TO_HEADER
    folder = write_csv(
        cleaning.project_columns(csv_scan(spark, data_dir), headers),
        create_scratch_folder(spark, "csv"),
    )
    lines = scan_order_csv(spark, folder, UTF_8, also=ARCHIVE_ORDER)
    return lines.selectExpr(
        *(f"bigint({name}) AS {name}" for name in ARCHIVE_ORDER), *ORDER_COLUMNS
    )


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the order columns from the raw lines and rename them to the source file headers."""
    return cleaning.project_columns(
        read_table(spark, data_dir, ORDER_LINES), _COLUMN_TO_HEADER
    )


def normalize_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace missing-value markers in the raw lines with null."""
    return cleaning.normalize_nulls(read_table(spark, data_dir, ORDER_LINES))


def coerce_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw line's order and ship dates, returning null for invalid values."""
    return cleaning.coerce_dates(
        read_table(spark, data_dir, ORDER_LINES).select("line_id", *DATE_COLUMNS)
    )


def coerce_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw line's four measures to 18 decimal places, returning null for invalid values."""
    measures = read_table(spark, data_dir, ORDER_LINES).select("line_id", *MEASURES)
    return cleaning.coerce_numbers(measures, dict.fromkeys(MEASURES, "decimal(38,18)"))


def narrow_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each raw line's four measures to their warehouse types."""
    measures = read_table(spark, data_dir, ORDER_LINES).select("line_id", *MEASURES)
    return cleaning.narrow_measures(
        measures.withColumns(
            {name: parse_truncated_number(name, 18) for name in MEASURES}
        )
    )


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop raw lines missing either date or the region, and return those three columns for the rest."""
    parsed = cleaning.coerce_dates(normalize_nulls(spark, data_dir))
    return cleaning.drop_incomplete(parsed).select(
        "line_id", *cleaning.ESSENTIAL_COLUMNS
    )


def fill_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw line's region, filling missing values with the default."""
    return cleaning.fill_defaults(
        normalize_nulls(spark, data_dir).select("line_id", "region")
    )


def stringify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each staged line's IDs and attributes to their warehouse string representation."""
    return cleaning.stringify(
        read_table(spark, data_dir, STAGED_LINES).select("line_id", *TEXT_COLUMNS)
    )


def derive_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each staged line's foreign keys to the region and ship mode dimensions."""
    return cleaning.derive_keys(stringify(spark, data_dir)).select(
        "line_id", "region_id", "ship_mode_id"
    )


def stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the source records, write them to a staging table and read them back with their types preserved."""
    return write_table(
        cleaning.clean_lines(csv_scan(spark, data_dir)),
        create_scratch_folder(spark, "staging"),
    )


def create_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a warehouse from the stored tables, and report each column's data type and non-null count."""

    def describe_table(name: str, df: DataFrame) -> DataFrame:
        stack_args = ", ".join(
            f"'{column}', '{data_type}', count({column})"
            for column, data_type in df.dtypes
        )
        return df.selectExpr(
            f"'{name}' AS table_name",
            f"stack({len(df.columns)}, {stack_args}) AS (column_name, data_type, filled_rows)",
        )

    return union_all(
        describe_table(name, df)
        for name, df in create_working_copy(spark, data_dir).tables().items()
    )


def first_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the staged lines by order ID, keeping all columns of the first line."""
    return keyed.first_per_key(read_table(spark, data_dir, STAGED_LINES), ["order_id"])


def insert_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales fact table that a load would produce, without writing anything."""
    sales, lines = read_tables(spark, data_dir, FACT_SALES, STAGED_LINES)
    return keyed.insert_if_absent(sales, add_dimension_keys(lines), [FACT_SALES.key])


def _build_incoming_rows(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    return build_table_rows(
        add_dimension_keys(read_table(spark, data_dir, STAGED_LINES)), table
    )


def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer dimension from the staged lines only."""
    return _build_incoming_rows(spark, data_dir, DIM_CUSTOMER)


def dim_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product dimension from the staged lines only."""
    return _build_incoming_rows(spark, data_dir, DIM_PRODUCT)


def dim_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the region dimension from the staged lines only."""
    return _build_incoming_rows(spark, data_dir, DIM_REGION)


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension from the staged lines only."""
    return _build_incoming_rows(spark, data_dir, DIM_DATE)


def dim_shipmode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the ship mode dimension from the staged lines only."""
    return _build_incoming_rows(spark, data_dir, DIM_SHIPMODE)


def fact_customer_behavior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer behavior fact table from the staged lines only."""
    return _build_incoming_rows(spark, data_dir, FACT_CUSTOMER_BEHAVIOR)


def fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sales fact table from the staged lines only."""
    return _build_incoming_rows(spark, data_dir, FACT_SALES)


def fact_shipping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the shipping fact table from the staged lines only."""
    return _build_incoming_rows(spark, data_dir, FACT_SHIPPING)


def chart_series(spark: SparkSession, data_dir: str, series: str = "time") -> DataFrame:
    """Return the labelled data points of one dashboard series (monthly sales by default)."""
    link = SERIES[series].link
    return dashboard_points(
        read_warehouse(spark, data_dir, (link.fact, link.dimension)),
        {series: SERIES[series]},
    )
