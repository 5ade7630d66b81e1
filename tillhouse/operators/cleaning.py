"""Cleaning and type conversion for raw order lines. All transformations are shuffle-free and support streaming.

Columns other than the 19 order columns are lineage metadata and pass through unchanged.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnull

from tillhouse.functions.parsing import (
    DATE_FORMAT,
    narrow_number,
    null_if_missing,
    parse_date,
    parse_number,
)
from tillhouse.functions.quoting import identifier, literal
from tillhouse.schema import (
    DATE_COLUMNS,
    MEASURES,
    MISSING_MARKERS,
    MISSING_TEXT,
    ORDER_COLUMNS,
    TEXT_COLUMNS,
    UNKNOWN_REGION,
    column_type,
    require_columns,
)

ESSENTIAL_COLUMNS = (*DATE_COLUMNS, "region")
DEFAULTS = {"region": UNKNOWN_REGION}
MEASURE_TYPES = {name: column_type(name) for name in MEASURES}


def project_columns(rows: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Select and rename the columns in ``mapping``, failing fast if any is missing."""
    require_columns(rows.columns, mapping)
    return rows.selectExpr(
        *(f"{identifier(old)} AS {identifier(new)}" for old, new in mapping.items())
    )


def normalize_nulls(
    rows: DataFrame,
    columns: Iterable[str] = ORDER_COLUMNS,
    markers: Sequence[str] = MISSING_MARKERS,
) -> DataFrame:
    """Replace missing-value markers with nulls."""
    return rows.withColumns({name: null_if_missing(name, markers) for name in columns})


def coerce_dates(
    rows: DataFrame, columns: Iterable[str] = DATE_COLUMNS, layout: str = DATE_FORMAT
) -> DataFrame:
    """Parse string columns as dates. Invalid dates become null."""
    return rows.withColumns({name: parse_date(name, layout) for name in columns})


def coerce_numbers(
    rows: DataFrame, types: Mapping[str, str] = MEASURE_TYPES
) -> DataFrame:
    """Parse string columns as the given numeric types. Invalid or out-of-range values become null."""
    return rows.withColumns(
        {name: parse_number(name, data_type) for name, data_type in types.items()}
    )


def narrow_measures(rows: DataFrame) -> DataFrame:
    """Cast numeric measures to their storage types: four decimal places for money and integers for quantities."""
    return rows.withColumns(
        {
            name: narrow_number(name, data_type)
            for name, data_type in MEASURE_TYPES.items()
        }
    )


def drop_incomplete(
    rows: DataFrame, columns: Sequence[str] = ESSENTIAL_COLUMNS
) -> DataFrame:
    """Drop the rows that have a null in any of ``columns``."""
    return rows.dropna(subset=list(columns))


def fill_defaults(rows: DataFrame, defaults: Mapping[str, str] = DEFAULTS) -> DataFrame:
    """Fill nulls with each column's default value."""
    return rows.fillna(dict(defaults)) if defaults else rows


def stringify(
    rows: DataFrame,
    columns: Iterable[str] = TEXT_COLUMNS,
    null_text: str = MISSING_TEXT,
) -> DataFrame:
    """Cast IDs and attributes to non-null strings so they can be used as keys."""
    return rows.withColumns(
        {
            name: expr(f"coalesce(string({identifier(name)}), {literal(null_text)})")
            for name in columns
        }
    )


def derive_keys(rows: DataFrame) -> DataFrame:
    """Add the region and ship mode dimension keys, using the labels as natural keys."""
    return rows.withColumns(
        {"region_id": col("region"), "ship_mode_id": col("ship_mode")}
    )


def clean_lines(raw_df: DataFrame, keep_unknown_regions: bool = False) -> DataFrame:
    """Parse raw lines and drop those without a valid order date, ship date or region.

    Unparseable measures become null without dropping the line. With ``keep_unknown_regions``, lines
    missing only a region are also kept and assigned the region ``Unknown``.
    """
    require_columns(raw_df.columns, ORDER_COLUMNS)
    return (
        # Missing-value markers never parse as dates or numbers, so only text columns need checking.
        raw_df.transform(normalize_nulls, TEXT_COLUMNS)
        .transform(fill_defaults, DEFAULTS if keep_unknown_regions else {})
        .transform(coerce_dates)
        .transform(drop_incomplete)
        .transform(coerce_numbers)
        .transform(stringify)
        .transform(derive_keys)
    )


def rejected_lines(raw_df: DataFrame) -> DataFrame:
    """Return exactly the raw lines that ``clean_lines`` drops, with a flag for each rejection reason."""
    rejection_flags = {
        "bad_order_date": isnull(parse_date("order_date")),
        "bad_ship_date": isnull(parse_date("ship_date")),
        "missing_region": isnull(null_if_missing("region")),
    }
    return raw_df.withColumns(rejection_flags).filter(" OR ".join(rejection_flags))


def order_date_report(
    raw_df: DataFrame, lineage_cols: Sequence[str] = ("line_id",)
) -> DataFrame:
    """Report lines with a missing or unparseable order date, including the raw value."""
    return _build_report(
        raw_df.filter(isnull(parse_date("order_date"))), lineage_cols, "order_date"
    )


def region_report(
    raw_df: DataFrame, lineage_cols: Sequence[str] = ("line_id",)
) -> DataFrame:
    """Report lines with a missing region, including the raw missing-value marker."""
    return _build_report(
        raw_df.filter(isnull(null_if_missing("region"))), lineage_cols, "region"
    )


def _build_report(
    invalid_df: DataFrame, lineage_cols: Sequence[str], column: str
) -> DataFrame:
    return invalid_df.select(
        *lineage_cols,
        null_if_missing("order_id").alias("order_id"),
        col(column).alias(f"raw_{column}"),
    )
