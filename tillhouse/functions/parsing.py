"""Strict parsing of string columns. Invalid values become null instead of raising an error."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr

from tillhouse.functions.quoting import identifier, literal
from tillhouse.schema import MISSING_MARKERS

DATE_FORMAT = "M/d/yyyy"

# Regex for each date format field, in ISO order. Year zero is invalid.
_DATE_PART_PATTERNS = {"yyyy": "(?!0000)[0-9]{4}", "M": "[0-9]{1,2}", "d": "[0-9]{1,2}"}

_NUMBER_PATTERN = literal(
    r"\A *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+\z"
)
_DECIMAL_DIGITS = 38
_INT_DIGITS = 10


def null_if_missing(column: str, markers: Iterable[str] = MISSING_MARKERS) -> Column:
    """Replace values that exactly match a missing-value marker with null."""
    col_sql = identifier(column)
    markers_sql = ", ".join(map(literal, markers))
    return expr(
        f"if({col_sql} IN ({markers_sql}), NULL, {col_sql})" if markers_sql else col_sql
    )


def parse_date(column: str, date_format: str = DATE_FORMAT) -> Column:
    """Parse a date, returning null unless the entire string is a valid date in ``date_format``.

    The format is ``yyyy``, ``M`` and ``d`` in any order, joined by a single separator. The result is
    independent of the session time zone and time parser policy.
    """
    separator = date_format.lstrip("yMd")[:1]
    fields = date_format.split(separator or None)
    if sorted(fields) != sorted(_DATE_PART_PATTERNS):
        raise ValueError(
            f"a date layout joins yyyy, M and d by one separator: {date_format!r}"
        )
    pattern = literal(
        r"\A"
        + re.escape(separator).join(_DATE_PART_PATTERNS[field] for field in fields)
        + r"\z"
    )

    col_sql = identifier(column)
    separator_sql = literal(separator)
    field_exprs = (
        f"substring_index({col_sql}, {separator_sql}, 1)",
        f"substring_index(substring_index({col_sql}, {separator_sql}, 2), {separator_sql}, -1)",
        f"substring_index({col_sql}, {separator_sql}, -1)",
    )
    iso_fields_sql = ", ".join(
        field_exprs[fields.index(field)] for field in _DATE_PART_PATTERNS
    )
    return expr(
        f"CASE WHEN {col_sql} RLIKE {pattern} THEN try_cast(concat_ws('-', {iso_fields_sql}) AS date) END"
    )


def parse_number(column: str, data_type: str) -> Column:
    """Parse a numeric string as ``data_type``, returning null if it is malformed or overflows.

    Accepts ASCII decimals with an optional sign, exponent and surrounding spaces. An ``int`` is truncated
    toward zero; a decimal is rounded half away from zero. Both are exact for any number of digits,
    since no precision is lost in an intermediate type.
    """
    col_sql = identifier(column)
    value_sql = (
        _integer_part_sql(col_sql)
        if data_type == "int"
        else _rounded_decimal_sql(col_sql, data_type)
    )
    return expr(f"CASE WHEN {col_sql} RLIKE {_NUMBER_PATTERN} THEN {value_sql} END")


def _has_exponent(col_sql: str) -> str:
    return f"(contains({col_sql}, 'e') OR contains({col_sql}, 'E'))"


def _rounded_decimal_sql(col_sql: str, data_type: str) -> str:
    # A direct cast would treat 0e99 as an overflow and compute every digit of 1e-99999999.
    rounds_to_zero = (
        f"{_has_exponent(col_sql)} AND abs(try_cast({col_sql} AS double)) < 1e-40"
    )
    return f"try_cast(if({rounds_to_zero}, '0', {col_sql}) AS {data_type})"


def parse_truncated_number(column: str, scale: int) -> Column:
    """Parse like ``parse_number``, but truncate to ``scale`` places to avoid double rounding in a later cast."""
    col_sql = identifier(column)
    digits = _truncated_digits_sql(col_sql, scale, _DECIMAL_DIGITS)
    value_sql = (
        f"try_cast({digits} || '.0e-{scale}' AS decimal({_DECIMAL_DIGITS}, {scale}))"
    )
    return expr(f"CASE WHEN {col_sql} RLIKE {_NUMBER_PATTERN} THEN {value_sql} END")


def _truncated_digits_sql(col_sql: str, scale: int, precision: int) -> str:
    """Build SQL for the sign and unscaled digits, truncated to ``scale`` places after applying the exponent."""
    mantissa = f"substring_index(lower(trim({col_sql})), 'e', 1)"
    exponent = f"if({_has_exponent(col_sql)}, try_cast(substring_index(lower({col_sql}), 'e', -1) AS double), 0)"
    end_pos = f"least(instr({mantissa} || '.', '.') - 1 + {exponent} + {scale}, length({col_sql}) + {precision})"
    return f"rpad(replace({mantissa}, '.'), int(greatest({end_pos}, 0)), '0')"


def _integer_part_sql(col_sql: str) -> str:
    digits = _truncated_digits_sql(col_sql, 0, _INT_DIGITS)
    return f"coalesce(try_cast({col_sql} AS int), try_cast(try_cast({digits} || '.0' AS decimal({_INT_DIGITS})) AS int))"


def narrow_number(column: str, data_type: str) -> Column:
    """Cast any numeric column to an ``int`` or a decimal, truncating or rounding as in ``parse_number``."""
    value_sql = identifier(column)
    if data_type == "int":
        # Casting a wide decimal straight to int passes through a double, which turns 2.99...9 into 3.
        value_sql = f"if({value_sql} < 0, ceil({value_sql}), floor({value_sql}))"
    return expr(f"try_cast({value_sql} AS {data_type})")
