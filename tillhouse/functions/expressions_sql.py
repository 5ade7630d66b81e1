"""DuckDB equivalents of the parsing and date expressions, used by the reference queries in tests."""

from __future__ import annotations

import string

from tillhouse.schema import MISSING_MARKERS


def is_missing_sql(column: str) -> str:
    markers = ", ".join(f"'{marker}'" for marker in MISSING_MARKERS)
    return f"({column} IS NULL OR {column} IN ({markers}))"


def text_or_null(column: str) -> str:
    return f"CASE WHEN NOT {is_missing_sql(column)} THEN {column} END"


def date(column: str) -> str:
    return f"""CASE WHEN regexp_full_match({column}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}')
                     AND {column} NOT LIKE '%/0000'
                    THEN try_strptime({column}, '%m/%d/%Y')::DATE END"""


def number(column: str, data_type: str = "DECIMAL(38,18)") -> str:
    return f"""CASE WHEN regexp_full_match({column}, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *')
                    THEN TRY_CAST(trim({column}, ' ') AS {data_type}) END"""


def measure(column: str) -> str:
    if column == "quantity":
        return f"TRY_CAST(trunc({number(column)}) AS INTEGER)"
    return f"TRY_CAST(round({number(column)}, 4) AS DECIMAL(18,4))"


def folded(column: str) -> str:
    return f"translate(trim({column}, ' '), '{string.ascii_uppercase}', '{string.ascii_lowercase}')"


def delivery_time(table: str) -> str:
    age = f"age({table}.ship_date::TIMESTAMP, {table}.order_date::TIMESTAMP)"
    return f"(365.25::DOUBLE * year({age}) + 30 * month({age}) + day({age}))"
