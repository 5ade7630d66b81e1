"""Tests for the parsing and calendar functions. The malformed strings are synthetic test data."""

import random
from datetime import date, timedelta
from decimal import ROUND_HALF_UP, Decimal, localcontext

import duckdb
import pyarrow as pa
import pytest

from tillhouse.functions import expressions_sql
from tillhouse.functions.dates import calendar_fields, delivery_time
from tillhouse.functions.parsing import (
    narrow_number,
    null_if_missing,
    parse_date,
    parse_number,
)
from tillhouse.functions.text import normalize_text, spark_charset
from tillhouse.schema import MISSING_MARKERS, MONEY


def evaluate(spark, values, column, data_type="string"):
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return dict(df.select("value", column).collect())


def test_only_exact_missing_markers_become_null(spark):
    expected = dict.fromkeys(MISSING_MARKERS) | {
        text: text for text in ("na", " NA", "Null", " ", "NA\n", None)
    }
    assert evaluate(spark, expected, null_if_missing("value")) == expected


def test_missing_markers_are_configurable(spark):
    expected = {"NA": "NA", "it's \\ gone": None}
    assert (
        evaluate(spark, expected, null_if_missing("value", ["it's \\ gone"]))
        == expected
    )
    assert evaluate(spark, ["NA"], null_if_missing("value", [])) == {"NA": "NA"}


def test_date_parsing_is_strict(spark):
    valid = {
        "1/5/2021": date(2021, 1, 5),
        "01/05/2021": date(2021, 1, 5),
        "2/29/2020": date(2020, 2, 29),
        "10/10/1582": date(1582, 10, 10),
        "1/1/0001": date.min,
        "12/31/9999": date.max,
    }
    invalid = [
        "2/29/2021",
        "0/1/2021",
        "13/1/2021",
        "1/1/0000",
        "001/5/2021",
        "1/5/21",
        "1/5/20211",
        "2021-01-05",
    ]
    invalid += [
        " 1/5/2021",
        "1/5/2021 ",
        "1/5/2021\n",
        "1/5/2021 0:00",
        "+1/5/2021",
        "١/5/2021",
        "",
        None,
    ]
    expected = valid | dict.fromkeys(invalid)
    assert evaluate(spark, expected, parse_date("value")) == expected


def test_date_format_is_configurable(spark):
    expected = {"31.1.2021": date(2021, 1, 31), "31/1/2021": None}
    assert evaluate(spark, expected, parse_date("value", "d.M.yyyy")) == expected
    with pytest.raises(ValueError, match="layout"):
        parse_date("value", "MM/dd/yy")


def test_money_rounds_half_up_without_double_rounding(spark):
    valid = {
        ".5": "0.5",
        "5.": "5",
        " +1e3 ": "1000",
        "0.00005": "0.0001",
        "-0.00005": "-0.0001",
        "4.9999999999999996E-5": "0",
        "99999999999999.99994": "99999999999999.9999",
        "0e400": "0",
        "1e-99999999999": "0",
    }
    invalid = [
        "99999999999999.99995",
        "1e400",
        "1e99999999999",
        "inf",
        "NaN",
        "1,204",
        "1d",
        "$1",
        ".",
        "-",
        "1e",
    ]
    invalid += ["1\n", "\t1", "1 2", "١", "", None]
    expected = {text: Decimal(value) for text, value in valid.items()} | dict.fromkeys(
        invalid
    )
    assert evaluate(spark, expected, parse_number("value", MONEY)) == expected


def test_quantities_are_truncated_toward_zero(spark):
    expected = {
        "3.7": 3,
        "-3.7": -3,
        "-.5": 0,
        "2." + "9" * 60: 2,
        "2147483647.9": 2147483647,
        "2147483648": None,
    }
    expected |= {
        "-2147483648.9": -2147483648,
        "37e-1": 3,
        "0e400": 0,
        "1e400": None,
        "-1e-400": 0,
        "1d": None,
    }
    assert evaluate(spark, expected, parse_number("value", "int")) == expected


def test_parsed_random_numbers_match_exact_arithmetic(spark):
    rng = random.Random(1)

    def random_digits(min_length):
        return "".join(
            rng.choices(
                rng.choice(["0123456789", "9", "049", "0"]),
                k=rng.randint(min_length, 22),
            )
        )

    texts = {
        f"{rng.choice(['', '+', '-'])}{random_digits(1)}{rng.choice(['', '.' + random_digits(0)])}"
        f"{rng.choice(['', f'e{rng.randint(-30, 12)}', f'E+{rng.randint(0, 9)}'])}"
        for _ in range(5000)
    }
    with localcontext() as context:
        context.prec = 100
        expected_money = {
            text: Decimal(text).quantize(Decimal("0.0001"), ROUND_HALF_UP)
            for text in texts
        }
    expected_ints = {text: int(Decimal(text)) for text in texts}
    assert evaluate(spark, texts, parse_number("value", MONEY)) == {
        text: value if abs(value) < 10**14 else None
        for text, value in expected_money.items()
    }
    assert evaluate(spark, texts, parse_number("value", "int")) == {
        text: value if -(2**31) <= value < 2**31 else None
        for text, value in expected_ints.items()
    }


def test_high_precision_decimals_downcast_without_rounding(spark):
    expected = {
        Decimal("2.999999999999999999"): 2,
        Decimal("-2.5"): -2,
        Decimal(10**15): None,
    }
    assert (
        evaluate(spark, expected, narrow_number("value", "int"), "decimal(38,18)")
        == expected
    )


def test_delivery_time_matches_sql_age_function(spark):
    order_dates = [date(2019, 12, 25) + timedelta(n) for n in range(100)]
    offsets = [*range(-70, 70), *range(360, 372), 1500, -800]
    pairs = pa.Table.from_pylist(
        [
            {"order_date": d, "ship_date": d + timedelta(n)}
            for d in order_dates
            for n in offsets
        ]
    )
    with duckdb.connect() as connection:
        connection.register("pairs", pairs)
        expected = connection.execute(
            f"SELECT *, {expressions_sql.delivery_time('pairs')} FROM pairs"
        ).fetchall()
    assert sorted(
        spark.createDataFrame(pairs).select("*", delivery_time()).collect()
    ) == sorted(expected)
    assert (date(2020, 1, 31), date(2020, 3, 1), 31.0) in expected


def test_delivery_time_is_null_when_either_date_is_null(spark):
    df = spark.createDataFrame(
        [(date.max, None), (None, date.max)], "order_date date, ship_date date"
    )
    assert df.select(delivery_time()).collect() == [(None,), (None,)]


def test_calendar_fields(spark):
    df = spark.createDataFrame([(date(2021, 10, 5),)], "day date")
    assert df.withColumns(calendar_fields("day")).first()[1:] == (
        2021,
        10,
        4,
        "Tuesday",
    )


def test_normalize_text_only_lowercases_ascii_and_trims_spaces(spark):
    expected = {"  North A ": "north a", "SÜD": "sÜd", "\tA": "\ta"}
    assert evaluate(spark, expected, normalize_text("value")) == expected


@pytest.mark.parametrize("encoding", ["utf-16", "no-such-encoding"])
def test_rejects_unsupported_encodings(encoding):
    with pytest.raises(ValueError, match="encoding"):
        spark_charset(encoding)
