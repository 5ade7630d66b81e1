"""Calendar arithmetic on date columns, independent of time zone and locale."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr, month, quarter, year

from tillhouse.functions.quoting import identifier, literal

WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)

# Conversion factors that SQL databases use to express an interval in days.
DAYS_PER_YEAR = 365.25
DAYS_PER_MONTH = 30


def calendar_fields(column: str) -> dict[str, Column]:
    """Return the year, month, quarter and full English weekday name of a date column."""
    return {
        "year": year(column),
        "month": month(column),
        "quarter": quarter(column),
        "weekday": expr(
            f"elt(weekday({identifier(column)}) + 1, {', '.join(map(literal, WEEKDAYS))})"
        ),
    }


def month_number(column: str) -> Column:
    """Return the number of months since January of year 0, for computing differences in calendar months."""
    date = identifier(column)
    return expr(f"year({date}) * 12 + month({date}) - 1")


def calendar_age(start: str, end: str) -> Column:
    """Compute the interval between two dates in whole years, months and days, then convert it to days.

    This differs from ``datediff``: 31 January to 1 March is one month and one day, which gives 31.
    The result is negative if ``end`` is before ``start``, and null if either is null.
    """
    start, end = identifier(start), identifier(end)
    earlier = f"least({start}, {end})"
    later = f"greatest({start}, {end})"
    borrows_month = f"day({later}) < day({earlier})"
    months = f"((year({later}) - year({earlier})) * 12 + month({later}) - month({earlier}) - int({borrows_month}))"
    days = f"day({later}) - day({earlier}) + if({borrows_month}, day(last_day({earlier})), 0)"
    age = f"{months} div 12 * {DAYS_PER_YEAR}D + {months} % 12 * {DAYS_PER_MONTH} + {days}"
    elapsed_days = f"datediff({end}, {start})"
    # Fast path for most rows: fewer than 28 days can't span a full month, so skip the calendar arithmetic.
    return expr(
        f"if(abs({elapsed_days}) < 28, double({elapsed_days}), sign({elapsed_days}) * ({age}))"
    )


def delivery_time() -> Column:
    """Return the calendar age in days from ``order_date`` to ``ship_date``."""
    return calendar_age("order_date", "ship_date")
