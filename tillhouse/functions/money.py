"""Monetary arithmetic. Amounts are summed as exact decimals and cast to double only for final ratios."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, try_divide

from tillhouse.schema import MONEY_TOTAL


def money_sum(amount: Column | str) -> Column:
    """Sum amounts and cast to ``MONEY_TOTAL``, so the type stays the same when re-aggregating subtotals."""
    return F.sum(amount).cast(MONEY_TOTAL)


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator`` as a double, or null if ``denominator`` is 0."""
    numerator, denominator = (
        col(value) if isinstance(value, str) else value
        for value in (numerator, denominator)
    )
    return try_divide(numerator.cast("double"), denominator.cast("double"))
