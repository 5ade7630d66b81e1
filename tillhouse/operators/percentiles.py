"""Exact percentiles for low-cardinality measures, such as a number of days."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr


def cumulate(histogram: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Add cumulative and total counts to a histogram that has a ``count`` per group and value.

    The window processes one row per distinct value, regardless of group size.
    """
    window = Window.partitionBy(*keys)
    return histogram.withColumns(
        {
            "count_so_far": F.sum("count").over(window.orderBy(value)),
            "group_count": F.sum("count").over(window),
        }
    )


def percentile(value: str, percent: int) -> Column:
    """Aggregate ``cumulate`` output to the nearest-rank percentile: the value at rank ceil(percent * n / 100)."""
    return expr(
        f"min({value}) FILTER (WHERE count_so_far * 100 >= group_count * {percent:d})"
    )
