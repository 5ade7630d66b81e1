"""Utilities for combining DataFrames."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns in the same order.

    Spark reanalyses the whole plan at every union, so inputs are combined as a balanced tree, not sequentially.
    """
    dfs = list(dfs)
    mid = len(dfs) // 2
    return union_all(dfs[:mid]).union(union_all(dfs[mid:])) if mid else dfs[0]
