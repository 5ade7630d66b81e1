"""Text column expressions that run entirely in the JVM."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    flatten,
    lit,
    regexp_extract_all,
    size,
    split,
    transform,
    when,
    zip_with,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it per element."""
    return transform(array(value), lambda bound: func(bound))[0]


def text_or_empty(column_name: str = "text") -> Column:
    return coalesce(col(column_name), lit(""))


def extract_words(text: Column) -> Column:
    """Split the text into words on ASCII whitespace."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def split_lines(text: Column) -> Column:
    return split(text, "\n")


def drop_lines_at(text: Column, indices: Column) -> Column:
    """Remove the lines at the given zero-based indices, which must be ascending. Null text stays null."""

    def select_remaining_lines(lines: Column) -> Column:
        slice_starts = concat(
            array(lit(0)), transform(indices, lambda index: index + 1)
        )
        slice_ends = concat(indices, array(size(lines)))
        return flatten(
            zip_with(
                slice_starts,
                slice_ends,
                lambda start, end: F.slice(lines, start + 1, end - start),
            )
        )

    return when(
        size(indices) > 0,
        array_join(bind(split_lines(text), select_remaining_lines), "\n"),
    ).otherwise(text)
