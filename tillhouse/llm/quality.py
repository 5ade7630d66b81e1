"""Quality rules based on per-document text statistics and lines that recur across a host's documents.

Uses only built-in Spark functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    collect_set,
    concat_ws,
    count_distinct,
    expr,
    flatten,
    get,
    inline,
    isnull,
    length,
    lit,
    lower,
    regexp_count,
    regexp_replace,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from tillhouse.llm.expressions import (
    WORD_PATTERN,
    bind,
    split_lines,
    text_or_empty,
    drop_lines_at,
    extract_words,
)
from tillhouse.llm.rows import ROW_KEY_COLUMNS, join_on_row_key, row_key
from tillhouse.operators.joins import lookup
from tillhouse.runtime import materialize

SYMBOL_PATTERN = "[#*$%&|<>]"
WINDOW_WORDS = 3


def text_statistics(text: Column) -> Column:
    """Return a struct of counts computed over an entire non-null text.

    The fields are ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_dup_lines`` (lines that
    contain a word and duplicate an earlier line) and ``n_repeat_words`` (words covered by repeated trigrams).
    """

    def count_duplicates(items: Column) -> Column:
        return size(items) - size(array_distinct(items))

    def build_stats(words: Column) -> Column:
        stats = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
            "n_dup_lines": bind(
                F.filter(split_lines(text), lambda line: line.rlike(WORD_PATTERN)),
                count_duplicates,
            ),
            "n_repeat_words": when(
                size(words) > WINDOW_WORDS, _count_repeated_words(words)
            ).otherwise(0),
        }
        return struct(
            *(value.cast("long").alias(name) for name, value in stats.items())
        )

    return bind(extract_words(text), build_stats)


def _count_repeated_words(words: Column) -> Column:
    """Count the word positions covered by repeated n-grams, sorting the n-grams so that duplicates are adjacent."""

    def build_ngram(start: Column) -> Column:
        ngram_text = concat_ws(
            " ", *(words[start + offset] for offset in range(WINDOW_WORDS))
        )
        return struct(ngram_text.alias("words"), start.alias("start"))

    def count_covered_words(ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            return (ngram.words == get(ngrams, index - 1).words) | (
                ngram.words == get(ngrams, index + 1).words
            )

        positions = transform(
            F.filter(ngrams, is_duplicate),
            lambda ngram: sequence(ngram.start, ngram.start + WINDOW_WORDS - 1),
        )
        return size(array_distinct(flatten(positions)))

    return bind(
        sort_array(
            transform(sequence(lit(0), size(words) - WINDOW_WORDS), build_ngram)
        ),
        count_covered_words,
    )


def remove_frequent_lines(
    documents: DataFrame,
    host: str = "source",
    *,
    max_documents: int = 20,
    max_share: float = 0.05,
    min_documents: int = 4,
    min_remaining: float = 0.5,
) -> DataFrame:
    """Remove per-host boilerplate from ``text`` and add ``removed_lines``, ``remaining_share`` and ``kept``.

    Lines are compared by their lowercased letters, with all numbers treated as equal. A line is removed if it
    appears in more than ``max_documents`` distinct documents of the host, or in at least ``min_documents`` and
    more than ``max_share`` of the host's documents. ``kept`` is false if less than ``min_remaining`` of a
    document's normalised characters remain. ``removed_lines`` is zero-based.

    Returns one row per input row, and duplicate rows count as one document. A null host is treated as its own
    group. Lines without a letter or digit are never removed. Null texts and texts with only such lines are
    returned unchanged with ``kept`` set to false. The three added columns overwrite any with the same names.
    """
    line_indexes = materialize(
        documents.select(
            *row_key(host),
            xxhash64(host, isnull(host)).alias("host"),
            _normalised_lines(text_or_empty()).alias("lines"),
        )
    )
    lines = line_indexes.select(*ROW_KEY_COLUMNS, "host", inline("lines"))
    host_sizes = materialize(
        line_indexes.groupBy("host").agg(
            count_distinct(*ROW_KEY_COLUMNS).alias("host_documents")
        )
    )
    candidate_lines = (
        lines.groupBy("host", "line")
        .agg(count_distinct(xxhash64(*ROW_KEY_COLUMNS)).alias("holders"))
        .filter(col("holders") >= min(min_documents, max_documents + 1))
    )
    frequent_lines = materialize(
        lookup(
            candidate_lines,
            host_sizes,
            ["host"],
            spread_by="line",
            key_source=line_indexes,
        )
        .filter(
            (col("holders") > max_documents)
            | (col("holders") > max_share * col("host_documents"))
        )
        .select("host", "line")
    )

    removals = lookup(lines, frequent_lines, ["host", "line"], spread_by="id_key")
    char_totals = line_indexes.select(
        *ROW_KEY_COLUMNS,
        expr("aggregate(lines.chars, 0L, (total, chars) -> total + chars) AS total"),
    )
    removal_summary = (
        char_totals.unionByName(
            removals.select(*ROW_KEY_COLUMNS, struct("number", "chars").alias("lost")),
            allowMissingColumns=True,
        )
        .groupBy(*ROW_KEY_COLUMNS)
        .agg(
            F.max("total").alias("total"), sort_array(collect_set("lost")).alias("lost")
        )
        .selectExpr(
            *ROW_KEY_COLUMNS,
            "lost.number AS removed_lines",
            "aggregate(lost.chars, total, (rest, chars) -> rest - chars) / greatest(total, 1) AS remaining_share",
        )
        .withColumn(
            "kept",
            (col("remaining_share") >= min_remaining) & (col("remaining_share") > 0),
        )
    )
    return join_on_row_key(documents, removal_summary, host).withColumn(
        "text", drop_lines_at(col("text"), col("removed_lines"))
    )


def _normalised_lines(text: Column) -> Column:
    """Return the ``number``, hash and length of each normalised line that contains letters or digits."""
    normalised_text = regexp_replace(
        regexp_replace(lower(text), r"[^\p{L}\p{N}\n]+", ""), "[0-9]+", "0"
    )
    line_structs = transform(
        split_lines(normalised_text),
        lambda line, index: struct(
            index.alias("number"),
            xxhash64(line).alias("line"),
            length(line).alias("chars"),
        ),
    )
    return F.filter(line_structs, lambda line: line.chars > 0)
