"""Mix sources to target weights with a low-discrepancy schedule, using only built-in Spark functions.

Each source becomes a stream of words: its documents are reshuffled for each epoch, and the stream is truncated
at the source's target and split into equal-sized blocks. Slot k of the mix is assigned to the source whose
cumulative weight interval contains the k-th van der Corput point, and a source's n-th slot gets its n-th
block. Every prefix of the mix is therefore within a few blocks of the target weights. The first 2^m points are
exactly the multiples of 2^-m, so each source ends up with exactly its allocated number of blocks.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    map_from_arrays,
    monotonically_increasing_id,
    row_number,
    sequence,
    size,
    try_divide,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)

from tillhouse.llm.expressions import text_or_empty, extract_words
from tillhouse.llm.rows import ROW_KEY_COLUMNS, row_key, select_rows_by_key
from tillhouse.operators.ordered import number_rows, add_running_totals
from tillhouse.runtime import materialize

# The sources table is ranked in a single task and broadcast, so inputs with more sources are rejected.
MAX_SOURCES = 1_000_000


@dataclass(frozen=True)
class Mix:
    """A mixing ``schedule`` and the ``usage`` of each input row.

    Each ``schedule`` row places ``length`` words of a document, starting at word ``start``, at ``offset`` in
    the block for a ``slot``. Slots are read in ascending order and are not numbered contiguously. ``usage`` has
    ``doc_id``, ``source``, ``size``, ``source_size``, the source's ``target`` and the number of words ``taken``.
    """

    schedule: DataFrame
    usage: DataFrame


def cycling_weights(*weights: float) -> Column:
    """Assign the given weights round-robin to sources in code point order, nulls last."""
    return lit([float(weight) for weight in weights])[col("source_rank") % len(weights)]


def named_weights(weights: Mapping[str, float], default_weight: float = 0.0) -> Column:
    """Look up weights by source name, falling back to ``default_weight``."""
    weight_map = map_from_arrays(
        lit(list(weights)), lit([float(weight) for weight in weights.values()])
    )
    return coalesce(
        try_element_at(weight_map, col("source")), lit(float(default_weight))
    )


def mix_sources(
    documents: DataFrame,
    weight: Column,
    *,
    budget: float = 1.0,
    max_epochs: int = 1,
    block_words: int = 1024,
    seed: int = 0,
) -> Mix:
    """Allocate ``budget`` times the corpus word count across its sources by ``weight``.

    Each source is read at most ``max_epochs`` times, and any shortfall is redistributed to the others. Targets
    are met to the nearest word, so one document per source may be truncated. The result depends on the rows
    and the ``seed``, not on row order.

    A null source is treated as its own group. Null and empty texts have size 0 and are not scheduled, and long
    texts span multiple blocks. Duplicate rows and null ids count as separate documents. Other columns are ignored.
    """
    rows = materialize(
        documents.select(
            *row_key("source"),
            "doc_id",
            "source",
            size(extract_words(text_or_empty())).cast("long").alias("size"),
        ).withColumn("row", monotonically_increasing_id())
    )
    sources = materialize(
        _compute_source_targets(rows, weight, budget, max_epochs, block_words)
    )
    num_sources, num_blocks = sources.agg(
        F.count("*"), zeroifnull(F.sum("blocks"))
    ).first()
    if num_sources > MAX_SOURCES:
        raise ValueError(f"a mix takes at most {MAX_SOURCES} sources; group them first")

    source_lookup = sources.withColumnRenamed("source", "name")
    rows_with_targets = rows.join(
        broadcast(source_lookup), col("source").eqNullSafe(col("name"))
    )
    parts = _assign_parts_to_blocks(
        rows_with_targets, max_epochs, block_words, seed
    ).join(_assign_slots(sources, num_sources, num_blocks), ["source_rank", "block"])
    usage = rows_with_targets.join(
        parts.groupBy("row").agg(F.sum("length").alias("taken")), "row", "left"
    )
    return Mix(
        parts.select(
            "slot",
            "source",
            "block",
            "offset",
            "doc_id",
            "epoch",
            "start",
            "length",
            *ROW_KEY_COLUMNS,
        ),
        usage.select(
            "doc_id",
            "size",
            "source_size",
            "target",
            zeroifnull("taken").alias("taken"),
            "source",
            *ROW_KEY_COLUMNS,
        ),
    )


def materialize_mix(documents: DataFrame, mix: Mix) -> DataFrame:
    """Return the mix as whole documents, one copy per use. A partial use counts if it covers at least half."""
    num_copies = F.round(try_divide("taken", "size")).cast("int")
    return select_rows_by_key(
        documents,
        mix.usage.select(*ROW_KEY_COLUMNS, explode(array_repeat(lit(0), num_copies))),
        "source",
    )


def _compute_source_targets(
    rows: DataFrame, weight: Column, budget: float, max_epochs: int, block_words: int
) -> DataFrame:
    """Compute each source's ``target``, its size in whole ``words`` and ``blocks``, and its cumulative block offset."""
    global_window = Window.partitionBy()
    by_name = global_window.orderBy(asc_nulls_last("source"))
    by_supply = global_window.orderBy(try_divide("supply", "weight"), "source_rank")
    preceding_frame = (Window.unboundedPreceding, -1)
    remaining_frame = (0, Window.unboundedFollowing)
    # Sources are exhausted in order of supply per unit weight. Excluding an exhausted source raises the words per
    # unit weight for the rest, while excluding any other lowers it, so the correct rate is the maximum.
    remaining_budget = budget * F.sum("source_size").over(global_window) - zeroifnull(
        F.sum("supply").over(by_supply.rowsBetween(*preceding_frame))
    )
    return (
        rows.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .orderBy("source")
        .limit(MAX_SOURCES + 1)
        .withColumn("source_rank", row_number().over(by_name) - 1)
        .withColumn("weight", greatest(weight.cast("double"), lit(0.0)))
        .withColumn(
            "supply",
            when(col("weight") > 0, max_epochs * col("source_size")).otherwise(0),
        )
        .withColumn(
            "rate",
            try_divide(
                remaining_budget,
                F.sum("weight").over(by_supply.rowsBetween(*remaining_frame)),
            ),
        )
        .withColumn(
            "target",
            least(
                "supply", col("weight") * zeroifnull(F.max("rate").over(global_window))
            ),
        )
        .withColumn("words", F.round("target").cast("long"))
        .withColumn("blocks", expr(f"(words + {block_words - 1}) DIV {block_words}"))
        .withColumn(
            "blocks_before",
            zeroifnull(F.sum("blocks").over(by_name.rowsBetween(*preceding_frame))),
        )
        .drop("weight", "supply", "rate")
    )


def _assign_slots(sources: DataFrame, count: int, blocks: int) -> DataFrame:
    """Map each ``slot`` to a source and a ``block`` within that source."""
    num_bits = max(blocks - 1, 1).bit_length()
    # Binning with about one bin per source turns the point-in-interval range join into an equi-join.
    bin_width = blocks // max(count, 1) + 1
    intervals = sources.filter("blocks > 0").selectExpr(
        "source_rank",
        "blocks_before AS low",
        "blocks_before + blocks AS high",
        f"explode(sequence(blocks_before DIV {bin_width}, (blocks_before + blocks - 1) DIV {bin_width})) AS cell",
    )
    slots = (
        sources.sparkSession.range(2**num_bits)
        .selectExpr(
            "id AS slot",
            f"bigint(conv(reverse(lpad(bin(id), {num_bits}, '0')), 2, 10)) AS point",
        )
        .withColumn("cell", expr(f"point DIV {bin_width}"))
        .join(broadcast(intervals), "cell")
        .filter("point >= low AND point < high")
        .select("source_rank", "slot")
    )
    ranked = number_rows(materialize(slots), ["source_rank"], ["slot"], "turn")
    return ranked.selectExpr("source_rank", "slot", "turn - 1 AS block")


def _assign_parts_to_blocks(
    rows_with_targets: DataFrame, max_epochs: int, block_words: int, seed: int
) -> DataFrame:
    """Split documents into the parts that make up each ``block`` of each source."""
    epoch_rows = (
        rows_with_targets.filter("size > 0")
        .withColumn("epoch", explode(sequence(lit(0), lit(max_epochs - 1))))
        .filter("epoch * source_size < words")
        .withColumn("lot", xxhash64(lit(seed), "epoch", *ROW_KEY_COLUMNS))
    )
    return (
        add_running_totals(
            epoch_rows,
            ["source_rank"],
            ["epoch", "lot", "row"],
            {"reached": col("size")},
        )
        .withColumns({"low": expr("reached - size"), "high": least("reached", "words")})
        .filter("low < high")
        .withColumn(
            "block",
            expr(
                f"explode(sequence(low DIV {block_words}, (high - 1) DIV {block_words}))"
            ),
        )
        .withColumn("first", expr(f"greatest(low, block * {block_words})"))
        .withColumns(
            {
                "offset": expr(f"first % {block_words}"),
                "start": expr("first - low"),
                "length": expr(f"least(high, (block + 1) * {block_words}) - first"),
            }
        )
    )
