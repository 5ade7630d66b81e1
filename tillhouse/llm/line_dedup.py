"""Deduplicate blocks of lines across documents using pairwise alignment.

Candidate pairs are found by joining on the hashes of passages, the shortest line spans large enough to be
removed, regardless of document frequency. Each document is paired only with the earliest one containing the
passage, so the pair count is linear in the number of lines rather than quadratic in the group size. Only
hashes are shuffled until the lines are removed.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    posexplode,
    size,
    sort_array,
    struct,
)

from tillhouse.llm.batches import batched_udf, lengths_to_offsets
from tillhouse.llm.expressions import text_or_empty, drop_lines_at
from tillhouse.llm.patience import find_matching_blocks
from tillhouse.llm.rows import (
    ROW_KEY_COLUMNS,
    join_on_row_key,
    doc_id_from_key,
    row_key,
)
from tillhouse.operators.joins import lookup
from tillhouse.runtime import materialize

_INTS = pa.list_(pa.int32())
_HASHES = pa.list_(pa.int64())
_LINE_INDEX_TYPE = pa.struct(
    {
        "numbers": _INTS,
        "sizes": _INTS,
        "lines": _HASHES,
        "short_runs": _HASHES,
        "passages": _HASHES,
    }
)
_EARLIER_KEY_COLUMNS = ["earlier_id", "earlier_content"]


def remove_repeated_blocks(
    documents: DataFrame, *, min_block_bytes: int = 40
) -> DataFrame:
    """Remove duplicate blocks from later documents' ``text`` and add ``removed_lines`` and ``repeats_ids``.

    A span of whole lines found in an earlier document is removed if it has at least ``min_block_bytes``
    (counting one byte per line ending) or is the entire text. Lines are trimmed and compared by 64-bit hash.
    Blank lines are ignored when matching and removed with the enclosing block. ``removed_lines`` is zero-based,
    and ``repeats_ids`` lists the documents where the blocks first appeared. A line is never removed from the
    earliest document containing it.

    Returns one row per input row, with identical results for duplicate rows. Documents are ordered by id, nulls
    last, with a hash of the text as the tiebreaker. Null and empty texts are returned unchanged, and long texts
    are aligned without truncation. Existing ``removed_lines`` and ``repeats_ids`` columns are overwritten.
    """
    line_index_udf = batched_udf(
        lambda text: _build_line_index(text, min_block_bytes), _LINE_INDEX_TYPE
    )
    line_indexes = materialize(
        documents.select(
            *row_key(), line_index_udf(text_or_empty().cast("binary")).alias("outline")
        ).select(*ROW_KEY_COLUMNS, "outline.*")
    )
    candidate_pairs = materialize(_find_candidate_pairs(line_indexes))
    distinct_docs = line_indexes.select(
        *ROW_KEY_COLUMNS, "lines", "numbers", "sizes"
    ).distinct()
    earlier_docs = distinct_docs.select(*ROW_KEY_COLUMNS, "lines").toDF(
        *_EARLIER_KEY_COLUMNS, "earlier_lines"
    )

    align_udf = batched_udf(
        lambda *pair: _find_duplicate_lines(*pair, min_block_bytes), _INTS
    ).asNondeterministic()
    duplicates = (
        lookup(
            candidate_pairs.join(distinct_docs, ROW_KEY_COLUMNS),
            earlier_docs,
            _EARLIER_KEY_COLUMNS,
            spread_by="id_key",
            key_source=candidate_pairs,
        )
        .select(
            *ROW_KEY_COLUMNS,
            "earlier_id",
            align_udf("earlier_lines", "lines", "numbers", "sizes").alias("repeated"),
        )
        .select(*ROW_KEY_COLUMNS, "earlier_id", explode("repeated").alias("number"))
        .groupBy(*ROW_KEY_COLUMNS)
        .agg(
            sort_array(collect_set("number")).alias("removed_lines"),
            sort_array(collect_set(doc_id_from_key("earlier_id"))).alias("repeats_ids"),
        )
    )
    return (
        join_on_row_key(documents, duplicates)
        .withColumns(
            {name: coalesce(name, array()) for name in ("removed_lines", "repeats_ids")}
        )
        .withColumn("text", drop_lines_at(col("text"), col("removed_lines")))
    )


def _find_passage_spans(
    sizes: Sequence[int], min_block_bytes: int
) -> set[tuple[int, int]]:
    """Return the shortest removable spans starting and ending at each line. The spans within a block fully cover it."""
    offsets = lengths_to_offsets(sizes)
    min_bytes = max(1, min(min_block_bytes, offsets[-1]))
    ends = np.searchsorted(offsets, offsets[:-1] + min_bytes).tolist()
    starts = (np.searchsorted(offsets, offsets[1:] - min_bytes, "right") - 1).tolist()
    forward_spans = {
        (start, end) for start, end in enumerate(ends) if end <= len(sizes)
    }
    return forward_spans | {
        (start, end) for end, start in enumerate(starts, 1) if start >= 0
    }


def _build_line_index(text: bytes, min_block_bytes: int) -> dict:
    """Return the numbers, sizes and hashes of non-blank lines, plus the span hashes used to find candidate pairs."""
    non_blank_lines = {
        line_number: line
        for line_number, raw_line in enumerate(text.split(b"\n"))
        if (line := raw_line.strip())
    }
    sizes = np.array([len(line) + 1 for line in non_blank_lines.values()], np.int32)
    line_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, non_blank_lines.values()),
        np.uint64,
        len(non_blank_lines),
    ).view(np.int64)

    def hash_spans(spans: set[tuple[int, int]]) -> np.ndarray:
        hashes = {
            xxhash.xxh3_64_intdigest(line_hashes[start:end]) for start, end in spans
        }
        return np.fromiter(hashes, np.uint64, len(hashes)).view(np.int64)

    offsets = lengths_to_offsets(sizes)
    passage_ends = np.searchsorted(
        offsets, offsets[:-1] + min(min_block_bytes, offsets[-1])
    ).tolist()
    return {
        "numbers": list(non_blank_lines),
        "sizes": sizes,
        "lines": line_hashes,
        # These spans are too short to remove from this document, but may match the entire text of a later one.
        "short_runs": hash_spans(
            {
                (start, end)
                for start, limit in enumerate(passage_ends)
                for end in range(start + 1, limit)
            }
        ),
        "passages": hash_spans(_find_passage_spans(sizes, min_block_bytes)),
    }


def _find_candidate_pairs(line_indexes: DataFrame) -> DataFrame:
    """Pair each document with the earliest document containing each of its passages."""
    span_hashes = line_indexes.select(
        *ROW_KEY_COLUMNS,
        size("passages").alias("n_passages"),
        posexplode(concat("passages", "short_runs")),
    ).selectExpr(*ROW_KEY_COLUMNS, "col AS seed", "pos < n_passages AS is_passage")
    first_occurrences = (
        span_hashes.groupBy("seed")
        .agg(
            F.min(struct(*ROW_KEY_COLUMNS)).alias("first"),
            count("*").alias("holders"),
            F.max("is_passage").alias("passage"),
        )
        .filter("holders > 1 AND passage")
        .select("seed", "first")
    )
    passages = line_indexes.select(*ROW_KEY_COLUMNS, explode("passages").alias("seed"))
    return (
        lookup(passages, first_occurrences, ["seed"], spread_by="id_key")
        .filter(struct(*ROW_KEY_COLUMNS) != col("first"))
        .select(*ROW_KEY_COLUMNS, "first.*")
        .toDF(*ROW_KEY_COLUMNS, *_EARLIER_KEY_COLUMNS)
        .distinct()
    )


def _find_duplicate_lines(
    earlier: list[int],
    later: list[int],
    line_numbers: list[int],
    sizes: list[int],
    min_block_bytes: int,
) -> list[int]:
    min_bytes = min(min_block_bytes, sum(sizes))
    blocks = find_matching_blocks(earlier, later)
    spans = [
        (start, end) for start, end, _ in blocks if sum(sizes[start:end]) >= min_bytes
    ]
    # Duplicate lines in the earlier document can make the alignment split a passage into undersized blocks.
    if len(spans) < len(blocks) and any(
        left.end == right.start for left, right in pairwise(blocks)
    ):
        passages = _find_passage_spans(sizes, min_block_bytes)
        lengths = {end - start for start, end in passages}
        earlier_ngrams = {
            tuple(earlier[start : start + length])
            for length in lengths
            for start in range(len(earlier))
        }
        spans += [
            (start, end)
            for start, end in passages
            if tuple(later[start:end]) in earlier_ngrams
        ]
    return sorted(
        {
            line_number
            for start, end in spans
            for line_number in range(line_numbers[start], line_numbers[end - 1] + 1)
        }
    )
