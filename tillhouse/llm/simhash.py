"""Near-duplicate detection using SimHash (Charikar, 2002) and a byte-position inverted index.

Fingerprints within Hamming distance d have equal bytes in at least 8 - d positions. The index maps each
(position, byte) to a posting list of fingerprints. Scanning the lists counts the matching bytes of each pair;
pairs with at least 8 - d matches become candidates and are verified by exact Hamming distance.

A global index would put 1/256 of all fingerprints in each posting list, so the index is sharded by the bytes
at a set of anchor positions, which count toward a pair's matches. The anchors are chosen so that every pair
within the distance shares at least one shard. Oversized shards are split using longer anchors, which bounds
their size at 256^d fingerprints. There are no false negatives, and each task emits only a spanning forest
of the edges it finds.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, expr, struct, when

from tillhouse.llm.batches import batched_udf, lengths_to_offsets, slice_by_size
from tillhouse.llm.expressions import text_or_empty
from tillhouse.llm.rows import (
    ROW_KEY_COLUMNS,
    doc_id_from_key,
    row_key,
    select_rows_by_key,
)
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import lookup
from tillhouse.runtime import materialize

POSITIONS = 8
HASH_SEED = 42
CROWDED_SHARD = 64
# Chunk size for processing shingle hashes and posting list entries.
STEP = 1 << 18

_BITS_IN_BYTE = np.array([byte.bit_count() for byte in range(256)], np.uint8)


def find_near_duplicate_groups(
    documents: DataFrame, *, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (a long), ``component_id``, ``is_first`` and the row key for every row.

    Fingerprints within Hamming distance ``max_distance`` are connected, and each component is identified by its
    smallest id. A-Z are lowercased and every shingle in the text contributes; tied bits are 0. Texts without words,
    including nulls, have fingerprint 0. Null ids sort last, so ``component_id`` is null only if all its ids are.
    Duplicate rows get the same result. Other columns are ignored, and empty input produces empty output.
    """
    fingerprint_udf = batched_udf(
        partial(fingerprint, shingle_words=shingle_words), pa.int64()
    )
    fingerprinted = materialize(
        documents.select(
            *row_key(),
            fingerprint_udf(text_or_empty().cast("binary")).alias("fingerprint"),
        )
    )
    distinct_fingerprints = materialize(
        fingerprinted.groupBy("fingerprint").agg(
            F.min(struct(*ROW_KEY_COLUMNS)).alias("first")
        )
    )

    components = connected_components(
        build_fingerprint_edges(
            distinct_fingerprints.select("fingerprint"), max_distance
        )
    )
    members = materialize(
        components.withColumnRenamed("node", "fingerprint").join(
            distinct_fingerprints, "fingerprint"
        )
    )
    representatives = members.groupBy("component").agg(F.min("first").alias("leader"))
    with_representative = lookup(
        members.drop("first"), representatives, ["component"], spread_by="fingerprint"
    )
    first_keys = distinct_fingerprints.join(
        with_representative, "fingerprint", "left"
    ).selectExpr("fingerprint", "coalesce(leader, first) AS first")
    return lookup(
        fingerprinted, first_keys, ["fingerprint"], spread_by="id_key"
    ).select(
        doc_id_from_key("id_key").alias("doc_id"),
        "fingerprint",
        doc_id_from_key("first.id_key").alias("component_id"),
        (struct(*ROW_KEY_COLUMNS) == col("first")).alias("is_first"),
        *ROW_KEY_COLUMNS,
    )


def drop_near_duplicates(
    documents: DataFrame, *, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep the first row of each group from ``find_near_duplicate_groups``, preserving all columns."""
    groups = find_near_duplicate_groups(
        documents, shingle_words=shingle_words, max_distance=max_distance
    )
    return select_rows_by_key(
        documents, groups.filter("is_first").select(*ROW_KEY_COLUMNS).distinct()
    )


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash as a signed integer: the bits set in more than half of the shingles' XXH64 hashes."""
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[shift:] for shift in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), STEP):
        bit_counts += (
            np.unpackbits(hashes[start : start + STEP].view(np.uint8))
            .reshape(-1, 64)
            .sum(0, np.int32)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little", signed=True
    )


def build_fingerprint_edges(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Build edges (``a``, ``b``) between distinct fingerprints.

    The edges yield the same connected components as linking every pair within ``max_distance``.
    """
    if not 0 <= max_distance < POSITIONS // 2:
        raise ValueError(f"the distance must be from 0 to {POSITIONS // 2 - 1} bits")
    # The differing bits affect at most d of the four byte pairs, so some combination of 4 - d pairs matches exactly.
    pair_masks = _anchor_masks(
        [0xFFFF << 16 * pair for pair in range(POSITIONS // 2)], max_distance
    )
    byte_masks = _anchor_masks(
        [0xFF << 8 * position for position in range(POSITIONS)], max_distance
    )
    anchor_bytes = expr("fingerprint & anchor").alias("bytes")

    entries = fingerprints.select(
        "fingerprint", explode(pair_masks).alias("anchor")
    ).select("*", anchor_bytes)
    shard_sizes = entries.groupBy("anchor", "bytes").count().filter("count > 1")
    longer_anchors = F.filter(
        byte_masks, lambda mask: mask.bitwiseAND(col("anchor")) == col("anchor")
    )
    final_anchors = when(col("count") > CROWDED_SHARD, longer_anchors).otherwise(
        array("anchor")
    )
    return (
        lookup(
            entries,
            materialize(shard_sizes),
            ["anchor", "bytes"],
            spread_by="fingerprint",
        )
        .select("fingerprint", explode(final_anchors).alias("anchor"))
        .select("*", anchor_bytes)
        .repartition("anchor", "bytes")
        .distinct()
        .sortWithinPartitions("anchor", "bytes", "fingerprint")
        .mapInArrow(
            partial(_find_shard_edges, max_distance=max_distance), "a long, b long"
        )
    )


def _anchor_masks(block_masks: list[int], num_omitted: int) -> Column:
    """Return an array of bit masks, one for each way to omit ``num_omitted`` of the blocks."""
    masks = np.array(
        [
            sum(subset)
            for subset in combinations(block_masks, len(block_masks) - num_omitted)
        ],
        np.uint64,
    )
    return expr(f"array({', '.join(f'{mask}L' for mask in masks.view(np.int64))})")


def _find_shard_edges(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for rows in _rebatch_by_shard(batches):
        for anchor in np.unique(rows[:, 0]):
            shards, fingerprints = rows[rows[:, 0] == anchor, 1:].T.copy()
            roots = np.arange(len(fingerprints))
            for left, right in _iter_candidate_pairs(
                shards, fingerprints, int(anchor), POSITIONS - max_distance
            ):
                distances = (
                    _BITS_IN_BYTE[
                        (fingerprints[left] ^ fingerprints[right]).view(np.uint8)
                    ]
                    .reshape(-1, POSITIONS)
                    .sum(1)
                )
                _union_sets(
                    roots,
                    left[distances <= max_distance],
                    right[distances <= max_distance],
                )
            non_roots = np.flatnonzero(roots != np.arange(len(fingerprints)))
            yield pa.record_batch(
                {"a": fingerprints[roots[non_roots]], "b": fingerprints[non_roots]}
            )


def _rebatch_by_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Regroup sorted batches of (anchor, bytes, fingerprint) so that no shard spans multiple batches."""
    pending = np.empty((0, 3), np.int64)
    for batch in batches:
        rows = np.vstack(
            [
                pending,
                np.column_stack(
                    [batch[name] for name in ("anchor", "bytes", "fingerprint")]
                ),
            ]
        )
        in_last_shard = (rows[:, :2] == rows[-1, :2]).all(1)
        yield rows[~in_last_shard]
        pending = rows[in_last_shard]
    yield pending


def _iter_candidate_pairs(
    shards: np.ndarray, fingerprints: np.ndarray, anchor: int, min_matches: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield index pairs of rows in the same shard that match in at least ``min_matches`` byte positions."""
    # Pairs are only discovered through the posting lists, so at least one match must come from them.
    prematched_positions = [
        position for position in range(POSITIONS) if anchor >> 8 * position & 1
    ][: min_matches - 1]
    shard_ids = np.unique(shards, return_inverse=True)[1]
    terms = np.column_stack(
        [
            (shard_ids * POSITIONS + position) << 8
            | fingerprints >> 8 * position & 0xFF
            for position in range(POSITIONS)
            if position not in prematched_positions
        ]
    )
    order = np.argsort(terms, axis=None, kind="stable")
    postings = order // terms.shape[1]
    # For each row and position, find the range of subsequent rows in the same posting list.
    starts = np.argsort(order).reshape(terms.shape) + 1
    lengths = np.searchsorted(terms.ravel()[order], terms, "right") - starts

    for span in slice_by_size(lengths.sum(1), STEP):
        counts = lengths[span].ravel()
        candidates = postings[
            np.repeat(starts[span].ravel() - lengths_to_offsets(counts)[:-1], counts)
            + np.arange(counts.sum())
        ]
        probes = np.repeat(np.arange(span.start, span.stop), lengths[span].sum(1))
        pairs, match_counts = np.unique(
            probes * len(fingerprints) + candidates, return_counts=True
        )
        yield np.divmod(
            pairs[len(prematched_positions) + match_counts >= min_matches],
            len(fingerprints),
        )


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge the union-find sets of each pair in place. ``roots`` maps each row to the smallest index in its set."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots[:] = roots[roots]
