import random

import pytest
import xxhash

from tests.llm.support import ascii_lower, documents, make_edge_case_rows, read, words
from tests.support import in_order, rows_of
from tillhouse.llm import simhash
from tillhouse.llm.queries import near_duplicates

ALL_BITS = 2**64 - 1


def reference_fingerprint(text):
    tokens = words(ascii_lower(text))
    shingles = (
        [
            " ".join(tokens[start : start + 3])
            for start in range(max(len(tokens) - 2, 1))
        ]
        if tokens
        else []
    )
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_pairs_within_distance(fingerprints, distance):
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if ((a ^ b) & ALL_BITS).bit_count() <= distance
    ]


def reference_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return components


def test_near_duplicates_match_all_pairs_reference(spark, corpus_dir):
    fingerprints = [
        (row["doc_id"], reference_fingerprint(row["text"]))
        for row in read(corpus_dir, "documents")
    ]
    values = {value for _, value in fingerprints}
    components = reference_components(values, find_pairs_within_distance(values, 2))
    expected = [
        (
            doc_id,
            f"{value:016x}",
            min(
                (
                    n
                    for n, v in fingerprints
                    if v in components[value] and n is not None
                ),
                default=None,
            ),
        )
        for doc_id, value in fingerprints
    ]
    assert rows_of(near_duplicates(spark, corpus_dir)) == in_order(expected)


@pytest.mark.parametrize(
    "distance, crowded", [(0, 64), (1, 3), (2, 3), (2, 10**6), (3, 20)]
)
def test_edges_preserve_connectivity_in_dense_clusters_and_long_chains(
    spark_in_pieces, monkeypatch, distance, crowded
):
    monkeypatch.setattr(simhash, "CROWDED_SHARD", crowded)
    monkeypatch.setattr(simhash, "STEP", 50)
    rng, fingerprints = random.Random(distance), set()
    chain_end = centre = rng.getrandbits(64)
    for _ in range(300):
        chain_end ^= sum(
            1 << bit for bit in rng.sample(range(64), rng.choice([1, 2, 2, 2, 3, 4]))
        )
        fingerprints |= {
            chain_end,
            centre
            ^ sum(1 << bit for bit in rng.sample(range(3, 64, 3), rng.randrange(6))),
        }
    fingerprints = {value - 2**63 for value in fingerprints}
    df = spark_in_pieces.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint long"
    )
    edges = simhash.build_fingerprint_edges(df, distance).collect()
    assert reference_components(fingerprints, edges) == reference_components(
        fingerprints, find_pairs_within_distance(fingerprints, distance)
    )


def test_drop_near_duplicates_keeps_one_row_per_group(spark_in_pieces):
    deduplicated_df = simhash.drop_near_duplicates(
        documents(spark_in_pieces, make_edge_case_rows())
    )
    assert [doc_id for (doc_id,) in rows_of(deduplicated_df, "doc_id")] == [
        -8,
        1,
        4,
        6,
        7,
        7,
        9,
        None,
    ]
