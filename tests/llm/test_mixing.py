from collections import Counter, defaultdict
from itertools import cycle

import pytest

from tests.llm.support import documents, generate_text, read, words
from tests.support import rows_of
from tillhouse.llm import mixing
from tillhouse.llm.mixing import (
    cycling_weights,
    mix_sources,
    materialize_mix,
    named_weights,
)
from tillhouse.llm.queries import source_mix

ROWS = [(n, generate_text(n, 1 + n % 37), "abcd"[n % 4]) for n in range(400)]
WEIGHTS = {"a": 6, "b": 3, "c": 1}


def compute_expected_targets(sizes):
    """Compute per-source targets by capping and redistributing the excess until none exceeds its cap."""
    weights = dict(
        zip(sorted(sizes, key=lambda name: (name is None, name)), cycle([5, 2, 1]))
    )
    capped = {}
    while True:
        rate = (1.5 * sum(sizes.values()) - sum(capped.values())) / sum(
            weights[s] for s in sizes if s not in capped
        )
        over_cap = {
            s: 2 * sizes[s]
            for s in sizes
            if s not in capped and rate * weights[s] > 2 * sizes[s]
        }
        if not over_cap:
            return {s: capped.get(s, rate * weights[s]) for s in sizes}
        capped |= over_cap


def test_each_source_meets_its_target(spark, corpus_dir):
    input_rows = read(corpus_dir, "documents")
    sizes = Counter()
    sampled_words = Counter()
    for row in input_rows:
        sizes[row["source"]] += len(words(row["text"]))
    targets = compute_expected_targets(sizes)
    usage = source_mix(spark, corpus_dir).collect()
    assert Counter((r.doc_id, r.size) for r in usage) == Counter(
        (r["doc_id"], len(words(r["text"]))) for r in input_rows
    )
    for row in usage:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert 0 <= row.taken <= 2 * row.size
        sampled_words[row.source] += row.taken
    assert all(
        abs(sampled_words[source] - target) <= 0.5 for source, target in targets.items()
    )


@pytest.fixture(scope="module")
def mix(spark):
    return mix_sources(
        documents(spark, ROWS), named_weights(WEIGHTS), max_epochs=3, block_words=16
    )


def test_blocks_have_equal_size_and_every_prefix_matches_weights(mix):
    slots = defaultdict(list)
    for part in mix.schedule.orderBy("slot", "offset").collect():
        assert part.offset == sum(previous.length for previous in slots[part.slot])
        slots[part.slot].append(part)
    assert sum(
        parts[-1].offset + parts[-1].length != 16 for parts in slots.values()
    ) <= len(WEIGHTS)

    block_counts = Counter()
    for position, parts in enumerate(slots.values(), 1):
        assert {(part.source, part.block) for part in parts} == {
            (parts[0].source, block_counts[parts[0].source])
        }
        block_counts[parts[0].source] += 1
        assert all(
            abs(block_counts[source] - position * weight / 10) <= 3
            for source, weight in WEIGHTS.items()
        )
    assert "d" not in block_counts


def test_schedule_is_independent_of_input_order(spark_in_pieces, mix):
    reversed_mix = mix_sources(
        documents(spark_in_pieces, ROWS[::-1]),
        named_weights(WEIGHTS),
        max_epochs=3,
        block_words=16,
    )
    assert rows_of(reversed_mix.schedule) == rows_of(mix.schedule)


def test_materialized_copy_counts_match_usage(spark, mix):
    copy_counts = Counter(
        row.doc_id for row in materialize_mix(documents(spark, ROWS), mix).collect()
    )
    assert all(
        abs(copy_counts[row.doc_id] * row.size - row.taken) <= row.size / 2
        for row in mix.usage.collect()
    )


def test_rejects_too_many_sources(spark, monkeypatch):
    monkeypatch.setattr(mixing, "MAX_SOURCES", 3)
    with pytest.raises(ValueError, match="at most 3 sources"):
        mix_sources(documents(spark, ROWS), cycling_weights(1))
