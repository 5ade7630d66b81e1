import random
from itertools import combinations

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import (
    collect_by_id,
    documents,
    make_edge_case_rows,
    generate_text,
    read,
)
from tillhouse.llm.line_dedup import remove_repeated_blocks
from tillhouse.llm.patience import (
    MatchingBlock,
    find_matching_blocks,
    longest_increasing_subsequence,
)
from tillhouse.llm.queries import deduplicated_lines

LINES_STRATEGY = st.lists(st.integers(0, 8), max_size=25)


@given(st.lists(st.integers(0, 6), max_size=9))
def test_finds_longest_increasing_subsequence(values):
    subsequence = [values[index] for index in longest_increasing_subsequence(values)]
    assert subsequence == sorted(set(subsequence))
    assert not any(
        list(longer) == sorted(set(longer))
        for longer in combinations(values, len(subsequence) + 1)
    )


@given(LINES_STRATEGY, LINES_STRATEGY)
def test_matching_blocks_are_valid_and_cover_each_common_line_once(earlier, later):
    blocks = find_matching_blocks(earlier, later)
    assert all(
        later[start:end] == earlier[source_start : source_start + end - start]
        for start, end, source_start in blocks
    )
    covered = [index for start, end, _ in blocks for index in range(start, end)]
    assert covered == [index for index, line in enumerate(later) if line in earlier]


def test_unique_lines_anchor_the_alignment():
    assert find_matching_blocks([0, 1, 0, 2, 0], [9, 0, 2, 0, 9]) == [
        MatchingBlock(1, 4, 2)
    ]


def test_reversed_and_repeated_lines_avoid_quadratic_time():
    lines = list(range(30_000))
    assert (
        len(find_matching_blocks(lines, lines[::-1]))
        == len(find_matching_blocks([1], [1] * len(lines)))
        == len(lines)
    )


def test_removes_blocks_from_later_document_and_keeps_incidental_matches(
    spark_in_pieces,
):
    a, b, c, d = (generate_text(seed) for seed in range(4))
    rows = [
        (5, f"{b}\n{c}\nTitle\n\n  {a}\r\nown"),
        (1, f"Title\n{a}\nYes.\n{b}"),
        (6, f"{d}\nYes."),
        (7, "short"),
        (8, "short"),
    ]
    result = collect_by_id(remove_repeated_blocks(documents(spark_in_pieces, rows)))
    assert (result[5].text, result[5].removed_lines, result[5].repeats_ids) == (
        f"{c}\nown",
        [0, 2, 3, 4],
        [1],
    )
    assert [result[n].text for n in (1, 6, 7, 8)] == [
        rows[1][1],
        rows[2][1],
        "short",
        "",
    ]


def test_deduplicates_passages_and_lines_at_any_document_frequency(spark):
    passage = "\n".join(generate_text(seed, 5) for seed in range(1000, 1011))
    common_line = generate_text(2000, 8)
    rare_line = generate_text(2001, 8)
    rows = [(n, f"{generate_text(n)}\n{passage}") for n in range(40)] + [
        (n, f"{generate_text(n)}\n{common_line}") for n in range(40, 80)
    ]
    rows += [(n, f"{generate_text(n)}\n{rare_line}") for n in range(80, 83)]
    result = collect_by_id(remove_repeated_blocks(documents(spark, rows)))
    assert {n for n, text in rows if result[n].text == text} == {0, 40, 80}
    assert all(result[n].text in (text, generate_text(n)) for n, text in rows)


@pytest.mark.parametrize("holders", [50, 51, 5000])
def test_keeps_60_byte_line_only_in_first_document(spark, holders):
    rows = [(n, f"own {n}\n{'x' * 60}") for n in range(holders)]
    result = collect_by_id(remove_repeated_blocks(documents(spark, rows)))
    assert result[0].text == rows[0][1]
    assert all(
        (result[n].text, result[n].repeats_ids) == (f"own {n}", [0])
        for n in range(1, holders)
    )


def test_removes_line_shared_with_group_of_duplicate_documents(spark):
    line = "x" * 60
    rows = [
        *((n, f"{generate_text(0)}\n{line}") for n in range(60)),
        (60, f"{generate_text(1)}\n{line}"),
    ]
    assert collect_by_id(remove_repeated_blocks(documents(spark, rows)))[
        60
    ].text == generate_text(1)


def test_dedup_of_common_short_lines_matches_brute_force(spark):
    rng = random.Random(1)
    line_pool = [
        letter * size for letter, size in zip("abcdefgh", (1, 4, 9, 18, 19, 25, 38, 60))
    ]
    texts = [rng.choices(line_pool, k=rng.randint(1, 12)) for _ in range(400)]
    result = collect_by_id(
        remove_repeated_blocks(documents(spark, list(enumerate(map("\n".join, texts)))))
    )
    seen = set()
    for n, lines in enumerate(texts):
        blocks = {
            range(start, end): "\n".join(lines[start:end])
            for start, end in combinations(range(len(lines) + 1), 2)
        }
        removed_spans = [
            span
            for span, block in blocks.items()
            if block in seen and (len(block) + 1 >= 40 or len(span) == len(lines))
        ]
        assert result[n].removed_lines == sorted(set().union(*removed_spans))
        seen.update(blocks.values())


def test_handles_edge_case_rows(spark):
    result = remove_repeated_blocks(documents(spark, make_edge_case_rows())).collect()
    changed = {
        (row.doc_id, len(row.removed_lines), *row.repeats_ids)
        for row in result
        if row.removed_lines
    }
    assert len(result) == len(make_edge_case_rows()) and changed == {
        (5, 1499, 4),
        (None, 1, 7),
    }
    assert sum(row.text is None for row in result) == 2


def test_dedup_is_consistent_with_full_corpus_scan(spark, data_root):
    result = collect_by_id(deduplicated_lines(spark, f"{data_root}/sf0.01"))
    seen = set()
    for row in sorted(
        read(f"{data_root}/sf0.01", "documents"), key=lambda row: row["doc_id"]
    ):
        lines = [line.strip() for line in row["text"].split("\n")]
        assert all(
            lines[index] in seen | {""} for index in result[row["doc_id"]].removed_lines
        )
        assert not any(
            len(line.encode()) >= 40 and line in seen
            for line in result[row["doc_id"]].text.split("\n")
        )
        seen.update(lines)
