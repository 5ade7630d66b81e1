"""Patience diff of two sequences of line hashes."""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Sequence
from typing import NamedTuple


class MatchingBlock(NamedTuple):
    """A match between ``later[start:end]`` and the earlier document's lines starting at index ``source``."""

    start: int
    end: int
    source: int


def longest_increasing_subsequence(values: Sequence[int]) -> list[int]:
    """Return the indices of a longest strictly increasing subsequence, using patience sorting."""
    pile_tops: list[int] = []
    predecessors: list[int] = []
    for index, value in enumerate(values):
        pile = bisect_left(pile_tops, value, key=values.__getitem__)
        predecessors.append(pile_tops[pile - 1] if pile else -1)
        pile_tops[pile : pile + 1] = [index]
    subsequence = pile_tops[-1:]
    while subsequence and predecessors[subsequence[-1]] >= 0:
        subsequence.append(predecessors[subsequence[-1]])
    return subsequence[::-1]


def find_matching_blocks(
    earlier: Sequence[int], later: Sequence[int]
) -> list[MatchingBlock]:
    """Return the sorted, non-overlapping blocks of ``later`` that match ``earlier``.

    Lines that are unique on both sides serve as anchors. The longest subsequence of anchors in the same order is
    extended over adjacent matching lines, and the remaining gaps are aligned the same way. Each gap is compared
    with the entire earlier document, so moved and repeated blocks are also detected.
    """
    earlier_counts = Counter(earlier)
    first_index = {line: index for index, line in reversed(list(enumerate(earlier)))}
    blocks: list[MatchingBlock] = []
    gaps = [(0, len(later))]
    while gaps:
        low, high = gaps.pop()
        common = [index for index in range(low, high) if later[index] in first_index]
        if not common:
            continue
        gap_counts = Counter(later[low:high])
        anchors = [
            index
            for index in common
            if gap_counts[later[index]] == earlier_counts[later[index]] == 1
        ] or common

        cursor, unmatched = low, []
        for anchor_index in longest_increasing_subsequence(
            [first_index[later[index]] for index in anchors]
        ):
            if (anchor := anchors[anchor_index]) >= cursor:
                blocks.append(
                    _extend_match(
                        earlier, later, anchor, first_index[later[anchor]], cursor, high
                    )
                )
                unmatched.append((cursor, blocks[-1].start))
                cursor = blocks[-1].end
        # Splitting at the midpoint keeps the runtime near linear even if each pass aligns only a few lines.
        middle = (low + high) // 2
        for start, end in [*unmatched, (cursor, high)]:
            gaps += (
                [(start, middle), (middle, end)]
                if start < middle < end
                else [(start, end)]
            )
    return _merge_adjacent_blocks(earlier, later, sorted(blocks))


def _extend_match(
    earlier: Sequence[int],
    later: Sequence[int],
    anchor: int,
    source: int,
    low: int,
    high: int,
) -> MatchingBlock:
    offset = source - anchor
    start = anchor
    end = anchor + 1
    while start > max(low, -offset) and later[start - 1] == earlier[start - 1 + offset]:
        start -= 1
    while (
        end < min(high, len(earlier) - offset) and later[end] == earlier[end + offset]
    ):
        end += 1
    return MatchingBlock(start, end, start + offset)


def _merge_adjacent_blocks(
    earlier: Sequence[int], later: Sequence[int], blocks: list[MatchingBlock]
) -> list[MatchingBlock]:
    merged = blocks[:1]
    for block in blocks[1:]:
        last = merged[-1]
        offset = last.source - last.start
        if (
            block.start == last.end
            and later[last.end : block.end]
            == earlier[last.end + offset : block.end + offset]
        ):
            merged[-1] = last._replace(end=block.end)
        else:
            merged.append(block)
    return merged
