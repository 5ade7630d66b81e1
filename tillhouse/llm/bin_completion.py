"""Bin packing by bin completion (Korf, "A new algorithm for optimal bin packing", 2002).

Best-fit decreasing provides the incumbent solution. The search then looks for a packing with one fewer bin,
filling one bin at a time: it places the largest remaining item and branches on the undominated completions,
fullest first. The target bin count fixes a waste budget, and branches that exceed it are pruned.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import accumulate


def pack_bins(sizes: Sequence[int], capacity: int, max_steps: int) -> list[list[int]]:
    """Pack items into bins and return the item sizes in each bin.

    The packing is optimal unless ``max_steps`` is exhausted, and is never worse than best-fit decreasing.
    """
    incumbent = best_fit(sizes, capacity)
    min_bins = lower_bound(sizes, capacity)
    while len(incumbent) > min_bins:
        search = _BinCompletionSearch(sizes, capacity, max_steps)
        improved_packing = search.run(
            waste=(len(incumbent) - 1) * capacity - sum(sizes)
        )
        if improved_packing is None:
            break
        incumbent = improved_packing
        max_steps = search.steps_left
    return incumbent


def best_fit(sizes: Sequence[int], capacity: int) -> list[list[int]]:
    """Pack with best-fit decreasing: place each item, largest first, in the fullest bin that can hold it."""
    bins: list[list[int]] = []
    residuals: list[tuple[int, int]] = []
    for size in sorted(sizes, reverse=True):
        position = bisect_left(residuals, (size, 0))
        if position == len(residuals):
            residuals.append((capacity, len(bins)))
            bins.append([])
        residual, bin_index = residuals.pop(position)
        bins[bin_index].append(size)
        insort(residuals, (residual - size, bin_index))
    return bins


def lower_bound(sizes: Sequence[int], capacity: int) -> int:
    """Return a lower bound on the bin count from the total item size plus unavoidable waste.

    Unavoidable waste is the residual capacity in large items' bins that the small items cannot fill.
    """
    small_items = sorted((size for size in sizes if 2 * size <= capacity), reverse=True)
    waste = carry = 0
    for residual in sorted(capacity - size for size in sizes if 2 * size > capacity):
        while small_items and small_items[-1] <= residual:
            carry += small_items.pop()
        waste = waste + max(residual - carry, 0)
        carry = max(carry - residual, 0)
    return -(-(sum(sizes) + waste) // capacity)


class _BinCompletionSearch:
    """A single depth-first search. Items of equal size are interchangeable, so only their counts are tracked."""

    def __init__(self, sizes: Sequence[int], capacity: int, max_steps: int) -> None:
        self.steps_left = max_steps
        self._capacity = capacity
        self._stock = Counter(sizes)
        self._sizes = sorted(self._stock)

    def run(self, waste: int) -> list[list[int]] | None:
        """Return a packing with at most ``waste`` unused capacity, or None if none is found."""
        bins: list[list[int]] = []
        branches = [self._completions(waste)]
        while branches and self.steps_left > 0:
            if completion := next(branches[-1], None):
                bins.append(completion)
                self._change_stock(completion, -1)
                if not self._sizes:
                    return bins
                waste -= self._capacity - sum(completion)
                branches.append(self._completions(waste))
            else:
                branches.pop()
                if bins:
                    waste += self._capacity - sum(bins[-1])
                    self._change_stock(bins.pop(), +1)
        return None

    def _change_stock(self, items: list[int], delta: int) -> None:
        for size in items:
            if not self._stock[size]:
                insort(self._sizes, size)
            self._stock[size] += delta
            if not self._stock[size]:
                del self._sizes[bisect_left(self._sizes, size)]

    def _completions(self, waste: int) -> Iterator[list[int]]:
        """Yield undominated bins containing the largest item, in ranges of increasing slack up to ``waste``."""
        largest = self._sizes[-1]
        residual = self._capacity - largest
        candidate_sizes = self._sizes[: bisect_right(self._sizes, residual)]
        self.steps_left -= 1 + len(candidate_sizes) // 32
        # Prefix sums over the smallest sizes, used for pruning. Only sums below the residual capacity are needed.
        prefix_sums = [0]
        for total in accumulate(size * self._spare(size) for size in candidate_sizes):
            if total >= residual:
                break
            prefix_sums.append(total)

        min_slack = 0
        while min_slack <= min(waste, residual):
            max_slack = min(4 * min_slack, waste)
            for subset in self._subsets(
                len(candidate_sizes),
                residual - max_slack,
                residual - min_slack,
                prefix_sums,
            ):
                if not self._is_dominated(subset, residual - sum(subset)):
                    yield [largest, *subset]
            min_slack = max_slack + 1

    def _spare(self, size: int) -> int:
        """Count the available items of ``size``, excluding the largest item, which is already in the bin."""
        return self._stock[size] - (size == self._sizes[-1])

    def _subsets(
        self, num_sizes: int, min_sum: int, max_sum: int, prefix_sums: list[int]
    ) -> Iterator[list[int]]:
        """Yield item subsets from the ``num_sizes`` smallest sizes with a sum between ``min_sum`` and ``max_sum``."""
        for index in reversed(
            range(min(num_sizes, bisect_right(self._sizes, max_sum)))
        ):
            if (
                self.steps_left <= 0
                or index + 1 < len(prefix_sums)
                and prefix_sums[index + 1] < min_sum
            ):
                break
            size = self._sizes[index]
            for count in range(min(self._spare(size), max_sum // size), 0, -1):
                self.steps_left -= 1
                for rest in self._subsets(
                    index, min_sum - count * size, max_sum - count * size, prefix_sums
                ):
                    yield [size] * count + rest
        if min_sum <= 0:
            yield []

    def _is_dominated(self, subset: list[int], slack: int) -> bool:
        """Check whether an excluded item fits in place of included items whose total size is no larger.

        Such a swap never makes the packing worse.
        """
        used_counts = Counter(subset)
        item_sizes: set[int] = set()
        multi_item_sums: set[int] = set()
        for size in subset:
            multi_item_sums |= {total + size for total in item_sizes | multi_item_sums}
            item_sizes.add(size)
            self.steps_left -= 1 + len(multi_item_sums) // 8
        swap_ranges = [(s + 1, s + slack) for s in (0, *item_sizes)] + [
            (s, s + slack) for s in multi_item_sums
        ]
        return any(
            self._spare(size) > used_counts[size]
            for low, high in swap_ranges
            for size in self._sizes[
                bisect_left(self._sizes, low) : bisect_right(self._sizes, high)
            ]
        )
