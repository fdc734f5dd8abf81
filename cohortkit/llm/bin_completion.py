"""Bin completion (Korf, 2002) on a histogram of lengths.

The search fills one bin at a time, starting from the largest remaining item. It works on counts per
length, and a solution lists each packing pattern once with its bin count, so the cost depends on
the capacity rather than the number of items.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import chain

import numpy as np

BEST_FIT_INTERVAL = 64

# When ordering candidates, treat a bin as full if it wastes less than capacity / this divisor.
NEGLIGIBLE_DIVISOR = 256

BinPattern = tuple[int, ...]
Solution = list[tuple[BinPattern, int]]


def bins_used(solution: Solution) -> int:
    return sum(num_bins for _, num_bins in solution)


def complete_bins(
    histogram: Mapping[int, int], capacity: int, max_steps: int
) -> Solution:
    """Bin-pack items, given as counts per length, using depth-first branch and bound.

    Best fit provides the initial incumbent and improves it by completing partial solutions. A branch
    is pruned once its bin count plus the ``waste_bound`` of the remaining items cannot beat the
    incumbent. The result is optimal unless ``max_steps`` is exhausted, and never worse than best fit.
    """
    counts = np.zeros(capacity + 1, np.int64)
    counts[list(histogram)] = list(histogram.values())
    incumbent = best_fit(counts)
    lower_bound = waste_bound(counts)
    budget = _StepBudget(max_steps)
    upper_bound = bins_used(incumbent)

    def iter_branches(
        counts: np.ndarray, used_bins: int
    ) -> Iterator[tuple[BinPattern, int, np.ndarray]]:
        """Yield each pattern with its maximum feasible bin count, then with a single bin."""
        tokens = int(counts @ np.arange(capacity + 1))
        for pattern in undominated_patterns(
            counts, (upper_bound - 1 - used_bins) * capacity - tokens, budget
        ):
            needed = np.bincount(pattern, minlength=capacity + 1)
            max_bins = int(np.min(counts[needed > 0] // needed[needed > 0]))
            for num_bins in dict.fromkeys((max_bins, 1)):
                yield pattern, num_bins, counts - num_bins * needed

    stack = [(iter_branches(counts, 0), [], 0)]
    while stack and upper_bound > lower_bound:
        branches, path, used_bins = stack[-1]
        if (branch := next(branches, None)) is None:
            stack.pop()
            continue
        pattern, num_bins, remaining = branch
        path, used_bins = [*path, (pattern, num_bins)], used_bins + num_bins
        if used_bins + waste_bound(remaining) >= upper_bound:
            continue
        if not remaining.any() or len(path) % BEST_FIT_INTERVAL == 0:
            incumbent = min(incumbent, path + best_fit(remaining), key=bins_used)
            upper_bound = bins_used(incumbent)
        if remaining.any():
            stack.append((iter_branches(remaining, used_bins), path, used_bins))
    return incumbent


def best_fit(counts: np.ndarray) -> Solution:
    """Pack by best-fit decreasing: place each item, longest first, in the fullest bin it fits."""
    capacity = len(counts) - 1
    groups: list[tuple[int, BinPattern, int]] = []
    for length in np.flatnonzero(counts)[::-1].tolist():
        remaining = int(counts[length])
        while remaining:
            idx = bisect_left(groups, (length,))
            free_space, pattern, num_bins = (
                groups.pop(idx) if idx < len(groups) else (capacity, (), remaining)
            )
            per_bin = min(free_space // length, remaining)
            num_filled = min(num_bins, remaining // per_bin)
            insort(
                groups,
                (
                    free_space - per_bin * length,
                    pattern + (length,) * per_bin,
                    num_filled,
                ),
            )
            if pattern and num_filled < num_bins:
                insort(groups, (free_space, pattern, num_bins - num_filled))
            remaining -= num_filled * per_bin
    return [(pattern, num_bins) for _, pattern, num_bins in groups]


def waste_bound(counts: np.ndarray) -> int:
    """Return a lower bound on the bin count from the total item length plus unavoidable waste.

    Items longer than half the capacity each need their own bin. The remaining gaps of size <= g can
    only be filled by items of length <= g, so any space those items cannot cover is waste.
    """
    capacity = len(counts) - 1
    lengths = np.arange(capacity + 1)
    gaps = lengths[: (capacity + 1) // 2]
    waste = np.cumsum(gaps * (counts[capacity - gaps] - counts[gaps])).max()
    return -(-int(counts @ lengths + waste) // capacity)


@dataclass
class _StepBudget:
    steps: float = np.inf

    def spend(self) -> bool:
        self.steps -= 1
        return self.steps >= 0


def undominated_patterns(
    counts: np.ndarray, max_waste: int, budget: _StepBudget | None = None
) -> Iterator[BinPattern]:
    """Yield undominated patterns that contain the largest item.

    Patterns that (nearly) fill the bin with few items come first, then the rest by increasing waste.
    """
    budget = budget or _StepBudget()
    largest = int(np.flatnonzero(counts)[-1])
    free_space = len(counts) - 1 - largest
    available = Counter(dict(enumerate(counts[: free_space + 1].tolist()))) - Counter(
        [largest]
    )
    lengths = sorted(available)

    # Bit s of subset_sums[i] is set if items of the i shortest lengths can sum to s.
    subset_sums = [1]
    for length in lengths:
        reachable = subset_sums[-1]
        for _ in range(min(available[length], free_space // length)):
            reachable |= reachable << length
        subset_sums.append(reachable & ((2 << free_space) - 1))

    def find_subsets(total: int, stop_idx: int) -> Iterator[BinPattern]:
        if total == 0:
            yield ()
        for idx in reversed(range(min(stop_idx, bisect_left(lengths, total + 1)))):
            if not subset_sums[idx + 1] >> total & 1:
                return
            length = lengths[idx]
            for copies in range(min(available[length], total // length), 0, -1):
                if subset_sums[idx] >> (total - copies * length) & 1:
                    for rest in find_subsets(total - copies * length, idx):
                        yield (length,) * copies + rest

    totals = range(free_space, max(free_space - max_waste, 0) - 1, -1)
    all_subsets = (
        subset for total in totals for subset in find_subsets(total, len(lengths))
    )
    seen = set()
    for subset in chain(
        _few_item_patterns(
            totals[: len(counts) // NEGLIGIBLE_DIVISOR], lengths, available
        ),
        all_subsets,
    ):
        if not budget.spend():
            return
        if subset not in seen and not _is_dominated(
            subset, free_space - sum(subset), available
        ):
            seen.add(subset)
            yield (largest, *subset)
        if subset == (free_space,):
            return


def _few_item_patterns(
    totals: range, lengths: list[int], available: Counter
) -> Iterator[BinPattern]:
    """Yield single items, then balanced pairs, for each total, saving short items for later bins."""
    yield from ((total,) for total in totals if available[total])
    for total in totals:
        for longer in lengths[bisect_left(lengths, total / 2) :]:
            if available[total - longer] > (2 * longer == total):
                yield longer, total - longer
                break


def _is_dominated(pattern: BinPattern, waste: int, available: Counter) -> bool:
    """Check if one unused item can replace zero or more items of ``pattern`` without adding waste."""
    single_item_sums, multi_item_sums = 0, 0
    for length in pattern:
        multi_item_sums |= (single_item_sums | multi_item_sums) << length
        single_item_sums |= 1 << length
    replaceable = multi_item_sums | 1
    for _ in range(waste):
        replaceable |= (replaceable | single_item_sums) << 1
    used = Counter(pattern)
    return any(
        replaceable >> length & 1 and count > used[length]
        for length, count in available.items()
    )
