"""Bin packing on a histogram of item lengths: dominance reduction, then best-fit decreasing for the remaining items.

Items of the same length are interchangeable, as are bins with the same content. Both steps therefore process whole
groups at a time, and their cost depends on the capacity rather than the number of items.

The reduction follows Martello and Toth, "Lower bounds and reduction procedures for the bin packing problem" (1990).
Set A dominates set B if B can be partitioned into subsets that each sum to at most the length of a distinct item of A.
A set that dominates every other set containing its longest item is a bin of some optimal packing, so it can be fixed.
"""

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np


class BinGroup(NamedTuple):
    """A group of ``count`` identical bins. ``content`` holds (length, item count) pairs in packing order."""

    content: tuple[tuple[int, int], ...]
    count: int


def _max_pair_sum(lengths: np.ndarray, free_space: int) -> int:
    """Return the largest sum of two of the sorted ``lengths`` that fits in ``free_space``. Such a pair must exist."""
    right = np.searchsorted(lengths, free_space - lengths, "right") - 1
    left = np.flatnonzero(right > np.arange(len(lengths)))
    return (lengths[left] + lengths[right[left]]).max()


def _find_dominant_lengths(lengths: np.ndarray, free_space: int) -> list[int] | None:
    """Return up to two of the sorted ``lengths`` that provably dominate all other fits for ``free_space``, or None."""
    lengths = lengths[: bisect_right(lengths, free_space)]
    if not len(lengths):
        return []
    longest = int(lengths[-1])
    if longest == free_space or len(lengths) == 1 or lengths[:2].sum() > free_space:
        return [longest]
    if len(lengths) > 2 and lengths[:3].sum() <= free_space:
        return None
    cutoff = bisect_right(lengths, free_space - longest, hi=len(lengths) - 1)
    if not cutoff:
        return [longest] if _max_pair_sum(lengths, free_space) <= longest else None
    # This pair dominates every pair with an item no longer than its second, so only two longer items can improve on it.
    next_pair = lengths[cutoff : cutoff + 2]
    return (
        [longest, int(lengths[cutoff - 1])]
        if len(next_pair) < 2 or next_pair.sum() > free_space
        else None
    )


def pack_dominant_sets(
    histogram: Mapping[int, int], capacity: int
) -> tuple[list[BinGroup], dict[int, int]]:
    """Return the bins of up to three items that dominance proves optimal, and a histogram of the remaining items."""
    remaining = np.zeros(capacity + 1, np.int64)
    remaining[list(histogram)] = list(histogram.values())
    lengths = np.arange(capacity + 1)
    fixed_groups: list[BinGroup] = []
    while True:
        prev_num_groups = len(fixed_groups)
        for length in np.flatnonzero(remaining)[::-1].tolist():
            while remaining[length]:
                # The dominance checks never need more than three items of the same length.
                candidates = np.repeat(
                    lengths, np.minimum(remaining - (lengths == length), 3)
                )
                dominant_lengths = _find_dominant_lengths(candidates, capacity - length)
                if dominant_lengths is None:
                    break
                # Removing items creates no new candidate sets, so this set stays dominant until its items run out.
                content = Counter([length, *dominant_lengths])
                num_bins = int(
                    min(
                        remaining[size] // items_per_bin
                        for size, items_per_bin in content.items()
                    )
                )
                remaining[list(content)] -= num_bins * np.array(list(content.values()))
                fixed_groups.append(BinGroup(tuple(content.items()), num_bins))
        if len(fixed_groups) == prev_num_groups:
            return fixed_groups, {
                length: int(remaining[length])
                for length in np.flatnonzero(remaining).tolist()
            }


def best_fit_decreasing(histogram: Mapping[int, int], capacity: int) -> list[BinGroup]:
    """Put each item, longest first, into the fullest bin that has room for it."""
    by_free_space = [(capacity, BinGroup((), sum(histogram.values())))]
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            free_space, bins = by_free_space.pop(
                bisect_left(by_free_space, length, key=lambda entry: entry[0])
            )
            # Adding an item makes a bin fuller, so it remains the best fit for as long as these items fit.
            per_bin = min(free_space // length, remaining)
            count = min(bins.count, remaining // per_bin)
            remaining -= count * per_bin
            insort(
                by_free_space,
                (
                    free_space - per_bin * length,
                    BinGroup((*bins.content, (length, per_bin)), count),
                ),
            )
            if count < bins.count:
                insort(
                    by_free_space,
                    (free_space, BinGroup(bins.content, bins.count - count)),
                )
    return [bins for _, bins in by_free_space if bins.content]
