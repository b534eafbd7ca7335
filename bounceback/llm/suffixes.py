"""Suffix sorting by bucket-pointer refinement, based on Schuermann and Stoye (2007).

Suffixes are initially bucketed by their first eight bytes, and each has a pointer to its bucket. Suffixes in a bucket
share a common prefix, so their order is determined by the suffixes that start right after it. Each bucket is therefore
refined by sorting on those suffixes' bucket pointers, without comparing text. Pointers are updated immediately and the
new buckets are refined in turn, so every sort reuses the results of earlier ones.
"""

import numpy as np

from bounceback.llm.arrays import LOW_BYTE_MASKS, uint64_windows, run_start_mask
from bounceback.llm.texts import Texts

_GRAM_BYTES = 8

# Buckets are fully refined in this many sequential groups, so later groups can reuse the finalized pointers.
_GROUPS = 16


def _tie_mask(is_bucket_start: np.ndarray) -> np.ndarray:
    return ~(is_bucket_start & np.append(is_bucket_start[1:], True))


def suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the start offsets of all suffixes of a byte array, sorted by at least their first ``depth`` bytes."""
    size = len(data)
    prefixes = uint64_windows(data, ">").astype(np.uint64)
    order = np.argsort(prefixes)
    is_bucket_start = run_start_mask(prefixes[order])
    # A bucket's id is its first index in ``order``. ``prefix_lengths`` holds its known common prefix length in bytes.
    pointers = np.empty(size, np.int32)
    prefix_lengths = np.full(size, _GRAM_BYTES, np.int32)
    pointers[order] = np.maximum.accumulate(is_bucket_start * np.arange(size))
    tied = np.flatnonzero(_tie_mask(is_bucket_start))
    group_starts = np.flatnonzero(is_bucket_start[tied])[
        :: is_bucket_start[tied].sum() // _GROUPS + 1
    ]
    for positions in np.split(tied, group_starts[1:]):
        while len(positions):
            suffixes = order[positions]
            next_suffixes = suffixes + prefix_lengths[suffixes]
            # Suffixes that end within the common prefix sort first, from shortest to longest.
            next_pointers = np.where(
                next_suffixes < size,
                pointers.take(next_suffixes, mode="clip"),
                -1 - suffixes,
            )
            keys = pointers[suffixes] * np.int64(2 * size) + next_pointers
            new_lengths = np.minimum(
                next_suffixes
                - suffixes
                + prefix_lengths.take(next_suffixes, mode="clip"),
                depth,
            )
            sort_indices = np.argsort(keys, kind="stable")
            is_bucket_start = run_start_mask(keys[sort_indices])
            prefix_lengths[suffixes] = new_lengths
            order[positions] = suffixes = suffixes[sort_indices]
            pointers[suffixes] = np.maximum.accumulate(is_bucket_start * positions)
            positions = positions[
                _tie_mask(is_bucket_start) & (new_lengths[sort_indices] < depth)
            ]
    return order


def repeat_start_mask(texts: Texts, length: int) -> np.ndarray:
    """Return a mask of the offsets where a repeated ``length``-byte substring starts. Substrings never span texts."""
    remaining_bytes = np.repeat(texts.offsets[1:], np.diff(texts.offsets)) - np.arange(
        len(texts.data)
    )
    order = suffix_array(texts.data, length)
    order = order[(remaining_bytes >= length)[order]]
    left, right = order[:-1], order[1:]
    byte_windows = uint64_windows(texts.data)
    for offset in reversed(range(0, length, _GRAM_BYTES)):
        differences = byte_windows[left + offset] ^ byte_windows[right + offset]
        is_equal = differences & LOW_BYTE_MASKS[min(length - offset, _GRAM_BYTES)] == 0
        left, right = left[is_equal], right[is_equal]
    is_repeated = np.zeros(len(texts.data), bool)
    is_repeated[left] = is_repeated[right] = True
    return is_repeated
