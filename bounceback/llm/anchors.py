"""Split texts into overlapping fragments so that identical byte windows always fall in fragments with the same key.

A window's anchor is its minimizer, the substring with the smallest hash (winnowing; Schleimer, Wilkerson and Aiken
2003). It depends only on the window's bytes, and adjacent windows usually share it. ``slack`` is the window length
minus the anchor length.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from bounceback.llm.arrays import (
    LOW_BYTE_MASKS,
    GOLDEN_GAMMA,
    uint64_windows,
    run_start_mask,
    mix64,
)
from bounceback.llm.texts import Texts

_WINDOWS_PER_BATCH = 1 << 14
_WINDOWS_PER_FRAGMENT = 1 << 12


class Stretches(NamedTuple):
    """Runs of consecutive windows sharing an anchor. A run's windows start at byte offsets in ``[firsts, ends)``."""

    owners: np.ndarray
    firsts: np.ndarray
    ends: np.ndarray
    anchors: np.ndarray

    def where(self, mask: np.ndarray) -> "Stretches":
        """Return the runs selected by ``mask``."""
        return Stretches(*(column[mask] for column in self))


def _widen_windows(
    values: np.ndarray,
    width: int,
    target_width: int,
    combine: Callable[..., np.ndarray],
) -> np.ndarray:
    """Extend sliding-window aggregates from ``width`` to ``target_width`` elements by combining them pairwise."""
    while width < target_width:
        step = min(width, target_width - width)
        values = combine(values[:-step], values[step:])
        width = width + step
    return values


def find_anchor_occurrences(texts: Texts, window_size: int, slack: int) -> Stretches:
    """Return one run of ``window_size``-byte windows for each anchor occurrence.

    Ties within a window go to the leftmost anchor, so two identical windows never share an occurrence.
    """
    anchor_size = window_size - slack
    num_windows = len(texts.data) - window_size + 1
    index_mask = np.uint64(2 ** (_WINDOWS_PER_BATCH + window_size).bit_length() - 1)
    batch_results = [
        (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64))
    ]
    for batch_start in range(0, num_windows, _WINDOWS_PER_BATCH):
        data = texts.data[
            batch_start : batch_start + _WINDOWS_PER_BATCH + window_size - 1
        ]
        packed_bytes = uint64_windows(data) & LOW_BYTE_MASKS[min(anchor_size, 8)]
        hashes = mix64(
            _widen_windows(
                packed_bytes,
                8,
                anchor_size,
                lambda a, b: (a ^ a >> 29) * GOLDEN_GAMMA + b,
            )
        )
        hashes = hashes[: len(data) - anchor_size + 1]
        minima = _widen_windows(
            hashes & ~index_mask | np.arange(len(hashes), dtype=np.uint64),
            1,
            slack + 1,
            np.minimum,
        )
        starts = np.flatnonzero(run_start_mask(minima))
        positions = (minima[starts] & index_mask).view(np.int64)
        batch_results.append(
            (batch_start + starts, batch_start + positions, mix64(hashes[positions]))
        )
    starts, positions, anchors = map(np.concatenate, zip(*batch_results, strict=True))
    is_run_start = run_start_mask(positions)
    text_ids = np.searchsorted(texts.offsets, positions[is_run_start], "right") - 1
    ends = np.minimum(
        np.append(starts[is_run_start], num_windows)[1:],
        texts.offsets[text_ids + 1] - window_size + 1,
    )
    starts = np.maximum(starts[is_run_start], texts.offsets[text_ids])
    return Stretches(text_ids, starts, ends, anchors[is_run_start]).where(starts < ends)


def build_fragments(texts: Texts, occurrences: Stretches) -> Stretches:
    """Merge adjacent occurrences of the same anchor, up to a size limit, to avoid over-fragmenting periodic text."""
    text_ids, starts, ends, anchors = occurrences
    is_start = (
        run_start_mask(text_ids)
        | run_start_mask(anchors)
        | run_start_mask((starts - texts.offsets[text_ids]) // _WINDOWS_PER_FRAGMENT)
    )
    is_start[1:] |= starts[1:] != ends[:-1]
    return occurrences.where(is_start)._replace(ends=ends[np.roll(is_start, -1)])
