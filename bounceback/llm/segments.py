"""Partition-based signatures for an exact Jaccard similarity join, following Deng, Li, Wen and Feng (2015).

Sets are grouped into bands by size, and each band hash-partitions shingles into its own number of segments. If two sets
differ in at most H shingles, and each segment is allocated a budget of 0, 1 or 2 differences totalling H + 1, then some
segment differs by less than its budget. With a budget of 1, the two segments are equal. With 2, they are equal or
differ by one deleted shingle. An inverted index of segments and their one-deletion neighbourhoods therefore finds every
similar pair under any allocation, so each set can choose the allocation with the shortest posting lists.
"""

from fractions import Fraction
from typing import NamedTuple

import numpy as np

from bounceback.llm.arrays import (
    list_sums,
    lengths_to_offsets,
    list_parent_indices,
    concat_ranges,
    run_start_mask,
    mix64,
)
from bounceback.llm.parcels import hash_to_bucket
from bounceback.llm.texts import Texts, Words

# Per-signature counters: sets indexed under it and sets that may probe it, as a whole segment or a deletion variant.
INDEXED_WHOLE, INDEXED_DELETED, ASKED_WHOLE, ASKED_DELETED = range(4)
COUNTERS_DTYPE = np.dtype((np.uint32, 4))

PARITY_WORDS = 32


def shingle_sets(texts: Texts, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, deduplicated shingle hashes in one flat array, and the size of each set."""
    sets, sizes = [], []
    for chunk in texts.slices():
        words = Words(chunk.lowered())
        window_counts = np.maximum(words.counts - width + 1, words.counts > 0)
        hashes = words.window_hashes(width, window_counts)
        offsets = lengths_to_offsets(window_counts)
        for text_hashes in np.split(hashes, offsets[1:-1]):
            text_hashes.sort()
        distinct_mask = run_start_mask(hashes)
        distinct_mask[offsets[:-1][window_counts > 0]] = True
        sets.append(hashes[distinct_mask])
        sizes.append(list_sums(distinct_mask, offsets))
    return np.concatenate(sets), np.concatenate(sizes)


def parity_bitmaps(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Build a fixed-width bitmap per set, where each bit is the parity of the shingle count in one hash bucket.

    The Hamming distance between two bitmaps is a lower bound on the size of the sets' symmetric difference. The bound
    is nearly tight for differences of up to a few hundred shingles.
    """
    bitmaps = np.zeros(len(sizes) * PARITY_WORDS, np.uint64)
    np.bitwise_xor.at(
        bitmaps,
        list_parent_indices(sizes) * PARITY_WORDS
        + hash_to_bucket(hashes, PARITY_WORDS),
        1 << (hashes & 63),
    )
    return bitmaps.view(np.int64).reshape(-1, PARITY_WORDS)


def _band_upper_bounds(max_size: int, threshold: Fraction) -> np.ndarray:
    """Return each band's maximum set size. A set's smaller matches fall in its own band or the previous one."""
    upper_bounds = [0]
    while upper_bounds[-1] < max_size:
        upper_bounds.append((upper_bounds[-1] + 1) // threshold)
    return np.array(upper_bounds)


class IndexEntries(NamedTuple):
    """Inverted index entries: a set index, a posting list key, and whether the entry is a probe or a posting."""

    owners: np.ndarray
    lists: np.ndarray
    probing: np.ndarray


class Signatures:
    """Signatures for a batch of non-empty sets: whole segments first, followed by their one-deletion variants.

    A set is indexed in its own band, if at all, and probes the bands that can hold its smaller matches. A view is one
    set partitioned into the segments of one band.
    """

    def __init__(
        self,
        hashes: np.ndarray,
        sizes: np.ndarray,
        indexed: np.ndarray,
        threshold: Fraction,
    ):
        numerator, denominator = threshold.as_integer_ratio()
        upper_bounds = _band_upper_bounds(sizes.max(initial=0), threshold)
        set_bands = np.searchsorted(upper_bounds, sizes)
        cross_band_sets = np.flatnonzero(
            sizes * numerator <= upper_bounds[set_bands - 1] * denominator
        )
        self._view_owners = np.concatenate([np.arange(len(sizes)), cross_band_sets])
        bands = np.concatenate([set_bands, set_bands[cross_band_sets] - 1])
        view_sizes = sizes[self._view_owners]
        self._allotments = (
            view_sizes + np.minimum(view_sizes, upper_bounds[bands])
        ) * (denominator - numerator) // (denominator + numerator) + 1
        self._segment_counts = (
            upper_bounds[bands] * (denominator - numerator) // numerator + 1
        )

        self._views = list_parent_indices(self._segment_counts)
        shingles = hashes[
            concat_ranges(lengths_to_offsets(sizes)[self._view_owners], view_sizes)
        ]
        self._segments = np.repeat(
            lengths_to_offsets(self._segment_counts)[:-1], view_sizes
        )
        self._segments += hash_to_bucket(
            shingles, np.repeat(self._segment_counts, view_sizes)
        )
        self._offsets = lengths_to_offsets(
            np.bincount(self._segments, minlength=len(self._views))
        )
        segment_salts = mix64(
            bands[self._views] << 40 | concat_ranges(0, self._segment_counts)
        )
        segment_hashes = segment_salts + list_sums(shingles, self._offsets, np.uint64)
        self._indexed = np.append(indexed, np.zeros(len(cross_band_sets), bool))[
            self._views
        ]
        self.keys = mix64(
            np.concatenate([segment_hashes, segment_hashes[self._segments] - shingles])
        )

    def weights(self) -> np.ndarray:
        """Return the counter increments for each signature."""
        weights = np.zeros((len(self.keys), *COUNTERS_DTYPE.shape), bool)
        whole, deleted = np.split(weights, [len(self._views)])
        whole[:, INDEXED_WHOLE], deleted[:, INDEXED_DELETED] = (
            self._indexed,
            self._indexed[self._segments],
        )
        whole[:, ASKED_WHOLE] = deleted[:, ASKED_DELETED] = True
        return weights

    def _allot(self, exact_costs: np.ndarray, deletion_costs: np.ndarray) -> np.ndarray:
        """Greedily allocate each view's difference budget to the segments with the lowest marginal cost."""
        marginal_costs = np.column_stack(
            [exact_costs, np.maximum(exact_costs, deletion_costs)]
        ).ravel()
        cost_order = np.lexsort((marginal_costs, np.repeat(self._views, 2)))
        cheapest = cost_order[
            concat_ranges(
                2 * lengths_to_offsets(self._segment_counts)[:-1], self._allotments
            )
        ]
        return np.bincount(cheapest // 2, minlength=len(self._views))

    def entries(self, totals: np.ndarray) -> IndexEntries:
        """Use corpus-wide counters to select the cheapest sufficient probes and the postings other sets may probe.

        Each signature has two posting lists: whole segments under its key, and deletion variants under the key's
        bitwise complement.
        """
        whole_keys, deleted_keys = np.split(self.keys, [len(self._views)])
        whole, deleted = np.split(totals, [len(self._views)])
        exact_counts = whole[:, INDEXED_WHOLE].astype(np.int64) - self._indexed
        superset_counts = whole[:, INDEXED_DELETED]
        subset_counts = deleted[:, INDEXED_WHOLE]
        budgets = self._allot(
            exact_counts, superset_counts + list_sums(subset_counts, self._offsets)
        )

        whole_set_ids = self._view_owners[self._views]
        deleted_set_ids = whole_set_ids[self._segments]
        probed_by_others = (whole[:, ASKED_WHOLE] > 1) | (whole[:, ASKED_DELETED] > 0)
        entry_groups = [
            (whole_set_ids, whole_keys, (budgets >= 1) & (exact_counts > 0), True),
            (whole_set_ids, ~whole_keys, (budgets == 2) & (superset_counts > 0), True),
            (
                deleted_set_ids,
                deleted_keys,
                (budgets == 2)[self._segments] & (subset_counts > 0),
                True,
            ),
            (whole_set_ids, whole_keys, self._indexed & probed_by_others, False),
            (
                deleted_set_ids,
                ~deleted_keys,
                self._indexed[self._segments] & (deleted[:, ASKED_WHOLE] > 0),
                False,
            ),
        ]
        selected = [
            (set_ids[mask], keys[mask], np.full(mask.sum(), is_probe))
            for set_ids, keys, mask, is_probe in entry_groups
        ]
        return IndexEntries(*map(np.concatenate, zip(*selected, strict=True)))
