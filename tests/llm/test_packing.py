"""Test bin packing against exhaustive search and item-by-item best fit, and check that chunks round-trip."""

import zlib
from collections import Counter, defaultdict
from functools import cache
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from bounceback.llm import jobs, packing
from bounceback.llm.bins import best_fit_decreasing, pack_dominant_sets
from bounceback.llm.tokens import resolve_tokenizer_path
from tests.llm.corpora import make_documents_df
from tests.support import assert_same_rows, make_df


def listed(groups) -> list[list[int]]:
    return [
        list(Counter(dict(group.content)).elements())
        for group in groups
        for _ in range(group.count)
    ]


@cache
def fewest_bins(items: tuple[int, ...], capacity: int) -> int:
    if not items:
        return 0
    first, *rest = items
    subsets = {
        subset
        for size in range(len(items))
        for subset in combinations(rest, size)
        if first + sum(subset) <= capacity
    }
    return 1 + min(
        fewest_bins(tuple((Counter(rest) - Counter(subset)).elements()), capacity)
        for subset in subsets
    )


@settings(deadline=None, database=None, max_examples=400)
@given(st.lists(st.integers(3, 30), max_size=10))
def test_packing_dominant_sets_preserves_optimal_bin_count(items):
    groups, remaining_counts = pack_dominant_sets(Counter(items), 30)
    bins = listed(groups)
    remaining_items = tuple(Counter(remaining_counts).elements())
    assert sorted([*remaining_items, *sum(bins, [])]) == sorted(items) and all(
        sum(contents) <= 30 for contents in bins
    )
    assert len(bins) + fewest_bins(remaining_items, 30) == fewest_bins(
        tuple(sorted(items)), 30
    )


def test_packs_dominant_sets_of_up_to_three_items_at_any_scale():
    groups, remaining_counts = pack_dominant_sets(
        {99: 10**9, 70: 5, 30: 5, 60: 10**9, 22: 10**9, 17: 10**9}, 100
    )
    bin_counts = {
        tuple(length for length, _ in group.content): group.count for group in groups
    }
    assert (bin_counts, remaining_counts) == (
        {(99,): 10**9, (70, 30): 5, (60, 22, 17): 10**9},
        {},
    )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 20), max_size=80))
def test_grouped_best_fit_matches_item_by_item_best_fit(items):
    loads = []
    for item in sorted(items, reverse=True):
        best_load = max((load for load in loads if load + item <= 20), default=0)
        loads = list((Counter(loads) - Counter([best_load])).elements()) + [
            best_load + item
        ]
    bins = listed(best_fit_decreasing(Counter(items), 20))
    assert sorted(map(sum, bins)) == sorted(loads) and sorted(sum(bins, [])) == sorted(
        items
    )


def test_packs_edge_case_rows_into_sequences_without_gaps(spark, corpus, corpus_rows):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(jobs.TOKENIZER_FILENAME))
    expected = []
    for row in corpus_rows:
        ids = np.array(
            [*tokenizer.encode(row["text"] or "", add_special_tokens=False).ids, 1],
            "<u4",
        )
        for chunk_index, chunk in enumerate(np.split(ids, range(4096, len(ids), 4096))):
            expected.append(
                (
                    row["doc_id"],
                    chunk_index,
                    4096 * chunk_index,
                    len(chunk),
                    zlib.crc32(chunk),
                )
            )
    actual = jobs.packed_pieces(spark, corpus).collect()
    end_offsets = defaultdict(int)
    assert_same_rows([row[:5] for row in actual], expected)
    for row in sorted(actual, key=lambda row: row.offset):
        assert row.offset == end_offsets[row.sequence_id]
        end_offsets[row.sequence_id] += row.length
    assert max(end_offsets.values()) == 4096 and len(end_offsets) == -(
        -sum(end_offsets.values()) // 4096
    )


def test_checksums_are_computed_from_packed_token_ids(spark, corpus, monkeypatch):
    original_pack = packing.pack_pieces

    def pack_and_corrupt_ids(chunks, capacity):
        assert "ids" in chunks.columns
        # Simulate corruption of the packed token IDs, which the reported checksums must reflect.
        return original_pack(chunks, capacity).withColumn("ids", lit(b"lost"))

    monkeypatch.setattr(packing, "pack_pieces", pack_and_corrupt_ids)
    assert {row.ids_crc32 for row in jobs.packed_pieces(spark, corpus).collect()} == {
        zlib.crc32(b"lost")
    }


def test_assembled_sequences_contain_chunk_token_ids(spark):
    path = resolve_tokenizer_path(jobs.TOKENIZER_FILENAME)
    a, b, c, d = Tokenizer.from_file(path).encode("a b c d").ids
    chunks = packing.tokenize_and_chunk(
        make_documents_df(spark, ["a b c d", "c b", "d d d"]),
        path,
        capacity=4,
        end_id=1,
    )
    sequences = packing.assemble_sequences(packing.pack_pieces(chunks, 4)).collect()
    actual = [
        (np.frombuffer(row.ids, "<u4").tolist(), row.doc_ids, row.offsets)
        for row in sequences
    ]
    assert_same_rows(
        actual,
        [
            ([a, b, c, d], [0], [0]),
            ([d, d, d, 1], [2], [0]),
            ([c, b, 1, 1], [1, 0], [0, 3]),
        ],
    )


def test_rejects_oversized_and_null_length_chunks(spark):
    with pytest.raises(ValueError, match="2 pieces"):
        packing.pack_pieces(
            make_df(
                spark,
                "doc_id long, piece int, length int",
                [(1, 0, 5), (2, 0, None), (3, 0, 4)],
            ),
            4,
        )
