"""Tests for word splitting, hashing, and the shuffle and aggregation helpers shared by the operators."""

import random
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from bounceback.llm.arrays import distinct_hashes, sort_hashes
from bounceback.llm.components import connected_components
from bounceback.llm.frames import with_exclusive_prefix_sums
from bounceback.llm.parcels import (
    BlockAggregation,
    partition_into_blocks,
    map_with_global_counts,
)
from bounceback.llm.texts import Texts, Words
from tests.llm.corpora import make_documents_df, generate_text, make_texts
from tests.support import make_df


@settings(deadline=None, database=None)
@given(st.lists(st.none() | st.text("aAZ[@é \t\r\x08\x0e\x00", max_size=40)))
def test_words_match_python_split_and_map_one_to_one_to_hashes(values):
    expected = [(value or "").encode().lower().split() for value in values]
    words = Words(make_texts(values).lowered())
    actual = words.column().to_pylist()
    assert [
        actual[start:end]
        for start, end in zip(words.offsets, words.offsets[1:], strict=False)
    ] == expected
    hashes = words.hashes().tolist()
    assert (
        len(set(hashes))
        == len(set(actual))
        == len(set(zip(actual, hashes, strict=True)))
    )


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.integers(0, 9)
        | st.integers(2**64 - 9, 2**64 - 1)
        | st.integers(0, 2**64 - 1)
    )
)
def test_hash_sorting_and_deduplication_respect_low_order_bits(values):
    hashes = np.array(values, np.uint64)
    sorted_hashes, indices = sort_hashes(hashes)
    assert (sorted_hashes.tolist(), indices.tolist()) == (
        sorted(values),
        sorted(range(len(values)), key=values.__getitem__),
    )
    distinct, inverse = distinct_hashes(hashes)
    assert (distinct.tolist(), distinct[inverse].tolist()) == (
        sorted(set(values)),
        values,
    )


def test_slices_preserve_text_boundaries():
    values = [b"", b"abc", b"x" * 50, b"", b"", b"de", b""]
    assert [text for chunk in make_texts(values).slices(4) for text in chunk] == values


def test_each_block_receives_global_counts_for_its_keys(spark):
    rng = random.Random(0)
    texts = [f"the the the {generate_text(rng, 10)}" for _ in range(100)]

    def count_words(block):
        words = Words(Texts.of(block["text"]))
        ones = np.ones((len(words.starts), 1))
        return BlockAggregation(
            words.hashes(),
            ones,
            lambda totals: pa.table({"word": words.column(), "n": totals[:, 0] + 0.0}),
        )

    blocks = partition_into_blocks(
        make_documents_df(spark, texts), size=70, block_bytes=2
    )
    actual = map_with_global_counts(
        blocks, count_words, np.dtype((np.uint8, (1,))), 0, "word binary, n double"
    ).collect()
    counts = Counter(" ".join(texts).encode().split())
    assert Counter(map(tuple, actual)) == {
        (word, min(count, 255)): count for word, count in counts.items()
    }


def test_prefix_sums_carry_across_buckets(spark):
    rows = [(i // 30, i // 7, i, i * i) for i in range(100)]
    df = make_df(spark, "coarse int, fine int, place int, value long", rows)
    result_df = with_exclusive_prefix_sums(
        df, {"before": "value"}, by=[], order=["coarse", "fine", "place"]
    ).orderBy("place")
    assert [row.before for row in result_df.collect()] == list(
        accumulate((row[3] for row in rows[:-1]), initial=0)
    )


def test_connected_components_of_shuffled_path_and_star_centered_on_max_node(spark):
    path = random.Random(0).sample(range(20), 20)
    edges = [
        *zip(path, path[1:], strict=False),
        *((150, leaf) for leaf in range(100, 151)),
        (7, 7),
        (500, 500),
    ]
    actual = connected_components(
        make_df(spark, "one long, other long", edges)
    ).collect()
    assert sorted(actual) == [(node, 0) for node in range(1, 20)] + [
        (node, 100) for node in range(101, 151)
    ]
