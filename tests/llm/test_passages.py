"""Tests for suffix sorting and repeated passage removal against brute-force window counts."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from bounceback.llm import jobs, passages
from bounceback.llm.anchors import find_anchor_occurrences, build_fragments
from bounceback.llm.suffixes import repeat_start_mask, suffix_array
from tests.llm.corpora import make_documents_df, generate_text, make_texts, utf8
from tests.support import assert_same_rows

REPETITIVE_BYTES = st.lists(
    st.sampled_from([b"\0", b"a", b"b", b"ab" * 6, b"\0" * 9, b"\xff"]), max_size=30
).map(b"".join)


def count_windows(texts: list[bytes], length: int) -> Counter:
    return Counter(
        text[pos : pos + length]
        for text in texts
        for pos in range(len(text) - length + 1)
    )


def reference_spans(texts: list[bytes], length: int) -> list[list[tuple[int, int]]]:
    counts, spans = count_windows(texts, length), []
    for text in texts:
        mask = bytearray(len(text))
        for pos in range(len(text)):
            if counts[text[pos : pos + length]] > 1:
                mask[pos : pos + length] = b"x" * length
        spans.append([match.span() for match in re.finditer(b"x+", mask)])
    return spans


@settings(deadline=None, database=None)
@given(REPETITIVE_BYTES)
def test_suffix_array_matches_naive_sort_at_sufficient_depth(text):
    actual = suffix_array(np.frombuffer(text, np.uint8), 4 * len(text) + 20)
    assert actual.tolist() == sorted(range(len(text)), key=lambda pos: text[pos:])


@settings(deadline=None, database=None)
@given(st.lists(REPETITIVE_BYTES, max_size=5), st.integers(1, 40))
def test_repeat_start_mask_flags_all_repeated_windows(texts, length):
    counts = count_windows(texts, length)
    expected = [
        counts[text[pos : pos + length]] > 1
        for text in texts
        for pos in range(len(text))
    ]
    assert repeat_start_mask(make_texts(texts), length).tolist() == expected


@settings(deadline=None, database=None)
@given(st.lists(REPETITIVE_BYTES, max_size=5), st.integers(1, 40), st.floats(0, 0.99))
def test_fragments_cover_each_window_once_and_repeats_share_a_repeated_anchor(
    values, length, fraction
):
    texts = make_texts(values)
    counts = count_windows(values, length)
    occurrences = find_anchor_occurrences(texts, length, int(fraction * length))
    fragments = zip(*build_fragments(texts, occurrences), strict=True)
    actual = [
        (bytes(texts.data[i : i + length]), anchor)
        for _, start, end, anchor in fragments
        for i in range(start, end)
    ]
    assert Counter(window for window, _ in actual) == counts and len(
        set(actual)
    ) == len(counts)
    assert all(
        sum(occurrences.anchors == anchor) > 1
        for window, anchor in set(actual)
        if counts[window] > 1
    )


def test_periodic_text_produces_few_fragments():
    texts = make_texts([b"ab" * 500_000])
    assert (
        len(build_fragments(texts, find_anchor_occurrences(texts, 200, 133)).owners)
        < 300
    )


def test_repeated_passages_match_reference_on_edge_cases(spark, corpus, corpus_rows):
    texts, expected = list(map(utf8, corpus_rows)), []
    for row, text, spans in zip(
        corpus_rows, texts, reference_spans(texts, 200), strict=True
    ):
        cleaned = bytearray(text)
        for start, end in reversed(spans):
            del cleaned[start:end]
        expected.append(
            (
                row["doc_id"],
                len(text),
                len(text) - len(cleaned),
                len(spans),
                hashlib.sha256(cleaned).hexdigest(),
            )
        )
    assert_same_rows(jobs.repeated_passages(spark, corpus), expected)


@pytest.mark.parametrize("crowded", [passages.CROWDED_BYTES, 300])
def test_splitting_skewed_anchors_does_not_change_spans(spark, monkeypatch, crowded):
    monkeypatch.setattr(passages, "CROWDED_BYTES", crowded)
    rng = random.Random(0)
    texts = [
        f"{generate_text(rng, 4)} all rights gone {generate_text(rng, 4)}"
        for _ in range(300)
    ]
    actual = (
        passages.find_repeats(make_documents_df(spark, texts), length=24)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.spans for row in actual] == reference_spans(
        list(map(str.encode, texts)), 24
    )


def test_remove_repeats_preserves_valid_utf8_and_unaffected_rows(spark):
    texts = ["Aä0123456789öB", "Cé0123456789üD", " 0123456789\n", "012345678", None, ""]
    cleaned_df = passages.remove_repeats(
        make_documents_df(spark, texts, clashing=True), length=10
    )
    expected = [(0, "AäB"), (1, "CéD"), (3, "012345678"), (4, None), (5, "")]
    assert_same_rows(
        cleaned_df.select("doc_id", "text", "spans"),
        [(*row, "mine") for row in expected],
    )
