"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from bounceback.llm import jobs, similarity
from bounceback.llm.arrays import mix64
from bounceback.llm.segments import Signatures
from tests.llm.corpora import make_documents_df, apply_random_edits, generate_text, utf8
from tests.support import assert_same_rows


def brute_force_clusters(
    rows: list[dict], width: int = 5, threshold: Fraction = Fraction(3, 4)
) -> list[tuple]:
    sets = []
    for row in rows:
        words = utf8(row).lower().split()
        sets.append(
            {
                tuple(words[pos : pos + width])
                for pos in range(max(len(words) - width + 1, bool(words)))
            }
        )
    labels = {row["doc_id"]: row["doc_id"] for row in rows}
    eligible = [
        (row["doc_id"], shingles)
        for row, shingles in zip(rows, sets, strict=True)
        if shingles and row["doc_id"] is not None
    ]
    for (left_id, left_set), (right_id, right_set) in combinations(eligible, 2):
        if (overlap := len(left_set & right_set)) and overlap >= threshold * (
            len(left_set) + len(right_set) - overlap
        ):
            low, high = sorted([labels[left_id], labels[right_id]])
            labels = {
                node: low if label == high else label for node, label in labels.items()
            }
    return [
        (row["doc_id"], len(shingles), labels[row["doc_id"]])
        for row, shingles in zip(rows, sets, strict=True)
    ]


def find_candidate_pairs(
    sets: list[set[int]], threshold: Fraction
) -> set[tuple[int, int]]:
    hashes = np.concatenate(
        [np.sort(mix64(np.array(list(elements)))) for elements in sets]
    )
    signatures = Signatures(
        hashes, np.array(list(map(len, sets))), np.ones(len(sets), bool), threshold
    )
    inverse = np.unique(signatures.keys, return_inverse=True)[1]
    totals = np.column_stack(
        [np.bincount(inverse, column) for column in signatures.weights().T]
    ).astype(np.uint32)
    entries = list(
        zip(
            *(column.tolist() for column in signatures.entries(totals[inverse])),
            strict=True,
        )
    )
    postings = {}
    for set_id, key, is_probe in entries:
        postings.setdefault(key, []).extend([] if is_probe else [set_id])
    return {
        (set_id, other_id)
        for set_id, key, is_probe in entries
        if is_probe
        for other_id in postings[key]
        if other_id != set_id
    }


@pytest.mark.parametrize(
    "threshold", [Fraction(3, 4), Fraction(1, 2), Fraction(9, 10), Fraction(1)]
)
def test_candidates_include_every_similar_pair_with_larger_set_as_probe(threshold):
    rng = random.Random(2)
    sets = []
    for cluster, size in enumerate([*range(1, 40), 90, 200]):
        universe = range(1000 * cluster, 1000 * cluster + size)
        sets += [
            set(rng.sample(universe, rng.randint(int(size * threshold) or 1, size)))
            for _ in range(14)
        ]
    candidates = find_candidate_pairs(sets, threshold)
    similar_pairs = [
        (left_id, right_id)
        for left_id, left_set in enumerate(sets)
        for right_id, right_set in enumerate(sets)
        if left_id != right_id
        and len(left_set) >= len(right_set)
        and left_set & right_set
        if len(left_set & right_set) >= threshold * len(left_set | right_set)
    ]
    assert len(similar_pairs) > 1000 and set(similar_pairs) <= candidates


def test_passage_shared_by_all_sets_produces_no_candidates():
    sets = [
        set(range(30)) | set(range(100 * set_id, 100 * set_id + 70))
        for set_id in range(1, 300)
    ]
    assert not find_candidate_pairs(sets, Fraction(3, 4))


def test_clusters_match_brute_force_on_edge_cases(spark, corpus, corpus_rows):
    assert_same_rows(
        jobs.near_duplicates(spark, corpus), brute_force_clusters(corpus_rows)
    )


def test_transitive_clusters_match_brute_force_near_threshold(spark):
    rng = random.Random(3)
    texts = ["a b c d e f g", "a b c d e f g h", "p q r s t u", "p q r s t u v"]
    for _ in range(25):
        variants = [generate_text(rng, rng.randint(6, 120))]
        for _ in range(15):
            variants.append(
                apply_random_edits(rng, rng.choice(variants), rng.randint(1, 3))
            )
        texts += variants
    rng.shuffle(texts)
    expected = brute_force_clusters(
        [{"doc_id": doc_id, "text": text} for doc_id, text in enumerate(texts)]
    )
    assert 40 < len({cluster for _, _, cluster in expected}) < 300
    assert_same_rows(
        similarity.near_duplicate_groups(make_documents_df(spark, texts)), expected
    )


def test_clusters_match_brute_force_with_small_vocabulary_and_long_posting_lists(spark):
    rng = random.Random(4)
    texts = [
        " ".join(rng.sample("abcdefghijklmnopqrstuvwx", rng.randint(3, 11)))
        for _ in range(300)
    ]
    expected = brute_force_clusters(
        [{"doc_id": doc_id, "text": text} for doc_id, text in enumerate(texts)],
        1,
        Fraction(3, 5),
    )
    assert 40 < len({cluster for _, _, cluster in expected}) < 280
    assert_same_rows(
        similarity.near_duplicate_groups(
            make_documents_df(spark, texts), width=1, threshold=0.6
        ),
        expected,
    )


def test_large_cluster_is_deduplicated_without_verifying_all_pairs(spark, monkeypatch):
    rng = random.Random(5)
    pair_counts = []
    original_verify = similarity._verified

    def count_and_verify(pairs_df, *args):
        pair_counts.append(pairs_df.distinct().count())
        return original_verify(pairs_df, *args)

    monkeypatch.setattr(similarity, "_verified", count_and_verify)
    original = generate_text(rng, 150)
    rows = [
        original,
        *(apply_random_edits(rng, original, 1) for _ in range(1500)),
        {"doc_id": 0, "text": original},
        None,
    ]
    deduped_df = similarity.drop_near_duplicates(
        make_documents_df(
            spark, [*rows, {"doc_id": None, "text": original}], clashing=True
        )
    )
    assert_same_rows(
        deduped_df.select("doc_id", "component_id"),
        [(0, "mine"), (1502, "mine"), (None, "mine")],
    )
    assert sum(pair_counts) < 10 * len(rows)
