"""Test source targets against a reference redistribution, and check how closely the sample meets them."""

from collections import defaultdict

import pytest
from pyspark.sql.functions import col

from bounceback.llm import jobs, mixing
from tests.llm.corpora import make_documents_df, utf8
from tests.support import assert_same_rows


def reference_targets(sizes: dict) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {
        source: (5, 2, 1)[rank % 3] for rank, source in enumerate(sorted_sources)
    }
    capped_targets = {}
    while True:
        scale = (1.5 * sum(sizes.values()) - sum(capped_targets.values())) / sum(
            weights[source] for source in weights
        )
        over_cap = [
            source for source in weights if scale * weights[source] > 2 * sizes[source]
        ]
        if not over_cap:
            return capped_targets | {
                source: scale * weight for source, weight in weights.items()
            }
        for source in over_cap:
            capped_targets[source] = 2 * sizes[source]
            del weights[source]


def test_source_mix_matches_reference_on_edge_cases(spark, corpus, corpus_rows):
    sizes = defaultdict(int)
    for row in corpus_rows:
        sizes[row["source"]] += len(utf8(row).split())
    targets = reference_targets(sizes)
    actual = jobs.source_mix(spark, corpus).collect()
    expected = [
        (row["doc_id"], len(utf8(row).split()), row["source"]) for row in corpus_rows
    ]
    expected = [
        (doc_id, size, sizes[source], float(targets[source]))
        for doc_id, size, source in expected
    ]
    assert_same_rows([row[:4] for row in actual], expected)
    assert all(row.taken in (0, row.size, 2 * row.size) for row in actual)


def test_source_mix_meets_targets_within_one_document_and_is_deterministic(
    spark, larger_sample
):
    actual = jobs.source_mix(spark, larger_sample).collect()
    targets = reference_targets({row.source: row.source_size for row in actual})
    for source, target in targets.items():
        source_rows = [row for row in actual if row.source == source]
        assert source_rows[0].target == pytest.approx(target)
        assert abs(sum(row.taken for row in source_rows) - target) <= max(
            row.size for row in source_rows
        )
        assert (
            abs(
                sum(row.copies for row in source_rows)
                - len(source_rows) * target / source_rows[0].source_size
            )
            < 1
        )
    assert_same_rows(jobs.source_mix(spark, larger_sample), actual)


def test_mix_documents_resamples_rows_without_modifying_them(spark):
    sizes = [("twice", 4), *[("half", 1)] * 8, ("unlisted", 12), ("hollow", None)]
    docs = make_documents_df(
        spark,
        [{"doc_id": 7, "source": name, "n_chars": size} for name, size in sizes],
        clashing=True,
    )
    weights = mixing.named_weights({"twice": 9, "half": 1, "hollow": 5})
    mixed = mixing.mix_documents(docs, weights, size=col("n_chars"), volume=0.5)
    assert mixed.columns == docs.columns
    assert_same_rows(
        mixed.select("source", "copies"),
        [("twice", "mine")] * 2 + [("half", "mine")] * 4,
    )
