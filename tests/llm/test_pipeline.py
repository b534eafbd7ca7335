"""Test the pipeline stages in sequence, and every job on an empty corpus."""

from collections import Counter

import pytest

import corpus_pipeline
from bounceback.llm import jobs
from bounceback.llm.frames import materialize
from bounceback.session import run_concurrently
from tests.llm.corpora import utf8
from tests.llm.test_passages import reference_spans
from tests.llm.test_similarity import brute_force_clusters


@pytest.fixture(scope="module")
def stages(spark, corpus) -> dict[str, tuple[list[dict], list[dict]]]:
    """Run the pipeline and return each stage's input and output rows, keyed by stage name."""
    docs_df = jobs.read_documents(spark, corpus)
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        input_df = docs_df
        docs_df = materialize(stage(spark, docs_df, corpus))
        results[name] = input_df.toArrow().to_pylist(), docs_df.toArrow().to_pylist()
        assert name == "packing" or docs_df.dtypes == input_df.dtypes
    return results


def test_language_stage_keeps_prose_and_drops_non_alphabetic_and_foreign_text(stages):
    before, after = stages["language_id"]
    assert all(row in after for row in before if row["lang"])
    assert not {None, "", "12 + 34 = 46 ***", "漢字かな交じり文" * 4} & {
        row["text"] for row in after
    }


def test_deduplication_keeps_one_document_per_cluster(stages):
    before, after = stages["near_duplicates"]
    assert Counter(row["doc_id"] for row in after) == Counter(
        {cluster for _, _, cluster in brute_force_clusters(before)}
    )
    assert len(after) < len(before) and all(row in before for row in after)


def test_repeated_passages_are_removed_and_clean_documents_are_unchanged(stages):
    before, after = stages["repeated_passages"]
    spans = reference_spans(list(map(utf8, before)), 200)
    assert any(spans) and not any(reference_spans(list(map(utf8, after)), 200))
    assert all(
        row in after
        for row, doc_spans in zip(before, spans, strict=True)
        if not doc_spans
    )
    assert all(row["n_chars"] == len(row["text"]) > 0 for row in after)


def test_source_mix_upsamples_documents_and_every_copy_is_packed(stages):
    before, mixed = stages["source_mix"]
    copy_counts = Counter(row["doc_id"] for row in mixed)
    assert max(copy_counts.values()) == 2 and all(row in before for row in mixed)
    assert (
        Counter(row["doc_id"] for row in stages["packing"][1] if row["piece"] == 0)
        == copy_counts
    )


def test_all_jobs_return_no_rows_for_empty_corpus(spark, no_corpus):
    all_jobs = [
        corpus_pipeline.run,
        jobs.predicted_languages,
        jobs.balanced_shards,
        jobs.near_duplicates,
        jobs.token_lengths,
        jobs.repeated_passages,
        jobs.source_mix,
        jobs.quality_verdicts,
        jobs.document_scores,
        jobs.packed_pieces,
    ]
    assert not any(
        run_concurrently(
            spark, lambda job: job(spark.newSession(), no_corpus).collect(), all_jobs
        ).values()
    )
