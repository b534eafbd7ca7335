"""Test the sampler against exact enumeration, and scores against raw counts and a sequential Gibbs sampler."""

import random
import zlib
from collections import Counter, defaultdict
from itertools import pairwise
from math import log10

import numpy as np
import pytest

from bounceback.llm import jobs, perplexity, seating
from bounceback.llm.pitman_yor import CONTEXT_PRIOR, Prior, train_model
from tests.llm.corpora import make_documents_df, utf8
from tests.support import assert_same_rows

END_TOKEN = None


def test_sampled_table_counts_match_exact_distribution():
    weights = {(1,): 1.0}
    for _ in range(5):
        next_weights = defaultdict(float)
        for sizes, weight in weights.items():
            next_weights[(*sizes, 1)] += weight * 1.3
            for table, size in enumerate(sizes):
                next_weights[
                    (*sizes[:table], size + 1, *sizes[table + 1 :])
                ] += weight * (size - 0.4)
        weights = next_weights
    expected = np.bincount(list(map(len, weights)), list(weights.values()))
    samples = seating.sample_table_counts(
        np.random.default_rng(0), np.full(100_000, 6), np.full(100_000, 1.3), 0.4
    )
    np.testing.assert_allclose(
        np.bincount(samples) / len(samples), expected / expected.sum(), atol=0.005
    )


@pytest.mark.parametrize("weight", [0.01, 1.0, 40.0, 300.0, 1e5])
@pytest.mark.parametrize("discount", [0.3, 0.9])
def test_asymptotic_sampler_approximates_exact_mean_for_large_counts(
    monkeypatch, weight, discount
):
    sampler_args = (
        np.random.default_rng(0),
        np.full(30_000, 300),
        np.full(30_000, weight),
        discount,
    )
    asymptotic = seating.sample_table_counts(*sampler_args)
    monkeypatch.setattr(seating, "EXACT_CUSTOMERS", 300)
    assert asymptotic.mean() == pytest.approx(
        seating.sample_table_counts(*sampler_args).mean(), rel=0.03, abs=0.2
    )


def test_token_counts_and_baseline_scores_match_reference_on_edge_cases(
    spark, corpus, corpus_rows
):
    tokenized_docs = [[*utf8(row).lower().split(), END_TOKEN] for row in corpus_rows]
    holdout_mask = [
        row["doc_id"] is not None and zlib.crc32(b"%d" % row["doc_id"]) % 10 == 0
        for row in corpus_rows
    ]
    counts = Counter(
        token
        for doc, held_out in zip(tokenized_docs, holdout_mask, strict=True)
        if not held_out
        for token in doc
    )
    total, expected = counts.total(), []
    for row, doc, held_out in zip(
        corpus_rows, tokenized_docs, holdout_mask, strict=True
    ):
        base_score = sum(
            log10((counts[token] + 0.1) / (total + 0.1 * (len(counts) + 1)))
            for token in doc
        )
        expected.append(
            (
                row["doc_id"],
                held_out,
                len(doc),
                sum(token in counts for token in doc),
                total,
                base_score,
            )
        )
    actual = jobs.document_scores(spark, corpus).collect()
    assert_same_rows([row[:6] for row in actual], expected)
    assert all(-np.inf < row.score < 0 for row in actual)

    # For any table assignment, a training bigram retains at least (1 - discount) of its count.
    training = [
        (row["doc_id"], doc)
        for row, doc, held_out in zip(
            corpus_rows, tokenized_docs, holdout_mask, strict=True
        )
        if not held_out
    ]
    bigram_counts = Counter(
        pair for _, doc in training for pair in pairwise([END_TOKEN, *doc])
    )
    scores, (discount, strength) = {
        row.doc_id: row.score for row in actual
    }, CONTEXT_PRIOR
    for doc_id, doc in training:
        min_probs = [
            (1 - discount) * bigram_counts[pair] / (strength + counts[pair[0]])
            for pair in pairwise([END_TOKEN, *doc])
        ]
        assert scores[doc_id] > sum(map(log10, min_probs))


class ReferenceRestaurantProcess:
    """Reference Chinese restaurant process that tracks the size of every table."""

    def __init__(self, prior, parent, rng):
        self.prior = prior
        self.parent = parent
        self.rng = rng
        self.tables = defaultdict(list)

    def _weights(self, word):
        parent_prob = (
            self.parent.chance(word)
            if isinstance(self.parent, ReferenceRestaurantProcess)
            else self.parent
        )
        new_table_weight = self.prior.strength + self.prior.discount * sum(
            map(len, self.tables.values())
        )
        return [
            *(size - self.prior.discount for size in self.tables[word]),
            new_table_weight * parent_prob,
        ]

    def chance(self, word):
        return sum(self._weights(word)) / (
            self.prior.strength + sum(map(sum, self.tables.values()))
        )

    def move(self, word, delta):
        weights = self._weights(word) if delta > 0 else self.tables[word]
        (table,) = self.rng.choices(range(len(weights)), weights)
        sizes = [*self.tables[word], 0]
        sizes[table] += delta
        self.tables[word] = list(filter(None, sizes))
        if sizes[table] == max(delta, 0) and isinstance(
            self.parent, ReferenceRestaurantProcess
        ):
            self.parent.move(word, delta)


def test_scores_match_sequential_gibbs_sampler(spark, monkeypatch):
    rng = random.Random(0)
    prior = Prior(0.5, 2.0)
    vocabulary = "abcdefgh"
    train_texts = [
        " ".join(rng.choices(["a b", "c d e", "b", "f g", "h", "e a"], k=4))
        for _ in range(40)
    ]
    eval_texts = ["a b c d e", "b a e d c", "h h h", "unknown a b", ""]

    def get_bigrams(text):
        return list(pairwise([END_TOKEN, *text.split(), END_TOKEN]))

    parent = ReferenceRestaurantProcess(prior, 1 / (len(vocabulary) + 2), rng)
    restaurants = defaultdict(lambda: ReferenceRestaurantProcess(prior, parent, rng))
    probabilities = defaultdict(list)
    for sweep in range(60):
        for context, word in (
            pair for text in train_texts for pair in get_bigrams(text)
        ):
            for delta in [-1, 1] if sweep else [1]:
                restaurants[context].move(word, delta)
        for context, word in {
            pair for text in eval_texts for pair in get_bigrams(text)
        }:
            probabilities[context, word].append(restaurants[context].chance(word))
    expected = [
        sum(log10(np.mean(probabilities[pair][10:])) for pair in get_bigrams(text))
        for text in eval_texts
    ]

    model = train_model(
        make_documents_df(spark, train_texts), prior, prior, burn_in=2, samples=4
    )
    actual = (
        perplexity.score_documents(make_documents_df(spark, eval_texts), model, waves=1)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.score for row in actual] == pytest.approx(expected, rel=0.06)
    assert actual[0].score > actual[0].base_score == pytest.approx(actual[1].base_score)

    monkeypatch.setattr(perplexity, "bucket_count", lambda *_: model.buckets + 1)
    assert_same_rows(
        perplexity.score_documents(
            make_documents_df(spark, eval_texts), model, waves=2
        ),
        actual,
    )


def test_model_trained_on_empty_corpus_treats_all_tokens_as_unknown(spark):
    model = train_model(make_documents_df(spark, []), burn_in=0, samples=1)
    scores_df = perplexity.score_documents(
        make_documents_df(spark, ["a b"]), model, waves=1
    )
    assert_same_rows(scores_df, [(0, 3, 0, 0.0, 0.0, 1.0)])


def test_sampling_and_scoring_task_counts_depend_on_data_size_not_shuffle_partitions(
    spark,
):
    session = spark.newSession()
    sc = spark.sparkContext
    num_partitions = 10 * sc.defaultParallelism + 1
    session.conf.set("spark.sql.shuffle.partitions", num_partitions)
    docs_df = make_documents_df(session, ["a b a b", "b c"])
    tracker = sc.statusTracker()
    existing_job_ids = set(tracker.getJobIdsForGroup())
    scores_df = perplexity.score_documents(
        docs_df, train_model(docs_df, burn_in=1, samples=1), waves=2
    )
    assert_same_rows(scores_df.select("doc_id", "n_known"), [(0, 5), (1, 3)])
    new_job_ids = set(tracker.getJobIdsForGroup()) - existing_job_ids
    stages = [
        tracker.getStageInfo(stage_id)
        for job_id in new_job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    ]
    all_partition_stages = [
        stage for stage in stages if stage and stage.numCompletedTasks >= num_partitions
    ]
    assert (
        len(all_partition_stages) == 2
    ), "only the two counting passes use every partition"
