"""Test quality signals against a pure Python reference, and host-level filtering."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from bounceback.llm import jobs, quality
from tests.llm.corpora import make_documents_df, generate_text
from tests.support import assert_same_rows, make_df

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def reference_signals(text: str) -> tuple:
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[pos : pos + 8]) for pos in range(len(words) - 7)]
    counts = Counter(ngrams)
    num_repeated_words = len(
        {
            pos + offset
            for pos, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(8)
        }
    )
    num_symbols = len(re.findall("[#*$%&|<>]", text))
    failed = len(words) < 20 or 100 * num_repeated_words > 30 * len(words)
    return (
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated_words,
        failed,
    )


def test_quality_signals_match_reference_on_edge_cases(spark, corpus, corpus_rows):
    expected = [
        (row["doc_id"], *reference_signals(row["text"] or "")) for row in corpus_rows
    ]
    actual = [row[:8] for row in jobs.quality_verdicts(spark, corpus).collect()]
    assert_same_rows(actual, [(*row, not row[-1]) for row in expected])


def test_base_rules_at_threshold_boundaries(spark):
    def make_words(start, count):
        return " ".join(f"w{i}" for i in range(start, start + count))

    repeated = f"{make_words(0, 9)} {make_words(0, 9)}"
    texts = [
        make_words(0, 19),
        make_words(0, 20),
        f"{repeated} {make_words(100, 42)}",
        f"{repeated} {make_words(100, 41)}",
    ]
    actual = (
        quality.check_rules(make_documents_df(spark, texts), col("source"))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.base_failed for row in actual] == [True, False, False, True]


def test_host_filter_drops_large_low_quality_host_but_not_small_one(spark):
    rng = random.Random(0)
    hosts = {"spam": (5, 45), "small": (1, 2), None: (1, 30)} | {
        f"good{i}": (28, 2) for i in range(40)
    }
    rows = [
        {"source": host, "text": text}
        for host, (num_good, num_bad) in hosts.items()
        for text in [
            *(generate_text(rng, 40) for _ in range(num_good)),
            *["buy $$$ now"] * num_bad,
        ]
    ]
    results = quality.evaluate_documents(
        make_documents_df(spark, rows), col("source")
    ).collect()
    retained_counts = Counter(row.host for row in results if row.kept)
    assert retained_counts == {
        host: num_good for host, (num_good, _) in hosts.items() if host != "spam"
    }


def test_fit_beta_prior_recovers_true_parameters(spark):
    rng = np.random.default_rng(0)
    sizes = rng.integers(1, 200, 5000)
    counts = zip(
        sizes.tolist(), rng.binomial(sizes, rng.beta(2, 8, 5000)).tolist(), strict=True
    )
    assert quality.fit_beta_prior(
        make_df(spark, "documents long, failures long", counts)
    ) == pytest.approx((0.2, 10), rel=0.1)
