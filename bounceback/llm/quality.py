"""Document-level quality rules and host-level filtering.

If most of a host's documents fail the rules, those that pass are probably low quality too. Host failure rates are
shrunk towards the corpus mean by a beta prior fitted to all hosts, so a few bad documents don't block a small host.
"""

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    expr,
    size,
    when,
)

from bounceback.llm.arrays import list_sums, list_parent_indices, concat_ranges, mix64
from bounceback.llm.frames import materialize
from bounceback.llm.texts import Texts, Words, map_texts
from bounceback.operators.joins import broadcast_if_small

SIGNALS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8

# A document that fails a base rule is rejected. Host rules only count towards its host's failure rate.
BASE_RULES = {
    "too_short": "n_words < 20",
    "repetitive": "100 * n_repeat_words > 30 * n_words",
}
HOST_RULES = {
    "many_symbols": "10 * n_symbols > n_words",
    "odd_word_length": "word_chars NOT BETWEEN 3 * n_words AND 10 * n_words",
}

# The lower bound is the weight of a uniform prior; the upper bound keeps the weight finite when host rates don't vary.
_PRIOR_WEIGHT_BOUNDS = (2.0, 1e6)


def _count_duplicate_lines(text: bytes) -> int:
    lines = list(filter(bytes.strip, text.split(b"\n")))
    return len(lines) - len(set(lines))


def _count_repeated_words(words: Words) -> np.ndarray:
    window_counts = np.maximum(words.counts - REPEAT_WINDOW + 1, 0)
    salted_hashes = (
        words.window_hashes(REPEAT_WINDOW, window_counts)
        + mix64(np.arange(len(window_counts)))[list_parent_indices(window_counts)]
    )
    repeat_starts = concat_ranges(words.offsets[:-1], window_counts)[
        pd.Index(salted_hashes).duplicated(keep=False)
    ]
    is_repeated = np.zeros(words.offsets[-1], bool)
    for offset in range(REPEAT_WINDOW):
        is_repeated[repeat_starts + offset] = True
    return list_sums(is_repeated, words.offsets)


def _compute_signals(texts: Texts) -> pa.Array:
    words = Words(texts)
    is_char_start = texts.data & 0xC0 != 0x80
    columns = [
        words.counts,
        list_sums(words.inside & is_char_start, texts.offsets),
        [len(text) - len(text.translate(None, SYMBOLS)) for text in texts],
        list(map(_count_duplicate_lines, texts)),
        _count_repeated_words(words),
    ]
    return pa.StructArray.from_arrays(
        [pa.array(column, pa.int64()) for column in columns], SIGNALS
    )


def check_rules(documents_df: DataFrame, host: Column) -> DataFrame:
    """Return each document's ``doc_id``, ``host``, quality signals, ``failed_rules`` names and ``base_failed`` flag.

    The signals count words, code points in words, symbols, non-blank lines that duplicate an earlier line, and words
    covered by an 8-gram that occurs more than once in the text. All signals are zero for null text.
    """
    signals = map_texts(
        _compute_signals, ", ".join(f"{name} long" for name in SIGNALS)
    ).alias("signals")
    signals_df = documents_df.select(
        "doc_id", host.cast("string").alias("host"), signals
    )
    failures = (
        when(expr(rule), name) for name, rule in (BASE_RULES | HOST_RULES).items()
    )
    result_columns = {
        "failed_rules": array_compact(array(*failures)),
        "base_failed": expr(" OR ".join(BASE_RULES.values())),
    }
    return signals_df.select("doc_id", "host", "signals.*").withColumns(result_columns)


def fit_beta_prior(hosts_df: DataFrame) -> tuple[float, float]:
    """Fit a beta prior to the host failure rates and return its mean and weight (a pseudo-count of documents).

    Uses the method of moments for groups of unequal size (Kleinman 1973). The less overdispersed the host rates are,
    the greater the weight.
    """
    num_hosts, documents, failures, squared_documents, squared_failures = (
        hosts_df.selectExpr(
            "count(*)",
            "sum(documents)",
            "sum(failures)",
            "sum(pow(documents, 2))",
            "sum(pow(failures, 2) / documents)",
        ).first()
    )
    min_weight, max_weight = _PRIOR_WEIGHT_BOUNDS
    mean = failures / documents if num_hosts else 0.0
    if num_hosts < 2 or num_hosts == documents or mean in (0, 1):
        return mean, max_weight
    chi_squared = (squared_failures - failures * mean) / (mean * (1 - mean))
    correlation = (chi_squared - (num_hosts - 1)) / (
        documents - squared_documents / documents - (num_hosts - 1)
    )
    return mean, (
        min(max(1 / correlation - 1, min_weight), max_weight)
        if correlation > 0
        else max_weight
    )


def evaluate_hosts(checked_df: DataFrame, max_rate: float = 0.5) -> DataFrame:
    """Aggregate by ``host``: ``documents``, ``failures`` (any rule), smoothed ``host_rate`` and ``host_blocked``."""
    counts = count("*").alias("documents"), count_if(size("failed_rules") > 0).alias(
        "failures"
    )
    hosts_df = materialize(
        checked_df.where("host IS NOT NULL").groupBy("host").agg(*counts)
    )
    mean, weight = fit_beta_prior(hosts_df)
    rate = (col("failures") + mean * weight) / (col("documents") + weight)
    return hosts_df.withColumns({"host_rate": rate, "host_blocked": rate > max_rate})


def evaluate_documents(
    documents_df: DataFrame, host: Column, max_rate: float = 0.5
) -> DataFrame:
    """Return the ``check_rules`` output plus ``host_rate`` and ``kept`` (base rules pass and the host isn't blocked).

    ``host`` is any column expression, such as a URL's domain. A host is blocked when its rate is strictly greater than
    ``max_rate``. Rows with a null host get a null rate and are evaluated on the base rules only. Null and empty texts
    fail ``too_short``. Duplicate rows are counted and evaluated separately, empty input yields empty output, and other
    columns are ignored.
    """
    checked_df = materialize(check_rules(documents_df, host))
    hosts_df = materialize(
        evaluate_hosts(checked_df, max_rate).select("host", "host_rate", "host_blocked")
    )
    joined_df = checked_df.join(broadcast_if_small(hosts_df), "host", "left")
    return joined_df.selectExpr(
        *checked_df.columns,
        "host_rate",
        "NOT base_failed AND host_blocked IS NOT TRUE AS kept",
    )
