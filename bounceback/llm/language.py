"""Compression-based language identification: predict the language whose model encodes a text in the fewest bits.

The models use prediction by partial matching (PPM), with escape method C and exclusion (Cleary and Witten 1984,
Moffat 1990). A byte is coded in the longest context in which it was seen for that language, after an escape from each
longer one. The statistics are frozen after training, so every text is scored independently against the same models.

An n-gram is a byte plus its preceding context. It is packed into an integer: the top byte holds the context length, and
the low bytes hold the n-gram, oldest byte first. Dropping the oldest byte gives its parent in the context tree.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    lit,
    pmod,
    when,
    xxhash64,
)

from bounceback.llm.arrays import (
    LOW_BYTE_MASKS,
    uint64_windows,
    list_sums,
    lengths_to_offsets,
    list_parent_indices,
    concat_ranges,
)
from bounceback.llm.frames import nest_columns, unnest_columns
from bounceback.llm.texts import Texts, text_bytes
from bounceback.operators.joins import broadcast_if_small

UNDETERMINED = "und"
MAX_ORDER = 6

_ORDER_SHIFT = 56
_RAW_BITS = 8
_BYTES_PER_BATCH = 1 << 15

# Sparse (CSR) matrix of bit costs by key and language: distinct keys, row offsets, language indices and values.
_SparseBits = tuple[pd.Index, np.ndarray, np.ndarray, np.ndarray]


class LanguageModels(NamedTuple):
    """The context trees of all languages, merged so that a single lookup covers every language.

    ``codes`` holds the code length of each n-gram's last byte and ``escapes`` the escape cost of each context, only for
    the languages in which it was seen. ``code_bits`` caches the full code lengths, including escapes, of the most
    frequent ``grams``. It has one column per language and a final row of zeros for all other n-grams.
    """

    languages: list[str]
    order: int
    codes: _SparseBits
    escapes: _SparseBits
    grams: pd.Index
    code_bits: np.ndarray


def _ngram_context(ngrams: np.ndarray) -> np.ndarray:
    return ngrams & ~LOW_BYTE_MASKS[7] | (ngrams & LOW_BYTE_MASKS[7]) >> 8


def _backoff_ngram(ngrams: np.ndarray) -> np.ndarray:
    orders = ngrams >> _ORDER_SHIFT
    return orders - 1 << _ORDER_SHIFT | ngrams & LOW_BYTE_MASKS[orders]


def _iter_longest_ngrams(
    texts: Texts, order: int
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """For each batch of bytes, yield the slice of texts it spans, their offsets in it, and each byte's longest n-gram."""
    for start in range(0, len(texts.data), _BYTES_PER_BATCH):
        end = min(start + _BYTES_PER_BATCH, len(texts.data))
        first = np.searchsorted(texts.offsets, start, "right") - 1
        last = np.searchsorted(texts.offsets, end)
        offsets = texts.offsets[first : last + 1].clip(start, end)
        orders = np.minimum(
            concat_ranges(offsets[:-1] - texts.offsets[first:last], np.diff(offsets)),
            order,
        )
        history = np.pad(texts.data[max(start - 7, 0) : end], (max(7 - start, 0), 0))
        ngram_bytes = (
            uint64_windows(history, ">")[: end - start] & LOW_BYTE_MASKS[orders + 1]
        )
        yield slice(first, last), offsets - start, orders.view(
            np.uint64
        ) << _ORDER_SHIFT | ngram_bytes


def _count_ngrams(texts: Texts, order: int) -> pd.Series:
    """Count the occurrences of each n-gram, for all orders up to ``order``."""
    longest = np.concatenate(
        [
            np.empty(0, np.uint64),
            *(ngrams for _, _, ngrams in _iter_longest_ngrams(texts, order)),
        ]
    )
    ngrams, counts = np.unique(longest, return_counts=True)
    levels = [pd.Series(counts, ngrams)]
    for _ in range(order):
        has_context = ngrams >> _ORDER_SHIFT > 0
        ngrams, counts = _backoff_ngram(ngrams[has_context]), counts[has_context]
        levels.append(pd.Series(counts, ngrams))
    return pd.concat(levels).groupby(level=0).sum()


def _build_context_tree(counts_pdf: pd.DataFrame) -> tuple[pd.Series, pd.Series]:
    """Compute each n-gram's code length and each context's escape cost from one language's counts by ``gram``."""
    counts_pdf = counts_pdf.sort_values("gram")
    ngrams = counts_pdf["gram"].to_numpy(np.uint64)
    counts = counts_pdf["count"].to_numpy()
    contexts, starts, context_indices = np.unique(
        _ngram_context(ngrams), return_index=True, return_inverse=True
    )
    offsets = np.append(starts, len(ngrams))
    parent_indices = np.where(
        ngrams >> _ORDER_SHIFT > 0, np.searchsorted(ngrams, _backoff_ngram(ngrams)), -1
    )

    escape_counts = np.diff(offsets)
    totals = list_sums(counts, offsets) + escape_counts
    probs = np.append(counts / totals[context_indices], 0.5**_RAW_BITS)
    # Exclusion: after an escape, bytes seen in the longer context are ruled out and the rest are renormalized.
    remaining_mass = 1 - list_sums(probs[parent_indices], offsets, np.float64)
    escape_bits = np.log2(
        np.where(remaining_mass > 0, totals * remaining_mass / escape_counts, 1)
    )
    return pd.Series(-np.log2(probs[:-1]), ngrams), pd.Series(escape_bits, contexts)


def _merge_language_tables(tables: list[pd.Series]) -> _SparseBits:
    keys = np.concatenate([np.empty(0, np.uint64), *(table.index for table in tables)])
    bits = np.concatenate([np.empty(0), *tables])
    language_indices = list_parent_indices(
        np.array([len(table) for table in tables], np.int64)
    ).astype(np.int32)
    distinct_keys, key_counts = np.unique(keys, return_counts=True)
    sort_order = np.argsort(keys, kind="stable")
    return (
        pd.Index(distinct_keys),
        lengths_to_offsets(key_counts),
        language_indices[sort_order],
        bits[sort_order],
    )


def _apply_sparse_bits(
    bits: np.ndarray, keys: np.ndarray, sparse_bits: _SparseBits
) -> None:
    """Update each key's row of ``bits`` in place, for the languages that have an entry for that key."""
    key_index, offsets, language_indices, values = sparse_bits
    row_indices = key_index.get_indexer(keys)
    lengths = np.where(
        row_indices < 0, 0, offsets[row_indices + 1] - offsets[row_indices]
    )
    entries = concat_ranges(offsets[row_indices], lengths)
    bits[list_parent_indices(lengths), language_indices[entries]] = values[entries]


def _compile_models(
    counts_pdf: pd.DataFrame, order: int, max_cells: int
) -> LanguageModels:
    """Convert counts by ``lang`` and ``gram`` into code lengths."""
    trees = {
        language: _build_context_tree(group)
        for language, group in counts_pdf.groupby("lang")
    }
    codes, escapes = (
        _merge_language_tables([tree[i] for tree in trees.values()]) for i in range(2)
    )
    zeros = np.zeros((1, len(trees)))
    models = LanguageModels(
        list(trees), order, codes, escapes, pd.Index([], np.uint64), zeros
    )
    totals = counts_pdf.groupby("gram")["count"].sum()
    frequent = totals.nlargest(max_cells // max(len(trees), 1)).index.to_numpy(
        np.uint64
    )
    return models._replace(
        grams=pd.Index(frequent),
        code_bits=np.vstack([_ngram_code_lengths(models, frequent), zeros]),
    )


def train_language_models(
    labelled_df: DataFrame,
    order: int = 3,
    sample_rows: int = 2_000,
    max_cells: int = 2_000_000,
) -> LanguageModels:
    """Train one model per ``lang`` on its ``text``, with contexts of up to ``order`` bytes.

    Rows without a language or text are ignored. A language with more than ``sample_rows`` rows is downsampled to about
    that many full texts (at least one), selected by a hash of ``doc_id`` and text. N-grams are never pruned, so only
    the sample size bounds the data collected and broadcast. Up to ``max_cells`` code lengths are precomputed, which
    speeds up scoring without changing the results.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"order must be between 0 and {MAX_ORDER}")
    valid_df = labelled_df.select(
        "doc_id", col("lang").cast("string"), text_bytes().alias("text")
    )
    valid_df = valid_df.where("lang IS NOT NULL AND length(text) > 0")
    row_hash = xxhash64("doc_id", "text")
    lang_stats_df = (
        valid_df.groupBy("lang")
        .agg(count("*").alias("count"), F.min(row_hash).alias("lowest"))
        .persist()
    )
    is_sampled = (pmod(row_hash, col("count")) < sample_rows) | (
        row_hash == col("lowest")
    )
    sample_df = (
        valid_df.join(broadcast_if_small(lang_stats_df), "lang")
        .where(is_sampled)
        .select("lang", "text")
    )

    def count_partition_ngrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for language, row_indices in (
                batch.select(["lang"]).to_pandas().groupby("lang").indices.items()
            ):
                for texts in Texts.of(batch["text"].take(row_indices)).slices():
                    counts = _count_ngrams(texts, order)
                    columns = [
                        pa.repeat(language, len(counts)),
                        counts.index.to_numpy(np.int64),
                        counts.to_numpy(),
                    ]
                    yield pa.record_batch(columns, ["lang", "gram", "count"])

    counts_df = sample_df.mapInArrow(
        count_partition_ngrams, "lang string, gram long, count long"
    )
    counts_df = counts_df.groupBy("lang", "gram").agg(F.sum("count").alias("count"))
    try:
        labels = {row.lang for row in lang_stats_df.collect()}
        models = _compile_models(counts_df.toArrow().to_pandas(), order, max_cells)
    finally:
        lang_stats_df.unpersist()
    if missing := labels.difference(models.languages):
        raise RuntimeError(
            f"nothing was learnt for the labelled languages {sorted(missing)}"
        )
    return models


def _ngram_code_lengths(models: LanguageModels, ngrams: np.ndarray) -> np.ndarray:
    cache_indices = models.grams.get_indexer(ngrams)
    bits = models.code_bits.take(cache_indices, axis=0)
    if len(cache_misses := np.flatnonzero(cache_indices < 0)):
        rare_ngrams, inverse = np.unique(ngrams[cache_misses], return_inverse=True)
        has_context = rare_ngrams >> _ORDER_SHIFT > 0
        rare_bits = np.zeros((len(rare_ngrams), len(models.languages)))
        _apply_sparse_bits(rare_bits, _ngram_context(rare_ngrams), models.escapes)
        rare_bits[has_context] += _ngram_code_lengths(
            models, _backoff_ngram(rare_ngrams[has_context])
        )
        rare_bits[~has_context] += _RAW_BITS
        _apply_sparse_bits(rare_bits, rare_ngrams, models.codes)
        bits[cache_misses] = rare_bits[inverse]
    return bits


def code_lengths(models: LanguageModels, texts: Texts) -> np.ndarray:
    """Return the total code length, in bits, of each text under each language's model."""
    bits = np.zeros((len(texts), len(models.languages)))
    for text_slice, offsets, ngrams in _iter_longest_ngrams(texts, models.order):
        bits[text_slice] += list_sums(
            _ngram_code_lengths(models, ngrams), offsets, np.float64
        )
    return bits


def _has_letter() -> Column:
    return coalesce(col("text").rlike(r"\p{L}"), lit(False))


def _predict_languages(docs_df: DataFrame, models: LanguageModels) -> DataFrame:
    broadcast_models = docs_df.sparkSession.sparkContext.broadcast(tuple(models))

    def predict(column: pa.Array) -> pa.Array:
        local_models = LanguageModels(*broadcast_models.value)
        texts = Texts.of(column)
        sizes = np.diff(texts.offsets)
        is_scorable = (sizes > 0) & bool(local_models.languages)
        bits = np.column_stack(
            [code_lengths(local_models, texts), np.where(is_scorable, np.inf, -1)]
        )
        min_bits = bits.min(axis=1)
        candidate_bits = np.column_stack([bits, _RAW_BITS * sizes])
        scores = (
            np.exp2(-np.logaddexp2.reduce(min_bits[:, None] - candidate_bits, axis=1))
            * is_scorable
        )
        labels = pa.array([*local_models.languages, UNDETERMINED]).take(
            bits.argmin(axis=1)
        )
        bits_per_byte = pa.array(min_bits / np.maximum(sizes, 1), mask=~is_scorable)
        return pa.StructArray.from_arrays(
            [labels, scores, bits_per_byte], ["lang_pred", "score", "bits_per_byte"]
        )

    predict_udf = arrow_udf(
        predict, "lang_pred string, score double, bits_per_byte double"
    ).asNondeterministic()
    return nest_columns(
        docs_df, best=predict_udf(when(_has_letter(), text_bytes()))
    ).select("row", "best.*")


def identify_languages(docs_df: DataFrame, models: LanguageModels) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``bits_per_byte`` to each row, based only on its full ``text``.

    The score is the predicted language's probability, normalized over all languages and an uncompressed baseline, so it
    is near 0 for a script unseen in training. Ties go to the language that sorts first. Texts that are null or have no
    letters get ``und`` with score 0, as do all texts if no languages were trained. Duplicate rows get the same
    prediction, and existing columns with these three names are replaced.
    """
    return unnest_columns(
        _predict_languages(docs_df, models), "lang_pred", "score", "bits_per_byte"
    )


def filter_by_language_score(
    docs_df: DataFrame, models: LanguageModels, min_score: float = 0.5
) -> DataFrame:
    """Keep the rows whose language is identified with a score of at least ``min_score``, leaving columns unchanged.

    If no languages were trained, texts can't be scored, so only those without letters are dropped.
    """
    if not models.languages:
        return docs_df.where(_has_letter())
    is_identified = col("bits_per_byte").isNotNull() & (col("score") >= min_score)
    return unnest_columns(_predict_languages(docs_df, models).where(is_identified))
