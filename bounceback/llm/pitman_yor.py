"""Train a hierarchical Pitman-Yor bigram language model (Teh 2006) on a full corpus.

In Chinese restaurant process terms, each context word has a restaurant whose customers are the words that follow it.
Each table sends one customer to a shared parent restaurant with a uniform base distribution. A Gibbs sweep resamples
the context restaurants given the parent's predictive probabilities, then the parent given their table counts (see
``seating``). As usual in distributed Gibbs sampling, the parent is held fixed while its children are resampled.

Bigrams and words are bucketed by their own hashes, so even the most frequent word's restaurant is spread over all
tasks, and the two levels exchange only one aggregate per word and bucket. A singleton bigram always has one table, so a
sweep reads only repeated bigrams and counts how many of their customers joined an existing table.
"""

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from bounceback.llm.arrays import (
    GOLDEN_GAMMA,
    distinct_hashes,
    lengths_to_offsets,
    run_start_mask,
    mix64,
    sort_hashes,
)
from bounceback.llm.frames import materialize, materialize_with_cleanup
from bounceback.llm.parcels import (
    BLOCK_BYTES,
    RECORDS_PER_BUCKET,
    PARCEL_SCHEMA,
    bucket_count,
    hash_to_bucket,
    pack_parcels,
    apply_per_bucket,
    cogroup_per_bucket,
    pack_responses,
    task_count,
    unpack_parcels,
)
from bounceback.llm.seating import sample_table_counts, sample_table_weights
from bounceback.llm.texts import (
    BYTES_PER_WORD,
    WORDS_PER_BATCH,
    Texts,
    Words,
    text_bytes,
    total_bytes,
)

# The top bit is set in word keys and clear in bigram keys, so bigrams fill the lower half of an even number of buckets.
# The top bit alone is the key of the boundary token, which ends a text and is the context of its first word.
BOUNDARY_KEY = np.uint64(1 << 63)

_PAIR_DTYPE = np.dtype((np.uint64, 2))
_JOINERS_DTYPE = np.dtype((np.int64, 2))
_WEIGHTS_DTYPE = np.dtype((np.float32, 2))
_PARCEL_WITH_TOTALS_SCHEMA = f"{PARCEL_SCHEMA}, customers long, tables long"

# In the counts table, ``sender`` holds the record type. The table is partitioned by it so each type can be read alone.
_WORDS, _REPEATED, _SEEN_ONCE = range(3)

# Counting shuffles more bytes than the input text, so it is split into passes that each cover a subset of the keys.
_COUNTING_PASSES = 2


class Prior(NamedTuple):
    """Hyperparameters for one level of the hierarchy: a discount between 0 and 1, and a positive strength."""

    discount: float
    strength: float


CONTEXT_PRIOR = Prior(discount=0.9, strength=100.0)
PARENT_PRIOR = Prior(discount=0.6, strength=10.0)


class ParentRestaurant(NamedTuple):
    """The shared parent restaurant's customer total, table total and vocabulary size in one Gibbs sample."""

    prior: Prior
    customers: int
    tables: int
    vocabulary: int

    def probability(self, discounted_counts: np.ndarray) -> np.ndarray:
        """Return predictive probabilities from discounted counts. All out-of-vocabulary words count as one word."""
        base_mass = (self.prior.strength + self.prior.discount * self.tables) / (
            self.vocabulary + 1
        )
        return (discounted_counts.astype(float) + base_mass) / (
            self.prior.strength + self.customers
        )


class PitmanYorModel(NamedTuple):
    """A model trained on ``tokens`` tokens, with one entry in ``parents`` per Gibbs sample.

    ``table`` holds key-sorted parcels across ``buckets`` buckets. A bigram's value is its customer count minus its
    mean discount; a word's value is a ``word_record_dtype`` record.
    """

    table: DataFrame
    buckets: int
    prior: Prior
    parents: list[ParentRestaurant]
    tokens: int


def word_record_dtype(samples: int) -> np.dtype:
    """Return the dtype for a word's count and, per sample, its context table count and discounted parent count."""
    return np.dtype(
        [
            ("count", np.int64),
            ("tables", np.float32, (samples,)),
            ("seated", np.float32, (samples,)),
        ]
    )


def token_keys(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened keys of each text's lowercased words and end token, and the per-text offsets."""
    keys, counts = [], []
    for chunk in texts.slices():
        words = Words(chunk.lowered())
        keys.append(
            np.insert(words.hashes() | BOUNDARY_KEY, words.offsets[1:], BOUNDARY_KEY)
        )
        counts.append(words.counts + 1)
    return np.concatenate(keys), lengths_to_offsets(np.concatenate(counts))


def bigram_keys(contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Hash each (context, word) pair to a bigram key."""
    keys = np.empty(len(words), np.uint64)
    for start in range(0, len(keys), WORDS_PER_BATCH):
        batch = slice(start, start + WORDS_PER_BATCH)
        keys[batch] = mix64(contexts[batch] * GOLDEN_GAMMA + words[batch]) >> 1
    return keys


def _group_indices_by_key(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort the keys, and the offsets of each group of equal keys."""
    sorted_keys, sort_indices = sort_hashes(keys)
    return sort_indices, np.flatnonzero(np.append(run_start_mask(sorted_keys), True))


def _sum_by_key(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a representative index and the total count for each distinct key, in key order."""
    sort_indices, offsets = _group_indices_by_key(keys)
    return sort_indices[offsets[:-1]], np.diff(
        lengths_to_offsets(counts[sort_indices])[offsets]
    )


def _pack_local_parcel(
    bucket: int, label: int, keys: np.ndarray | None, values: np.ndarray
) -> pa.Table:
    """Pack a parcel that stays in the current bucket."""
    return pack_parcels(np.full(len(values), bucket, np.int32), label, keys, values)


def _with_totals(
    parcels: list[pa.Table], customers: int = 0, tables: int = 0
) -> pa.Table:
    combined = pa.concat_tables(parcels)
    is_first = (np.arange(len(combined)) == 0).astype(np.int64)
    return combined.append_column("customers", [is_first * customers]).append_column(
        "tables", [is_first * tables]
    )


def _count_words_and_bigrams(
    texts_df: DataFrame, num_buckets: int, pass_index: int, discount: float
) -> DataFrame:
    """Count the words and bigrams assigned to one pass. The totals columns hold the token and distinct word counts.

    Most bigrams are singletons, which get their final values here and are never shuffled again.
    """
    in_pass = (
        np.arange(num_buckets)
        // (num_buckets // 2 // _COUNTING_PASSES)
        % _COUNTING_PASSES
        == pass_index
    )

    def compute_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in Texts.of(batch["text"]).slices(2 * BLOCK_BYTES):
                words, _ = token_keys(chunk)
                bigrams = np.roll(words, 1), words
                for keys, fields in (
                    (bigram_keys(*bigrams), bigrams),
                    (words, [words]),
                ):
                    bucket_ids = hash_to_bucket(keys, num_buckets)
                    selected = np.flatnonzero(in_pass[bucket_ids])
                    sort_indices, offsets = _group_indices_by_key(keys[selected])
                    indices = selected[sort_indices[offsets[:-1]]]
                    records = np.column_stack([field[indices] for field in fields])
                    yield from pack_parcels(
                        bucket_ids[indices],
                        0,
                        records,
                        np.diff(offsets).astype(np.uint32),
                    ).to_batches()

    def merge_counts(bucket: int, parcels: pa.Table) -> pa.Table:
        if bucket >= num_buckets // 2:
            words = unpack_parcels(parcels, "keys", np.uint64)
            indices, counts = _sum_by_key(
                words, unpack_parcels(parcels, "values", np.uint32)
            )
            return _with_totals(
                [_pack_local_parcel(bucket, _WORDS, words[indices], counts)],
                counts.sum(),
                len(counts),
            )
        bigrams = unpack_parcels(parcels, "keys", _PAIR_DTYPE)
        keys = bigram_keys(*bigrams.T)
        indices, counts = _sum_by_key(
            keys, unpack_parcels(parcels, "values", np.uint32)
        )
        singletons = np.flatnonzero(counts == 1)
        repeated = np.flatnonzero(counts > 1)
        repeated_parcel = _pack_local_parcel(
            bucket, _REPEATED, bigrams.take(indices[repeated], axis=0), counts[repeated]
        )
        singleton_values = np.full(len(singletons), 1 - discount, np.float32)
        return _with_totals(
            [
                repeated_parcel,
                _pack_local_parcel(
                    bucket, _SEEN_ONCE, keys[indices[singletons]], singleton_values
                ),
            ]
        )

    return materialize(
        apply_per_bucket(
            texts_df.mapInArrow(compute_partial_counts, PARCEL_SCHEMA),
            merge_counts,
            _PARCEL_WITH_TOTALS_SCHEMA,
        ),
        partition_by=["sender"],
    )


class _SweepContext(NamedTuple):
    """State shared by all tasks in a sweep. RNGs are seeded by bucket, not attempt, so retries are deterministic."""

    number: int
    seed: int
    buckets: int
    prior: Prior
    parent: ParentRestaurant

    def random(self, bucket: int) -> np.random.Generator:
        return np.random.default_rng([self.seed, self.number, bucket])


def _resample_context_tables(
    bigrams_df: DataFrame, weights_df: DataFrame, sweep: _SweepContext
) -> DataFrame:
    """Sample the table count of each repeated bigram.

    Also emit, for each word as context and as next word, the number of customers that joined an existing table.
    """

    def resample_bucket(
        bucket: int, count_parcels: pa.Table, weight_parcels: pa.Table
    ) -> pa.Table:
        customers = unpack_parcels(count_parcels, "values", np.int64)
        words, word_indices = distinct_hashes(
            unpack_parcels(count_parcels, "keys", np.uint64)
        )
        word_indices = word_indices.reshape(-1, 2)
        if sweep.number:
            new_table_weights, discounted_counts = unpack_parcels(
                weight_parcels, "values", _WEIGHTS_DTYPE
            ).T
            weight = new_table_weights[word_indices[:, 0]] * sweep.parent.probability(
                discounted_counts[word_indices[:, 1]]
            )
            tables = sample_table_counts(
                sweep.random(bucket), customers, weight, sweep.prior.discount
            )
        else:
            tables = np.ceil(customers**sweep.prior.discount).astype(np.int64)
        joiner_counts = np.column_stack(
            [
                np.bincount(column, customers - tables, len(words))
                for column in word_indices.T
            ]
        )
        joiner_parcels = pack_parcels(
            hash_to_bucket(words, sweep.buckets),
            bucket,
            words,
            joiner_counts.astype(np.int64),
        )
        return pa.concat_tables(
            [joiner_parcels, _pack_local_parcel(bucket, sweep.number, None, tables)]
        )

    num_tasks = task_count(bigrams_df.sparkSession, sweep.buckets // 2)
    return materialize(
        cogroup_per_bucket(
            bigrams_df, weights_df, resample_bucket, PARCEL_SCHEMA, num_tasks
        )
    )


def _resample_parent_tables(
    words_df: DataFrame, joiners_df: DataFrame, sweep: _SweepContext
) -> DataFrame:
    """Resample the parent given the context table counts, and emit each word's two weights for the next sweep."""
    parent = sweep.parent
    discount = sweep.parent.prior.discount
    weight = sample_table_weights(
        sweep.random(sweep.buckets), parent.tables, *parent.prior
    ) / (parent.vocabulary + 1)

    def resample_bucket(
        bucket: int, count_parcels: pa.Table, joiner_parcels: pa.Table
    ) -> pa.Table:
        rng = sweep.random(bucket)
        counts = unpack_parcels(count_parcels, "values", np.int64)
        indices = np.searchsorted(
            unpack_parcels(count_parcels, "keys", np.uint64),
            unpack_parcels(joiner_parcels, "keys", np.uint64),
        )
        # Every token has one successor, so a word's count is also the number of customers in its own restaurant.
        joiner_counts = (
            np.bincount(indices, column, len(counts)).astype(np.int64)
            for column in unpack_parcels(joiner_parcels, "values", _JOINERS_DTYPE).T
        )
        context_tables, customers = (counts - column for column in joiner_counts)
        tables = sample_table_counts(
            rng, customers, np.full(len(counts), weight), discount
        )
        discounted_counts = customers - discount * tables
        responses = np.column_stack(
            [sample_table_weights(rng, context_tables, *sweep.prior), discounted_counts]
        ).astype(np.float32)[indices]
        sample = _pack_local_parcel(
            bucket,
            sweep.number,
            None,
            np.column_stack([context_tables, discounted_counts]).astype(np.float32),
        )
        return _with_totals(
            [sample, pack_responses(joiner_parcels, bucket, responses)],
            customers.sum(),
            tables.sum(),
        )

    num_tasks = task_count(words_df.sparkSession, sweep.buckets // 2)
    return materialize(
        cogroup_per_bucket(
            words_df, joiners_df, resample_bucket, _PARCEL_WITH_TOTALS_SCHEMA, num_tasks
        )
    )


def _build_model_table(
    counts_df: DataFrame,
    samples_df: DataFrame,
    num_buckets: int,
    samples: int,
    discount: float,
) -> DataFrame:
    def merge_samples(
        bucket: int, count_parcels: pa.Table, sample_parcels: pa.Table
    ) -> pa.Table:
        customers = unpack_parcels(count_parcels, "values", np.int64)
        if bucket >= num_buckets // 2:
            records = np.empty(len(customers), word_record_dtype(samples))
            records["count"] = customers
            records["tables"], records["seated"] = (
                unpack_parcels(sample_parcels, "values", np.float32)
                .reshape(samples, -1, 2)
                .T
            )
            return _pack_local_parcel(
                bucket, 0, unpack_parcels(count_parcels, "keys", np.uint64), records
            )
        mean_tables = (
            unpack_parcels(sample_parcels, "values", np.int64)
            .reshape(samples, len(customers))
            .mean(axis=0)
        )
        discounted_counts = (customers - discount * mean_tables).astype(np.float32)
        return _pack_local_parcel(
            bucket,
            0,
            bigram_keys(*unpack_parcels(count_parcels, "keys", _PAIR_DTYPE).T),
            discounted_counts,
        )

    return cogroup_per_bucket(
        counts_df,
        samples_df,
        merge_samples,
        tasks=task_count(counts_df.sparkSession, num_buckets // 2),
    )


def train_model(
    documents_df: DataFrame,
    context_prior: Prior = CONTEXT_PRIOR,
    parent_prior: Prior = PARENT_PRIOR,
    burn_in: int = 3,
    samples: int = 3,
    seed: int = 0,
) -> PitmanYorModel:
    """Train on the ``text`` column, discarding ``burn_in`` Gibbs sweeps and keeping the next ``samples``.

    No word or bigram is pruned. Null text is treated as empty and contributes only an end token. Duplicate rows are
    counted each time, and empty input yields a prior-only model. Training is deterministic for the same rows, seed and
    number of cores.
    """
    if samples < 1 or not all(
        0 < prior.discount < 1 and prior.strength > 0
        for prior in (context_prior, parent_prior)
    ):
        raise ValueError(
            "a model needs a sample, discounts between 0 and 1, and positive strengths"
        )
    spark = documents_df.sparkSession
    texts_df = documents_df.select(text_bytes().alias("text"))
    buckets_per_pass = bucket_count(
        spark,
        total_bytes(texts_df) / BYTES_PER_WORD / _COUNTING_PASSES,
        RECORDS_PER_BUCKET,
    )
    num_buckets = 2 * _COUNTING_PASSES * buckets_per_pass
    bigram_filter = f"bucket < {num_buckets // 2}"
    word_filter = f"bucket >= {num_buckets // 2}"
    parents: list[ParentRestaurant] = []

    def collect_totals(df: DataFrame) -> tuple[int, int]:
        return df.selectExpr(
            "coalesce(sum(customers), 0)", "coalesce(sum(tables), 0)"
        ).first()

    def run_gibbs_sampler(counts_df: DataFrame) -> DataFrame:
        num_tokens, vocab_size = collect_totals(counts_df)
        parents.append(
            ParentRestaurant(parent_prior, num_tokens, vocab_size, vocab_size)
        )
        weights_df = spark.createDataFrame([], PARCEL_SCHEMA).limit(0)
        sample_dfs = []
        for sweep_index in range(burn_in + samples):
            sweep = _SweepContext(
                sweep_index, seed, num_buckets, context_prior, parents[-1]
            )
            contexts_df = _resample_context_tables(
                counts_df.where(f"sender = {_REPEATED}"), weights_df, sweep
            )
            parent_df = _resample_parent_tables(
                counts_df.where(f"sender = {_WORDS}"),
                contexts_df.where(word_filter),
                sweep,
            )
            parents.append(
                ParentRestaurant(parent_prior, *collect_totals(parent_df), vocab_size)
            )
            weights_df = parent_df.where(bigram_filter)
            sample_dfs.append(
                contexts_df.where(bigram_filter).union(
                    parent_df.where(word_filter).select(contexts_df.columns)
                )
            )
        return _build_model_table(
            counts_df,
            reduce(DataFrame.union, sample_dfs[burn_in:]),
            num_buckets,
            samples,
            context_prior.discount,
        )

    def count_and_sample() -> DataFrame:
        count_dfs = (
            _count_words_and_bigrams(
                texts_df, num_buckets, pass_index, context_prior.discount
            )
            for pass_index in range(_COUNTING_PASSES)
        )
        counts_df = reduce(DataFrame.union, count_dfs)
        sampled_df = materialize_with_cleanup(
            spark, lambda: run_gibbs_sampler(counts_df.where(f"sender != {_SEEN_ONCE}"))
        )
        return sampled_df.union(
            counts_df.where(f"sender = {_SEEN_ONCE}").select(sampled_df.columns)
        )

    model_df = materialize_with_cleanup(spark, count_and_sample)
    return PitmanYorModel(
        model_df, num_buckets, context_prior, parents[-samples:], parents[0].customers
    )
