"""Score full documents with a Pitman-Yor language model that is too large to broadcast.

Each block of documents looks up its distinct words and bigrams in the model's buckets and scores its texts from the
responses. The lookups shuffle only keys and numeric values, and a frequent word is requested once per block.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, pmod

from bounceback.llm.arrays import distinct_hashes, list_sums, run_start_mask
from bounceback.llm.frames import materialize
from bounceback.llm.parcels import (
    BLOCK_BYTES,
    RECORDS_PER_BUCKET,
    PARCEL_SCHEMA,
    bucket_count,
    hash_to_bucket,
    partition_into_blocks,
    pack_parcels,
    apply_per_bucket,
    cogroup_per_bucket,
    pack_responses,
    task_count,
    unpack_parcels,
)
from bounceback.llm.pitman_yor import (
    PitmanYorModel,
    bigram_keys,
    token_keys,
    word_record_dtype,
)
from bounceback.llm.texts import BYTES_PER_WORD, Texts, text_bytes, total_bytes

# Additive smoothing constant for the unigram baseline.
BASE_SMOOTHING = 0.1

_BLOCKS_PER_TASK = 2
_SCORE_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, base_score double, score double"
)


def _rebucket_model(model: PitmanYorModel, buckets: int) -> PitmanYorModel:
    """Redistribute the model over more buckets, for scoring a corpus much larger than its training data."""

    def rebucket_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for bucket_id, keys, values in zip(
                batch["bucket"].to_pylist(), batch["keys"], batch["values"], strict=True
            ):
                keys = np.frombuffer(keys.as_buffer(), np.uint64)
                values = np.frombuffer(values.as_buffer(), np.uint8).reshape(
                    len(keys), -1
                )
                yield from pack_parcels(
                    hash_to_bucket(keys, buckets), bucket_id, keys, values
                ).to_batches()

    return model._replace(
        table=model.table.mapInArrow(rebucket_batches, PARCEL_SCHEMA), buckets=buckets
    )


def _score_blocks(blocks: DataFrame, model: PitmanYorModel, tasks: int) -> DataFrame:
    model_table, num_buckets, prior, parents, total_tokens = model
    record_dtype = word_record_dtype(len(parents))

    def build_requests(block_id: int, rows: pa.Table) -> pa.Table:
        word_keys, _ = token_keys(Texts.of(rows["text"]))
        keys = np.append(bigram_keys(np.roll(word_keys, 1), word_keys), word_keys)
        keys.sort()
        keys = keys.compress(run_start_mask(keys))
        return pack_parcels(hash_to_bucket(keys, num_buckets), block_id, keys, None)

    def lookup_keys(
        bucket_id: int, model_shard: pa.Table, requests: pa.Table
    ) -> pa.Table:
        model_keys = unpack_parcels(model_shard, "keys", np.uint64)
        requested_keys, inverse_indices = distinct_hashes(
            unpack_parcels(requests, "keys", np.uint64)
        )
        values = unpack_parcels(
            model_shard,
            "values",
            np.float32 if bucket_id < num_buckets // 2 else record_dtype,
        )
        results = np.zeros(len(requested_keys), values.dtype)
        if len(model_keys):
            order = np.argsort(model_keys, kind="stable")
            positions = order[np.searchsorted(model_keys[order[:-1]], requested_keys)]
            matched_indices = np.flatnonzero(model_keys[positions] == requested_keys)
            results.put(matched_indices, values.take(positions[matched_indices]))
        return pack_responses(requests, bucket_id, results.take(inverse_indices))

    def score_block(_: int, rows: pa.Table, responses: pa.Table) -> pa.Table:
        keys, offsets = token_keys(Texts.of(rows["text"]))
        is_bigram = responses["sender"].to_numpy() < num_buckets // 2
        bigram_weights = unpack_parcels(
            responses.filter(is_bigram), "values", np.float32
        )
        word_records = unpack_parcels(
            responses.filter(~is_bigram), "values", record_dtype
        )
        bigram_indices, word_indices = (
            distinct_hashes(hashes)[1]
            for hashes in (bigram_keys(np.roll(keys, 1), keys), keys)
        )
        context_indices = np.roll(word_indices, 1)
        counts = word_records["count"]
        backoff_mass = sum(
            (prior.strength + prior.discount * table_counts.astype(float))[
                context_indices
            ]
            * parent.probability(seating)[word_indices]
            for parent, table_counts, seating in zip(
                parents, word_records["tables"].T, word_records["seated"].T, strict=True
            )
        )
        probabilities = (
            bigram_weights[bigram_indices] + backoff_mass / len(parents)
        ) / (prior.strength + counts)[context_indices]
        baseline = (counts + BASE_SMOOTHING) / (
            total_tokens + BASE_SMOOTHING * (parents[0].vocabulary + 1)
        )
        columns = {
            "doc_id": rows["doc_id"],
            "n_tokens": np.diff(offsets),
            "n_known": list_sums((counts > 0)[word_indices], offsets),
            "base_score": list_sums(
                np.log10(baseline)[word_indices], offsets, np.float64
            ),
            "score": list_sums(np.log10(probabilities), offsets, np.float64),
        }
        return pa.table(columns)

    requests = apply_per_bucket(blocks, build_requests, tasks=tasks)
    response_parcels = cogroup_per_bucket(
        model_table,
        requests,
        lookup_keys,
        tasks=task_count(model_table.sparkSession, num_buckets),
    )
    return cogroup_per_bucket(
        blocks, response_parcels, score_block, _SCORE_SCHEMA, tasks
    )


def score_documents(
    documents: DataFrame, model: PitmanYorModel, waves: int = 4
) -> DataFrame:
    """Return each row's ``doc_id`` with the ``score`` and ``perplexity`` of its full ``text``.

    ``n_tokens`` counts the ASCII-lowercased words plus one end token, and ``n_known`` counts those in the model's
    vocabulary. ``score`` is the sum of their log10 probabilities, with each probability averaged over the model's
    seating arrangements. ``base_score`` is the same sum under a smoothed unigram baseline, which shows the gain from
    context. Null text is treated as empty and has only the end token. All rows are scored, including those with null or
    duplicate ids. Empty input produces empty output, and other columns are ignored.

    Rows are scored in ``waves`` sequential batches. More waves reduce disk usage without changing the result.
    """
    texts = documents.select(
        col("doc_id").cast("long").alias("doc_id"), text_bytes().alias("text")
    )
    bytes_per_wave = total_bytes(texts) / waves
    num_buckets = 2 * bucket_count(
        documents.sparkSession, bytes_per_wave / BYTES_PER_WORD, RECORDS_PER_BUCKET
    )
    if num_buckets > model.buckets:
        model = _rebucket_model(model, num_buckets)
    batches = (
        texts.where(pmod(F.hash("doc_id"), lit(waves)) == wave) for wave in range(waves)
    )
    tasks = bucket_count(
        documents.sparkSession, bytes_per_wave, _BLOCKS_PER_TASK * BLOCK_BYTES
    )
    scores = reduce(
        DataFrame.union,
        (
            materialize(
                _score_blocks(
                    partition_into_blocks(batch, bytes_per_wave), model, tasks
                )
            )
            for batch in batches
        ),
    )
    return scores.withColumn("perplexity", expr("pow(10, -score / n_tokens)"))
