"""Shuffle one small record per word of a corpus without the overhead of one Spark row per word.

Each task serializes its records for a bucket into a single row, called a parcel, and Spark shuffles the parcels.
Buckets are hash ranges, and their number scales to keep the bucket size fixed. Senders pre-aggregate their records by
key (a map-side combine), so a hot key is shuffled once per sender rather than once per occurrence.
"""

from collections.abc import Callable
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64

from bounceback.llm.arrays import to_binary_array, run_start_mask
from bounceback.llm.texts import Texts
from bounceback.session import shuffle_partitions

PARCEL_SCHEMA = "bucket int, sender int, keys binary, values binary"

# Target sizes for the data a task holds in Python memory at a time: one block of text or one bucket of records.
BLOCK_BYTES = 4 << 20
RECORDS_PER_BUCKET = 1 << 20

# Python task startup costs about as much as processing a lightweight bucket, so each task handles several in sequence.
LIGHT_BUCKETS_PER_TASK = 8


def bucket_count(spark: SparkSession, total_size: float, bucket_size: int) -> int:
    """Return the number of buckets needed to hold ``total_size``, with at least one per core."""
    return max(ceil(total_size / bucket_size), spark.sparkContext.defaultParallelism)


def task_count(spark: SparkSession, num_buckets: int) -> int:
    """Return the number of tasks for ``num_buckets`` lightweight buckets, with at least one per core."""
    return bucket_count(spark, num_buckets, LIGHT_BUCKETS_PER_TASK)


def hash_to_bucket(hashes: np.ndarray, num_buckets: np.ndarray | int) -> np.ndarray:
    """Map each 64-bit hash to one of ``num_buckets`` equal-width ranges."""
    return ((hashes >> 32) * np.asarray(num_buckets, np.uint64) >> 32).astype(np.int32)


def pack_parcels(
    bucket_ids: np.ndarray,
    sender: int,
    keys: np.ndarray | None,
    values: np.ndarray | None,
) -> pa.Table:
    """Serialize each run of consecutive records with the same bucket id into one parcel."""
    offsets = np.append(np.flatnonzero(run_start_mask(bucket_ids)), len(bucket_ids))
    destinations = bucket_ids[offsets[:-1]].astype(np.int32)
    payloads = [
        to_binary_array(np.empty(0) if array is None else array, offsets)
        for array in (keys, values)
    ]
    return pa.table(
        [destinations, np.full_like(destinations, sender), *payloads],
        ["bucket", "sender", "keys", "values"],
    )


def unpack_parcels(parcels: pa.Table, column: str, dtype: DTypeLike) -> np.ndarray:
    """Deserialize the parcels' keys or values into one array, ordered by sender."""
    return np.frombuffer(
        Texts.of(parcels.select(["sender", column]).sort_by("sender")[column]).data,
        dtype,
    )


def pack_responses(
    parcels: pa.Table, bucket_id: int, responses: np.ndarray
) -> pa.Table:
    """Pack one response per unpacked key, routed to its sender. Each sender unpacks its responses in request order."""
    senders = parcels["sender"].to_numpy()
    order = np.argsort(senders)
    key_bytes = np.diff(Texts.of(parcels["keys"]).offsets)
    key_counts = key_bytes * len(responses) // max(key_bytes.sum(), 1)
    return pack_parcels(
        np.repeat(senders[order], key_counts[order]), bucket_id, None, responses
    )


def _group_by_bucket(df: DataFrame, tasks: int | None) -> GroupedData:
    return df.repartitionById(
        tasks or shuffle_partitions(df.sparkSession), "bucket"
    ).groupBy("bucket")


def apply_per_bucket(
    df: DataFrame,
    func: Callable[[int, pa.Table], pa.Table],
    schema: str = PARCEL_SCHEMA,
    tasks: int | None = None,
) -> DataFrame:
    """Apply ``func`` to each bucket's id and rows. ``tasks`` defaults to the number of shuffle partitions."""
    return _group_by_bucket(df, tasks).applyInArrow(
        lambda key, table: func(key[0].as_py(), table), schema
    )


def cogroup_per_bucket(
    df: DataFrame,
    parcels: DataFrame,
    func: Callable[[int, pa.Table, pa.Table], pa.Table],
    schema: str = PARCEL_SCHEMA,
    tasks: int | None = None,
) -> DataFrame:
    """Cogroup ``df`` and ``parcels`` by bucket, and apply ``func`` to each bucket's id, rows and parcels."""
    cogrouped = _group_by_bucket(df, tasks).cogroup(_group_by_bucket(parcels, tasks))
    return cogrouped.applyInArrow(
        lambda key, left, right: func(key[0].as_py(), left, right), schema
    )


def partition_into_blocks(
    df: DataFrame, size: float, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Assign rows totalling ``size`` bytes of text to buckets, using a hash that is stable across task retries."""
    num_blocks = bucket_count(df.sparkSession, size, block_bytes)
    return df.withColumn(
        "bucket", pmod(xxhash64(*df.columns), lit(num_blocks)).cast("int")
    )


class BlockAggregation(NamedTuple):
    """A block's contribution to global counters, and a callback that builds its output from the totals.

    ``keys`` holds one 64-bit hash per occurrence, and ``weights`` holds one row per occurrence with its increment for
    each counter. ``conclude`` receives an array shaped like ``weights``, with the totals for each occurrence's key.
    """

    keys: np.ndarray
    weights: np.ndarray
    conclude: Callable[[np.ndarray], pa.Table]


def _sum_by_group(
    group_ids: np.ndarray, weights: np.ndarray, counter_dtype: np.dtype
) -> np.ndarray:
    max_count = np.iinfo(counter_dtype.base).max
    return np.stack(
        [
            np.bincount(group_ids, column)
            .clip(max=max_count)
            .astype(counter_dtype.base)
            for column in weights.T
        ],
        axis=1,
    )


def map_with_global_counts(
    blocks: DataFrame,
    build_aggregation: Callable[[pa.Table], BlockAggregation],
    counter_dtype: np.dtype,
    estimated_records: float,
    schema: str,
) -> DataFrame:
    """Aggregate counts by key across all blocks, then compute each block's output from the global totals.

    ``estimated_records`` is the approximate number of records across all blocks. Totals saturate at the maximum value
    of ``counter_dtype``. Keys are truncated to 32 bits within a bucket, so hash collisions inflate about one total in
    several thousand. Collisions never undercount, so the totals are safe to use for pruning.
    The blocks are shuffled once and read twice.
    """
    num_buckets = bucket_count(
        blocks.sparkSession, estimated_records, RECORDS_PER_BUCKET
    )

    def compute_partial_counts(block_id: int, rows: pa.Table) -> pa.Table:
        keys, weights, _ = build_aggregation(rows)
        unique_keys, group_ids = np.unique(keys, return_inverse=True)
        return pack_parcels(
            hash_to_bucket(unique_keys, num_buckets),
            block_id,
            unique_keys.astype(np.uint32),
            _sum_by_group(group_ids, weights, counter_dtype),
        )

    def merge_counts(bucket_id: int, parcels: pa.Table) -> pa.Table:
        group_ids = (
            pa.array(unpack_parcels(parcels, "keys", np.uint32))
            .dictionary_encode()
            .indices.to_numpy()
        )
        return pack_responses(
            parcels,
            bucket_id,
            _sum_by_group(
                group_ids,
                unpack_parcels(parcels, "values", counter_dtype),
                counter_dtype,
            )[group_ids],
        )

    def finalize_block(_: int, rows: pa.Table, totals: pa.Table) -> pa.Table:
        aggregation = build_aggregation(rows)
        return aggregation.conclude(
            unpack_parcels(totals, "values", counter_dtype)[
                np.unique(aggregation.keys, return_inverse=True)[1]
            ]
        )

    return cogroup_per_bucket(
        blocks,
        apply_per_bucket(
            apply_per_bucket(blocks, compute_partial_counts), merge_counts
        ),
        finalize_block,
        schema,
    )
