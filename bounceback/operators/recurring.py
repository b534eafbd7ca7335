"""Detect rows with duplicate keys by shuffling key hashes instead of full rows.

Keys whose hashes collide are both treated as duplicates, so downstream merges must use the actual key.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, lit, xxhash64

from bounceback.operators.keyed import union_all
from bounceback.sources.scratch import stored

# Caps a broadcast of 64-bit hashes at about 100 MB.
MAX_BROADCAST_HASHES = 2_000_000


class HashedKeys:
    """A set of keys identified by ``_key_hash``. Small enough sets are broadcast to filter rows without a shuffle."""

    def __init__(self, key: Sequence[str], hashes_df: DataFrame):
        hashes_df = hashes_df.select("_key_hash")
        self.count = hashes_df.count()
        self._hashes = (
            broadcast(hashes_df) if self.count <= MAX_BROADCAST_HASHES else hashes_df
        )
        self._matches = xxhash64(*key) == col("_key_hash")

    def only(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key hash is in the set."""
        return rows.join(self._hashes, self._matches, "left_semi")

    def without(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key hash is not in the set."""
        return rows.join(self._hashes, self._matches, "left_anti")


def find_recurring_keys(
    batch: DataFrame, key: Sequence[str], *existing_dfs: DataFrame
) -> tuple[HashedKeys, HashedKeys]:
    """Return the batch keys duplicated in the batch or in ``existing_dfs``, and the subset in ``existing_dfs``."""

    def hash_keys(rows: DataFrame, in_batch: bool) -> DataFrame:
        return rows.select(
            xxhash64(*key).alias("_key_hash"), lit(in_batch).alias("in_batch")
        )

    by_hash = union_all(
        [hash_keys(batch, True), *(hash_keys(rows, False) for rows in existing_dfs)]
    ).groupBy("_key_hash")
    counts_df = by_hash.agg(
        expr("count_if(in_batch) AS new_rows"),
        expr("bool_or(NOT in_batch) AS is_known"),
    )
    duplicates_df = stored(counts_df.where("new_rows > 1 OR new_rows = 1 AND is_known"))
    return HashedKeys(key, duplicates_df), HashedKeys(
        key, duplicates_df.where("is_known")
    )
