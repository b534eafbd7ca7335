"""Join helpers that check size before broadcasting and use salting to handle skewed keys."""

from collections.abc import Mapping, Sequence
from math import ceil

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    greatest,
    isnotnull,
    lit,
    pmod,
    sequence,
)

from bounceback.functions.literals import nested_literal
from bounceback.session import shuffle_partitions

# Broadcast DataFrames hold only a few IDs or codes per row, so this limit amounts to tens of megabytes.
MAX_BROADCAST_ROWS = 250_000

# Maximum number of join keys pushed down as a scan filter, which enables data skipping on clustered tables.
MAX_PUSHDOWN_KEYS = 200

# At or below this partition count, each task is already so large that detecting skewed days isn't worth an extra pass.
FEW_PARTITIONS = 32

# Keys with fewer than MIN_HOT_ROWS rows are never worth salting. Salt buckets are sized so that
# PIECES_PER_PARTITION of them fill an average partition.
MIN_HOT_ROWS = 5_000
PIECES_PER_PARTITION = 16

# Maps each hot key value to its number of salt buckets.
type HotKeys = Mapping[str, int]


def is_broadcastable(df: DataFrame) -> bool:
    """Count the rows of a narrow DataFrame and return whether it is small enough to broadcast."""
    return df.count() <= MAX_BROADCAST_ROWS


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the row count is within the limit; otherwise leave ``df`` as is for a shuffle join."""
    return broadcast(df) if is_broadcastable(df) else df


def collect_bounded(rows: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect a model parameter table to the driver, raising ``ValueError`` if it exceeds ``max_rows``."""
    collected_rows = rows.take(max_rows + 1)
    if len(collected_rows) > max_rows:
        raise ValueError(f"more than {max_rows} {description}")
    return collected_rows


def find_hot_keys(rows: DataFrame, key: str) -> HotKeys:
    """Return the hot values of a string column and their salt bucket counts, for use in ``salted_join``.

    A value is hot if it has more rows than both an average partition and ``MIN_HOT_ROWS``, so there are fewer hot
    keys than partitions. Hot keys affect only how a join executes, never its result.
    """
    avg_partition_rows = rows.count() / shuffle_partitions(rows.sparkSession)
    counts = rows.where(isnotnull(key)).groupBy(key).count()
    hot_key_counts = counts.where(
        col("count") > max(avg_partition_rows, MIN_HOT_ROWS)
    ).collect()
    return {
        value: ceil(PIECES_PER_PARTITION * count / avg_partition_rows)
        for value, count in hot_key_counts
    }


def find_skewed_days(rows: DataFrame, key: str, day: str) -> list[Row]:
    """Return the skewed (key, day) pairs with their row count (``rows``) and salt bucket count (``pieces``).

    Most jobs handle a hot key by also partitioning by day. This finds the pairs that still have more rows than both
    an average partition and ``MIN_HOT_ROWS``, so there are fewer results than partitions.
    """
    num_partitions = shuffle_partitions(rows.sparkSession)
    if num_partitions <= FEW_PARTITIONS:
        return []
    counts = rows.groupBy(key, day).agg(F.count("*").alias("rows"))
    avg_partition_rows = counts.select(F.sum("rows") / num_partitions).scalar()
    skewed_days = counts.where(
        col("rows") > greatest(avg_partition_rows, lit(MIN_HOT_ROWS))
    )
    return skewed_days.withColumn(
        "pieces", F.ceil(PIECES_PER_PARTITION * col("rows") / avg_partition_rows)
    ).collect()


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str,
    *,
    hot: HotKeys | None,
    spread_by: str,
) -> DataFrame:
    """Run an inner or left-sided join, salting the ``hot`` values of the first join key to spread them across tasks.

    The salt is a hash of ``spread_by``, so it is deterministic across task retries. Only the few ``lookup`` rows with
    hot keys are replicated to each salt bucket. Salting always uses a sort-merge join: Spark tends to underestimate
    the size of ``rows``, and broadcasting it would join all of a hot key's rows in the task holding its lookup row.
    """
    if not hot:
        return rows.join(lookup, list(on), how)
    num_buckets = coalesce(nested_literal(hot, "map<string, int>")[col(on[0])], lit(1))
    salted_rows = rows.withColumn("_salt", pmod(F.hash(spread_by), num_buckets))
    replicated_lookup = lookup.withColumn(
        "_salt", explode(sequence(lit(0), num_buckets - 1))
    )
    return salted_rows.join(replicated_lookup.hint("merge"), [*on, "_salt"], how).drop(
        "_salt"
    )


def join_by_day(
    rows: DataFrame, daily: DataFrame, key: str, day: str, how: str, *, spread_by: str
) -> DataFrame:
    """Join ``rows`` to a table with one row per key and day, salting the keys reported by ``find_skewed_days``."""
    skewed_days = sorted(find_skewed_days(rows, key, day), key=lambda row: row.pieces)
    hot_keys = {row[key]: row.pieces for row in skewed_days}
    return salted_join(rows, daily, [key, day], how, hot=hot_keys, spread_by=spread_by)


def _broadcast_join(
    rows: DataFrame, batch: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Broadcast a batch known to be small to avoid a shuffle. If it has few keys, push them down as a scan filter."""
    keys = batch.select(*on).distinct().take(MAX_PUSHDOWN_KEYS + 1)
    for column in on if len(keys) <= MAX_PUSHDOWN_KEYS else ():
        rows = rows.where(col(column).isin({key[column] for key in keys}))
    return rows.join(broadcast(batch), list(on), how)


def join_batch(
    rows: DataFrame, batch: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Inner- or semi-join a large table with a batch, without shuffling the table if the batch is small."""
    if is_broadcastable(batch):
        return _broadcast_join(rows, batch, on, how)
    return rows.join(batch.distinct() if how == "left_semi" else batch, list(on), how)


def prefilter_by_batch_keys(rows: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Filter ``rows`` to the batch's keys before a multi-column join, unless the batch is too large to broadcast."""
    batch_keys = batch.select(key)
    return (
        _broadcast_join(rows, batch_keys, [key], "left_semi")
        if is_broadcastable(batch_keys)
        else rows
    )


def rows_sharing(
    rows: DataFrame, batch: DataFrame, key: str, spread_by: str
) -> DataFrame:
    """Semi-join a large table with a batch on ``key``. Like ``join_batch``, but salts the join for a large batch."""
    keys = batch.select(key)
    if is_broadcastable(keys):
        return _broadcast_join(rows, keys, [key], "left_semi")
    return salted_join(
        rows,
        keys.distinct(),
        [key],
        "left_semi",
        hot=find_hot_keys(rows, key),
        spread_by=spread_by,
    )
