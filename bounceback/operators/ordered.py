"""Skew-resistant ``lead`` that avoids shuffling all rows of a key into one partition."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    expr,
    isnotnull,
    lag,
    lead,
    sort_array,
    when,
)

from bounceback.functions.literals import literal_table
from bounceback.functions.search import count_at_most
from bounceback.operators.joins import find_skewed_days


class LeadColumn(NamedTuple):
    """Arguments to ``lead``: the source column and the row offset, ``steps``."""

    column: str
    steps: int = 1


def with_range_buckets(
    rows: DataFrame, key: str, day: str, tie_break: str
) -> tuple[DataFrame, list[str]]:
    """Bucket each key's rows by day, splitting skewed days further. Return the rows and the bucket column names.

    Skewed days are split at ``tie_break`` values sampled from their own rows, so buckets are about equal in size for
    any distribution. There are at most about sixteen boundaries per partition, and their values don't affect results.
    """
    skewed_days = find_skewed_days(rows, key, day)
    if not skewed_days:
        return rows, [day]
    schema = f"{key} string, {day} date, rows long, pieces long"
    skewed_df = broadcast(
        literal_table(rows.sparkSession, (row.asDict() for row in skewed_days), schema)
    )
    sample_df = (
        rows.select(key, day, tie_break)
        .join(skewed_df, [key, day])
        .where(f"pmod(xxhash64({tie_break}), rows) < pieces")
    )
    bounds_df = sample_df.groupBy(key, day).agg(
        sort_array(collect_set(tie_break)).alias("_cuts")
    )
    bucket = when(isnotnull("_cuts"), count_at_most(col("_cuts"), col(tie_break)))
    bucketed_df = rows.join(broadcast(bounds_df), [key, day], "left").select(
        *rows.columns, bucket.alias("_part_of_day")
    )
    return bucketed_df, [day, "_part_of_day"]


def look_ahead_in_place(
    rows: DataFrame,
    key: str,
    day: str,
    tie_break: str,
    wanted: Mapping[str, LeadColumn],
) -> DataFrame:
    """Compute ``look_ahead`` with a single window, for keys whose rows are known to fit in one task."""
    window = Window.partitionBy(key).orderBy(day, tie_break)
    return rows.withColumns(
        {name: lead(*spec).over(window) for name, spec in wanted.items()}
    )


def look_ahead(
    rows: DataFrame,
    key: str,
    day: str,
    tie_break: str,
    wanted: Mapping[str, LeadColumn],
) -> DataFrame:
    """Add columns equal to ``lead(column, steps) OVER (PARTITION BY key ORDER BY day, tie_break)``.

    A first window over each range bucket resolves all but the bucket's last few rows. Those depend only on the first
    few rows of later buckets, so a second window partitions the boundary rows by key while interior rows stay
    partitioned by bucket. However large a key is, a task processes one of its buckets or a few rows from each.

    ``key`` must be a string column, and ``day`` must not be null.
    """
    max_offset = max(spec.steps for spec in wanted.values())
    bucketed_df, bucket_columns = with_range_buckets(rows, key, day, tie_break)
    bucket_window = Window.partitionBy(key, *bucket_columns).orderBy(tie_break)
    flagged_df = bucketed_df.withColumns(
        {
            "_opens": lag(day, max_offset).over(bucket_window).isNull(),
            "_closes": lead(day, max_offset).over(bucket_window).isNull(),
            **{name: lead(*spec).over(bucket_window) for name, spec in wanted.items()},
        }
    )

    # These columns are null for boundary rows, so each key's boundary rows share one window partition.
    interior_keys = {
        f"_inner_{name}": when(expr("NOT _opens AND NOT _closes"), col(name))
        for name in bucket_columns
    }
    boundary_window = Window.partitionBy(key, *interior_keys).orderBy(day, tie_break)
    lead_columns = {
        name: when(col("_closes"), lead(*spec).over(boundary_window)).otherwise(
            col(name)
        )
        for name, spec in wanted.items()
    }
    return (
        flagged_df.withColumns(interior_keys)
        .withColumns(lead_columns)
        .selectExpr(*rows.columns, *wanted)
    )
