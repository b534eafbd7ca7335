"""Aggregate a key's events over a date range around each row, without a range join."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_date

from bounceback.operators.joins import join_by_day
from bounceback.operators.keyed import union_all


def day_range_window(key: str, start_offset: int, end_offset: int) -> WindowSpec:
    """Return a per-key window between two inclusive day offsets. Negative offsets precede the current day."""
    return (
        Window.partitionBy(key)
        .orderBy("_day_number")
        .rangeBetween(start_offset, end_offset)
    )


def with_nearby_events(
    df: DataFrame,
    key: str,
    on: str,
    events_df: DataFrame,
    daily: Sequence[Column],
    figures: Sequence[Column],
    spread_by: str,
) -> DataFrame:
    """Add aggregates of the same key's events around each row's date column ``on``, which must not be null.

    ``events_df`` has the key, a non-null ``day`` and any value columns. ``daily`` aggregates it to one row per key and
    day, and must ignore nulls. ``figures`` are window expressions over those rows, framed by ``day_range_window``.

    A range join would pair every row of a key with every nearby event. Here the cost is linear: a key's timeline has
    at most one row per calendar day, and results are joined back on key and day, which distributes hot keys.
    Rows on skewed days are distributed further by the ``spread_by`` column.
    """
    lookup_days_df = df.select(key, col(on).alias("day"), lit(True).alias("_asked"))
    timeline_df = (
        union_all([events_df, lookup_days_df])
        .groupBy(key, "day")
        .agg(F.max("_asked").alias("_asked"), *daily)
    )
    metrics_df = timeline_df.withColumn("_day_number", unix_date("day")).select(
        key, col("day").alias(on), "_asked", *figures
    )
    return join_by_day(
        df,
        metrics_df.where("_asked").drop("_asked"),
        key,
        on,
        "left",
        spread_by=spread_by,
    )
