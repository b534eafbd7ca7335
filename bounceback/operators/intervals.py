"""Interval merging and point-in-interval range joins for date spans. Start and end dates are both inclusive."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    expr,
    flatten,
    greatest,
    inline,
    last_day,
    least,
    lit,
    nullif,
    size,
    struct,
    trunc,
)

# Later than any real date, but far enough below Spark's maximum date that adding days does not overflow.
_OPEN_END_SENTINEL = "DATE '+99999-12-31'"


def fill_open_end(end: str) -> Column:
    """Replace a null (open-ended) end date with a far-future sentinel date."""
    return coalesce(end, expr(_OPEN_END_SENTINEL))


def restore_open_end(end: Column) -> Column:
    """Convert the sentinel end date back to null, reversing ``fill_open_end``."""
    return nullif(end, expr(_OPEN_END_SENTINEL))


def merge_spans(
    spans: DataFrame,
    key: str,
    gap_days: int,
    daily: Sequence[Column],
    merged: Sequence[Column],
) -> DataFrame:
    """Merge each key's spans (``start``, ``end``) that start at most ``gap_days`` after the latest preceding end.

    Spans are pre-aggregated to one row per key and start date using the ``daily`` aggregates, so the date range bounds
    each window partition. The ``merged`` aggregates then combine those rows for each merged span. Returns the key,
    ``start``, ``end`` and the ``merged`` columns.
    """
    by_start = spans.groupBy(key, "start").agg(F.max("end").alias("end"), *daily)
    window = Window.partitionBy(key).orderBy("start")
    max_previous_end = F.max("end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        by_start.withColumn(
            "_after_gap", datediff("start", max_previous_end) > gap_days
        )
        .withColumn(
            "_gaps",
            count_if("_after_gap").over(
                window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .groupBy(key, "_gaps")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"), *merged)
        .drop("_gaps")
    )


def count_distinct_in_sets(column: str) -> Column:
    """Count distinct elements across a group's arrays. Intended for bounded domains such as plans or hospitals."""
    return size(array_distinct(flatten(collect_list(column)))).cast("bigint")


def _split_at_month_boundaries(spans: DataFrame) -> DataFrame:
    """Split each span into up to three subspans: a leading partial month, full months and a trailing partial month."""
    leading_end = least(last_day(date_sub("start", 1)), col("end"))
    full_months_end = greatest(
        date_sub(trunc(date_add("end", 1), "month"), 1), leading_end
    )
    bounds = [
        (col("start"), leading_end),
        (date_add(leading_end, 1), full_months_end),
        (date_add(full_months_end, 1), col("end")),
    ]
    subspans = array(
        *(struct(first.alias("_first"), last.alias("_last")) for first, last in bounds)
    )
    return spans.select("*", inline(subspans)).where("_first <= _last")


def with_covering_spans(
    days: DataFrame, key: str, on: str, spans: DataFrame, rank: Column
) -> DataFrame:
    """Add ``covering_spans``, the number of a key's spans containing each date, and ``winner``, their maximum ``rank``.

    ``days`` has one row per key and date; ``spans`` has the key, ``start`` and ``end``. Splitting at month boundaries
    yields few distinct subspans, and identical ones are aggregated before the join. The date range therefore bounds
    both sides of the join for every key, regardless of its span count.
    """
    subspans = _split_at_month_boundaries(spans).groupBy(key, "_first", "_last")
    subspans = subspans.agg(
        count("*").alias("_spans"), F.max(rank).alias("_rank")
    ).withColumnRenamed(key, "_key")
    join_condition = (col(key) == col("_key")) & col(on).between(
        col("_first"), col("_last")
    )
    return (
        days.join(subspans, join_condition, "left")
        .groupBy(*days.columns)
        .agg(
            coalesce(F.sum("_spans"), lit(0)).alias("covering_spans"),
            F.max("_rank").alias("winner"),
        )
    )
