"""Exact percentiles of large groups. Spark's ``percentile`` would hold all of a group's values in one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, floor, log1p, signum, when

from bounceback.functions.literals import explode_rows

# Log-scale buckets are 0.4% wide, so a few thousand cover all monetary amounts.
_BUCKETS_PER_LOG_UNIT = 256


def exact_percentiles(
    counts_df: DataFrame, group_by: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Return one row per group, with a linearly interpolated column for each named quantile.

    ``counts_df`` has one row per group and non-null ``value``, with its number of ``occurrences``; it is read twice.
    Cumulative counts over narrow value buckets locate each target rank, and only the matching buckets are sorted.
    """
    bucketed_df = counts_df.withColumn(
        "_band", floor(signum("value") * log1p(F.abs("value")) * _BUCKETS_PER_LOG_UNIT)
    )
    group_window = Window.partitionBy(*group_by)
    histogram_df = bucketed_df.groupBy(*group_by, "_band").agg(
        F.sum("occurrences").alias("_size")
    )
    histogram_df = histogram_df.withColumns(
        {
            "_below": F.sum("_size").over(group_window.orderBy("_band")) - col("_size"),
            "_last_rank": F.sum("_size").over(group_window) - 1,
        }
    )

    bounding_ranks = []
    for name, quantile in quantiles.items():
        position = col("_last_rank") * quantile
        bounding_ranks += [
            (name, rank - col("_below"), position % 1)
            for rank in (floor(position), ceil(position))
        ]
    ranks_df = histogram_df.select(
        *group_by,
        "_band",
        "_size",
        explode_rows(["_name", "_rank", "_weight"], bounding_ranks)
    )
    ranks_df = ranks_df.where("_rank >= 0 AND _rank < _size").drop("_size").distinct()

    running_count = F.sum("occurrences").over(
        Window.partitionBy(*group_by, "_band", "_name", "_rank").orderBy("value")
    )
    matched_df = (
        bucketed_df.join(ranks_df, [*group_by, "_band"])
        .withColumn("_up_to_value", running_count)
        .where("_rank < _up_to_value AND _rank >= _up_to_value - occurrences")
    )

    percentiles = []
    for name in quantiles:
        value, weight = (
            when(col("_name") == name, col(column)) for column in ("value", "_weight")
        )
        percentiles.append(
            (F.min(value) + (F.max(value) - F.min(value)) * F.max(weight)).alias(name)
        )
    return matched_df.groupBy(*group_by).agg(*percentiles)
