"""Shared DataFrame helpers: materializing intermediate results, passing input columns through, and prefix sums."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct

from bounceback.sources.scratch import scratch_folder, short_lived_scratch

# Send small Arrow batches to Python workers while a step is written, and clean up its shuffle files afterwards.
_STEP_SETTINGS = {
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


def _write_and_reload(
    rows: DataFrame, folder: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    spark = rows.sparkSession
    original_conf = {key: spark.conf.get(key) for key in _STEP_SETTINGS}
    try:
        for setting in _STEP_SETTINGS.items():
            spark.conf.set(*setting)
        rows.write.partitionBy(*partition_by).parquet(
            f"{folder}/rows", compression="zstd"
        )
    finally:
        for setting in original_conf.items():
            spark.conf.set(*setting)
    return spark.read.schema(rows.schema).parquet(f"{folder}/rows")


def materialize(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``rows`` to shared scratch storage and read them back, letting Spark clean up upstream shuffle files.

    A job then only needs disk space for its largest step, and losing an executor recomputes at most one step. Joins of
    materialized tables also have a plain shuffle on both sides, which lets Spark split skewed join keys.
    The ``partition_by`` columns come last in the result, and filters on them benefit from partition pruning.
    """
    return _write_and_reload(rows, scratch_folder(rows.sparkSession), partition_by)


def materialize_with_cleanup(
    spark: SparkSession, build_result: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the output of ``build_result``, then delete the intermediate tables it materialized."""
    folder = scratch_folder(spark)
    with short_lived_scratch():
        return _write_and_reload(build_result(), folder)


def nest_columns(rows: DataFrame, **working_cols: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions, and add ``working_cols`` alongside it."""
    return rows.select(
        struct("*").alias("row"),
        *(column.alias(name) for name, column in working_cols.items()),
    )


def unnest_columns(rows: DataFrame, *result_cols: str) -> DataFrame:
    """Flatten the ``row`` struct and append ``result_cols``, which replace any input columns of the same name."""
    input_cols = [
        name
        for name in rows.schema["row"].dataType.names
        if name.lower() not in result_cols
    ]
    return rows.select(
        *(col("row")[name].alias(name) for name in input_cols), *result_cols
    )


def with_exclusive_prefix_sums(
    rows: DataFrame, sums: dict[str, str], by: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """For each ``name: column`` in ``sums``, add the column's sum over the preceding rows of the same ``by`` group.

    To avoid holding a whole group in one window partition, rows are also partitioned by all ``order`` columns but the
    last. Each partition is then offset by a recursive prefix sum over the partition totals. Only the last ``order``
    column may be null.
    """
    *bucket_cols, sort_col = order
    keys = [*by, *bucket_cols]
    window = (
        Window.partitionBy(*keys)
        .orderBy(sort_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    local_sums = {
        name: coalesce(F.sum(column).over(window), lit(0))
        for name, column in sums.items()
    }
    if not bucket_cols:
        return rows.withColumns(local_sums)
    totals_df = rows.groupBy(*keys).agg(
        *(F.sum(column).alias(column) for column in sums.values())
    )
    offsets_df = with_exclusive_prefix_sums(totals_df, sums, by, bucket_cols).select(
        *keys, *sums
    )
    return rows.join(offsets_df, keys).withColumns(
        {name: col(name) + local_sums[name] for name in sums}
    )
