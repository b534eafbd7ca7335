"""Helpers for creating Spark sessions and running independent jobs concurrently within a session."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from math import ceil

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

# Disable the Spark UI and reduce per-query overhead, since a build or stream runs hundreds of short queries.
_DEFAULT_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.icu.caseMappings.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Input size per task in ``session_for_grouping``. Aggregation hash tables are many times the compressed input size.
GROUPED_ROWS_PER_TASK = 250_000
_SMALL_PARTITION_CONF = {
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2m",
}


def start_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session for this library. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("bounceback").config(
        map=_DEFAULT_CONF | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def clone_session(spark: SparkSession, settings: dict[str, str]) -> SparkSession:
    """Clone a session with config overrides that are isolated from other threads."""
    new_session = spark.newSession()
    for key, value in (
        spark.conf.getAll | settings
    ).items() - new_session.conf.getAll.items():
        try:
            new_session.conf.set(key, value)
        except AnalysisException as exc:
            # A reused session reports static configs set by later builders, even though they have no effect.
            if key in settings or not (exc.getCondition() or "").startswith(
                "CANNOT_MODIFY"
            ):
                raise
    return new_session


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count before AQE coalesces small partitions."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def session_for_grouping(spark: SparkSession, rows: int) -> SparkSession:
    """Return a session for high-cardinality aggregation, scaling partition count with ``rows`` to bound task size."""
    num_partitions = max(shuffle_partitions(spark), ceil(rows / GROUPED_ROWS_PER_TASK))
    conf_keys = (
        "spark.sql.shuffle.partitions",
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum",
    )
    return clone_session(
        spark, _SMALL_PARTITION_CONF | dict.fromkeys(conf_keys, str(num_partitions))
    )


def bind_to_session(spark: SparkSession, rows: DataFrame) -> DataFrame:
    """Rebind a DataFrame from another session in the same application so that it uses this session's config."""
    # A union inherits the session of its left DataFrame.
    return spark.createDataFrame([], rows.schema).limit(0).union(rows)


def run_concurrently[Item, Result](
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Result]:
    """Run a Spark action concurrently for a few items, so that straggler tasks don't leave the cluster idle."""
    with ThreadPoolExecutor() as pool:
        futures = {
            item: pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        }
        return {item: future.result() for item, future in futures.items()}
