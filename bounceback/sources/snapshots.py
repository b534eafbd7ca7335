"""CSV snapshots of small aggregates, for a dashboard that has no access to the warehouse."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc_nulls_first

from bounceback.sources import filesystem
from bounceback.sources.scratch import scratch_folder

log = logging.getLogger(__name__)

# Schema of each snapshot. Regardless of input size, a file has a single row, one per cohort or one per calendar month.
SNAPSHOT_COLUMNS = {
    "headline": "total_admissions double, transfers double, eligible double, readmissions double, "
    "readmit_rate_pct double, avg_days_readmit double",
    "chronic": "cohort string, admissions double, rate double",
    "monthly": "month date, admissions double, readmissions double, readmit_rate_pct double",
}


def _to_single_sorted_partition(df: DataFrame, name: str) -> DataFrame:
    """Coalesce to one partition, then sort. The sort comes last because coalesce doesn't guarantee row order."""
    sort_keys = {"chronic": [desc_nulls_first("rate"), "cohort"], "monthly": ["month"]}
    coalesced_df = df.coalesce(1)
    return (
        coalesced_df.sortWithinPartitions(*sort_keys[name])
        if name in sort_keys
        else coalesced_df
    )


def write_snapshot(df: DataFrame, folder: str, name: str) -> None:
    """Overwrite ``<folder>/<name>.csv`` with ``df``, using the dashboard's sort order and an uppercase header."""
    spark = df.sparkSession
    temp_dir = f"{scratch_folder(spark)}/{name}"
    _to_single_sorted_partition(df, name).toDF(*map(str.upper, df.columns)).write.csv(
        temp_dir, header=True
    )
    (part_file,) = filesystem.glob_paths(spark, f"{temp_dir}/part-*")
    csv_text = filesystem.read_text(spark, part_file)
    filesystem.write_text(spark, f"{folder}/{name}.csv", csv_text)
    log.info(
        "snapshot %s/%s.csv has %d rows", folder, name, len(csv_text.splitlines()) - 1
    )


def read_snapshot(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a snapshot with its declared schema. Fails on a missing file, a header mismatch or a malformed value."""
    path = f"{folder}/{name}.csv"
    if not filesystem.exists(spark, path):
        raise FileNotFoundError(
            f"snapshot {path} is missing; the job export_snapshots writes it"
        )
    return spark.read.csv(
        path, SNAPSHOT_COLUMNS[name], header=True, enforceSchema=False, mode="FAILFAST"
    )
