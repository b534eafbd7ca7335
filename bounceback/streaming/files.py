"""Streaming ingestion of claim files from a landing folder."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct

from bounceback.ingest.loading import get_declared_table, write_raw_tables
from bounceback.operators.keyed import union_all
from bounceback.plans.layout import claim_partition_columns, total_amount
from bounceback.sources.landing import (
    read_archived_lines,
    folder_name,
    open_csv_files,
    is_archived,
    watch_files,
)
from bounceback.sources.schemas import FEEDS
from bounceback.sources.warehouse import TableFiles, Warehouse
from bounceback.streaming.replay import (
    DEFAULT_DELIVERY_COUNT,
    split_archive_into_files,
    replay,
    original_file_name,
)
from bounceback.streaming.runtime import StreamJob

# Maximum number of file paths per micro-batch. Remaining files are deferred to the next batch.
FILES_PER_BATCH = 10_000

_FEED_TABLES = tuple(feed.table for feed in FEEDS)


def ingest_files(warehouse: Warehouse, inbox: str) -> StreamJob:
    """Build a job that appends new claim CSV files to their raw tables and quarantines malformed lines.

    ``inbox`` is a landing folder, or a glob matching several. Rows are partitioned by claim type and year, and stamped
    with their batch's processing time in UTC.
    """

    def process_batch(batch: DataFrame, _: int) -> dict[str, TableFiles]:
        loaded_at = datetime.now(UTC).replace(tzinfo=None)
        paths = [row.path for row in batch.collect()]
        tables = [
            get_declared_table(feed.table, loaded_at, **claim_partition_columns(feed))
            for feed in FEEDS
            if f"raw.{feed.table}" not in warehouse
            or any(f"/{feed.table}/" in path for path in paths)
        ]
        files_by_table = write_raw_tables(
            warehouse, open_csv_files(warehouse.spark, inbox, paths), tables
        )
        return {
            name: warehouse.appended(name, files)
            for name, files in files_by_table.items()
        }

    return StreamJob(
        "ingest_files",
        warehouse,
        watch_files(warehouse.spark, inbox, FILES_PER_BATCH),
        process_batch,
    )


def stream_file_ingest(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    deliveries: int = DEFAULT_DELIVERY_COUNT,
) -> DataFrame:
    """Stream landed claim files into the raw tables exactly once, and return a summary per table and year.

    A landing folder is read in place until the stream has caught up. An archive is first restored to CSV files,
    which are then replayed in several ``deliveries``.
    """
    warehouse = Warehouse(spark, target)
    if is_archived(spark, source):
        replay(
            warehouse,
            lambda warehouse, inbox: ingest_files(warehouse, f"{inbox}/*"),
            lambda: split_archive_into_files(
                read_archived_lines(spark, source, _FEED_TABLES), deliveries
            ),
        )
    else:
        ingest_files(warehouse, source).catch_up()
    file_count = count_distinct(original_file_name("file_path")).alias("files")
    return (
        union_all(warehouse.table(f"raw.{table}") for table in _FEED_TABLES)
        .groupBy(folder_name().alias("raw_table"), "claim_year")
        .agg(file_count, count("*").alias("loaded_rows"), total_amount())
    )
