"""Backfill a streaming job by replaying historical rows unchanged, one delivery at a time.

Only the columns that the job reads are copied. After the replay, the job's tables, state and checkpoint are in place,
so it can continue with live deliveries to ``<target>/inbox``.
"""

from collections.abc import Callable, Sequence
from uuid import uuid4

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    format_string,
    length,
    lit,
    pmod,
    regexp_replace,
    substr,
    when,
)

from bounceback.functions.dates import timestamp_ntz_literal
from bounceback.operators.joins import broadcast_if_small
from bounceback.operators.keyed import union_all
from bounceback.sources import filesystem
from bounceback.sources.landing import folder_name
from bounceback.sources.tables import InputTables
from bounceback.sources.warehouse import Warehouse
from bounceback.streaming.runtime import FeedColumns, StreamJob

DEFAULT_DELIVERY_COUNT = 3

type JobFactory = Callable[[Warehouse, str], StreamJob]


def _prepare_pending_folder(
    warehouse: Warehouse, job: StreamJob, make_writer: Callable[[], DataFrameWriter]
) -> str:
    """Return the staging folder for the job's pending deliveries, writing them on the first call only."""
    note_key = f"replay/{job.name}"
    if not warehouse.note(note_key):
        if not warehouse.is_new:
            raise ValueError(
                f"{warehouse.root} already holds tables, to which a replay would add their rows again"
            )
        folder = f"pending/{uuid4().hex}"
        make_writer().save(f"{warehouse.root}/{folder}")
        for partition_path in filesystem.glob_paths(
            warehouse.spark, f"{warehouse.root}/{folder}/*/table=*"
        ):
            delivery_path, _, table = partition_path.rpartition("table=")
            filesystem.move(warehouse.spark, partition_path, delivery_path + table)
        warehouse.publish({}, {note_key: folder})
    return f"{warehouse.root}/{warehouse.note(note_key)}"


def replay(
    warehouse: Warehouse,
    make_job: JobFactory,
    make_writer: Callable[[], DataFrameWriter],
) -> None:
    """Stage the output of ``make_writer`` and feed it to the job one delivery at a time.

    The writer must partition by ``delivery`` and ``table``. A rerun resumes an interrupted replay and adds nothing to
    a completed one.
    """
    spark = warehouse.spark
    inbox = f"{warehouse.root}/inbox"
    job = make_job(warehouse, inbox)
    pending_folder = _prepare_pending_folder(warehouse, job, make_writer)
    filesystem.make_folder(spark, inbox)
    query = job.start()
    try:
        query.processAllAvailable()
        for delivery_path in filesystem.glob_paths(
            spark, f"{pending_folder}/delivery=*"
        ):
            filesystem.move(
                spark, delivery_path, f"{inbox}/{delivery_path.rpartition('=')[2]}"
            )
            query.processAllAvailable()
    finally:
        query.stop()
    job.ensure_tables()


def _delivery_name(index: Column) -> Column:
    return format_string("history-%06d", index)


def partition_by_load_time(
    tables: InputTables, feeds: Sequence[FeedColumns], num_deliveries: int
) -> DataFrameWriter:
    """Return a writer that splits the feeds into deliveries covering equal, consecutive ``loaded_at`` intervals."""
    df = union_all(
        tables[projection.feed.table].selectExpr(
            *projection.schema.names, f"'{projection.feed.table}' AS table"
        )
        for projection in feeds
    )
    min_ts, max_ts = df.agg(F.min("loaded_at"), F.max("loaded_at")).first()
    bucket = lit(0)
    for index in range(1, num_deliveries) if min_ts else ():
        lower_bound = timestamp_ntz_literal(
            min_ts + (max_ts - min_ts) * index / num_deliveries
        )
        bucket = when(col("loaded_at") >= lower_bound, index).otherwise(bucket)
    return (
        df.withColumn("delivery", _delivery_name(bucket))
        .write.format("parquet")
        .partitionBy("delivery", "table")
    )


def replay_feeds(
    spark: SparkSession,
    source: str,
    target: str | None,
    make_job: JobFactory,
    feeds: Sequence[FeedColumns],
    num_deliveries: int,
) -> Warehouse:
    """Replay a source's claim feeds through a job in load order and return the job's warehouse."""
    warehouse = Warehouse(spark, target)
    replay(
        warehouse,
        make_job,
        lambda: partition_by_load_time(
            InputTables(spark, source), feeds, num_deliveries
        ),
    )
    return warehouse


def split_archive_into_files(
    archive: DataFrame, num_deliveries: int, lines_per_part: int = 100_000
) -> DataFrameWriter:
    """Return a writer that rebuilds CSV files from archived lines, assigning each file to a single delivery.

    Files without a header are skipped. Each file is written as a folder of parts that all start with the header, so
    no single task has to write a large file.
    """
    headers = archive.where("line_no = 1")
    lines = archive.withColumn("part", expr(f"line_no div {lines_per_part}"))
    later_parts = lines.where("part != 0").select("file_path", "part").distinct()
    valid_lines = lines.join(
        broadcast_if_small(headers.select("file_path")), "file_path", "left_semi"
    )
    partition_cols = {
        "delivery": _delivery_name(pmod(F.hash("file_path"), lit(num_deliveries))),
        "table": folder_name(),
        "file": substr("file_path", length(folder_name()) + 2),
        "part": col("part"),
    }
    parts = valid_lines.unionByName(later_parts.join(headers, "file_path")).repartition(
        "file_path", "part"
    )
    ordered = parts.withColumns(partition_cols).sortWithinPartitions(
        *partition_cols, col("line_no") != 1, "line_no"
    )
    return (
        ordered.select(*partition_cols, "line_text")
        .write.format("text")
        .partitionBy(*partition_cols)
    )


def original_file_name(path_col: str) -> Column:
    """Strip the part suffix added by ``split_archive_into_files``, leaving the path shared by all parts of a file."""
    return regexp_replace(path_col, r"/part=\d+/[^/]+$", "")
