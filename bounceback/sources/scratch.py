"""Scratch space on shared storage, so that intermediate results survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from bounceback.sources import filesystem

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_cleanup_stack: ContextVar[ExitStack | None] = ContextVar("releases", default=None)


def _get_shared_folder(spark: SparkSession) -> str:
    if (
        shared_dir := spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    ):
        return shared_dir
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise ValueError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return f"file://{tempfile.gettempdir()}"


def scratch_folder(spark: SparkSession) -> str:
    """Create a directory on shared storage, deleted when the application or a ``short_lived_scratch`` block exits."""
    temp_dir = filesystem.TemporaryFolder(spark, _get_shared_folder(spark))
    if stack := _cleanup_stack.get():
        stack.callback(temp_dir.release)
    return temp_dir.path


@contextmanager
def short_lived_scratch() -> Iterator[None]:
    """On exit, delete the scratch directories that this thread created within the block.

    Streaming jobs run indefinitely, so they can't rely on cleanup at application exit.
    """
    with ExitStack() as stack:
        stack.callback(_cleanup_stack.reset, _cleanup_stack.set(stack))
        yield


def stored(rows: DataFrame, reader: SparkSession | None = None) -> DataFrame:
    """Materialize a DataFrame to scratch space and read it back, computing it once and truncating its lineage.

    The result is bound to the ``reader`` session, which defaults to the input DataFrame's session.
    """
    spark = reader or rows.sparkSession
    path = f"{scratch_folder(spark)}/rows"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
