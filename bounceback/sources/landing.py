"""Reads landed CSV files as lines of text.

Files are stored either in a landing directory as ``<raw table>/<file name>``, uncompressed or gzipped, or as one row
per line in an archive table. Both expose the same interface to the loader: each file's header and its data lines.
"""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    length,
    lit,
    substr,
    substring_index,
    url_decode,
    when,
)

from bounceback.functions.literals import literal_table
from bounceback.operators.joins import prefilter_by_batch_keys
from bounceback.session import clone_session, run_concurrently
from bounceback.sources import filesystem
from bounceback.sources.scratch import stored
from bounceback.sources.tables import InputTables

ARCHIVE = "landed_lines"

_MIN_SPLIT_BYTES = 16 << 20
_FILE_LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)

_SPLIT_BYTES = "spark.sql.files.maxPartitionBytes"
_OPEN_COST = "spark.sql.files.openCostInBytes"
_WHOLE_FILE_SPLIT_SIZE = "1t"

# Up to this size, scanning a whole file for its header is cheaper than launching a separate job.
SMALL_FILE_BYTES = 8 << 20

# The lower 33 bits of ``monotonically_increasing_id`` hold the row number within the partition.
_IS_FIRST_IN_PARTITION = f"monotonically_increasing_id() % {1 << 33} = 0"


def folder_name() -> Column:
    """Return the first segment of ``file_path``, which is the file's raw table name."""
    return substring_index("file_path", "/", 1)


def in_folders(folders: Sequence[str] | None) -> Column:
    """Build a pushdown-friendly predicate for ``file_path`` being in one of ``folders``. ``None`` matches all."""
    predicate = lit(folders is None)
    for folder in folders or ():
        predicate |= col("file_path").startswith(f"{folder}/")
    return predicate


@dataclass(frozen=True)
class Landing:
    """A set of landed ``files`` keyed by ``file_path``, with their ``headers`` and all ``lines`` in ``line_text``.

    ``body_of`` removes the header rows from ``lines``. It is applied last so that file filters push down to the scan.
    """

    files: DataFrame
    headers: DataFrame
    lines: DataFrame
    body_of: Callable[[DataFrame], DataFrame]

    @property
    def body(self) -> DataFrame:
        """The data lines, excluding headers and empty lines. Whitespace-only lines are kept."""
        return self.body_of(self.lines).select("file_path", "line_text")

    def _with_each(self, transform: Callable[[DataFrame], DataFrame]) -> "Landing":
        return Landing(
            transform(self.files),
            transform(self.headers),
            transform(self.lines),
            self.body_of,
        )

    def only(self, predicate: Column) -> "Landing":
        """Filter the files by a predicate on ``file_path``."""
        return self._with_each(lambda df: df.where(predicate))

    def renamed(self, file_path: Column) -> "Landing":
        """Return a copy with paths rewritten by an expression over ``file_path``."""
        return self._with_each(lambda df: df.withColumn("file_path", file_path))

    def with_stored_headers(self) -> "Landing":
        """Return a copy with the headers materialized, so they are read only once."""
        return replace(self, headers=stored(self.headers))

    def under_header(self, column_names: Sequence[str]) -> "Landing":
        """Return a copy with every file's header replaced by ``column_names``, even if the file has no first line."""
        return replace(
            self,
            headers=self.files.withColumn("line_text", lit(",".join(column_names))),
        )


def is_archived(spark: SparkSession, source: str) -> bool:
    """Return whether a source stores its landed files in the archive table rather than as CSV files."""
    return filesystem.exists(spark, f"{source}/{ARCHIVE}.parquet")


def read_archived_lines(
    spark: SparkSession, source: str, folders: Sequence[str] | None
) -> DataFrame:
    """Read the archived lines for ``folders`` as ``file_path``, ``line_no`` (1-based) and ``line_text``."""
    return InputTables(spark, source)[ARCHIVE].where(in_folders(folders))


def open_archive(
    spark: SparkSession,
    source: str,
    folders: Sequence[str] | None,
    skipped: DataFrame | None = None,
) -> Landing:
    """Read the files in a source's archive table, filtering out lines of ``skipped`` files during the scan."""
    lines = read_archived_lines(spark, source, folders)
    files = lines.select("file_path").distinct()
    headers = lines.where("line_no = 1").drop("line_no")
    estimated_splits = (
        filesystem.size(spark, f"{source}/{ARCHIVE}.parquet") / _MIN_SPLIT_BYTES
    )
    # Even in a large archive, the new files may be concentrated in a few splits.
    has_few_splits = (
        skipped is not None or estimated_splits < spark.sparkContext.defaultParallelism
    )
    if skipped is not None:
        headers = stored(headers.join(skipped, "file_path", "left_anti"))
        lines = prefilter_by_batch_keys(lines, headers, "file_path")

    def get_data_lines(df: DataFrame) -> DataFrame:
        data_lines = df.where("line_no != 1 AND line_text != ''")
        # Repartition when there are too few splits to use all cores: parsing costs far more than the shuffle.
        return (
            data_lines.repartition("file_path", "line_no")
            if has_few_splits
            else data_lines
        )

    return Landing(files, headers, lines, get_data_lines)


def _decode_uri(uri: Column) -> Column:
    return when(
        uri.contains("%"), url_decode(F.replace(uri, lit("+"), lit("%2B")))
    ).otherwise(uri)


def _relative_file_path(spark: SparkSession, base_dir: str) -> Column:
    """Return a scanned file's path relative to ``base_dir`` as ``file_path``. Filters on it allow file pruning."""
    depth = filesystem.qualify_path(spark, base_dir).rstrip("/").count("/") + 1
    uri = col("_metadata.file_path")
    return _decode_uri(substr(uri, length(substring_index(uri, "/", depth)) + 2)).alias(
        "file_path"
    )


def _escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


def _list_files(
    spark: SparkSession, landing_dir: str, paths: Sequence[str]
) -> DataFrame:
    """List each file's ``file_path``, full ``path`` and ``length`` without reading its contents."""
    reader = spark.read.format("binaryFile").schema(_FILE_LISTING_SCHEMA)
    files = reader.load(list(map(_escape_glob, paths)), recursiveFileLookup=True)
    return files.select(_relative_file_path(spark, landing_dir), "path", "length")


def _session_with_partition_per_split(
    spark: SparkSession, split_bytes: str
) -> SparkSession:
    """Return a session that reads one split per partition, by setting the file open cost to the split size."""
    max_partitions_conf = {"spark.sql.files.maxPartitionNum": str(2**31 - 1)}
    return clone_session(
        spark,
        {_SPLIT_BYTES: split_bytes, _OPEN_COST: split_bytes} | max_partitions_conf,
    )


def _read_text_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    return spark.read.text(list(map(_escape_glob, paths)), recursiveFileLookup=True)


def _drop_header_lines(lines: DataFrame) -> DataFrame:
    """Drop headers and empty lines. Gzipped files aren't splittable, so their lines are rebalanced across tasks."""
    is_header = expr(f"{_IS_FIRST_IN_PARTITION} AND in_first_split")
    uncompressed, compressed = (
        lines.where(predicate)
        .withColumn("is_first", is_header)
        .where("NOT is_first AND line_text != ''")
        for predicate in ("NOT is_packed", "is_packed")
    )
    return uncompressed.union(compressed.hint("rebalance"))


def _read_headers(
    spark: SparkSession, listing: DataFrame, paths: Sequence[str], file_path: Column
) -> DataFrame:
    """Read each file's header. Small files share one scan; each large file gets a task that reads only one line."""
    session = _session_with_partition_per_split(spark, _WHOLE_FILE_SPLIT_SIZE)
    small_files = _read_text_files(session, paths).where(
        f"_metadata.file_size <= {SMALL_FILE_BYTES}"
    )
    lines = small_files.select(
        file_path,
        col("value").alias("line_text"),
        expr(_IS_FIRST_IN_PARTITION).alias("is_first"),
    )
    large_files = listing.where(col("length") > SMALL_FILE_BYTES).collect()
    first_lines = run_concurrently(
        spark,
        lambda file: _read_text_files(session, [file.path]).first().value,
        large_files,
    )
    large_file_headers = (
        {"file_path": file.file_path, "line_text": line}
        for file, line in first_lines.items()
    )
    headers = literal_table(
        spark, large_file_headers, "file_path string, line_text string"
    )
    return headers.union(lines.where("is_first").drop("is_first")).hint("rebalance")


def open_csv_files(
    spark: SparkSession, landing_dir: str, paths: Sequence[str]
) -> Landing:
    """Read the CSV files at or under the given full paths within a landing directory."""
    listing = _list_files(spark, landing_dir, paths)
    file_path = _relative_file_path(spark, landing_dir)
    lines = _read_text_files(
        _session_with_partition_per_split(spark, spark.conf.get(_SPLIT_BYTES)), paths
    ).select(
        file_path,
        col("value").alias("line_text"),
        expr("_metadata.file_block_start = 0 AS in_first_split"),
        expr("endswith(_metadata.file_name, '.gz') AS is_packed"),
    )
    return Landing(
        listing.select("file_path"),
        _read_headers(spark, listing, paths, file_path),
        lines,
        _drop_header_lines,
    )


def watch_files(
    spark: SparkSession, landing_dir: str, files_per_batch: int
) -> DataFrame:
    """Stream the full ``path`` of each file that arrives in a landing directory, without reading its contents."""
    reader = spark.readStream.format("binaryFile").schema(_FILE_LISTING_SCHEMA)
    return reader.load(
        landing_dir, recursiveFileLookup=True, maxFilesPerTrigger=files_per_batch
    ).select("path")


def open_landing(
    spark: SparkSession,
    source: str,
    folders: Sequence[str] | None = None,
    skipped: DataFrame | None = None,
) -> Landing:
    """Read a source's files in ``folders`` (default: all) from its archive table if present, otherwise from CSV.

    Files whose ``file_path`` is in ``skipped`` get no header and so aren't loaded. Skipped CSV files are never opened.
    """
    if is_archived(spark, source):
        return open_archive(spark, source, folders, skipped)
    expected_paths = (
        [source] if folders is None else [f"{source}/{folder}" for folder in folders]
    )
    paths = [path for path in expected_paths if filesystem.exists(spark, path)]
    if not paths:
        raise FileNotFoundError(
            f"there is no folder of landed files at {' or '.join(expected_paths)}"
        )
    if skipped is not None:
        paths = [
            file.path
            for file in _list_files(spark, source, paths)
            .join(skipped, "file_path", "left_anti")
            .collect()
        ]
    return open_csv_files(spark, source, paths)
