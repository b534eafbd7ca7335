"""A folder of Parquet tables with staged writes and atomic publishing.

Every write is staged in a new folder that is invisible to readers. Publishing commits a small JSON manifest to
``_versions`` that lists the folders of all tables, along with metadata (notes) such as the batches applied so far. As a
result, multiple tables and a batch record are updated atomically, a job can read the table it is overwriting, and a
failed job leaves the last published version intact. Nothing is ever deleted; ``unused_folders`` lists what a retention
job may remove.

A warehouse supports one writer at a time and any number of readers.
"""

import json
import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from copy import copy
from dataclasses import dataclass, replace
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from bounceback.operators.keyed import drop_superseded_rows
from bounceback.session import run_concurrently
from bounceback.sources import filesystem
from bounceback.sources.catalog import Catalog
from bounceback.sources.scratch import scratch_folder

# When a table or partition exceeds this many folders, its newest folders are compacted.
MAX_FOLDERS = 16

# Keyed tables are merge-on-read: every read joins against the delta folders, whose rows supersede earlier ones. So a
# table is also compacted once its deltas exceed both this size and this fraction of the other folders' size.
TRIFLING_BYTES = 64 << 20
MAX_REPLACING_SHARE = 0.25

# Partition column that identifies each write's folder. Its values sort in commit order.
WRITE_PARTITION_COLUMN = "write"
_WRITE_PARTITION_PATTERN = re.compile(f"(?<=/){WRITE_PARTITION_COLUMN}=[^/]+")

_VERSIONS_PER_HINT = 16

type KeyFilter = Callable[[DataFrame], DataFrame]


def _range_partition_and_sort(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    return (
        rows.repartitionByRange(*columns).sortWithinPartitions(*columns)
        if columns
        else rows
    )


@dataclass(frozen=True)
class TableFiles:
    """The folders that make up one version of a table, relative to the warehouse root.

    If ``key`` is set, a row in a later folder supersedes rows with the same key in earlier folders. ``batches`` lists
    the batches already merged into the table. ``hidden`` columns are internal and aren't exposed to readers.
    ``additions`` are the insert-only folders: their keys were all new, so they supersede nothing.
    """

    schema: StructType
    folders: Sequence[str] = ()
    key: Sequence[str] = ()
    batches: Sequence[str] = ()
    hidden: Sequence[str] = ()
    additions: Sequence[str] = ()

    @property
    def replacing(self) -> list[str]:
        """The delta folders, whose rows may supersede earlier rows."""
        return [
            folder
            for folder in self.folders[1:]
            if self.key and folder not in self.additions
        ]

    @property
    def shown(self) -> StructType:
        """The schema exposed to readers, without the hidden columns."""
        return StructType(
            [field for field in self.schema if field.name not in self.hidden]
        )

    def to_json(self) -> dict[str, Any]:
        return {**vars(self), "schema": self.schema.jsonValue()}

    @classmethod
    def from_json(cls, entry: Mapping[str, Any]) -> "TableFiles":
        return cls(**{**entry, "schema": StructType.fromJson(entry["schema"])})


class Warehouse:
    """Versioned tables named ``layer.table`` under one root folder, which defaults to a scratch folder."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.root = filesystem.qualify_path(spark, folder or scratch_folder(spark))
        self.catalog = Catalog(spark, self.root)
        version = self._latest_version()
        empty_state = {"version": 0, "tables": {}, "notes": {}}
        self._state = (
            json.loads(filesystem.read_text(spark, self._version_file(version)))
            if version
            else empty_state
        )

    def _version_file(self, version: int) -> str:
        return f"{self.root}/_versions/{version:012d}.json"

    def _latest_version(self) -> int:
        """Find the latest version by scanning forward from the version hint. List all manifests only if it's absent."""
        hint_path = f"{self.root}/_versions/latest"
        if not (
            filesystem.exists(self.spark, hint_path)
            and (start_version := filesystem.read_text(self.spark, hint_path))
        ):
            last_manifest = filesystem.last_matching(
                self.spark, f"{self.root}/_versions/*.json"
            )
            start_version = (
                last_manifest.rpartition("/")[2].removesuffix(".json")
                if last_manifest
                else 0
            )
        version = int(start_version)
        while filesystem.exists(self.spark, self._version_file(version + 1)):
            version += 1
        return version

    def __contains__(self, name: str) -> bool:
        return name in self._state["tables"]

    @property
    def is_new(self) -> bool:
        """True if nothing has been published yet."""
        return self._state["version"] == 0

    def without(self, *names: str) -> "Warehouse":
        """Return a copy of this warehouse that excludes the given tables. Publishing from the copy drops them."""
        clone = copy(self)
        tables = {
            name: files
            for name, files in self._state["tables"].items()
            if name not in names
        }
        clone._state = {**self._state, "tables": tables}
        return clone

    def note(self, note_key: str, default: Any = None) -> Any:
        """Return the metadata value last published under ``note_key``, or ``default``."""
        return self._state["notes"].get(note_key, default)

    def files(self, name: str) -> TableFiles:
        """Return the published files of a table."""
        if name not in self:
            raise LookupError(f"{self.root} has no published table {name}")
        return TableFiles.from_json(self._state["tables"][name])

    def table(self, name: str, only: KeyFilter | None = None) -> DataFrame:
        """Read a published table, filtered as in ``read``. Later commits don't affect the returned DataFrame."""
        files = self.files(name)
        return self.read(files, only).drop(*files.hidden)

    def paths(self, files: TableFiles) -> list[str]:
        """Return the full paths of a table's folders."""
        return [f"{self.root}/{folder}" for folder in files.folders]

    def read(self, files: TableFiles, only: KeyFilter | None = None) -> DataFrame:
        """Read the given files, published or not, including hidden columns.

        ``only`` filters on the table's key columns. It is applied before superseded rows are dropped, so a batch that
        looks up its own keys doesn't shuffle the rest of the table.
        """
        paths = self.paths(files)
        reader = self.spark.read.schema(
            StructType([*files.schema]).add(WRITE_PARTITION_COLUMN, "string")
        )
        if paths:
            reader = reader.option(
                "basePath", paths[0].rpartition(f"/{WRITE_PARTITION_COLUMN}=")[0]
            )
        df = reader.parquet(*paths)
        if only:
            df = only(df)
        if files.replacing:
            delta_df = reader.parquet(
                *self.paths(replace(files, folders=files.replacing))
            )
            df = drop_superseded_rows(df, delta_df, files.key, WRITE_PARTITION_COLUMN)
        return df.selectExpr(*(f"`{name}`" for name in files.schema.names))

    def _new_write(self) -> str:
        return f"{WRITE_PARTITION_COLUMN}=v{self._state['version']:012d}-{uuid4().hex[:12]}"

    def write(
        self,
        name: str,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        arrange_by: Sequence[str] = (),
    ) -> TableFiles:
        """Write rows to a new folder of a table, without publishing them.

        ``arrange_by`` clusters the rows across and within files to enable data skipping on lookups. Range partitioning
        uses all of these columns, so a skewed value in the first one is spread over many files.
        """
        folder = f"{name.replace('.', '/')}/{self._new_write()}"
        _range_partition_and_sort(rows, arrange_by).write.partitionBy(
            *partition_by
        ).parquet(f"{self.root}/{folder}")
        if not partition_by:
            return TableFiles(rows.schema, [folder])
        partition_paths = filesystem.glob_paths(
            self.spark,
            "/".join([self.root, folder, *(f"{column}=*" for column in partition_by)]),
        )
        return TableFiles(
            rows.schema,
            [path.removeprefix(f"{self.root}/") for path in partition_paths],
        )

    def write_all(self, tables: Mapping[str, DataFrame]) -> dict[str, TableFiles]:
        """Write several tables concurrently, without publishing them."""
        return run_concurrently(
            self.spark, lambda name: self.write(name, tables[name]), tables
        )

    def appended(
        self, name: str, new_files: TableFiles, arrange_by: Sequence[str] = ()
    ) -> TableFiles:
        """Return a table's existing files, if any, with ``new_files`` appended. Compacts folders as needed."""
        existing_files = (
            self.files(name) if name in self else TableFiles(new_files.schema)
        )
        new_files = replace(
            new_files, additions=[*existing_files.additions, *new_files.additions]
        )
        partitions = defaultdict(list)
        for folder in (*existing_files.folders, *new_files.folders):
            partitions[_WRITE_PARTITION_PATTERN.sub("", folder)].append(folder)
        compacted_partitions = (
            self._few_folders(replace(new_files, folders=folders), arrange_by)
            for folders in partitions.values()
        )
        active_folders = [
            folder for folders in compacted_partitions for folder in folders
        ]
        return replace(
            new_files,
            folders=active_folders,
            additions=[
                folder for folder in new_files.additions if folder in active_folders
            ],
        )

    def upserted(
        self,
        name: str,
        new_files: TableFiles,
        key: Sequence[str],
        arrange_by: Sequence[str] = (),
    ) -> TableFiles:
        """Return a table's files after upserting ``new_files``, which must have one row per key.

        Only the new rows are written, so a small batch is cheap regardless of table size.
        """
        return self.appended(name, replace(new_files, key=key), arrange_by)

    def _few_folders(
        self, files: TableFiles, arrange_by: Sequence[str]
    ) -> Sequence[str]:
        """Compact the folders if they exceed the delta size or folder count threshold, and return the result.

        Count-based compaction skips old folders larger than all later ones combined, until the table has doubled.
        """
        if len(files.folders) <= (1 if files.key else MAX_FOLDERS):
            return files.folders
        sizes = [filesystem.size(self.spark, path) for path in self.paths(files)]
        start = 0
        delta_bytes = sum(
            size
            for folder, size in zip(files.folders, sizes, strict=True)
            if folder in files.replacing
        )
        if delta_bytes > max(
            TRIFLING_BYTES, MAX_REPLACING_SHARE * (sum(sizes) - delta_bytes)
        ):
            return self.compacted(files, arrange_by).folders
        if len(files.folders) <= MAX_FOLDERS:
            return files.folders
        while start < MAX_FOLDERS // 2 and sizes[start] > sum(sizes[start + 1 :]):
            start += 1
        return [
            *files.folders[:start],
            *self.compacted(
                replace(files, folders=files.folders[start:]), arrange_by
            ).folders,
        ]

    def compacted(
        self, files: TableFiles, arrange_by: Sequence[str] = ()
    ) -> TableFiles:
        """Compact the given folders, which must belong to the same partition, into one new folder."""
        folder = _WRITE_PARTITION_PATTERN.sub(self._new_write(), files.folders[0])
        partition_columns = re.findall(r"([^/]+)=", folder)
        _range_partition_and_sort(
            self.read(files).drop(*partition_columns), arrange_by
        ).write.parquet(f"{self.root}/{folder}")
        return replace(files, folders=[folder])

    def publish(
        self, tables: Mapping[str, TableFiles], notes: Mapping[str, Any] | None = None
    ) -> None:
        """Atomically commit new table versions and metadata. Fails if another job has published in the meantime.

        Tables whose layer has a catalog schema are also registered or updated in the catalog.
        """
        layers = {name.partition(".")[0] for name in tables}
        schemas = {
            layer: self.catalog.claim(layer)
            for layer in layers
            if self.catalog.schema_of(layer)
        }
        state = {
            "version": self._state["version"] + 1,
            "tables": {
                **self._state["tables"],
                **{name: files.to_json() for name, files in tables.items()},
            },
            "notes": {**self._state["notes"], **(notes or {})},
        }
        filesystem.create_text_file(
            self.spark, self._version_file(state["version"]), json.dumps(state)
        )
        self._state = state
        if state["version"] % _VERSIONS_PER_HINT == 0:
            filesystem.write_text(
                self.spark, f"{self.root}/_versions/latest", str(state["version"])
            )
        self._point(schemas, tables)

    def name_layer(self, layer: str, schema: str | None = None) -> str:
        """Register a layer's tables in the catalog, now and on every later commit, and return the schema name."""
        schema = self.catalog.claim(layer, schema)
        self._point({layer: schema}, self._state["tables"])
        return schema

    def _point(self, schemas: Mapping[str, str], names: Iterable[str]) -> None:
        """Register unpartitioned single-folder tables as external tables, and the rest as views to avoid a rewrite."""
        for name in names:
            layer, _, table = name.partition(".")
            if layer in schemas:
                files = self.files(name)
                if len(files.folders) == 1 and not any(
                    f"/{column}=" in files.folders[0] for column in files.schema.names
                ):
                    self.catalog.set_table(
                        f"{schemas[layer]}.{table}", *self.paths(files), files.shown
                    )
                else:
                    self.catalog.set_view(
                        f"{schemas[layer]}.{table}", self._as_query(files)
                    )

    def _as_query(self, files: TableFiles) -> str:
        """Build a SQL query that returns the same rows as ``table``."""
        types = {
            f"`{field.name}`": field.dataType.simpleString() for field in files.shown
        }
        select_list = ", ".join(
            f"CAST({name if files.folders else 'NULL'} AS {types[name]}) AS {name}"
            for name in types
        )
        if not files.folders:
            return f"SELECT {select_list} WHERE false"
        base_path = json.dumps(
            self.paths(files)[0].rpartition(f"/{WRITE_PARTITION_COLUMN}=")[0],
            ensure_ascii=False,
        )

        def build_relation(folders: Sequence[str]) -> str:
            return f"parquet.`{self.root}/{{{','.join(folders)}}}` WITH ('basePath' = {base_path})"

        query = f"SELECT {select_list} FROM {build_relation(files.folders)} AS earlier"
        if not files.replacing:
            return query
        join_conditions = [
            *(f"earlier.{column} <=> later.{column}" for column in files.key),
            f"later.{WRITE_PARTITION_COLUMN} > earlier.{WRITE_PARTITION_COLUMN}",
        ]
        return f"{query} ANTI JOIN {build_relation(files.replacing)} AS later ON {' AND '.join(join_conditions)}"

    def save(self, name: str, rows: DataFrame, **layout: Sequence[str]) -> DataFrame:
        """Overwrite and publish a table, then return it as stored. ``layout`` options are passed to ``write``."""
        self.publish({name: self.write(name, rows, **layout)})
        return self.table(name)

    def unused_folders(self) -> list[str]:
        """List the folders that no published table references: superseded versions and orphans from failed jobs."""
        folders = (
            folder
            for table in self._state["tables"].values()
            for folder in table["folders"]
        )
        referenced_paths = {
            "/".join([self.root, *folder.split("/")[:3]]) for folder in folders
        }
        return [
            path
            for path in filesystem.glob_paths(
                self.spark, f"{self.root}/*/*/{WRITE_PARTITION_COLUMN}=*"
            )
            if path not in referenced_paths
        ]
