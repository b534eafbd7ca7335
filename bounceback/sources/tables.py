"""Access to the input tables by logical name."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, xxhash64

from bounceback.sources import filesystem
from bounceback.sources.schemas import FEEDS, SUMMARY_TABLES, TABLE_SCHEMAS, Feed
from bounceback.sources.warehouse import TableFiles, Warehouse

# Hidden column of a raw table that identifies the load each row came from.
LOAD_ID = "load_id"


class InputTables:
    """Reads input tables from a source folder's warehouse, falling back to ``<name>.parquet``."""

    def __init__(self, spark: SparkSession, source: str):
        self.spark = spark
        self.warehouse = Warehouse(spark, source)

    def __contains__(self, name: str) -> bool:
        return f"raw.{name}" in self.warehouse or filesystem.exists(
            self.spark, f"{self.warehouse.root}/{name}.parquet"
        )

    def __getitem__(self, name: str) -> DataFrame:
        schema = TABLE_SCHEMAS[name]
        if f"raw.{name}" in self.warehouse:
            return self.warehouse.table(f"raw.{name}").selectExpr(*schema.names)
        return self.spark.read.schema(schema).parquet(
            f"{self.warehouse.root}/{name}.parquet"
        )

    def optional(self, name: str) -> DataFrame:
        """Read an optional table, or return an empty DataFrame with its schema if it doesn't exist."""
        return (
            self[name]
            if name in self
            else self.warehouse.read(TableFiles(TABLE_SCHEMAS[name]))
        )

    def with_delivery(self, name: str) -> DataFrame:
        """Read a table and add a ``delivery`` hash identifying each row's warehouse load, or else its source file."""
        if f"raw.{name}" in self.warehouse:
            files = self.warehouse.files(f"raw.{name}")
            df = self.warehouse.read(files)
            lineage_columns = [
                LOAD_ID if LOAD_ID in files.hidden else lit(",".join(files.folders))
            ]
        else:
            df = self[name]
            lineage_columns = [
                f"_metadata.file_{field}"
                for field in ("path", "size", "modification_time")
            ]
        return df.select(
            *TABLE_SCHEMAS[name].names,
            F.hex(xxhash64(*lineage_columns)).alias("delivery"),
        )

    def summaries(self) -> dict[int, DataFrame]:
        """Return the raw member summaries by calendar year."""
        return {year: self[table] for year, table in SUMMARY_TABLES.items()}

    def feeds(self, *feeds: Feed) -> dict[Feed, DataFrame]:
        """Return the raw table for each of the given claim feeds, defaulting to all four."""
        return {feed: self[feed.table] for feed in feeds or FEEDS}

    @cached_property
    def _raw_schema(self) -> str:
        return self.warehouse.name_layer("raw")

    def relation(self, name: str) -> str:
        """Return a table reference for a ``FROM`` clause, for views that must stay valid across sessions and loads."""
        if f"raw.{name}" not in self.warehouse:
            return f"parquet.`{self.warehouse.root}/{name}.parquet`"
        return f"{self._raw_schema}.{name}"
