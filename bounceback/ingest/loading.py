"""Load landed files into raw tables. Invalid lines are quarantined and never fail a load.

Each raw table ``raw.<table>`` has a quarantine table ``rejected.<table>`` and a file manifest ``loaded_files.<table>``.
A single pass over the lines populates the first two, and all three are published together.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from bounceback.functions.dates import timestamp_ntz_literal
from bounceback.ingest.parsing import (
    VALIDATION_COLUMNS,
    make_line_parser,
    get_rejected_lines,
    cast_to_schema,
)
from bounceback.operators.keyed import union_all
from bounceback.session import run_concurrently
from bounceback.sources.landing import Landing, folder_name, in_folders, open_landing
from bounceback.sources.schemas import (
    CARRIER,
    DRUG,
    FILE_SCHEMAS,
    INPATIENT,
    RAW_TABLES,
    SUMMARY_TABLES,
    TABLE_SCHEMAS,
)
from bounceback.sources.tables import LOAD_ID
from bounceback.sources.warehouse import WRITE_PARTITION_COLUMN, TableFiles, Warehouse

# Column names reserved for the loader's internal use.
RESERVED_COLUMNS = (
    *VALIDATION_COLUMNS,
    "well_formed",
    "layer",
    WRITE_PARTITION_COLUMN,
    LOAD_ID,
)


@dataclass(frozen=True, eq=False)
class RawTable:
    """The target table for a folder's files. ``added`` defines extra columns, which may be used for partitioning."""

    name: str
    folder: str
    schema: StructType
    added: Mapping[str, Column] = field(default_factory=dict)
    partition_by: Sequence[str] = ()


def get_declared_table(
    name: str, loaded_at: datetime | None = None, **partition_cols: Column
) -> RawTable:
    """Return the definition of one of the seven raw tables.

    Claim rows are stamped with ``loaded_at`` instead of the current time, so that reruns are deterministic.
    """
    audit_cols = (
        {"loaded_at": timestamp_ntz_literal(loaded_at)}
        if "loaded_at" in TABLE_SCHEMAS[name].names
        else {}
    )
    return RawTable(
        name,
        name,
        FILE_SCHEMAS[name],
        audit_cols | partition_cols,
        list(partition_cols),
    )


def _write_table(
    warehouse: Warehouse, table: RawTable, parsed: DataFrame, files: DataFrame
) -> dict[str, TableFiles]:
    """Write a table's valid rows, rejected lines and file manifest in one job, partitioned by layer."""
    lines = cast_to_schema(parsed, table.schema).selectExpr(
        "* EXCEPT (line_text)",
        "if(reason IS NULL, NULL, line_text) AS line_text",
        "if(reason IS NULL, 'raw', 'rejected') AS layer",
        f"'{uuid4().hex}' AS {LOAD_ID}",
    )
    manifest = files.selectExpr("file_path", "'loaded_files' AS layer")
    rows = union_all([lines.withColumns(dict(table.added)), manifest])
    written = warehouse.write(
        f"raw.{table.name}", rows, partition_by=["layer", *table.partition_by]
    )

    columns_by_layer = {
        "raw": (*table.schema.names, *table.added, "file_path", LOAD_ID),
        "rejected": VALIDATION_COLUMNS,
        "loaded_files": ("file_path",),
    }
    return {
        f"{layer}.{table.name}": TableFiles(
            StructType([written.schema[column] for column in columns]),
            [
                folder
                for folder in written.folders
                if f"layer={layer}" in folder.split("/")
            ],
            hidden=[LOAD_ID] if layer == "raw" else [],
        )
        for layer, columns in columns_by_layer.items()
    }


def write_raw_tables(
    warehouse: Warehouse, landing: Landing, tables: Sequence[RawTable]
) -> dict[str, TableFiles]:
    """Load each table's files, mapping columns by header name, and return the written files ready to publish."""
    landing = landing.with_stored_headers()
    parse = make_line_parser(
        landing.headers, {table.folder: table.schema for table in tables}
    )

    def write(table: RawTable) -> dict[str, TableFiles]:
        table_landing = landing.only(in_folders([table.folder]))
        return _write_table(
            warehouse, table, parse(table_landing.body), table_landing.headers
        )

    written = run_concurrently(warehouse.spark, write, tables)
    return {
        name: files for layers in written.values() for name, files in layers.items()
    }


def read_loaded_files(warehouse: Warehouse, tables: Sequence[str]) -> DataFrame | None:
    """Return the ``file_path`` of every file in the tables' manifests, or None if no manifest exists yet."""
    manifests = [
        warehouse.table(name)
        for table in tables
        if (name := f"loaded_files.{table}") in warehouse
    ]
    return union_all(manifests) if manifests else None


def append_files(
    warehouse: Warehouse, landing: Landing, tables: Sequence[RawTable]
) -> dict[str, TableFiles]:
    """Append to raw tables, creating them if needed, and return the new files. Existing rows are unchanged."""
    written = write_raw_tables(warehouse, landing, tables)
    warehouse.publish(
        {name: warehouse.appended(name, files) for name, files in written.items()}
    )
    return written


def build_load_report(warehouse: Warehouse, tables: Sequence[str]) -> DataFrame:
    """Count the loaded and rejected rows of each file loaded into the given tables."""
    layer_dfs = []
    for layer in ("raw", "rejected", "loaded_files"):
        paths = [
            path
            for table in tables
            for path in warehouse.paths(warehouse.files(f"{layer}.{table}"))
        ]
        layer_df = warehouse.spark.read.schema("file_path string").parquet(*paths)
        layer_dfs.append(layer_df.selectExpr("file_path", f"'{layer}' AS layer"))
    counts = expr("count_if(layer = 'raw') AS loaded_rows"), expr(
        "count_if(layer = 'rejected') AS rejected_rows"
    )
    return (
        union_all(layer_dfs)
        .groupBy("file_path", folder_name().alias("raw_table"))
        .agg(*counts)
    )


def _replace_tables(
    spark: SparkSession,
    source: str,
    target: str | None,
    table_names: Sequence[str],
    loaded_at: datetime | None = None,
) -> Warehouse:
    warehouse = Warehouse(spark, target)
    tables = [get_declared_table(name, loaded_at) for name in table_names]
    warehouse.publish(
        write_raw_tables(warehouse, open_landing(spark, source, table_names), tables)
    )
    return warehouse


def raw_load(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    loaded_at: datetime | None = None,
) -> DataFrame:
    """Overwrite the seven raw tables with the landed files, and return a per-file load report.

    A file's folder determines its table, and columns are mapped by header name, in any order and case. Unknown columns
    are ignored and missing ones are null. Lines that are malformed or have a value invalid for its column's type are
    quarantined without failing the load. ``loaded_at`` stamps the claim rows for the freshness and incremental jobs.
    """
    return build_load_report(
        _replace_tables(spark, source, target, RAW_TABLES, loaded_at), RAW_TABLES
    )


def load_rejected_lines(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Quarantine the landed lines that a load would reject, with the reasons, so that the sender can fix them.

    This is a dry run: no raw table is modified.
    """
    landing = open_landing(spark, source, RAW_TABLES).with_stored_headers()
    rejected = get_rejected_lines(
        make_line_parser(landing.headers, FILE_SCHEMAS)(landing.body)
    )
    return Warehouse(spark, target).save(
        "audit.rejected_lines", rejected.select(folder_name().alias("raw_table"), "*")
    )


def load_inpatient_claims(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    loaded_at: datetime | None = None,
) -> DataFrame:
    """Overwrite the raw inpatient claims table with the landed files, regardless of column order and case.

    Returns the loaded rows. They are typed as in ``raw_load`` and otherwise unchanged: duplicates, missing IDs and
    invalid dates are handled by staging and the data quality checks.
    """
    warehouse = _replace_tables(spark, source, target, [INPATIENT.table], loaded_at)
    return warehouse.table(f"raw.{INPATIENT.table}").drop("loaded_at", "file_path")


def load_beneficiary_summaries(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Overwrite each year's raw beneficiary summary table with the landed files.

    Returns the rows of all three years, typed as in ``raw_load``, each with the name of its ``raw_table``.
    """
    tables = list(SUMMARY_TABLES.values())
    warehouse = _replace_tables(spark, source, target, tables)
    summaries = union_all(warehouse.table(f"raw.{table}") for table in tables)
    return summaries.select(folder_name().alias("raw_table"), "*").drop("file_path")


def load_carrier_claims(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    loaded_at: datetime | None = None,
) -> DataFrame:
    """Incrementally append new carrier (physician) claim files to the raw table, parsing each with its own header.

    This feed arrives in several files with different layouts. Files are tracked by path and loaded only once, but
    claims are not deduplicated across files. Returns the full table, with each row's source file.
    """
    warehouse = Warehouse(spark, target)
    table = get_declared_table(CARRIER.table, loaded_at)
    append_files(
        warehouse,
        open_landing(
            spark, source, [table.folder], read_loaded_files(warehouse, [table.name])
        ),
        [table],
    )
    return warehouse.table(f"raw.{table.name}").select("file_path", *table.schema.names)


def load_drug_events_by_position(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    loaded_at: datetime | None = None,
) -> DataFrame:
    """Overwrite the raw drug events table, mapping columns by position because the header names are unreliable.

    The first line of each file is skipped, and all remaining lines must have exactly the table's eight fields.
    """
    warehouse = Warehouse(spark, target)
    table = get_declared_table(DRUG.table, loaded_at)
    landing = open_landing(spark, source, [table.folder]).under_header(
        table.schema.names
    )
    warehouse.publish(write_raw_tables(warehouse, landing, [table]))
    return warehouse.table(f"raw.{table.name}").drop("loaded_at", "file_path")
