"""Schema inference from landed files, for feeds and columns that have no declared schema yet."""

import re
from collections import defaultdict
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    elt,
    expr,
    lit,
    posexplode_outer,
    size,
    struct,
    when,
)
from pyspark.sql.types import DataType, DecimalType, StringType, StructType

from bounceback.functions.csv_fields import parse_fields, parse_header
from bounceback.ingest.loading import (
    RESERVED_COLUMNS,
    RawTable,
    build_load_report,
    write_raw_tables,
)
from bounceback.sources.landing import Landing, folder_name, open_landing
from bounceback.sources.warehouse import TableFiles, Warehouse

INFERRED_COLUMNS = "audit.inferred_columns"

# The inferred types from narrowest to widest.
INFERRED_TYPES = ("integer", "decimal", "string")

# Numeric columns use Spark's maximum precision. Decimals use this default scale unless their values need another.
_DIGITS, _USUAL_SCALE = 38, 9

# Hidden inference columns: the 1-based rank in INFERRED_TYPES, and the maximum integer and fractional digit counts.
_TYPE_WIDTH_COLUMNS = ("breadth", "whole_digits", "scale")

# No leading zeros: a value like 0389 is a code, and would lose its meaning if cast to a number.
_NUMBER_PATTERN = r"\A[+-]?(?:0|[1-9]\d*+)(?:\.\d++)?\z"


def infer_columns(landing: Landing) -> DataFrame:
    """Return one row per file and header field, with its narrowest compatible type and its null and non-null counts.

    Values are aggregated by file and field count before the join to the headers, so raw lines are never joined or
    shuffled. The join drops malformed lines because their field count doesn't match the header's.
    """
    join_keys = ["file_path", "width", "at"]
    value = col("value")

    def explode_fields(lines: DataFrame) -> DataFrame:
        exploded = posexplode_outer("fields").alias("at", "value")
        return lines.select("file_path", size("fields").alias("width"), exploded)

    type_rank = when(~value.rlike(_NUMBER_PATTERN), 3).otherwise(
        value.contains(".").cast("int") + 1
    )
    profile = (
        explode_fields(landing.body.withColumn("fields", parse_fields("line_text")))
        .groupBy(*join_keys)
        .agg(
            F.max(type_rank).alias("breadth"),
            expr(
                "max(length(btrim(substring_index(value, '.', 1), '+-'))) AS whole_digits"
            ),
            expr("max(length(split_part(value, '.', 2))) AS scale"),
            count_if(value.isNull()).alias("null_values"),
            count(value).alias("filled_values"),
        )
    )
    header_fields = explode_fields(
        landing.headers.withColumn("fields", parse_header("line_text"))
    ).where("at IS NOT NULL")
    return header_fields.join(profile, join_keys, "left").select(
        "file_path",
        (col("at") + 1).alias("column_position"),
        value.alias("column_name"),
        elt(coalesce("breadth", lit(3)), *map(lit, INFERRED_TYPES)).alias(
            "inferred_type"
        ),
        *(
            coalesce(count_col, lit(0)).alias(count_col)
            for count_col in ("null_values", "filled_values")
        ),
        *_TYPE_WIDTH_COLUMNS,
    )


def _publish_columns(warehouse: Warehouse, landing: Landing) -> DataFrame:
    files = replace(
        warehouse.write(INFERRED_COLUMNS, infer_columns(landing)),
        hidden=_TYPE_WIDTH_COLUMNS,
    )
    warehouse.publish({INFERRED_COLUMNS: files})
    return warehouse.read(files)


def _lossless_type(
    type_rank: int | None, integer_digits: int | None, scale: int | None
) -> DataType:
    """Return a decimal type that holds every value of a column without loss, falling back to string."""
    if type_rank in (None, len(INFERRED_TYPES)) or integer_digits + scale > _DIGITS:
        return StringType()
    return DecimalType(
        _DIGITS, scale and min(max(scale, _USUAL_SCALE), _DIGITS - integer_digits)
    )


def _reserve_unique_identifier(name: str, used_names: set[str]) -> str:
    """Sanitize ``name`` into a unique identifier, add it to ``used_names`` and return it."""
    identifier = re.sub(r"[^0-9a-z]", "_", name.lower()) or "unnamed"
    while identifier in used_names:
        identifier += "_"
    used_names.add(identifier)
    return identifier


def build_inferred_tables(inferred_columns: DataFrame) -> list[RawTable]:
    """Build one table definition per folder by merging its files' schemas, using each column's widest type.

    Columns are ordered by first appearance. If a file has duplicate column names, the first occurrence is used.
    """
    first_occurrence = F.min(struct("column_position", *_TYPE_WIDTH_COLUMNS)).alias(
        "first"
    )
    file_columns = inferred_columns.groupBy("file_path", "column_name").agg(
        first_occurrence
    )
    folder_columns = file_columns.groupBy(
        folder_name().alias("folder"), "column_name"
    ).agg(
        F.min(struct("file_path", "first.column_position")),
        *(F.max(f"first.{width}") for width in _TYPE_WIDTH_COLUMNS),
    )
    types_by_folder = defaultdict(dict)
    for folder, name, _, *widths in sorted(
        folder_columns.collect(), key=lambda row: row[2]
    ):
        types_by_folder[folder][name] = _lossless_type(*widths)

    tables, table_names = [], set()
    for folder, column_types in types_by_folder.items():
        schema = StructType()
        used_names = set(RESERVED_COLUMNS)
        for name, data_type in column_types.items():
            schema.add(
                _reserve_unique_identifier(name, used_names),
                data_type,
                metadata={"header": name},
            )
        tables.append(
            RawTable(
                f"inferred_{_reserve_unique_identifier(folder, table_names)}",
                folder,
                schema,
            )
        )
    return tables


def infer_raw_schemas(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Infer each landed file's schema from all its values, and create an empty template table for each folder.

    Returns one row per file and header field, typed as integer, decimal or string. A value with a leading zero, like
    0389, is treated as a code and makes its column a string. Malformed lines are ignored.
    """
    warehouse = Warehouse(spark, target)
    inferred_columns = _publish_columns(warehouse, open_landing(spark, source))
    first_files = inferred_columns.groupBy(folder_name()).agg(
        F.min("file_path").alias("file_path")
    )
    templates = build_inferred_tables(
        inferred_columns.join(first_files, "file_path", "left_semi")
    )
    empty_tables = {
        f"templates.{table.name}": warehouse.read(TableFiles(table.schema))
        for table in templates
    }
    warehouse.publish(warehouse.write_all(empty_tables))
    return warehouse.table(INFERRED_COLUMNS)


def load_inferred_tables(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Load each folder into a table with the merged schema of its files, and return a per-file load report.

    A feed with no declared schema is stored in ``raw.inferred_<folder>``, with the union of its files' columns. Each
    column's type holds all its values without loss, so only malformed lines are quarantined.
    """
    warehouse = Warehouse(spark, target)
    landing = open_landing(spark, source)
    tables = build_inferred_tables(_publish_columns(warehouse, landing))
    warehouse.publish(write_raw_tables(warehouse, landing, tables))
    return build_load_report(warehouse, [table.name for table in tables])
