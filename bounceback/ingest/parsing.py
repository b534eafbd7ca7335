"""Parse raw landed lines into typed rows, with a rejection reason for each line that can't be loaded.

All files of a table are parsed in one scan, regardless of layout: each header is resolved to a short list of field
positions, which is joined to the file's lines. No task has to read an entire file.
"""

from collections.abc import Callable, Mapping
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_min, expr, get, rlike, struct, when, zip_with
from pyspark.sql.types import DecimalType, StructField, StructType

from bounceback.functions.csv_fields import parse_fields, parse_header
from bounceback.functions.literals import nested_literal
from bounceback.operators.joins import broadcast_if_small
from bounceback.sources.landing import folder_name
from bounceback.sources.schemas import INT, TEXT

# ``reason`` is null for a valid line, "malformed" for an unclosed quote or a wrong field count, and "bad_value" if a
# value doesn't fit its column's type. ``bad_column`` names the leftmost such column.
VALIDATION_COLUMNS = ("file_path", "line_text", "reason", "bad_column")

_WELL_FORMED_SQL = "array_size(fields) = width"
_COLUMNS_BY_FOLDER_TYPE = "map<string, array<struct<name: string, pattern: string, is_int: boolean, has_cents: boolean>>>"

# Fast path: up to nine digits fit any numeric column, plus two decimal places where its scale allows. These two regex
# matches validate nearly every line, so only the few remaining lines need per-column validation.
_HAS_PLAIN_NUMBERS_SQL = r"""
    array_join(transform(whole_at, at -> get(fields, at)), '\n') RLIKE r'\A(?:-?\d{1,9}+(?:\n|\z))*+\z' AND
    array_join(transform(cents_at, at -> get(fields, at)), '\n') RLIKE r'\A(?:-?\d{1,9}+(?:\.\d\d?)?(?:\n|\z))*+\z'"""


def _column_spec(field: StructField) -> dict[str, Any]:
    """Return a column's header name and, if numeric, a regex ``pattern`` for the values its type holds exactly."""
    name = field.metadata.get("header", field.name)
    if field.dataType == TEXT:
        return {"name": name}
    if field.dataType == INT:
        return {
            "name": name,
            "pattern": r"\A[+-]?\d++\z",
            "is_int": True,
            "has_cents": False,
        }
    if not isinstance(field.dataType, DecimalType):
        raise ValueError(f"column {field.name} must be a string, an int or a decimal")
    scale = field.dataType.scale
    fraction = rf"(?:\.\d{{1,{scale}}})?" if scale else ""
    pattern = rf"\A[+-]?\d{{1,{field.dataType.precision - scale}}}+{fraction}\z"
    return {"name": name, "pattern": pattern, "is_int": False, "has_cents": scale >= 2}


def _resolve_file_layouts(headers_df: DataFrame, column_specs: Column) -> DataFrame:
    """Return each file's ``width``, column ``positions`` (0-based, -1 if missing) and numeric column positions."""
    return (
        headers_df.select(
            "file_path",
            parse_header("line_text").alias("names"),
            column_specs.alias("columns"),
        )
        .withColumn(
            "positions",
            expr(
                "transform(columns.name, name -> int(array_position(names, name)) - 1)"
            ),
        )
        .selectExpr(
            "file_path",
            "size(names) AS width",
            "positions",
            "filter(positions, (at, number) -> NOT columns[number].has_cents) AS whole_at",
            "filter(positions, (at, number) -> columns[number].has_cents) AS cents_at",
        )
    )


def _first_invalid_column(column_specs: Column) -> Column:
    def flag_if_invalid(spec: Column, position: Column) -> Column:
        value = get("fields", position)
        overflows = spec["is_int"] & value.isNotNull() & value.try_cast("int").isNull()
        return when(
            ~rlike(value, spec["pattern"]) | overflows,
            struct(position, spec["name"].alias("name")),
        )

    return array_min(zip_with(column_specs, "positions", flag_if_invalid))["name"]


def _rejection_reason_sql(well_formed_sql: str) -> str:
    return (
        f"if({well_formed_sql}, if(bad_column IS NULL, NULL, 'bad_value'), 'malformed')"
    )


def make_line_parser(
    headers_df: DataFrame, schemas: Mapping[str, StructType]
) -> Callable[[DataFrame], DataFrame]:
    """Build a parser that splits landed lines into fields and maps each file's header to its folder's schema.

    Header matching ignores case and order. Unknown names are ignored, the first of any duplicate names is used, and
    files without a header are dropped. Pass the parser's output to ``cast_to_schema`` or ``get_rejected_lines``.
    """
    specs_by_folder = {
        folder: list(map(_column_spec, schema)) for folder, schema in schemas.items()
    }
    column_specs = nested_literal(specs_by_folder, _COLUMNS_BY_FOLDER_TYPE)[
        folder_name()
    ]
    layouts_df = broadcast_if_small(_resolve_file_layouts(headers_df, column_specs))
    needs_validation = expr(f"{_WELL_FORMED_SQL} AND NOT ({_HAS_PLAIN_NUMBERS_SQL})")
    fields = parse_fields("line_text")
    bad_column = when(needs_validation, _first_invalid_column(column_specs))

    def parse_lines(lines_df: DataFrame) -> DataFrame:
        return (
            lines_df.join(layouts_df, "file_path")
            .withColumn("fields", fields)
            .withColumn("bad_column", bad_column)
        )

    return parse_lines


def cast_to_schema(parsed_df: DataFrame, schema: StructType) -> DataFrame:
    """Cast one table's parsed lines to ``schema`` and append ``VALIDATION_COLUMNS``. Missing columns become null."""
    cast_exprs = (
        f"try_cast(get(fields, get(positions, {index})) AS {field.dataType.simpleString()}) AS `{field.name}`"
        for index, field in enumerate(schema)
    )
    df = parsed_df.selectExpr(
        *cast_exprs,
        "file_path",
        "line_text",
        "bad_column",
        f"{_WELL_FORMED_SQL} AS well_formed",
    )
    return df.selectExpr(
        "* EXCEPT (well_formed)", f"{_rejection_reason_sql('well_formed')} AS reason"
    )


def get_rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the ``VALIDATION_COLUMNS`` of the parsed lines that failed validation.

    Uses a generator because a filter would be pushed below the parsing and re-split the line for every field it tests.
    """
    reason = expr(
        f"explode(array_compact(array({_rejection_reason_sql(_WELL_FORMED_SQL)})))"
    )
    return parsed_df.withColumn("reason", reason).select(*VALIDATION_COLUMNS)
