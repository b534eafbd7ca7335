"""Test helpers for building small input tables and comparing results."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from bounceback import definitions
from bounceback.sources.schemas import TABLE_SCHEMAS

type Rows = Sequence[Mapping[str, Any]]


def _to_arrow_table(rows: Rows, schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def write_table(path: Path, table: str, rows: Rows) -> None:
    """Write rows of an input table to a single Parquet file. Missing columns are set to null."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(rows, TABLE_SCHEMAS[table]), path)


def write_tables(folder: Path, **tables: Rows) -> str:
    """Write all input tables to a source folder. Tables that are not provided are written empty."""
    for table in TABLE_SCHEMAS:
        write_table(folder / f"{table}.parquet", table, tables.get(table, []))
    return str(folder)


def deliver(source_dir: Path, rows: Rows, table: str = "inpatient_claims") -> str:
    """Append rows to a source table as a new Parquet file."""
    table_dir = source_dir / f"{table}.parquet"
    write_table(table_dir / f"{len(list(table_dir.glob('*')))}.parquet", table, rows)
    return str(source_dir)


def write_landing_file(folder: Path, file_name: str, lines: Iterable[str]) -> None:
    """Write a CSV file into a landing folder."""
    (folder / file_name).parent.mkdir(parents=True, exist_ok=True)
    (folder / file_name).write_text(
        "".join(f"{line}\n" for line in lines), encoding="utf-8"
    )


def extract_archive_to_landing(source_dir: str, folder: Path) -> str:
    """Extract the files stored in a source's archive table into a landing folder."""
    lines = (
        pq.read_table(f"{source_dir}/landed_lines.parquet")
        .sort_by("line_no")
        .to_pandas()
    )
    for file_name, file_lines in lines.groupby("file_path"):
        write_landing_file(folder, file_name, file_lines.line_text)
    return str(folder)


def make_raw_df(spark: SparkSession, table: str, rows: Rows) -> DataFrame:
    """Create a DataFrame from rows using an input table's schema."""
    return spark.createDataFrame(
        _to_arrow_table(rows, TABLE_SCHEMAS[table]), TABLE_SCHEMAS[table]
    )


def make_df(
    spark: SparkSession, schema_ddl: str, rows: Iterable[Sequence[Any]]
) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema such as ``"a int, b string"``."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(_to_arrow_table(records, schema), schema)


def claim(
    patient_id: str | None,
    claim_id: str | None,
    admit_date: int | None,
    discharge_date: int | None,
    **overrides: Any,
) -> dict:
    """Build a raw inpatient claim row."""
    ids = {"desynpuf_id": patient_id, "clm_id": claim_id, "segment": 1}
    dates = {
        "clm_admsn_dt": admit_date,
        "nch_bene_dschrg_dt": discharge_date,
        "loaded_at": datetime(2010, 1, 1),
    }
    return ids | dates | overrides


def run_reference_query(
    source_dir: str, definition_name: str, query: str = "FROM result"
) -> pa.Table:
    """Evaluate a SQL definition in DuckDB over a source folder. An optional query can select from it as ``result``."""
    with duckdb.connect() as conn:
        for table in TABLE_SCHEMAS:
            conn.read_parquet(f"{source_dir}/{table}.parquet").create_view(table)
        return conn.sql(
            f"WITH result AS ({definitions.build_sql_statement(definition_name)}) {query}"
        ).to_arrow_table()


def to_sorted_rows(
    result: DataFrame | pa.Table | Iterable[Sequence[Any]],
) -> list[tuple]:
    """Return rows as tuples, sorted by non-float columns first so the order is robust to rounding differences."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*result.to_pydict().values(), strict=True)
    rows = list(map(tuple, result))
    float_indices = {
        i for row in rows for i, value in enumerate(row) if isinstance(value, float)
    }

    def sort_key(row: tuple) -> tuple:
        non_float_values = [
            str(value) for i, value in enumerate(row) if i not in float_indices
        ]
        return non_float_values, [row[i] or 0.0 for i in float_indices]

    return sorted(rows, key=sort_key)


def assert_same_rows(actual: Any, expected: Any) -> None:
    """Assert that two results have the same rows, including duplicates, ignoring order and float rounding."""
    actual = to_sorted_rows(actual)
    expected = to_sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        if actual_row != expected_row:
            approx_row = (
                (
                    pytest.approx(cell, rel=1e-9, abs=1e-9)
                    if isinstance(cell, float)
                    else cell
                )
                for cell in expected_row
            )
            assert actual_row == tuple(approx_row)
    assert len(actual) == len(expected)
