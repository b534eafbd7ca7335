"""Helpers to convert small Python values to Spark literals and to unpivot columns into rows."""

import json
from collections.abc import Iterable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit, stack


def nested_literal(value: Any, data_type: str) -> Column:
    """Convert a list or dict to a single constant of the given type, avoiding one expression per element."""
    return from_json(
        lit(json.dumps(value, default=str)), data_type, {"mode": "FAILFAST"}
    )


def literal_table(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame that needs no Python worker. ``schema`` is a DDL string like ``"a int, b string"``."""
    return spark.range(1, numPartitions=1).select(
        inline(nested_literal(list(rows), f"array<struct<{schema}>>"))
    )


def explode_rows(column_names: Sequence[str], rows: Iterable[Sequence[Any]]) -> Column:
    """Return a ``stack`` generator that expands each input row into the given rows of Columns or literal values."""
    values = [lit(value) for row in rows for value in row]
    return stack(lit(len(values) // len(column_names)), *values).alias(*column_names)
