"""Helpers for combining DataFrames by key. All key comparisons are null-safe."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def _prefix_other_columns(other: DataFrame, columns: Sequence[str]) -> DataFrame:
    return other.selectExpr(*(f"{column} AS _other_{column}" for column in columns))


def _null_safe_join_condition(key: Sequence[str]) -> str:
    return " AND ".join(f"{column} <=> _other_{column}" for column in key)


def semi_join(df: DataFrame, other: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows whose key appears at least once in ``other``."""
    return df.join(
        _prefix_other_columns(other, key).distinct(),
        expr(_null_safe_join_condition(key)),
        "left_semi",
    )


def drop_superseded_rows(
    df: DataFrame, changes: DataFrame, key: Sequence[str], version_column: str
) -> DataFrame:
    """Drop rows whose key has a newer version in ``changes``. ``df`` needs no shuffle when ``changes`` is small."""
    is_superseded = expr(
        f"{_null_safe_join_condition(key)} AND _other_{version_column} > {version_column}"
    )
    return df.join(
        _prefix_other_columns(changes, [*key, version_column]),
        is_superseded,
        "left_anti",
    )
