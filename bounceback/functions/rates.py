"""Expressions for counts, rates and monetary totals, shared to keep all measures consistent."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, expr, lit, try_divide

MONEY_TOTAL_TYPE = "decimal(28,2)"


def percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``100 * numerator / denominator`` as a double, or null if ``denominator`` is 0."""
    return try_divide(
        100.0 * (col(numerator) if isinstance(numerator, str) else numerator),
        denominator,
    )


def stay_counts() -> list[Column]:
    """Return aggregate expressions that count ``admissions`` and ``readmissions`` in the readmission facts."""
    return [
        expr("count(*) AS admissions"),
        expr("count_if(is_30d_readmit) AS readmissions"),
    ]


def sum_counts(*count_cols: str) -> list[Column]:
    """Return aggregate expressions that sum each count column, keeping its name and defaulting to 0."""
    return [expr(f"coalesce(sum({name}), 0) AS {name}") for name in count_cols]


def readmit_rate() -> Column:
    """Compute ``readmit_rate_pct`` from the ``readmissions`` and ``admissions`` columns."""
    return percent("readmissions", "admissions").alias("readmit_rate_pct")


def money_or_zero(amount: Column | str) -> Column:
    """Cast a monetary total to an exact decimal, replacing null with 0."""
    return coalesce(amount, lit(0)).cast(MONEY_TOTAL_TYPE)
