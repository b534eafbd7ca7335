"""Distribution checks that catch data quality issues not visible at the row level."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expr,
    greatest,
    isnull,
    lit,
    log,
    stddev_samp,
    year,
)

from bounceback.functions.dates import truncate_to_month
from bounceback.functions.literals import explode_rows, nested_literal
from bounceback.models.lookup import Models
from bounceback.operators.quantiles import exact_percentiles
from bounceback.sources.scratch import stored

# A month passes if the column's null rate and 99th percentile are both within these thresholds.
MAX_NULL_SHARE = 0.005
MAX_P99 = {"length_of_stay_days": 30, "total_claim_payment": 50000}

CASE_MIX_COLUMNS = ("drg_cd", "primary_dx", "provider_id")


def monthly_profiles(
    stays: DataFrame, max_p99: Mapping[str, float] = MAX_P99
) -> DataFrame:
    """Compute summary statistics, exact percentiles and a pass flag per admission month and ``max_p99`` column."""
    group_cols = ["month", "column_name"]
    unpivoted = stays.select(
        truncate_to_month("admission_date").alias("month"),
        explode_rows(
            ["column_name", "value"],
            [(column, col(column).cast("double")) for column in max_p99],
        ),
    )
    unpivoted = stored(unpivoted)
    stats = unpivoted.groupBy(*group_cols).agg(
        count("*").alias("stays"),
        avg(isnull("value").cast("int")).alias("null_share"),
        avg("value").alias("mean_value"),
        stddev_samp("value").alias("stddev_value"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )
    counts = (
        unpivoted.where("value IS NOT NULL")
        .groupBy(*group_cols, "value")
        .agg(count("*").alias("occurrences"))
    )
    percentiles = exact_percentiles(counts, group_cols, {"p50": 0.5, "p99": 0.99})

    p99_threshold = nested_literal(max_p99, "map<string, double>")[col("column_name")]
    passed = (
        (col("null_share") <= MAX_NULL_SHARE) & (col("p99") <= p99_threshold)
    ).eqNullSafe(True)
    metric_cols = [
        "stays",
        "null_share",
        "mean_value",
        "stddev_value",
        "min_value",
        "p50",
        "p99",
        "max_value",
    ]
    return stats.join(percentiles, group_cols, "left").select(
        *group_cols, *metric_cols, passed.alias("passed")
    )


def yearly_drift(stays: DataFrame) -> DataFrame:
    """Compute the year-over-year population stability index (PSI) of each case-mix column.

    Counts in both years are smoothed by adding 0.5, so the PSI stays finite when a category appears or disappears. The
    PSI is the sum of ``(p - q) * ln(p / q)``. Each year's proportions sum to 1, so the yearly totals cancel out of the
    logarithm, and a single aggregation over the categories computes the PSI without joining the totals back.
    """
    unpivot_expr = explode_rows(
        ["column_name", "value"], [(column, col(column)) for column in CASE_MIX_COLUMNS]
    )
    yearly_counts = (
        stays.select(year("admission_date").alias("year"), unpivot_expr)
        .groupBy("column_name", "value", "year")
        .count()
        .selectExpr(
            "column_name",
            "value",
            "stack(2, year, count, 0L, year + 1, 0L, count) AS (admission_year, now, before)",
        )
        .groupBy("column_name", "admission_year", "value")
        .agg(F.sum("now").alias("now"), F.sum("before").alias("before"))
    )
    current_count = col("now") + 0.5
    prior_count = col("before") + 0.5
    log_ratio = log(current_count / prior_count)
    psi = F.sum(current_count * log_ratio) / F.sum(current_count) - F.sum(
        prior_count * log_ratio
    ) / F.sum(prior_count)
    return (
        yearly_counts.groupBy("column_name", "admission_year")
        .agg(
            count("*").alias("categories"),
            expr("count_if(before = 0) AS new_categories"),
            greatest(psi, lit(0.0)).alias("psi"),
            expr("sum(now) > 0 AND sum(before) > 0 AS both_years"),
        )
        .where("both_years")
        .drop("both_years")
    )


def distribution_checks(spark: SparkSession, source: str) -> DataFrame:
    """Profile length of stay and payment by month, and check the distributions against their thresholds.

    Returns two rows per admission month, with the null rate, summary statistics, and exact median and 99th percentile.
    This catches issues that row-level checks miss, such as an upstream unit change or a column no longer populated.
    """
    return monthly_profiles(Models(spark, source).stays)


def case_mix_drift(spark: SparkSession, source: str) -> DataFrame:
    """Measure year-over-year drift in the distribution of DRGs, diagnoses and providers.

    Returns one row per column and year with prior-year data. A high ``psi`` (population stability index) means that a
    change in the readmission rate may reflect a shift in patient population or coding rather than in care.
    """
    return yearly_drift(Models(spark, source).stays)
