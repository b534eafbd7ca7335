"""Dashboard metrics: readmission rates overall, by chronic condition cohort and by month."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc_nulls_first, expr

from bounceback.functions.dates import truncate_to_month
from bounceback.functions.literals import explode_rows
from bounceback.functions.rates import percent, readmit_rate, stay_counts
from bounceback.models.lookup import Models
from bounceback.models.marts import MEMBER_ID, eligible

# Maps each dashboard cohort to the member flag column that defines it.
COHORTS = {
    "CHF": "has_chf",
    "COPD": "has_copd",
    "Diabetes": "has_diabetes",
    "CKD": "has_ckd",
    "Ischemic Heart": "has_ischemic_heart",
    "Stroke/TIA": "has_stroke_tia",
}
SENSITIVITY_WINDOWS = (7, 14, 30, 60, 90)


def overall_figures(readmissions: DataFrame) -> DataFrame:
    """Return one row with overall counts, readmission rate and mean days to readmission, as doubles.

    For empty input, every column except ``total_admissions`` is null.
    """
    counts = readmissions.selectExpr(
        "double(count(*)) AS total_admissions",
        "sum(double(is_transfer_or_overlap)) AS transfers",
        "sum(double(is_30d_readmit)) AS readmissions",
        "avg(days_to_readmit) FILTER (WHERE is_30d_readmit) AS avg_days_readmit",
    ).withColumn("eligible", expr("total_admissions - transfers"))
    rate = percent("readmissions", "eligible").alias("readmit_rate_pct")
    return counts.select(
        "total_admissions",
        "transfers",
        "eligible",
        "readmissions",
        rate,
        "avg_days_readmit",
    )


def cohort_rates(
    readmissions: DataFrame, members: DataFrame, cohorts: Mapping[str, str] = COHORTS
) -> DataFrame:
    """Compute eligible stay counts and readmission rates per cohort, highest rate first. Cohorts may overlap.

    Stays are pre-aggregated by member before the join. All cohorts are summed in one pass, which retains empty cohorts.
    """
    counts_by_member = (
        eligible(readmissions)
        .groupBy(MEMBER_ID)
        .agg(*stay_counts())
        .join(members, MEMBER_ID)
    )
    totals = counts_by_member.agg(
        *(
            expr(f"double(sum({count_col} * int({flag_col}))) AS {count_col}_{index}")
            for index, flag_col in enumerate(cohorts.values())
            for count_col in ("admissions", "readmissions")
        )
    )
    rows = [
        (
            cohort,
            col(f"admissions_{index}"),
            percent(f"readmissions_{index}", f"admissions_{index}"),
        )
        for index, cohort in enumerate(cohorts)
    ]
    return totals.select(explode_rows(["cohort", "admissions", "rate"], rows)).orderBy(
        desc_nulls_first("rate"), "cohort"
    )


def monthly_counts(readmissions: DataFrame) -> DataFrame:
    """Count eligible stays and readmissions by the ``month`` of the index admission."""
    return (
        eligible(readmissions)
        .groupBy(truncate_to_month("index_admission_date").alias("month"))
        .agg(*stay_counts())
    )


def to_monthly_snapshot(counts: DataFrame) -> DataFrame:
    """Cast the counts from ``monthly_counts`` to doubles, add the readmission rate and sort by month."""
    double_cols = (
        col(count_col).cast("double") for count_col in ("admissions", "readmissions")
    )
    return counts.select("month", *double_cols, readmit_rate()).orderBy("month")


def monthly_rates(readmissions: DataFrame) -> DataFrame:
    """Return eligible stay counts, readmissions and rates by admission month, in the dashboard's schema."""
    return to_monthly_snapshot(monthly_counts(readmissions))


def rates_by_window(
    readmissions: DataFrame, window_days: tuple[int, ...] = SENSITIVITY_WINDOWS
) -> DataFrame:
    """Compute the rate for each window length, with transfers either ``excluded`` or ``counted`` as readmissions."""
    totals = readmissions.selectExpr(
        "count(*) AS stays",
        "count_if(is_transfer_or_overlap) AS transfers",
        *(
            f"count_if(days_to_readmit <= {days}) AS within_{days}"
            for days in window_days
        ),
    )
    stays = col("stays")
    transfers = col("transfers")
    rows = []
    for days in window_days:
        readmit_count = col(f"within_{days}")
        rows += [
            (days, "excluded", stays - transfers, readmit_count),
            (days, "counted", stays, readmit_count + transfers),
        ]
    variants = totals.select(
        explode_rows(
            ["window_days", "transfer_rule", "admissions", "readmissions"], rows
        )
    )
    return variants.select("*", readmit_rate())


def eligible_admissions(spark: SparkSession, source: str) -> DataFrame:
    """Return the stays in the readmission rate denominator: those that did not end in a transfer or overlap."""
    return eligible(Models(spark, source).readmissions).drop("is_transfer_or_overlap")


def headline_kpis(spark: SparkSession, source: str) -> DataFrame:
    """Compute the overall 30-day all-cause readmission rate and its counts.

    One row over all stays, whether or not the person has a summary. The rate is readmitted stays as a percentage of
    eligible ones, which are all but the transfers.
    """
    return overall_figures(Models(spark, source).readmissions)


def chronic_cohort_rates(spark: SparkSession, source: str) -> DataFrame:
    """Compute the readmission rate in six overlapping chronic-condition cohorts.

    An eligible stay counts in every cohort flagged in the member's latest summary, so cohort counts are not additive.
    """
    models = Models(spark, source)
    return cohort_rates(models.readmissions, models.members)


def monthly_trend(spark: SparkSession, source: str) -> DataFrame:
    """Compute eligible stay counts and readmission rates by admission month.

    Readmissions are attributed to the month of the index stay. Recent months are understated until their readmission
    windows close and late claims arrive; see ``claim_completion``.
    """
    return monthly_rates(Models(spark, source).readmissions)


def readmission_window_sensitivity(spark: SparkSession, source: str) -> DataFrame:
    """Measure the readmission rate's sensitivity to window length and transfer handling.

    Returns one row per window (7, 14, 30, 60 or 90 days) and transfer rule (excluded or counted as readmissions). This
    helps reconcile the rate with those published under other definitions.
    """
    return rates_by_window(Models(spark, source).readmissions)
