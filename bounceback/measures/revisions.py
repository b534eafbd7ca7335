"""Measure the impact of late-arriving, duplicate and corrected claims on monthly metrics."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    count_if,
    desc,
    expr,
    lit,
    months_between,
    product,
    try_divide,
    when,
)

from bounceback.functions.dates import (
    truncate_to_month,
    timestamp_ntz_literal,
    ymd_date,
)
from bounceback.functions.rates import money_or_zero, percent, sum_counts
from bounceback.measures.headline import monthly_counts
from bounceback.models.marts import STAY_SOURCE_COLUMNS, collapse_segments, link_stays
from bounceback.models.staging import latest_deliveries, stage_claims
from bounceback.operators.keyed import union_all
from bounceback.sources.schemas import INPATIENT
from bounceback.sources.tables import InputTables

# A month this many times smaller than a feed's largest is assumed to hold only mistyped dates and is excluded from the
# development factors. Otherwise, as the oldest month, it alone could make every other month look incomplete.
OUTLIER_MONTH_RATIO = 100


def compare_restated_months(raw_claims: DataFrame, published_at: datetime) -> DataFrame:
    """Compare monthly metrics from claims loaded before ``published_at`` with those from all claims."""

    def aggregate_by_month(claims: DataFrame, suffix: str) -> DataFrame:
        counts = monthly_counts(link_stays(collapse_segments(stage_claims(claims))))
        return counts.toDF("month", f"admissions_{suffix}", f"readmissions_{suffix}")

    published_claims = raw_claims.where(
        col("loaded_at") < timestamp_ntz_literal(published_at)
    )
    return (
        union_all(
            [
                aggregate_by_month(published_claims, "then"),
                aggregate_by_month(raw_claims, "now"),
            ]
        )
        .groupBy("month")
        .agg(
            *sum_counts(
                "admissions_then",
                "admissions_now",
                "readmissions_then",
                "readmissions_now",
            )
        )
        .select(
            "*",
            percent("readmissions_then", "admissions_then").alias("rate_then"),
            percent("readmissions_now", "admissions_now").alias("rate_now"),
            expr(
                "admissions_then != admissions_now OR readmissions_then != readmissions_now AS restated"
            ),
        )
    )


def compare_corrected_months(raw_claims: DataFrame) -> DataFrame:
    """Compare monthly stays, readmissions and payments before and after deduplicating claim segments.

    Deduplication keeps the latest delivery of each segment.
    """

    def aggregate_by_month(claims: DataFrame, suffix: str) -> DataFrame:
        linked = link_stays(collapse_segments(claims), keep=["total_claim_payment"])
        return linked.groupBy(
            truncate_to_month("index_admission_date").alias("month")
        ).agg(
            count("*").alias(f"stays_{suffix}"),
            count_if("is_30d_readmit").alias(f"readmissions_{suffix}"),
            F.sum("total_claim_payment").alias(f"payment_{suffix}"),
        )

    projected = raw_claims.select(*STAY_SOURCE_COLUMNS, "segment", "loaded_at")
    staged = stage_claims(projected, "loaded_at", "1L AS deliveries")
    return (
        union_all(
            [
                aggregate_by_month(staged, "delivered"),
                aggregate_by_month(latest_deliveries(staged), "corrected"),
            ]
        )
        .groupBy("month")
        .agg(
            *sum_counts(
                "stays_delivered",
                "stays_corrected",
                "readmissions_delivered",
                "readmissions_corrected",
            ),
            *(
                money_or_zero(F.sum(payment_col)).alias(payment_col)
                for payment_col in ("payment_delivered", "payment_corrected")
            ),
        )
    )


def completion_by_month(arrivals: DataFrame, as_of: date, months: int) -> DataFrame:
    """Count received rows and estimate completeness for each claim type and recent service month.

    ``arrivals`` must have ``claim_type``, ``month`` (of service) and ``load_month`` columns. Uses the chain-ladder
    method: a month's development factor at each age is estimated from its ``older_months``, and defaults to 1 if none
    of them has passed that age. If the month has no rows, or the older months had none at its age, it is 0% complete
    and ``expected_rows`` is null. After the initial count, all work runs on the month-by-lag development triangle.
    """
    cutoff = lit(as_of.replace(day=1))
    age = (months_between(cutoff, "month").cast("int") - 1).alias("age")
    lag = expr("int(months_between(load_month, month)) AS lag")
    triangle = (
        arrivals.where(col("load_month") < cutoff)
        .groupBy("claim_type", age, lag)
        .count()
        .where("age >= 0")
    )
    older_month_sql = "teaches AND age > at_age"
    counts_by_age = (
        triangle.withColumn(
            "rows", F.sum("count").over(Window.partitionBy("claim_type", "age"))
        )
        .withColumn(
            "teaches",
            expr(
                f"{OUTLIER_MONTH_RATIO} * rows >= max(rows) OVER (PARTITION BY claim_type)"
            ),
        )
        .where(f"teaches OR age < {months}")
        .withColumn(
            "at_age", expr(f"explode(sequence(0, greatest(age, {months - 1})))")
        )
        .groupBy("claim_type", "at_age")
        .agg(
            expr("sum(if(age = at_age, count, 0)) AS received_rows"),
            expr(
                f"sum(if({older_month_sql} AND lag <= at_age, count, 0)) AS known_then"
            ),
            expr(
                f"sum(if({older_month_sql} AND lag <= at_age + 1, count, 0)) AS known_a_month_later"
            ),
            expr(f"count(DISTINCT if({older_month_sql}, age, NULL)) AS older_months"),
        )
    )
    age_desc_window = Window.partitionBy("claim_type").orderBy(desc("at_age"))
    completion_factor = product(
        expr("coalesce(try_divide(known_then, known_a_month_later), 1)")
    ).over(age_desc_window)
    with_completion = counts_by_age.withColumn(
        "share", when(col("received_rows") > 0, completion_factor).otherwise(0.0)
    )
    return with_completion.where(col("at_age") < months).select(
        "claim_type",
        add_months(cutoff, -1 - col("at_age")).alias("month"),
        "received_rows",
        expr("100 * share AS complete_pct"),
        try_divide("received_rows", "share").alias("expected_rows"),
        "older_months",
    )


def monthly_restatement(
    spark: SparkSession, source: str, as_of: datetime = datetime(2010, 7, 1)
) -> DataFrame:
    """Show how late-arriving and corrected claims have changed the monthly metrics published at ``as_of``.

    Returns one row per month, with metrics from claims loaded before ``as_of`` and from all claims. Counts can also
    decrease, because a late claim may reclassify a stay as a transfer.
    """
    return compare_restated_months(InputTables(spark, source)[INPATIENT.table], as_of)


def correction_impact(spark: SparkSession, source: str) -> DataFrame:
    """Measure how much duplicate and superseded deliveries inflate monthly stays, readmissions and payments.

    The marts include every delivery of a segment, so payments on resubmitted claims are double-counted. Returns one
    row per month comparing those metrics with metrics based only on each segment's latest delivery.
    """
    return compare_corrected_months(InputTables(spark, source)[INPATIENT.table])


def claim_completion(
    spark: SparkSession, source: str, as_of: date = date(2011, 1, 1), months: int = 36
) -> DataFrame:
    """Estimate claim completeness by month to determine which months are safe to publish.

    Returns one row per claim type for each of the ``months`` service months preceding the month of ``as_of``, using
    only claims loaded before that month. ``expected_rows`` is the projected final row count, assuming the same arrival
    pattern as older months.
    """
    arrivals = union_all(
        claims.select(
            lit(feed.claim_type).alias("claim_type"),
            truncate_to_month(ymd_date(feed.service_date)).alias("month"),
            truncate_to_month(col("loaded_at").cast("date")).alias("load_month"),
        )
        for feed, claims in InputTables(spark, source).feeds().items()
    )
    return completion_by_month(arrivals, as_of, months)
