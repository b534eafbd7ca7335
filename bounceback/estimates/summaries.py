"""Mergeable, constant-space summaries of large datasets: distinct member counts, quantiles and frequent codes."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    lit,
    percentile_approx,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    xxhash64,
)

from bounceback.functions.dates import truncate_to_month
from bounceback.functions.literals import explode_rows
from bounceback.measures.aftercare import extract_services
from bounceback.measures.codes import DIAGNOSIS_FEEDS
from bounceback.models.lookup import Models
from bounceback.models.marts import MEMBER_ID
from bounceback.operators.keyed import union_all
from bounceback.sources.schemas import Feed
from bounceback.sources.tables import InputTables
from bounceback.sources.warehouse import Warehouse

MEMBER_SKETCHES = "summaries.member_sketches"

# A sketch keeps the 2^14 smallest hashes: it is exact up to that many members, with a 0.8% standard error above that.
_SKETCH_SIZE_LOG2 = 14

# Limits the relative rank error of each group's quantiles to 0.1%.
_QUANTILE_ACCURACY = 1_000
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def build_monthly_sketches(services: DataFrame) -> DataFrame:
    """Compute the row count and a theta sketch of member IDs per claim type and month.

    A theta sketch depends only on the set of members, so row order and duplicates don't affect the estimate.
    IDs are hashed first because the sketch ignores empty strings.
    """
    return services.groupBy("claim_type", truncate_to_month("day").alias("month")).agg(
        count("*").alias("row_count"),
        theta_sketch_agg(xxhash64(MEMBER_ID), _SKETCH_SIZE_LOG2).alias("people"),
    )


def roll_up_sketches(sketches: DataFrame) -> DataFrame:
    """Roll up row counts and distinct member estimates by claim type (or ``all``) and period (month, year or ``all``)."""
    periods = array(
        expr("left(string(month), 7)"), expr("string(year(month))"), lit("all")
    )
    return (
        sketches.withColumn("claim_type", explode(array("claim_type", lit("all"))))
        .withColumn("period_name", explode(periods))
        .groupBy("claim_type", "period_name")
        .agg(
            F.sum("row_count").alias("row_count"),
            theta_sketch_estimate(theta_union_agg("people", _SKETCH_SIZE_LOG2)).alias(
                "approx_members"
            ),
        )
    )


def case_group_quantiles(stays: DataFrame) -> DataFrame:
    """Compute approximate quantiles of payment and length of stay per DRG."""
    metrics = [
        (column, col(column).cast("double"))
        for column in ("total_claim_payment", "length_of_stay_days")
    ]
    quantiles = percentile_approx(
        "value", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        stays.select("drg_cd", explode_rows(["column_name", "value"], metrics))
        .where("value IS NOT NULL")
        .groupBy("drg_cd", "column_name")
        .agg(
            count("*").alias("value_count"),
            *(quantiles[i].alias(name) for i, name in enumerate(_QUANTILES)),
        )
    )


def find_frequent_codes(feeds: Mapping[Feed, DataFrame], min_share: float) -> DataFrame:
    """Return the diagnosis codes that account for at least ``min_share`` of all occurrences.

    Code cardinality is low relative to the row count, so each task's partial aggregates are already small. Summing
    them costs no more than a sketch would and gives exact counts.
    """
    codes = union_all(
        df.select(explode(array(*feed.diagnoses)).alias("code"))
        for feed, df in feeds.items()
    )
    counts = (
        codes.where("code IS NOT NULL")
        .groupBy("code")
        .agg(count("*").alias("approx_occurrences"))
    )
    total = counts.select(F.sum("approx_occurrences")).scalar()
    return counts.withColumn("total_occurrences", total).where(
        f"approx_occurrences >= {min_share} * total_occurrences"
    )


def approx_distinct_members(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Save monthly member sketches and use them to estimate distinct members per claim type and period.

    Returns one row per claim type (or ``all``) and period (month, year or ``all``). Distinct counts aren't additive
    across months, but their sketches can be merged without rescanning the claims.
    """
    sketches = build_monthly_sketches(
        extract_services(InputTables(spark, source).feeds())
    )
    return roll_up_sketches(Warehouse(spark, target).save(MEMBER_SKETCHES, sketches))


def approx_stay_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the median and upper percentiles of payment and length of stay per DRG.

    Returns one row per DRG and column, with the 50th, 90th and 99th percentiles. These serve as outlier thresholds
    for stays and have a relative rank error of at most 0.1%.
    """
    return case_group_quantiles(Models(spark, source).stays)


def frequent_diagnoses(
    spark: SparkSession, source: str, min_share: float = 0.005
) -> DataFrame:
    """Find the most frequent diagnosis codes across inpatient, outpatient and carrier claims.

    Returns one row per code that accounts for at least ``min_share`` of all non-null diagnosis fields. These are the
    codes that matter most when validating a code list.
    """
    return find_frequent_codes(
        InputTables(spark, source).feeds(*DIAGNOSIS_FEEDS), min_share
    )
