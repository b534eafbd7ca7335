"""Group related stays into episodes of care (linked by transfers) and chains (linked by readmissions)."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    expr,
    greatest,
    lag,
    lead,
    max_by,
    min_by,
    row_number,
    struct,
    year,
)

from bounceback.functions.rates import (
    MONEY_TOTAL_TYPE,
    money_or_zero,
    percent,
    stay_counts,
    sum_counts,
)
from bounceback.models.lookup import Models
from bounceback.models.marts import MEMBER_ID, eligible, is_readmission, link_stays
from bounceback.operators.intervals import count_distinct_in_sets, merge_spans
from bounceback.operators.ordered import LeadColumn, with_range_buckets


def with_stay_span(stays: DataFrame) -> DataFrame:
    """Add ``start`` and ``end``. If the discharge date is null or before admission, ``end`` is the admission date."""
    return stays.withColumns(
        {
            "start": col("admission_date"),
            "end": greatest("admission_date", "discharge_date"),
        }
    )


def merge_stays_into_episodes(stays: DataFrame) -> DataFrame:
    """Merge each member's stays that share a day, directly or transitively, into one row per episode."""
    episodes = merge_spans(
        with_stay_span(stays),
        MEMBER_ID,
        gap_days=0,
        daily=[
            F.min("claim_id").alias("claim_id"),
            count("*").alias("stays"),
            collect_set("provider_id").alias("hospitals"),
            F.sum("total_claim_payment").alias("paid"),
        ],
        merged=[
            min_by("claim_id", "start").alias("first_claim_id"),
            *sum_counts("stays"),
            count_distinct_in_sets("hospitals").alias("providers"),
            F.sum("paid").cast(MONEY_TOTAL_TYPE).alias("total_payment"),
        ],
    )
    return episodes.withColumnsRenamed({"start": "episode_start", "end": "episode_end"})


def episode_rates(episodes: DataFrame, readmissions: DataFrame) -> DataFrame:
    """Compute episode-level and stay-level readmission rates by start year."""
    next_start = lead("episode_start").over(
        Window.partitionBy(MEMBER_ID).orderBy("episode_start")
    )
    episode_totals = (
        episodes.withColumn("next_start", next_start)
        .groupBy(year("episode_start").alias("start_year"))
        .agg(
            count("*").alias("episodes"),
            expr("count_if(stays > 1) AS merged_episodes"),
            count_if(is_readmission("episode_end", "next_start")).alias(
                "readmitted_episodes"
            ),
        )
    )
    stay_totals = (
        eligible(readmissions)
        .groupBy(year("index_admission_date").alias("start_year"))
        .agg(*stay_counts())
    )
    return episode_totals.join(stay_totals, "start_year", "left").select(
        *episode_totals.columns,
        percent("readmitted_episodes", "episodes").alias("episode_rate_pct"),
        percent("readmissions", "admissions").alias("stay_rate_pct"),
    )


def _merge_adjacent_chains(chains: DataFrame, scope: Column) -> DataFrame:
    """Merge consecutive chains within each member and scope when one starts with the previous chain's last stay."""
    chain_window = Window.partitionBy(MEMBER_ID, "scope").orderBy(
        "first_admission_date", "first_claim_id"
    )
    cumulative_window = chain_window.rowsBetween(Window.unboundedPreceding, 0)
    with_breaks = chains.withColumn("scope", scope).withColumns(
        {
            "place": row_number().over(chain_window),
            "breaks": lag("last_claim_id").over(chain_window) != col("first_claim_id"),
        }
    )
    return (
        with_breaks.withColumn("run_no", count_if("breaks").over(cumulative_window))
        .groupBy(MEMBER_ID, "scope", "run_no")
        .agg(
            min_by("first_claim_id", "place").alias("first_claim_id"),
            max_by("last_claim_id", "place").alias("last_claim_id"),
            F.min("first_admission_date").alias("first_admission_date"),
            F.max("last_admission_date").alias("last_admission_date"),
            *sum_counts("links"),
            money_or_zero(F.sum("readmit_payment")).alias("readmit_payment"),
        )
    )


def build_readmission_chains(stays: DataFrame) -> DataFrame:
    """Return one row per maximal chain of stays linked by consecutive readmissions.

    Each readmission starts as a single-link chain. Chains are first merged within small range buckets of a member's
    stays. Only a bucket's first and last chains can extend into another bucket, so the member-level merge handles at
    most two chains per bucket.
    """
    links = link_stays(stays, readmit_payment=LeadColumn("total_claim_payment")).where(
        "is_30d_readmit"
    )
    partial_chains = links.selectExpr(
        MEMBER_ID,
        "index_claim_id AS first_claim_id",
        "readmit_claim_id AS last_claim_id",
        "index_admission_date AS first_admission_date",
        "readmit_admission_date AS last_admission_date",
        "1L AS links",
        "readmit_payment",
    )
    partial_chains, bucket_cols = with_range_buckets(
        partial_chains, MEMBER_ID, "first_admission_date", "first_claim_id"
    )
    bucket_chains = _merge_adjacent_chains(partial_chains, struct(*bucket_cols))
    with_last_no = bucket_chains.withColumn(
        "last_no", F.max("run_no").over(Window.partitionBy(MEMBER_ID, "scope"))
    )
    chains = _merge_adjacent_chains(
        with_last_no, expr("if(run_no > 0 AND run_no < last_no, scope, NULL)")
    )
    boundary_cols = (
        "first_claim_id",
        "last_claim_id",
        "first_admission_date",
        "last_admission_date",
    )
    return chains.selectExpr(
        MEMBER_ID, *boundary_cols, "links + 1 AS stays", "readmit_payment"
    )


def summarize_readmission_causes(stays: DataFrame) -> DataFrame:
    """Summarize readmissions by index DRG, with same-DRG and same-diagnosis counts and the top readmission DRG."""
    linked = link_stays(
        stays,
        next_drg_cd=LeadColumn("drg_cd"),
        next_primary_dx=LeadColumn("primary_dx"),
    )
    drg_pair_counts = (
        linked.where("is_30d_readmit")
        .groupBy(col("index_drg_cd").alias("drg_cd"), "next_drg_cd")
        .agg(
            count("*").alias("readmissions"),
            expr("count_if(days_to_readmit <= 7) AS within_a_week"),
            expr("count_if(next_drg_cd = index_drg_cd) AS same_drg"),
            expr("count_if(next_primary_dx = index_primary_dx) AS same_primary_dx"),
        )
    )
    top_drg_sql = "min_by(next_drg_cd, struct(-readmissions, next_drg_cd)) FILTER (WHERE next_drg_cd IS NOT NULL)"
    return drg_pair_counts.groupBy("drg_cd").agg(
        *sum_counts("readmissions", "within_a_week", "same_drg", "same_primary_dx"),
        expr(top_drg_sql).alias("commonest_return_drg"),
    )


def care_episodes(spark: SparkSession, source: str) -> DataFrame:
    """Merge transfers and overlapping stays into single episodes of care.

    Returns one row per group of a member's overlapping stays, with its dates, hospital count and total payment.
    A transfer continues care for the same illness, so the episode ends at the final discharge.
    """
    return merge_stays_into_episodes(Models(spark, source).stays)


def episode_readmission_rates(spark: SparkSession, source: str) -> DataFrame:
    """Compute the episode-level readmission rate, measured from each episode's final discharge.

    Returns one row per episode start year, alongside the standard stay-level rate. The difference shows the effect of
    comparing each stay only with the next one.
    """
    models = Models(spark, source)
    return episode_rates(merge_stays_into_episodes(models.stays), models.readmissions)


def readmission_chains(spark: SparkSession, source: str) -> DataFrame:
    """Find each member's chains of consecutive readmissions and their cost.

    Returns one row per maximal chain of two or more stays linked by 30-day readmissions. ``readmit_payment`` is the
    total payment for all stays except the first.
    """
    return build_readmission_chains(Models(spark, source).stays)


def readmission_causes(spark: SparkSession, source: str) -> DataFrame:
    """Summarize readmission causes by diagnosis-related group (DRG).

    The measure is all-cause. Returns one row per index DRG with the number of readmissions within a week, the numbers
    with the same DRG or primary diagnosis, and the most common readmission DRG.
    """
    return summarize_readmission_causes(Models(spark, source).stays)
