"""Hospital-level measures: observed versus expected readmissions, transfer flows and transfer networks."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    greatest,
    least,
    lit,
    try_divide,
    when,
)

from bounceback.functions.bands import burden_band
from bounceback.functions.rates import percent, stay_counts, sum_counts
from bounceback.models.lookup import Models
from bounceback.models.marts import MEMBER_ID, eligible, is_readmission, link_stays
from bounceback.operators.graph import connected_components
from bounceback.operators.joins import HotKeys, salted_join
from bounceback.operators.ordered import LeadColumn
from bounceback.sources.scratch import stored

_DIFFERENT_HOSPITAL_SQL = "provider_id != next_provider_id"
_INTERHOSPITAL_TRANSFER_SQL = f"is_transfer_or_overlap AND {_DIFFERENT_HOSPITAL_SQL}"


def _link_stays_with_providers(stays: DataFrame, **lead_cols: LeadColumn) -> DataFrame:
    return link_stays(
        stays,
        keep=["provider_id"],
        next_provider_id=LeadColumn("provider_id"),
        **lead_cols,
    )


def build_scorecard(
    stays: DataFrame, members: DataFrame, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Compute observed and expected readmissions per hospital, using rates stratified by DRG and burden band."""
    member_burden = members.select(
        MEMBER_ID, burden_band("chronic_condition_count").alias("burden")
    )
    count_cols = ("admissions", "readmissions", "returned_elsewhere")
    stratum_counts = (
        salted_join(
            eligible(_link_stays_with_providers(stays)),
            member_burden,
            [MEMBER_ID],
            "left",
            hot=hot_keys,
            spread_by="index_claim_id",
        )
        .groupBy("provider_id", "index_drg_cd", "burden")
        .agg(
            *stay_counts(),
            expr(
                f"count_if(is_30d_readmit AND {_DIFFERENT_HOSPITAL_SQL}) AS returned_elsewhere"
            ),
        )
    )
    stratum_window = Window.partitionBy("index_drg_cd", "burden")
    expected = col("admissions") * (
        F.sum("readmissions").over(stratum_window)
        / F.sum("admissions").over(stratum_window)
    )
    return (
        stratum_counts.withColumn("expected", expected)
        .groupBy("provider_id")
        .agg(*sum_counts(*count_cols), F.sum("expected").alias("expected_readmissions"))
        .withColumn("oe_ratio", try_divide("readmissions", "expected_readmissions"))
    )


def compute_transfer_flows(stays: DataFrame) -> DataFrame:
    """Count transfers per sending and receiving hospital, along with readmissions after the receiving stay."""
    linked = _link_stays_with_providers(
        stays,
        next_discharge_date=LeadColumn("discharge_date"),
        admission_after_next=LeadColumn("admission_date", steps=2),
    )
    provider_pairs = (
        linked.where(_INTERHOSPITAL_TRANSFER_SQL)
        .groupBy(
            col("provider_id").alias("from_provider"),
            col("next_provider_id").alias("to_provider"),
        )
        .agg(
            count("*").alias("transfers"),
            count_distinct(MEMBER_ID).alias("members"),
            expr(
                "count_if(readmit_admission_date = index_discharge_date) AS same_day_transfers"
            ),
            count_if(
                is_readmission("next_discharge_date", "admission_after_next")
            ).alias("later_readmitted"),
        )
    )
    outflow = F.sum("transfers").over(Window.partitionBy("from_provider"))
    return provider_pairs.withColumn("share_of_outflow", col("transfers") / outflow)


def find_transfer_networks(stays: DataFrame, min_people: int) -> DataFrame:
    """Assign each hospital to a network, defined as a connected component of the transfer graph.

    Two hospitals share an edge if at least ``min_people`` distinct members were transferred between them.
    """
    is_transfer = expr(_INTERHOSPITAL_TRANSFER_SQL)
    provider_activity = stored(
        _link_stays_with_providers(stays)
        .where("provider_id IS NOT NULL")
        .groupBy(
            "provider_id",
            when(is_transfer, col("next_provider_id")).alias("partner"),
            when(is_transfer, col(MEMBER_ID)).alias(MEMBER_ID),
        )
        .agg(
            expr("count_if(NOT is_transfer_or_overlap) AS admissions"),
            count_if("is_30d_readmit").alias("readmissions"),
        )
    )
    edges = (
        provider_activity.where("partner IS NOT NULL")
        .groupBy(
            least("provider_id", "partner").alias("one"),
            greatest("provider_id", "partner").alias("other"),
        )
        .agg(count_distinct(MEMBER_ID).alias("people"))
        .where(col("people") >= min_people)
    )
    components = connected_components(edges, "one", "other").withColumnRenamed(
        "node", "provider_id"
    )
    degrees = (
        edges.selectExpr("explode(array(one, other)) AS provider_id")
        .groupBy("provider_id")
        .count()
    )
    hospitals = (
        provider_activity.groupBy("provider_id")
        .agg(*sum_counts("admissions", "readmissions"))
        .join(components, "provider_id", "left")
        .join(degrees, "provider_id", "left")
        .withColumn("network_id", coalesce("component", "provider_id"))
    )
    network_window = Window.partitionBy("network_id")
    return hospitals.select(
        "provider_id",
        "network_id",
        count("*").over(network_window).alias("network_size"),
        coalesce("count", lit(0)).alias("links"),
        percent(
            F.sum("readmissions").over(network_window),
            F.sum("admissions").over(network_window),
        ).alias("network_rate_pct"),
    )


def provider_scorecard(spark: SparkSession, source: str) -> DataFrame:
    """Compare each hospital's readmissions with the number expected from its case mix.

    A stay's expected rate is the rate across all eligible stays in the same DRG and chronic condition band. An
    ``oe_ratio`` above 1 means more readmissions than expected. ``returned_elsewhere`` counts readmissions to other
    hospitals, which are not visible to the index hospital.
    """
    models = Models(spark, source)
    return build_scorecard(models.stays, models.members, models.hot_people)


def transfer_flows(spark: SparkSession, source: str) -> DataFrame:
    """Summarize transfers between hospitals and their outcomes.

    Returns one row per sending and receiving hospital, with the pair's share of the sender's transfers and the number
    of receiving stays followed by a readmission.
    """
    return compute_transfer_flows(Models(spark, source).stays)


def transfer_networks(
    spark: SparkSession, source: str, min_people: int = 2
) -> DataFrame:
    """Group hospitals into transfer networks and compute each network's readmission rate.

    Returns one row per hospital. Two hospitals are linked if at least ``min_people`` members were transferred between
    them. Each network is a connected component, identified by its smallest provider ID. Rates are pooled because
    hospitals that share patients also share responsibility for readmissions.
    """
    return find_transfer_networks(Models(spark, source).stays, min_people)
