"""Combine all four claim feeds into one encounter table for reporting by plan."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, struct

from bounceback.functions.dates import ymd_date_sql
from bounceback.functions.rates import MONEY_TOTAL_TYPE
from bounceback.measures.enrollment import plan_spans, with_plan
from bounceback.models.marts import MEMBER_ID
from bounceback.models.staging import publish_views
from bounceback.operators.joins import join_by_day
from bounceback.operators.keyed import union_all
from bounceback.plans.build import replace_mart
from bounceback.quality.checks import not_null, unique_combination
from bounceback.sources.schemas import CARRIER, DRUG, INPATIENT, OUTPATIENT, Feed
from bounceback.sources.scratch import stored
from bounceback.sources.tables import InputTables
from bounceback.sources.warehouse import Warehouse

ENCOUNTERS = "marts.fct_encounter"
ENCOUNTER_KEY = ("claim_type", MEMBER_ID, "claim_id")
FEED_VIEWS = {
    OUTPATIENT: "stg_outpatient_claims",
    CARRIER: "stg_carrier_claims",
    DRUG: "stg_drug_events",
}

_HAS_BOTH_IDS = f"{MEMBER_ID} IS NOT NULL AND claim_id IS NOT NULL"

# Maps feed-specific staging columns to their raw source columns.
_FEED_SPECIFIC_COLUMNS = {
    INPATIENT: {"segment": "segment"},
    OUTPATIENT: {
        "segment": "segment",
        "provider_id": "prvdr_num",
        "physician_npi": "at_physn_npi",
        "service_cd": "hcpcs_cd",
    },
    CARRIER: {"physician_npi": "prf_physn_npi", "service_cd": "hcpcs_cd"},
    DRUG: {
        "drug_id": "prod_srvc_id",
        "quantity": "qty_dspnsd_num",
        "days_supply": "days_suply_num",
        "patient_amount": "ptnt_pay_amt",
    },
}


def _select_list(feed: Feed) -> list[str]:
    id_column, end_date_column = (
        ("pde_id", feed.service_date) if feed == DRUG else ("clm_id", "clm_thru_dt")
    )
    columns = {
        MEMBER_ID: "desynpuf_id",
        "claim_id": id_column,
        "service_start": ymd_date_sql(feed.service_date),
        "service_end": ymd_date_sql(end_date_column),
        "amount": feed.amount,
        **_FEED_SPECIFIC_COLUMNS[feed],
        **{
            f"dx_{number}": raw_column
            for number, raw_column in enumerate(feed.diagnoses, 1)
        },
        "loaded_at": "loaded_at",
    }
    return [f"{expression} AS {name}" for name, expression in columns.items()]


def stage_feed(feed: Feed, raw_df: DataFrame) -> DataFrame:
    """Standardize a feed's column names and types, and drop rows with a null member ID or claim ID."""
    return raw_df.selectExpr(*_select_list(feed)).where(_HAS_BOTH_IDS)


def feed_view_sql(feed: Feed, tables: InputTables) -> str:
    """Return the SQL view definition equivalent to ``stage_feed``."""
    staging_query = (
        f"SELECT {', '.join(_select_list(feed))} FROM {tables.relation(feed.table)}"
    )
    return f"SELECT * FROM ({staging_query}) WHERE {_HAS_BOTH_IDS}"


def conform_claims(staged_feeds: Mapping[Feed, DataFrame]) -> DataFrame:
    """Deduplicate segments to their latest delivery, then aggregate to one row per claim type, member and claim."""
    claims_df = union_all(
        df.withColumn("claim_type", lit(feed.claim_type))
        for feed, df in staged_feeds.items()
    )
    latest = F.max(struct("loaded_at", "amount", "service_start", "service_end")).alias(
        "latest"
    )
    segments_df = claims_df.groupBy("claim_id", MEMBER_ID, "claim_type", "segment").agg(
        latest, count("*").alias("deliveries")
    )
    return segments_df.groupBy(*ENCOUNTER_KEY).agg(
        F.min("latest.service_start").alias("service_start"),
        F.max("latest.service_end").alias("service_end"),
        F.sum("latest.amount").cast(MONEY_TOTAL_TYPE).alias("total_amount"),
        count("*").alias("segments"),
        F.sum("deliveries").alias("deliveries"),
    )


def attribute_encounters(encounters_df: DataFrame, spans_df: DataFrame) -> DataFrame:
    """Add the ``plan_id`` in effect on each encounter's start date, looked up once per member and date."""
    member_days_df = (
        encounters_df.select(MEMBER_ID, "service_start").dropna().distinct()
    )
    plans_df = with_plan(member_days_df, spans_df, "service_start")
    attributed_df = join_by_day(
        encounters_df,
        plans_df,
        MEMBER_ID,
        "service_start",
        "left",
        spread_by="claim_id",
    )
    return attributed_df.select(*encounters_df.columns, "plan_id")


def fct_encounter(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Rebuild and check the encounter mart: inpatient, outpatient, physician and drug claims in a common schema.

    One row per claim. Unlike in the stay mart, a correction replaces the earlier delivery of its segment, so amounts
    are additive. The plan matches ``plan_attribution`` on the service start date. The three non-inpatient feeds are
    also registered as temporary views and, if a target is given, as views in its staging schema.
    """
    tables = InputTables(spark, source)
    warehouse = Warehouse(spark, target)
    staged_feeds = {
        feed: stage_feed(feed, raw_df) for feed, raw_df in tables.feeds().items()
    }
    for feed, view in FEED_VIEWS.items():
        staged_feeds[feed].createOrReplaceTempView(view)
    if target:
        publish_views(
            warehouse,
            {
                f"staging.{view}": feed_view_sql(feed, tables)
                for feed, view in FEED_VIEWS.items()
            },
        )
        warehouse.name_layer("marts")
    encounters_df = attribute_encounters(
        stored(conform_claims(staged_feeds)), plan_spans(tables)
    )
    checks = [unique_combination(*ENCOUNTER_KEY), *map(not_null, ENCOUNTER_KEY)]
    return replace_mart(warehouse, ENCOUNTERS, encounters_df, checks)
