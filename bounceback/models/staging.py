"""Staging models: rename raw columns to business names, parse dates and convert flags to booleans. No other cleaning.

Each model is a list of SQL expressions, so one definition serves both the DataFrame and the catalog view.
"""

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from bounceback.functions.dates import ymd_date_sql
from bounceback.operators.keyed import union_all
from bounceback.sources.schemas import (
    CONDITION_COLUMNS,
    INPATIENT,
    SUMMARY_TABLES,
    TABLE_SCHEMAS,
    numbered_columns,
)
from bounceback.sources.tables import InputTables
from bounceback.sources.warehouse import Warehouse

SUMMARIES = "staging.stg_beneficiaries"
CLAIMS = "staging.stg_inpatient_claims"

CONDITION_FLAGS = tuple(f"has_{condition}" for condition in CONDITION_COLUMNS)
DIAGNOSIS_COLUMNS = numbered_columns("dx", 10)
PROCEDURE_COLUMNS = numbered_columns("proc", 6)

# Maps each staged member attribute to its source expression. A condition flag is true only for code 1.
_SUMMARY_COLUMNS = {
    "birth_date": ymd_date_sql("bene_birth_dt"),
    "death_date": ymd_date_sql("bene_death_dt"),
    "sex": "decode(bene_sex_ident_cd, '1', 'M', '2', 'F')",
    "race_cd": "bene_race_cd",
    "esrd_ind": "bene_esrd_ind",
    "state_cd": "sp_state_code",
    "county_cd": "bene_county_cd",
    "part_a_months": "bene_hi_cvrage_tot_mons",
    "part_b_months": "bene_smi_cvrage_tot_mons",
    "hmo_months": "bene_hmo_cvrage_tot_mons",
    "part_d_months": "plan_cvrg_mos_num",
    **{
        f"has_{condition}": f"{column} <=> 1"
        for condition, column in CONDITION_COLUMNS.items()
    },
}
SUMMARY_VALUE_COLUMNS = tuple(_SUMMARY_COLUMNS)

# Maps each staged claim segment column to its raw source column.
_CLAIM_COLUMNS = {
    "beneficiary_id": "desynpuf_id",
    "claim_id": "clm_id",
    "segment": "segment",
    "claim_from_date": "clm_from_dt",
    "claim_thru_date": "clm_thru_dt",
    "admission_date": "clm_admsn_dt",
    "discharge_date": "nch_bene_dschrg_dt",
    "provider_id": "prvdr_num",
    "attending_physician_npi": "at_physn_npi",
    "operating_physician_npi": "op_physn_npi",
    "claim_payment_amount": "clm_pmt_amt",
    "primary_payer_paid": "nch_prmry_pyr_clm_pd_amt",
    "pass_thru_per_diem": "clm_pass_thru_per_diem_amt",
    "beneficiary_deductible": "nch_bene_ip_ddctbl_amt",
    "beneficiary_coinsurance": "nch_bene_pta_coinsrnc_lblty_am",
    "beneficiary_blood_deductible": "nch_bene_blood_ddctbl_lblty_am",
    "length_of_stay_days": "clm_utlztn_day_cnt",
    "admitting_diagnosis_cd": "admtng_icd9_dgns_cd",
    "drg_cd": "clm_drg_cd",
    **dict(zip(DIAGNOSIS_COLUMNS, INPATIENT.diagnoses, strict=True)),
    **dict(zip(PROCEDURE_COLUMNS, numbered_columns("icd9_prcdr_cd", 6), strict=True)),
}
HAS_BOTH_IDS = "desynpuf_id IS NOT NULL AND clm_id IS NOT NULL"
SEGMENT_KEY = ("claim_id", "segment")

# Deduplication keeps the delivery of each segment that sorts highest on these columns.
_DEDUP_ORDER = (
    "loaded_at",
    "claim_payment_amount",
    "admission_date",
    "discharge_date",
    "drg_cd",
    "beneficiary_id",
)


def _select_list(columns: Mapping[str, str]) -> list[str]:
    return [f"{expression} AS {name}" for name, expression in columns.items()]


def _summary_select_list() -> list[str]:
    return _select_list(
        {
            "beneficiary_id": "desynpuf_id",
            "calendar_year": "summary_year",
            **_SUMMARY_COLUMNS,
        }
    )


def _claim_select_list(raw_columns: Collection[str]) -> list[str]:
    available = {
        name: raw for name, raw in _CLAIM_COLUMNS.items() if raw in raw_columns
    }
    return _select_list(
        {
            name: ymd_date_sql(raw) if name.endswith("_date") else raw
            for name, raw in available.items()
        }
    )


def stage_summaries(
    raw_by_year: Mapping[int, DataFrame], *extra_columns: str
) -> DataFrame:
    """Union and stage the yearly member summaries, with ``calendar_year`` and ``extra_columns``. Keeps duplicates."""
    all_years = union_all(
        raw_df.selectExpr("*", f"{year} AS summary_year")
        for year, raw_df in raw_by_year.items()
    )
    return all_years.selectExpr(*_summary_select_list(), *extra_columns)


def stage_claims(raw_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Stage the inpatient claim segments that have a member ID and a claim ID. Accepts a subset of the raw columns.

    ``extra_columns`` are passed through unchanged.
    """
    return raw_df.where(HAS_BOTH_IDS).selectExpr(
        *_claim_select_list(raw_df.columns), *extra_columns
    )


def latest_deliveries(claims: DataFrame) -> DataFrame:
    """Deduplicate staged claims to the latest row per segment by ``loaded_at``, summing the ``deliveries`` counts.

    It can be reapplied to its own output, so the result does not depend on how deliveries are batched.
    """
    other_columns = [
        name
        for name in claims.columns
        if name not in (*SEGMENT_KEY, *_DEDUP_ORDER, "deliveries")
    ]
    latest = expr(
        f"max(struct({', '.join([*_DEDUP_ORDER, *other_columns])})) AS latest"
    )
    return (
        claims.groupBy(*SEGMENT_KEY)
        .agg(latest, F.sum("deliveries").alias("deliveries"))
        .selectExpr(*SEGMENT_KEY, "latest.*", "deliveries")
        .selectExpr(*claims.columns)
    )


def summaries_view_sql(tables: InputTables) -> str:
    """Return the SQL view definition equivalent to ``stage_summaries``."""
    union_sql = " UNION ALL ".join(
        f"SELECT {', '.join(TABLE_SCHEMAS[table].names)}, {year} AS summary_year FROM {tables.relation(table)}"
        for year, table in SUMMARY_TABLES.items()
    )
    return f"SELECT {', '.join(_summary_select_list())} FROM ({union_sql})"


def claims_view_sql(tables: InputTables) -> str:
    """Return the SQL view definition equivalent to ``stage_claims``."""
    columns = ", ".join(_claim_select_list(_CLAIM_COLUMNS.values()))
    return (
        f"SELECT {columns} FROM {tables.relation(INPATIENT.table)} WHERE {HAS_BOTH_IDS}"
    )


def publish_views(warehouse: Warehouse, views: Mapping[str, str]) -> None:
    """Register ``views``, a mapping of name to SQL query, in the catalog under the warehouse's staging schema."""
    schema = warehouse.name_layer("staging")
    for name, query in views.items():
        warehouse.catalog.set_view(f"{schema}.{name.partition('.')[2]}", query)


def stg_beneficiaries(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Publish the yearly member summaries as a single typed temporary view.

    All raw rows are kept. Invalid dates and unknown sex codes become null, and a condition flag is true only for
    code 1. If ``target`` is given, the view is also registered in the catalog under that warehouse's staging schema.
    """
    tables = InputTables(spark, source)
    view = stage_summaries(tables.summaries())
    view.createOrReplaceTempView("stg_beneficiaries")
    if target:
        publish_views(Warehouse(spark, target), {SUMMARIES: summaries_view_sql(tables)})
    return view


def stg_inpatient_claims(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Publish the inpatient claim segments that have a member ID and a claim ID as a typed temporary view.

    Duplicates and corrections are kept, codes are unchanged, and invalid dates become null. If ``target`` is given,
    the view is also registered in the catalog under that warehouse's staging schema.
    """
    tables = InputTables(spark, source)
    view = stage_claims(tables[INPATIENT.table])
    view.createOrReplaceTempView("stg_inpatient_claims")
    if target:
        publish_views(Warehouse(spark, target), {CLAIMS: claims_view_sql(tables)})
    return view
