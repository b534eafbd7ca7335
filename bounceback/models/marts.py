"""The three marts: members, hospital stays and readmissions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, row_number

from bounceback.functions.rates import MONEY_TOTAL_TYPE
from bounceback.models.staging import CONDITION_FLAGS, SUMMARY_VALUE_COLUMNS
from bounceback.operators.keyed import union_all
from bounceback.operators.ordered import LeadColumn, look_ahead, look_ahead_in_place

MEMBERS = "marts.dim_beneficiary"
STAYS = "marts.fct_admission"
READMISSIONS = "marts.fct_readmission_30d"

# Hidden columns of the stored member dimension: the year of the row's source summary, and the member's first year.
MEMBER_YEAR_COLUMNS = ("source_year", "first_year")

MEMBER_ID = "beneficiary_id"
STAY_KEY = (MEMBER_ID, "claim_id")
READMISSION_KEY = (MEMBER_ID, "index_claim_id")
READMISSION_WINDOW_DAYS = 30

# Raw columns required to build a stay.
STAY_SOURCE_COLUMNS = (
    "desynpuf_id",
    "clm_id",
    "clm_admsn_dt",
    "nch_bene_dschrg_dt",
    "clm_utlztn_day_cnt",
    "clm_drg_cd",
    "admtng_icd9_dgns_cd",
    "prvdr_num",
    "icd9_dgns_cd_1",
    "clm_pmt_amt",
)

# Aggregations that merge partial stays. Each can be reapplied to its own output, so late-arriving segments can be
# merged into a stored stay. Length of stay uses max rather than sum because segments bill the same days.
_STAY_AGGREGATIONS = {
    "admission_date": "min({})",
    "discharge_date": "max({})",
    "length_of_stay_days": "max({})",
    "drg_cd": "max({})",
    "admitting_diagnosis_cd": "max({})",
    "provider_id": "max({})",
    "primary_dx": "max({})",
    "total_claim_payment": "sum({})::" + MONEY_TOTAL_TYPE,
    "segment_count": "sum({})",
}

# Column renames for the index stay of a potential readmission.
_INDEX_COLUMN_RENAMES = {
    "claim_id": "index_claim_id",
    "admission_date": "index_admission_date",
    "discharge_date": "index_discharge_date",
    "length_of_stay_days": "index_length_of_stay",
    "drg_cd": "index_drg_cd",
    "primary_dx": "index_primary_dx",
}


def condition_count() -> Column:
    """Return ``chronic_condition_count``, the number of condition flags that are set."""
    return expr(" + ".join(f"int({flag})" for flag in CONDITION_FLAGS)).alias(
        "chronic_condition_count"
    )


def member_columns() -> list[Column | str]:
    """Return the member dimension's select list, for input with one summary per member."""
    dates = ("birth_date", "death_date")
    age = expr("2010 - year(birth_date) AS age_at_2010")
    return [
        MEMBER_ID,
        *dates,
        age,
        *(name for name in SUMMARY_VALUE_COLUMNS if name not in dates),
        condition_count(),
    ]


def latest_members(summaries: DataFrame) -> DataFrame:
    """Return each member's latest staged summary row, with age and chronic condition count.

    Each task keeps only a member's top-ranked row before the shuffle, so duplicates cause no skew, and unused columns
    are pruned. Assumes that a member's rows within a year are exact duplicates.
    """
    window = Window.partitionBy(MEMBER_ID).orderBy(desc("calendar_year"))
    ranked = summaries.withColumn("_place", row_number().over(window))
    return ranked.where("_place = 1").select(*member_columns())


def settled_members(summaries: DataFrame, *earlier: DataFrame) -> DataFrame:
    """Build the stored form of ``latest_members``, with ``MEMBER_YEAR_COLUMNS`` to support merging ``earlier`` results.

    If a member's rows within a year differ, the greatest is kept, so the result does not depend on arrival order.
    """
    with_years = summaries.withColumns(
        dict.fromkeys(MEMBER_YEAR_COLUMNS, col("calendar_year"))
    )
    latest = expr(
        f"max(struct(source_year, {', '.join(SUMMARY_VALUE_COLUMNS)})) AS latest"
    )
    members = (
        union_all([with_years, *earlier])
        .groupBy(MEMBER_ID)
        .agg(latest, F.min("first_year").alias("first_year"))
    )
    return members.selectExpr(MEMBER_ID, "latest.*", "first_year").select(
        *member_columns(), *MEMBER_YEAR_COLUMNS
    )


def to_partial_stays(claims: DataFrame) -> DataFrame:
    """Convert each staged segment that has an admission date into a single-segment partial stay."""
    return claims.where("admission_date IS NOT NULL").selectExpr(
        "*",
        "dx_1 AS primary_dx",
        "claim_payment_amount AS total_claim_payment",
        "1L AS segment_count",
    )


def merge_partial_stays(partials: DataFrame, *extra: Column) -> DataFrame:
    """Merge partial or complete stays into one row per member and claim. ``extra`` adds aggregate expressions."""
    aggs = (
        expr(f"{template.format(name)} AS {name}")
        for name, template in _STAY_AGGREGATIONS.items()
    )
    # max() on a string column forces a sort-based aggregation, which is faster with the high-cardinality key first.
    return (
        partials.groupBy("claim_id", MEMBER_ID)
        .agg(*aggs, *extra)
        .selectExpr(MEMBER_ID, f"* EXCEPT ({MEMBER_ID})")
    )


def collapse_segments(claims: DataFrame, *extra: Column) -> DataFrame:
    """Aggregate staged segments, including duplicates and corrections, into one stay per member and claim."""
    return merge_partial_stays(to_partial_stays(claims), *extra)


def _in_window_sql(gap_sql: str, window_days: int) -> str:
    return f"({gap_sql} >= 1 AND {gap_sql} <= {window_days}) IS TRUE"


def is_readmission(discharge_column: str, admission_column: str) -> Column:
    """Return whether an admission is 1 to 30 days after a discharge; false if either date is null."""
    return expr(
        _in_window_sql(
            f"datediff({admission_column}, {discharge_column})", READMISSION_WINDOW_DAYS
        )
    )


def link_stays(
    stays: DataFrame,
    keep: Sequence[str] = (),
    window_days: int = READMISSION_WINDOW_DAYS,
    spread: bool = True,
    **following: LeadColumn,
) -> DataFrame:
    """Link each stay to the member's next stay, ordered by admission date and then claim ID.

    A stay is a transfer if the next begins on or before its discharge, and readmitted if the next begins 1 to
    ``window_days`` days after it. Only ID and date columns are required. ``keep`` lists extra columns to pass through,
    and ``following`` adds lead columns from later stays. With ``spread=False``, skew handling is disabled and all of a
    member's stays are processed in one task.
    """
    lead_columns = {
        "readmit_admission_date": LeadColumn("admission_date"),
        "readmit_claim_id": LeadColumn("claim_id"),
    }
    add_lead_columns = look_ahead if spread else look_ahead_in_place
    linked = add_lead_columns(
        stays, MEMBER_ID, "admission_date", "claim_id", lead_columns | following
    )
    gap_sql = "datediff(readmit_admission_date, discharge_date)"
    return linked.selectExpr(
        MEMBER_ID,
        *(
            f"{name} AS {index_name}"
            for name, index_name in _INDEX_COLUMN_RENAMES.items()
            if name in stays.columns
        ),
        *lead_columns,
        f"if({gap_sql} > 0, {gap_sql}, NULL) AS days_to_readmit",
        f"{_in_window_sql(gap_sql, window_days)} AS is_30d_readmit",
        f"({gap_sql} <= 0) IS TRUE AS is_transfer_or_overlap",
        *keep,
        *following,
    )


def eligible(readmissions: DataFrame) -> DataFrame:
    """Return the linked stays that did not end in a transfer or overlap, which form the denominator of every rate."""
    return readmissions.where("NOT is_transfer_or_overlap")
