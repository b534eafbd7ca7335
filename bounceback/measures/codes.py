"""Planned stays and chronic conditions derived from user-supplied code lists. Codes are matched exactly as stored."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    greatest,
    lit,
)

from bounceback.functions.dates import ymd_date
from bounceback.functions.literals import explode_rows, nested_literal
from bounceback.functions.rates import percent
from bounceback.models.lookup import Models
from bounceback.models.marts import (
    MEMBER_ID,
    READMISSION_KEY,
    collapse_segments,
    eligible,
    link_stays,
)
from bounceback.models.staging import HAS_BOTH_IDS, PROCEDURE_COLUMNS
from bounceback.operators.joins import broadcast_if_small
from bounceback.operators.keyed import union_all
from bounceback.operators.ordered import LeadColumn
from bounceback.sources.schemas import (
    CARRIER,
    CONDITION_COLUMNS,
    INPATIENT,
    OUTPATIENT,
    SUMMARY_TABLES,
    Feed,
)
from bounceback.sources.tables import InputTables
from bounceback.sources.warehouse import Warehouse

CONDITIONS_TABLE = "intermediate.conditions_from_claims"
DIAGNOSIS_FEEDS = (INPATIENT, OUTPATIENT, CARRIER)

# A condition requires this many distinct inpatient claim dates, or other claim dates, within two calendar years.
MIN_INPATIENT_DAYS, MIN_OTHER_DAYS = 1, 2


def get_diagnosis_categories(code_lists: DataFrame, list_kind: str) -> DataFrame:
    """Return the distinct diagnosis ``code`` and ``category`` pairs for the given ``list_kind``."""
    entries = code_lists.where(
        (col("list_kind") == list_kind) & (col("code_type") == "dx")
    )
    return entries.select("code", "category").distinct()


def stays_with_planned_flag(claims: DataFrame, code_lists: DataFrame) -> DataFrame:
    """Build stays with ``is_planned``, which is true if any segment has a planned procedure or primary diagnosis.

    Codes are matched inside the stay aggregation, so claims are read and shuffled only once. The code lists are safe
    to collect because they are user-supplied and do not grow with claim volume.
    """
    planned_codes = (
        code_lists.where("list_kind = 'planned'")
        .groupBy("code_type")
        .agg(collect_set("code"))
    )
    codes_by_type = dict(planned_codes.collect())
    column_code_types = {"dx_1": "dx", **dict.fromkeys(PROCEDURE_COLUMNS, "proc")}
    matches = (
        col(column).isin(codes_by_type.get(code_type, []))
        for column, code_type in column_code_types.items()
    )
    return collapse_segments(
        claims, bool_or(greatest(*matches, lit(False))).alias("is_planned")
    )


def flag_unplanned(claims: DataFrame, code_lists: DataFrame) -> DataFrame:
    """Return eligible linked stays with ``readmit_is_planned`` and ``is_unplanned_readmit`` flags."""
    linked = link_stays(
        stays_with_planned_flag(claims, code_lists),
        next_is_planned=LeadColumn("is_planned"),
    )
    return eligible(linked).selectExpr(
        "* EXCEPT (next_is_planned)",
        "is_30d_readmit AND next_is_planned AS readmit_is_planned",
        "is_30d_readmit AND NOT next_is_planned AS is_unplanned_readmit",
    )


def extract_dated_diagnoses(feeds: Mapping[Feed, DataFrame]) -> DataFrame:
    """Explode dated claims with member and claim ids into diagnosis ``code`` rows with ``day`` and ``is_inpatient``."""
    diagnoses = union_all(
        df.where(HAS_BOTH_IDS).select(
            col("desynpuf_id").alias(MEMBER_ID),
            ymd_date("clm_admsn_dt" if feed == INPATIENT else feed.service_date).alias(
                "day"
            ),
            lit(feed == INPATIENT).alias("is_inpatient"),
            array(*feed.diagnoses).alias("codes"),
        )
        for feed, df in feeds.items()
    )
    return diagnoses.where("day IS NOT NULL").select(
        MEMBER_ID, "day", "is_inpatient", explode("codes").alias("code")
    )


def derive_conditions(
    feeds: Mapping[Feed, DataFrame], code_lists: DataFrame
) -> DataFrame:
    """Return one row per member, summary year and condition supported by claims from that year and the prior year."""
    condition_codes = get_diagnosis_categories(
        code_lists, "condition"
    ).withColumnRenamed("category", "condition_name")
    condition_days = (
        extract_dated_diagnoses(feeds)
        .join(broadcast_if_small(condition_codes), "code")
        .groupBy(MEMBER_ID, "condition_name", "day")
        .agg(
            expr("bool_or(is_inpatient) AS in_hospital"),
            expr("bool_or(NOT is_inpatient) AS elsewhere"),
        )
    )
    return (
        condition_days.withColumn(
            "calendar_year", expr("explode(array(year(day), year(day) + 1))")
        )
        .where(col("calendar_year").isin(*SUMMARY_TABLES))
        .groupBy(MEMBER_ID, "calendar_year", "condition_name")
        .agg(
            count_if("in_hospital").alias("inpatient_days"),
            count_if("elsewhere").alias("other_days"),
            F.min("day").alias("first_date"),
        )
        .where(
            f"inpatient_days >= {MIN_INPATIENT_DAYS} OR other_days >= {MIN_OTHER_DAYS}"
        )
    )


def flag_agreement(summaries: DataFrame, conditions: DataFrame) -> DataFrame:
    """Cross-tabulate summary flags against claims-derived conditions by year and condition, for members with a summary.

    Conditions are packed into integer bitmasks, so the two sources combine into a single row per member and year.
    """
    bits = {condition: 1 << i for i, condition in enumerate(CONDITION_COLUMNS)}
    flag_mask = expr(
        " + ".join(f"{bit} * int(has_{condition})" for condition, bit in bits.items())
    )
    condition_bit = nested_literal(bits, "map<string, int>")[col("condition_name")]
    source_masks = [
        summaries.select(MEMBER_ID, "calendar_year", flag_mask.alias("flags")),
        conditions.select(MEMBER_ID, "calendar_year", condition_bit.alias("found")),
    ]
    mask_counts = (
        union_all(source_masks)
        .groupBy(MEMBER_ID, "calendar_year")
        .agg(
            expr("bit_or(flags) AS flags"), expr("coalesce(bit_or(found), 0) AS found")
        )
        .where("flags IS NOT NULL")
        .groupBy("calendar_year", "flags", "found")
        .agg(count("*").alias("people"))
    )
    cases = {
        "in_both": "flags & found",
        "flag_only": "flags & ~found",
        "claims_only": "~flags & found",
        "in_neither": "~flags & ~found",
    }
    return (
        mask_counts.select("*", explode_rows(["condition_name", "bit"], bits.items()))
        .groupBy("calendar_year", "condition_name")
        .agg(
            *(
                expr(f"sum(if(({mask_sql} & bit) > 0, people, 0)) AS {case}")
                for case, mask_sql in cases.items()
            )
        )
        .withColumn("confirmed_pct", percent("in_both", expr("in_both + flag_only")))
    )


def unplanned_readmissions(spark: SparkSession, source: str) -> DataFrame:
    """Exclude planned stays from the readmission numerator, using the planned procedure and diagnosis code list.

    Returns one row per eligible stay. Readmissions for scheduled care, such as chemotherapy, do not reflect discharge
    quality. A stay is planned if any of its procedures, or a primary diagnosis, is in ``code_lists`` as ``planned``.
    """
    models = Models(spark, source)
    flagged = flag_unplanned(models.claims, models.tables["code_lists"])
    return flagged.select(
        *READMISSION_KEY, "is_30d_readmit", "readmit_is_planned", "is_unplanned_readmit"
    )


def conditions_from_claims(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Derive each member's chronic conditions per year from claims, and store them as an intermediate model.

    A condition applies to a year if a listed diagnosis appears on one inpatient claim, or on other claims on two
    distinct dates, in that year or the prior year. This supports payers whose member files have no condition flags.
    """
    tables = InputTables(spark, source)
    conditions = derive_conditions(tables.feeds(*DIAGNOSIS_FEEDS), tables["code_lists"])
    return Warehouse(spark, target).save(CONDITIONS_TABLE, conditions)


def condition_flag_agreement(spark: SparkSession, source: str) -> DataFrame:
    """Compare the supplied condition flags with the conditions derived from claims.

    Returns one row per year and condition, counting members with a summary by whether both sources, one or neither
    report it. ``confirmed_pct``, the percentage of flagged members confirmed by claims, indicates cohort reliability.
    """
    models = Models(spark, source)
    if CONDITIONS_TABLE in models.tables.warehouse:
        conditions = models.tables.warehouse.table(CONDITIONS_TABLE)
    else:
        conditions = derive_conditions(
            models.tables.feeds(*DIAGNOSIS_FEEDS), models.tables["code_lists"]
        )
    return flag_agreement(models.summaries, conditions)
