"""Row-level data quality checks: accepted raw values, referential integrity and stay consistency."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, when

from bounceback.functions.dates import ymd_date_sql
from bounceback.functions.literals import explode_rows
from bounceback.functions.rates import MONEY_TOTAL_TYPE, money_or_zero, sum_counts
from bounceback.models.lookup import Models
from bounceback.models.marts import MEMBER_ID, READMISSION_KEY, READMISSION_WINDOW_DAYS
from bounceback.models.staging import HAS_BOTH_IDS
from bounceback.operators.joins import HotKeys, salted_join
from bounceback.operators.keyed import union_all
from bounceback.sources.schemas import CONDITION_COLUMNS, COVERAGE_COLUMNS, INPATIENT
from bounceback.sources.tables import InputTables

# For each coded column of the raw member summary, the condition that its non-null values must meet.
ACCEPTED_SUMMARY_VALUES = {
    "bene_sex_ident_cd": "bene_sex_ident_cd IN ('1', '2')",
    "bene_race_cd": "bene_race_cd IN ('1', '2', '3', '5')",
    "bene_esrd_ind": "bene_esrd_ind IN ('0', 'Y')",
    **{column: f"{column} IN (1, 2)" for column in CONDITION_COLUMNS.values()},
    **{column: f"{column} BETWEEN 0 AND 12" for column in COVERAGE_COLUMNS},
    **{
        column: f"{ymd_date_sql(column)} IS NOT NULL"
        for column in ("bene_birth_dt", "bene_death_dt")
    },
}

# Maps each rule name to the predicate that is true when a linked stay violates it.
STAY_VIOLATION_CONDITIONS = {
    "discharge_before_admission": "index_discharge_date < index_admission_date",
    "negative_length_of_stay": "index_length_of_stay < 0",
    "billed_period_reversed": "has_reversed_segment",
    "readmit_outside_window": f"is_30d_readmit AND nvl(days_to_readmit, 0) NOT BETWEEN 1 AND {READMISSION_WINDOW_DAYS}",
}


def count_invalid_values(raw_by_year: Mapping[int, DataFrame]) -> DataFrame:
    """Count rows by year, raw column and invalid value."""
    summaries = union_all(
        df.withColumn("calendar_year", lit(year)) for year, df in raw_by_year.items()
    )
    invalid_value_exprs = [
        (column, expr(f"if({condition}, NULL, string({column}))"))
        for column, condition in ACCEPTED_SUMMARY_VALUES.items()
    ]
    return (
        summaries.select(
            "calendar_year",
            explode_rows(["column_name", "bad_value"], invalid_value_exprs),
        )
        .where("bad_value IS NOT NULL")
        .groupBy("calendar_year", "column_name", "bad_value")
        .agg(count("*").alias("row_count"))
    )


def find_orphan_stays(
    stays: DataFrame, members: DataFrame, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Return stays with no matching row in the member dimension."""
    orphans = salted_join(
        stays,
        members.select(MEMBER_ID),
        [MEMBER_ID],
        "left_anti",
        hot=hot_keys,
        spread_by="claim_id",
    )
    return orphans.select(
        MEMBER_ID, "claim_id", "admission_date", "total_claim_payment"
    )


def find_rule_violations(readmissions: DataFrame, claims: DataFrame) -> DataFrame:
    """Return one row per linked stay and rule violated by the stay or one of its staged segments."""
    with_reversed_segment = (
        claims.where("claim_thru_date < claim_from_date AND admission_date IS NOT NULL")
        .selectExpr(
            MEMBER_ID, "claim_id AS index_claim_id", "true AS has_reversed_segment"
        )
        .distinct()
    )
    violation_exprs = [
        (when(expr(condition), rule),)
        for rule, condition in STAY_VIOLATION_CONDITIONS.items()
    ]
    return (
        readmissions.join(with_reversed_segment, list(READMISSION_KEY), "left")
        .select(
            MEMBER_ID,
            col("index_claim_id").alias("claim_id"),
            explode_rows(["rule_name"], violation_exprs),
            col("index_admission_date").alias("admission_date"),
            col("index_discharge_date").alias("discharge_date"),
            col("index_length_of_stay").alias("length_of_stay_days"),
        )
        .where("rule_name IS NOT NULL")
    )


def find_duplicate_billing(stays: DataFrame) -> DataFrame:
    """Find duplicate stays by member, provider and dates, with the amount paid in excess of the highest-paid claim."""
    key_cols = [MEMBER_ID, "provider_id", "admission_date", "discharge_date"]
    total_paid = F.sum("total_claim_payment").cast(MONEY_TOTAL_TYPE)
    return (
        stays.dropna(subset=key_cols)
        .groupBy(*key_cols)
        .agg(
            count("*").alias("claims"),
            F.min("claim_id").alias("first_claim_id"),
            money_or_zero(total_paid).alias("total_payment"),
            money_or_zero(total_paid - F.max("total_claim_payment")).alias(
                "payment_in_doubt"
            ),
        )
        .where("claims > 1")
    )


def attrition_steps(raw_claims: DataFrame, readmissions: DataFrame) -> DataFrame:
    """Count the rows remaining and removed at each step from raw claims to readmitted stays."""
    claim_counts = raw_claims.selectExpr(
        "count(*) AS raw_rows",
        f"count_if({HAS_BOTH_IDS}) AS with_ids",
        f"count_if({HAS_BOTH_IDS} AND {ymd_date_sql('clm_admsn_dt')} IS NOT NULL) AS with_admission_date",
    )
    stay_counts = readmissions.selectExpr(
        "count(*) AS stays",
        "count_if(NOT is_transfer_or_overlap) AS eligible",
        "count_if(is_30d_readmit) AS readmitted",
    )
    step_names = [*claim_counts.columns, *stay_counts.columns]
    prior_counts = [lit(None).cast("bigint"), *map(col, step_names)]
    steps = [
        (i + 1, name, col(name), prior_counts[i] - col(name))
        for i, name in enumerate(step_names)
    ]
    totals = union_all([claim_counts, stay_counts]).agg(*sum_counts(*step_names))
    return totals.select(
        explode_rows(["step_no", "step_name", "remaining", "removed"], steps)
    )


def summary_value_violations(spark: SparkSession, source: str) -> DataFrame:
    """List invalid raw summary values that staging would silently coerce to null or false, or pass through.

    Returns one row per year, raw column and invalid value, with its row count. Nulls are always accepted.
    """
    return count_invalid_values(InputTables(spark, source).summaries())


def orphan_admissions(spark: SparkSession, source: str) -> DataFrame:
    """Find stays that count toward the headline metric but belong to no cohort because they have no member summary.

    A summary record in any year is enough to include a person in the member dimension.
    """
    models = Models(spark, source)
    return find_orphan_stays(models.stays, models.members, models.hot_people)


def admission_rule_violations(spark: SparkSession, source: str) -> DataFrame:
    """Find stays with out-of-order dates, a negative length of stay, or a readmission flag outside the window.

    Returns one row per stay and violated rule. The marts keep these stays as billed, so this check surfaces them.
    """
    models = Models(spark, source)
    return find_rule_violations(models.readmissions, models.claims)


def rebilled_stays(spark: SparkSession, source: str) -> DataFrame:
    """Find stays that appear to have been rebilled under a new claim ID.

    Returns one row per member, provider and date pair with multiple claims. Uniqueness checks miss these, and the
    measure treats them as transfers. ``payment_in_doubt`` is the total paid minus the highest claim payment.
    """
    return find_duplicate_billing(Models(spark, source).stays)


def measure_attrition(spark: SparkSession, source: str) -> DataFrame:
    """Report attrition from raw inpatient claim rows to the readmission count.

    Returns remaining and removed counts for six steps: raw rows, rows with IDs, rows with an admission date, stays,
    eligible stays and readmitted stays. This explains why the rate's denominator is smaller than the raw row count.
    """
    models = Models(spark, source)
    return attrition_steps(models.tables[INPATIENT.table], models.readmissions)
