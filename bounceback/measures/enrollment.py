"""Health plan enrollment, plan attribution and plan-level measures."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    bit_or,
    call_function,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    date_sub,
    datediff,
    desc,
    explode,
    expr,
    greatest,
    isnotnull,
    least,
    lit,
    month,
    sequence,
    struct,
    year,
)

from bounceback.functions.bands import ADULT_AGE_BANDS
from bounceback.functions.dates import age_in_years
from bounceback.functions.rates import percent, readmit_rate, stay_counts, sum_counts
from bounceback.measures.codes import flag_unplanned
from bounceback.measures.risk import load_risk_hierarchy, risk_scores
from bounceback.measures.strata import with_age_band
from bounceback.models.lookup import Models
from bounceback.models.marts import MEMBER_ID, STAY_KEY, eligible
from bounceback.operators.intervals import (
    fill_open_end,
    count_distinct_in_sets,
    merge_spans,
    restore_open_end,
    with_covering_spans,
)
from bounceback.operators.joins import broadcast_if_small, join_by_day
from bounceback.sources.tables import InputTables
from bounceback.sources.warehouse import Warehouse

PLANS_TABLE = "marts.dim_plan"
ALLOWED_GAP_DAYS = 45

# Days of continuous enrollment required before and after a discharge.
ENROLLED_DAYS_BEFORE = 365
ENROLLED_DAYS_AFTER = 30

# Report months are split into blocks so that each block fits in a 64-bit bitmask.
_BLOCK_MONTHS = 62


def filter_valid_spans(enrollment: DataFrame) -> DataFrame:
    """Return spans that have a member ID and cover at least one day, with ``start`` and ``end`` columns."""
    spans = enrollment.select(
        col("desynpuf_id").alias(MEMBER_ID),
        "enrollment_id",
        "plan_id",
        col("start_date").alias("start"),
        fill_open_end("end_date").alias("end"),
    )
    return spans.where(isnotnull(MEMBER_ID) & (col("start") <= col("end")))


def plan_spans(tables: InputTables) -> DataFrame:
    """Return valid enrollment spans whose plan exists in ``health_plans``."""
    plan_ids = broadcast_if_small(tables["health_plans"].select("plan_id"))
    return filter_valid_spans(tables["plan_enrollment"]).join(
        plan_ids, "plan_id", "left_semi"
    )


def merge_enrollment_spans(
    enrollment: DataFrame, forgiven_gap_days: int = ALLOWED_GAP_DAYS
) -> DataFrame:
    """Merge each member's spans across plans into periods, allowing gaps of up to ``forgiven_gap_days``."""
    periods = merge_spans(
        filter_valid_spans(enrollment),
        MEMBER_ID,
        forgiven_gap_days + 1,
        daily=[count("*").alias("span_count"), collect_set("plan_id").alias("plans")],
        merged=[
            *sum_counts("span_count"),
            count_distinct_in_sets("plans").alias("plan_count"),
        ],
    )
    period_bounds = col("start").alias("period_start"), restore_open_end(
        col("end")
    ).alias("period_end")
    return periods.select(MEMBER_ID, *period_bounds, "span_count", "plan_count")


def filter_continuously_enrolled(
    member_days: DataFrame, periods: DataFrame, discharge_col: str
) -> DataFrame:
    """Keep rows where a single enrollment period covers 365 days before discharge through 30 days after.

    Assumes ``member_days`` has few rows per member.
    """
    periods = periods.select(
        col(MEMBER_ID).alias("_person"), "period_start", "period_end"
    )
    join_condition = (
        (col(MEMBER_ID) == col("_person"))
        & (datediff(discharge_col, "period_start") >= ENROLLED_DAYS_BEFORE)
        & (datediff(fill_open_end("period_end"), discharge_col) >= ENROLLED_DAYS_AFTER)
    )
    return member_days.join(periods, join_condition, "left_semi")


def _span_precedence() -> Column:
    """Return a sort key whose maximum selects the active span: latest start, then highest enrollment ID."""
    return struct("start", "enrollment_id", "plan_id")


def with_plan(member_days: DataFrame, spans: DataFrame, on: str) -> DataFrame:
    """Add the plan active on the ``on`` date. Expects one row per member and day."""
    with_spans = with_covering_spans(
        member_days, MEMBER_ID, on, spans, _span_precedence()
    )
    return with_spans.select(
        *member_days.columns, "winner.enrollment_id", "winner.plan_id", "covering_spans"
    )


def summarize_plans(
    plans: DataFrame, spans: DataFrame, members: DataFrame, as_of: date
) -> DataFrame:
    """Return every plan with its member counts, mean age and mean chronic condition count on ``as_of``."""
    covering_spans = spans.where(lit(as_of).between(col("start"), col("end")))
    member_plans = covering_spans.groupBy(MEMBER_ID).agg(
        F.max(_span_precedence())["plan_id"].alias("plan_id")
    )
    plan_metrics = (
        member_plans.join(members, MEMBER_ID, "left")
        .groupBy("plan_id")
        .agg(
            count("*").alias("members"),
            count("chronic_condition_count").alias("members_with_summary"),
            avg(age_in_years("birth_date", f"DATE '{as_of}'")).alias("mean_age"),
            avg("chronic_condition_count").alias("mean_conditions"),
        )
    )
    return plans.join(plan_metrics, "plan_id", "left").fillna(
        0, ["members", "members_with_summary"]
    )


def attribute_stays_to_plans(stays: DataFrame, spans: DataFrame) -> DataFrame:
    """Attribute each stay to the plan active at admission, looking up the plan once per member and day."""
    plans = with_plan(
        stays.select(MEMBER_ID, "admission_date").distinct(), spans, "admission_date"
    )
    attributed = join_by_day(
        stays, plans, MEMBER_ID, "admission_date", "inner", spread_by="claim_id"
    )
    return attributed.select(
        *STAY_KEY, "admission_date", "enrollment_id", "plan_id", "covering_spans"
    )


def rates_by_plan(
    readmissions: DataFrame, spans: DataFrame, plans: DataFrame
) -> DataFrame:
    """Compute the readmission rate per plan, including plans with no stays and a row for unattributed stays."""
    daily_counts = (
        eligible(readmissions)
        .groupBy(MEMBER_ID, "index_admission_date")
        .agg(*stay_counts())
    )
    plan_counts = (
        with_plan(daily_counts, spans, "index_admission_date")
        .groupBy("plan_id")
        .agg(
            count_distinct(MEMBER_ID).alias("members"),
            *sum_counts("admissions", "readmissions"),
        )
    )
    joined = plans.select("plan_id", "plan_name", "plan_type").join(
        plan_counts, "plan_id", "full"
    )
    return joined.fillna(0, ["members", "admissions", "readmissions"]).select(
        "*", readmit_rate()
    )


def monthly_utilisation(
    stays: DataFrame, spans: DataFrame, first_month: date, months: int
) -> DataFrame:
    """Compute members, admissions and annualized admissions per 1,000 members for each plan and month.

    Membership is taken on the first day of the month. Within each block of about five years, a span's months are
    encoded as a bitmask, and bits set by higher-precedence spans are cleared. This avoids exploding spans to one row
    per member and month: each member has at most one row per distinct range of months.
    """
    if months < 1:
        raise ValueError("a report covers at least one month")
    block_months = least(months - col("block"), lit(_BLOCK_MONTHS))

    def month_index(day: Column) -> Column:
        return (year(day) - first_month.year) * 12 + month(day) - first_month.month

    def month_mask_through(day: Column) -> Column:
        month_count = greatest(
            least(month_index(day) + 1 - col("block"), block_months), lit(0)
        )
        return call_function("shiftleft", lit(1).cast("bigint"), month_count) - 1

    coverage_mask = month_mask_through(col("end")) - month_mask_through(
        date_sub("start", 1)
    )
    precedence_window = (
        Window.partitionBy(MEMBER_ID, "block")
        .orderBy(desc("best"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    plan_masks = (
        spans.withColumn(
            "block", expr(f"explode(sequence(0, {months - 1}, {_BLOCK_MONTHS}))")
        )
        .groupBy(MEMBER_ID, "block", coverage_mask.alias("covered"))
        .agg(F.max(_span_precedence()).alias("best"))
        .withColumn("taken", bit_or("covered").over(precedence_window))
        .selectExpr(
            MEMBER_ID, "block", "best.plan_id", "covered & ~coalesce(taken, 0) AS held"
        )
        .where("held != 0")
    )
    bit_index = col("month_no") % _BLOCK_MONTHS
    admissions = (
        stays.withColumn("month_no", month_index(col("admission_date")))
        .where(col("month_no").between(0, months - 1))
        .groupBy(
            MEMBER_ID,
            (col("month_no") - bit_index).alias("block"),
            bit_index.alias("bit"),
        )
        .agg(count("*").alias("admissions"))
        .join(plan_masks, [MEMBER_ID, "block"])
    )
    member_counts = plan_masks.groupBy("plan_id", "block", "held").agg(
        count("*").alias("members")
    )
    member_counts = member_counts.withColumn(
        "bit", explode(sequence(lit(0), block_months - 1))
    )
    return (
        member_counts.unionByName(admissions, allowMissingColumns=True)
        .where("(shiftright(held, bit) & 1) = 1")
        .groupBy(
            "plan_id",
            add_months(lit(first_month.replace(day=1)), expr("block + bit")).alias(
                "month"
            ),
        )
        .agg(*sum_counts("members", "admissions"))
        .withColumn("admissions_per_1000", 12000.0 * col("admissions") / col("members"))
    )


def stratified_rates(
    flagged_stays: DataFrame,
    members: DataFrame,
    spans: DataFrame,
    periods: DataFrame,
    scores: DataFrame,
) -> DataFrame:
    """Compute unplanned readmission rates and mean risk for continuously enrolled adults by plan and age band.

    ``flagged_stays`` is the output of ``flag_unplanned``. It is pre-aggregated by member, admission date and discharge
    date before any join.
    """
    admission_col = "index_admission_date"
    discharge_col = "index_discharge_date"
    count_cols = ("admissions", "unplanned_readmissions")
    date_counts = flagged_stays.groupBy(MEMBER_ID, admission_col, discharge_col).agg(
        count("*").alias("admissions"),
        count_if("is_unplanned_readmit").alias("unplanned_readmissions"),
    )
    daily_counts = (
        filter_continuously_enrolled(date_counts, periods, discharge_col)
        .groupBy(MEMBER_ID, admission_col)
        .agg(*sum_counts(*count_cols))
    )
    adults = with_age_band(
        with_plan(daily_counts, spans, admission_col), members, admission_col
    ).where(isnotnull("plan_id") & col("age_band").isin(*ADULT_AGE_BANDS))
    return (
        adults.withColumn("calendar_year", year(admission_col))
        .join(scores, [MEMBER_ID, "calendar_year"])
        .groupBy("plan_id", "age_band")
        .agg(
            *sum_counts(*count_cols),
            expr("double(sum(risk_score * admissions)) AS total_risk"),
        )
        .select(
            "plan_id",
            "age_band",
            *count_cols,
            percent("unplanned_readmissions", "admissions").alias("readmit_rate_pct"),
            expr("total_risk / admissions AS mean_risk_score"),
        )
    )


def enrollment_periods(
    spark: SparkSession, source: str, forgiven_gap_days: int = ALLOWED_GAP_DAYS
) -> DataFrame:
    """Merge each member's enrollment spans into continuous enrollment periods, allowing short gaps.

    Returns one row per period, which may cover several plans. The end date is null if any of its spans is open-ended.
    Plan measures count only continuously enrolled members, since other members' claims may be incomplete.
    """
    return merge_enrollment_spans(
        InputTables(spark, source)["plan_enrollment"], forgiven_gap_days
    )


def dim_plan(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    as_of: date = date(2010, 12, 31),
) -> DataFrame:
    """Overwrite the plan dimension with each health plan's member count, mean age and disease burden.

    Each member is assigned to the one plan active on ``as_of``, using the same precedence as ``plan_attribution``.
    Means include only members with a summary record and indicate whether two plans' rates are comparable.
    """
    models = Models(spark, source)
    plans = summarize_plans(
        models.tables["health_plans"], plan_spans(models.tables), models.members, as_of
    )
    return Warehouse(spark, target).save(PLANS_TABLE, plans)


def plan_attribution(spark: SparkSession, source: str) -> DataFrame:
    """Attribute each stay to the plan the member was enrolled in on the admission date.

    If several spans in known plans cover that date, the latest start takes precedence, with ties broken by the highest
    enrollment ID. Stays with no covering span are kept with a null plan.
    """
    models = Models(spark, source)
    return attribute_stays_to_plans(models.stays, plan_spans(models.tables))


def plan_readmission_rates(spark: SparkSession, source: str) -> DataFrame:
    """Report each health plan's readmission rate, attributing readmissions to the plan of the index stay.

    Plans with no stays are included. Unattributed stays are grouped in a row with a null plan.
    """
    models = Models(spark, source)
    return rates_by_plan(
        models.readmissions, plan_spans(models.tables), models.tables["health_plans"]
    )


def plan_admissions_per_1000(
    spark: SparkSession,
    source: str,
    first_month: date = date(2008, 1, 1),
    months: int = 36,
) -> DataFrame:
    """Compute each plan's annualized admissions per 1,000 enrolled members.

    Returns one row per plan and month. Members are assigned for the whole month to the plan active on its first day.
    This helps identify plans whose readmission rate is low only because their admission volume is high.
    """
    models = Models(spark, source)
    return monthly_utilisation(
        models.stays, plan_spans(models.tables), first_month, months
    )


def plan_stratified_measure(spark: SparkSession, source: str) -> DataFrame:
    """Report unplanned readmissions and risk scores for continuously enrolled adults by plan and age band.

    A stay is included if a single enrollment period covers 365 days before discharge through 30 days after. Stays are
    linked before filtering. ``mean_risk_score`` is the mean across stays of the member's score for the admission year.
    """
    models = Models(spark, source)
    return stratified_rates(
        flag_unplanned(models.claims, models.tables["code_lists"]),
        models.members,
        plan_spans(models.tables),
        merge_enrollment_spans(models.tables["plan_enrollment"]),
        risk_scores(models.claims, load_risk_hierarchy(models)),
    )
