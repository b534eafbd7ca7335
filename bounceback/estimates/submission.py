"""A plan-level all-cause readmission submission: exclusions, outliers, and observed against expected readmissions.

The steps follow the publicly described structure of the plan measure. Its licensed value sets and risk weights are not
shipped, so the result is as official as the code lists and weights that the user supplies.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_and,
    bool_or,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    explode,
    expr,
    flatten,
    lag,
    lit,
    min_by,
    try_divide,
    when,
    year,
)

from bounceback.estimates.case_mix import (
    PatientTerms,
    fit_logistic_weights,
    log_odds,
    probability,
)
from bounceback.functions.bands import ADULT_AGE_BANDS, age_band
from bounceback.functions.dates import age_in_years, ymd_date
from bounceback.functions.literals import explode_rows
from bounceback.functions.rates import percent
from bounceback.measures.codes import (
    DIAGNOSIS_FEEDS,
    extract_dated_diagnoses,
    stays_with_planned_flag,
)
from bounceback.measures.enrollment import (
    ENROLLED_DAYS_AFTER,
    ENROLLED_DAYS_BEFORE,
    ALLOWED_GAP_DAYS,
    merge_enrollment_spans,
    plan_spans,
    with_plan,
)
from bounceback.measures.episodes import with_stay_span
from bounceback.measures.risk import RiskHierarchy, load_risk_hierarchy
from bounceback.models.lookup import Models
from bounceback.models.marts import MEMBER_ID, STAY_KEY, is_readmission
from bounceback.operators.intervals import fill_open_end, merge_spans
from bounceback.operators.joins import broadcast_if_small
from bounceback.operators.keyed import union_all
from bounceback.operators.timeline import day_range_window, with_nearby_events
from bounceback.sources.schemas import Feed
from bounceback.sources.scratch import stored

# A member with this many index stays in a year is an outlier, and a rate needs this many index stays to be reported.
OUTLIER_STAYS, MIN_REPORTABLE_STAYS = 4, 150
COMORBIDITY_LOOKBACK_DAYS = 365

_DISPOSITION_KEY_EXPRS = (f"desynpuf_id AS {MEMBER_ID}", "clm_id AS claim_id")


def filter_acute_stays(
    stays: DataFrame, exclusions: DataFrame, dispositions: DataFrame
) -> DataFrame:
    """The stays that no exclusion list but hospice's names by case group or primary diagnosis, and whether ``died``."""
    for code_type, column in (("drg", "drg_cd"), ("dx", "primary_dx")):
        codes = exclusions.where(
            f"reason != 'hospice' AND code_type = '{code_type}'"
        ).selectExpr(f"code AS {column}")
        stays = stays.join(broadcast_if_small(codes), column, "left_anti")
    deaths = (
        dispositions.where("disposition = 'died'")
        .selectExpr(*_DISPOSITION_KEY_EXPRS, "true AS died")
        .distinct()
    )
    return stays.join(deaths, list(STAY_KEY), "left").fillna({"died": False})


def find_hospice_years(
    feeds: Mapping[Feed, DataFrame],
    stays: DataFrame,
    exclusions: DataFrame,
    dispositions: DataFrame,
) -> DataFrame:
    """Each person and ``measurement_year`` with a hospice code on any claim, or with a discharge to a hospice."""

    def codes(feed: Feed, rows: DataFrame) -> DataFrame:
        kinds = {
            **dict.fromkeys(feed.diagnoses, "dx"),
            "clm_drg_cd": "drg",
            "hcpcs_cd": "hcpcs",
        }
        cells = explode_rows(
            ["code_type", "code"],
            [(kinds[name], col(name)) for name in kinds if name in rows.columns],
        )
        return rows.select(
            col("desynpuf_id").alias(MEMBER_ID),
            ymd_date(feed.service_date).alias("day"),
            cells,
        )

    listed = broadcast_if_small(exclusions.where("reason = 'hospice'"))
    coded = union_all(map(codes, feeds, feeds.values())).join(
        listed, ["code_type", "code"], "left_semi"
    )
    sent = dispositions.where("disposition = 'hospice'").selectExpr(
        *_DISPOSITION_KEY_EXPRS
    )
    discharged = (
        with_stay_span(stays)
        .join(sent, list(STAY_KEY), "left_semi")
        .selectExpr(MEMBER_ID, "end AS day")
    )
    return (
        union_all([coded, discharged])
        .select(MEMBER_ID, year("day").alias("measurement_year"))
        .distinct()
    )


def filter_enrolled_episodes(
    episodes: DataFrame, enrollment: DataFrame, max_gaps: int, gap_days: int
) -> DataFrame:
    """The episodes with unbroken enrollment from discharge to 30 days after, and few short gaps in the year before."""
    earlier_end = lag("period_end").over(
        Window.partitionBy(MEMBER_ID).orderBy("period_start")
    )
    periods = merge_enrollment_spans(enrollment, 0).withColumn(
        "gap", datediff("period_start", earlier_end) - 1
    )
    since = datediff("period_start", "end")
    until = datediff(fill_open_end("period_end"), "end")
    begins_late = since > -ENROLLED_DAYS_BEFORE
    is_enrolled = (
        bool_or(until >= ENROLLED_DAYS_AFTER)
        & bool_and(~begins_late | expr(f"(gap <= {gap_days}) IS TRUE"))
        & (count_if(begins_late) <= max_gaps)
    )
    in_year_before = episodes.join(periods, MEMBER_ID).where(
        (since <= 0) & (until >= -ENROLLED_DAYS_BEFORE)
    )
    judged = in_year_before.groupBy(episodes.columns).agg(is_enrolled.alias("enrolled"))
    return judged.where("enrolled").drop("enrolled")


def build_labelled_episodes(stays: DataFrame) -> DataFrame:
    """Acute stays merged across transfers, each ``readmitted`` if an unplanned one follows within 30 days."""
    episodes = merge_spans(
        with_stay_span(stays),
        MEMBER_ID,
        gap_days=0,
        daily=[
            bool_and("is_planned").alias("is_planned"),
            bool_or("died").alias("died"),
        ],
        merged=[
            min_by("is_planned", "start").alias("is_planned"),
            bool_or("died").alias("died"),
        ],
    )
    later = (
        Window.partitionBy(MEMBER_ID)
        .orderBy(desc("start"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    followed = episodes.withColumn(
        "next_unplanned", F.min(expr("if(is_planned, NULL, start)")).over(later)
    )
    return followed.select(
        MEMBER_ID,
        "start",
        "end",
        "died",
        is_readmission("end", "next_unplanned").alias("readmitted"),
    )


def index_stays(
    episodes: DataFrame,
    members: DataFrame,
    spans: DataFrame,
    hospice: DataFrame,
    outlier_stays: int,
) -> DataFrame:
    """The episodes that count, with plan and age band on the day of discharge, and whether the member is an outlier.

    Excluded are same-day stays, stays in which the member died, discharges after 1 December (their window would leave
    the year), years with hospice care, people who aren't known adults, and those without a plan. A person's episodes
    don't overlap, so the calendar bounds their number.
    """
    in_scope = episodes.where(
        "end > start AND NOT died AND end <= make_date(year(end), 12, 1)"
    )
    counted = (
        with_plan(in_scope, spans, "end")
        .join(members, MEMBER_ID)
        .withColumn("age", age_in_years("birth_date", "end"))
        .withColumns({"age_band": age_band("age"), "measurement_year": year("end")})
        .where("plan_id IS NOT NULL AND (death_date <= end) IS NOT TRUE")
        .where(col("age_band").isin(*ADULT_AGE_BANDS))
        .join(hospice, [MEMBER_ID, "measurement_year"], "left_anti")
    )
    is_outlier = (
        count("*").over(Window.partitionBy(MEMBER_ID, "measurement_year"))
        >= outlier_stays
    )
    return counted.select(
        MEMBER_ID,
        "end",
        "measurement_year",
        "plan_id",
        "age_band",
        "sex",
        "readmitted",
        is_outlier.alias("is_outlier"),
    )


def with_comorbidities(
    stays: DataFrame, feeds: Mapping[Feed, DataFrame], hierarchy: RiskHierarchy
) -> DataFrame:
    """Add the risk categories ``kept`` from any of the person's claims in the year up to the discharge."""
    found = collect_list("numbers").over(
        day_range_window(MEMBER_ID, -COMORBIDITY_LOOKBACK_DAYS, 0)
    )
    return with_nearby_events(
        stays,
        MEMBER_ID,
        "end",
        extract_dated_diagnoses(feeds).join(hierarchy.codes, "code"),
        daily=[array_distinct(flatten(collect_set("numbers"))).alias("numbers")],
        figures=[hierarchy.kept(array_distinct(flatten(found))).alias("kept")],
        spread_by="end",
    )


def build_submission_table(
    stays: DataFrame, terms: PatientTerms, given: Mapping[str, float]
) -> DataFrame:
    """Per measurement year, plan and age band or ``total``: outliers, and observed against expected readmissions.

    Without ``given`` weights, they are fitted to these stays, so that all plans together do just as expected.
    """
    stays = stored(stays.select("*", terms.column()))
    weights = (
        terms.weights_of(given)
        if given
        else fit_logistic_weights(
            stays.where("NOT is_outlier"), "readmitted", len(terms)
        )
    )
    chance = probability(log_odds(weights))
    return (
        stays.withColumn("chance", when(col("is_outlier"), 0.0).otherwise(chance))
        .withColumn("age_band", explode(array("age_band", lit("total"))))
        .groupBy("measurement_year", "plan_id", "age_band")
        .agg(
            count_distinct(MEMBER_ID).alias("members"),
            count_distinct(when(col("is_outlier"), col(MEMBER_ID))).alias(
                "outlier_members"
            ),
            expr("count_if(NOT is_outlier) AS index_stays"),
            expr("count_if(NOT is_outlier AND readmitted) AS observed_readmissions"),
            F.sum("chance").alias("expected_readmissions"),
            expr("sum(chance * (1 - chance)) AS variance"),
        )
        .withColumns(
            {
                "observed_rate_pct": percent("observed_readmissions", "index_stays"),
                "expected_rate_pct": percent("expected_readmissions", "index_stays"),
                "oe_ratio": try_divide(
                    "observed_readmissions", "expected_readmissions"
                ),
                "reportable": col("index_stays") >= MIN_REPORTABLE_STAYS,
            }
        )
    )


def certified_plan_measure(
    spark: SparkSession,
    source: str,
    outlier_stays: int = OUTLIER_STAYS,
    max_gaps: int = 1,
    gap_days: int = ALLOWED_GAP_DAYS,
    refit: bool = False,
) -> DataFrame:
    """Produce the plan all-cause readmission submission, with its exclusions, outlier rule and expected rates.

    One row per measurement year, plan and age band, and a ``total`` over the bands. Members with ``outlier_stays`` or
    more index stays in a year are set apart. Enrollment may have ``max_gaps`` gaps of up to ``gap_days`` in the year
    before a discharge, and none in the 30 days after.

    Three tables are used if the source has them. ``exclusion_codes`` takes out hospice users for the year, and for any
    other reason the stay itself. ``discharge_dispositions`` adds deaths and discharges to a hospice.
    ``measure_weights`` gives the expected log odds; without it, or with ``refit``, weights are fitted to your stays.
    """
    models = Models(spark, source)
    tables = models.tables
    hierarchy = load_risk_hierarchy(models)
    feeds = models.tables.feeds(*DIAGNOSIS_FEEDS)
    lists = tables.optional("exclusion_codes"), tables.optional(
        "discharge_dispositions"
    )
    stays = stored(stays_with_planned_flag(models.claims, tables["code_lists"]))
    episodes = build_labelled_episodes(filter_acute_stays(stays, *lists))
    enrolled = filter_enrolled_episodes(
        episodes, tables["plan_enrollment"], max_gaps, gap_days
    )
    hospice = find_hospice_years(feeds, stays, *lists)
    counted = index_stays(
        enrolled, models.members, plan_spans(tables), hospice, outlier_stays
    )
    given = {} if refit else dict(tables.optional("measure_weights").collect())
    return build_submission_table(
        with_comorbidities(stored(counted), feeds, hierarchy),
        PatientTerms(hierarchy),
        given,
    )
