"""30-day post-discharge measures and member spend across all claim feeds."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    expr,
    first,
    isnotnull,
    lit,
    when,
    year,
)

from bounceback.functions.dates import ymd_date
from bounceback.functions.rates import MONEY_TOTAL_TYPE, money_or_zero
from bounceback.models.lookup import Models
from bounceback.models.marts import (
    MEMBER_ID,
    READMISSION_KEY,
    READMISSION_WINDOW_DAYS,
    STAY_KEY,
    eligible,
    is_readmission,
    link_stays,
)
from bounceback.operators.keyed import union_all
from bounceback.operators.timeline import day_range_window, with_nearby_events
from bounceback.sources.schemas import CARRIER, DRUG, FEEDS, OUTPATIENT, Feed

OTHER_FEEDS = (OUTPATIENT, CARRIER, DRUG)
_SPEND_COLUMNS = tuple(f"{feed.claim_type}_spend" for feed in FEEDS)
_TOTAL_SPEND_SQL = f"CAST({' + '.join(_SPEND_COLUMNS)} AS {MONEY_TOTAL_TYPE})"


def extract_services(feeds: Mapping[Feed, DataFrame]) -> DataFrame:
    """Union the feeds' rows that have a member id and a valid ``day``, with their ``claim_type`` and ``amount``."""
    services = union_all(
        df.select(
            col("desynpuf_id").alias(MEMBER_ID),
            ymd_date(feed.service_date).alias("day"),
            lit(feed.claim_type).alias("claim_type"),
            col(feed.amount).alias("amount"),
        )
        for feed, df in feeds.items()
    )
    return services.where(isnotnull(MEMBER_ID) & isnotnull("day"))


def _union_payments(stays: DataFrame, other_services: DataFrame) -> DataFrame:
    """Union stays with other services, placing each amount in the spend column for its claim type."""
    admissions = stays.selectExpr(
        MEMBER_ID,
        "admission_date AS day",
        "'inpatient' AS claim_type",
        "total_claim_payment AS amount",
    )
    spend_exprs = (
        f"if(claim_type = '{feed.claim_type}', amount, NULL) AS {feed.claim_type}_spend"
        for feed in FEEDS
    )
    return union_all([admissions, other_services]).selectExpr(
        MEMBER_ID, "day", "claim_type", *spend_exprs
    )


def admissions_in_window(stays: DataFrame, readmissions: DataFrame) -> DataFrame:
    """For each stay, count the other admissions 1 to 30 days after discharge and identify the earliest.

    A stay whose discharge date precedes its admission date can fall in its own window. It is excluded from the count,
    and if it is the earliest match, its next stay is used instead.
    """
    window = day_range_window(MEMBER_ID, 1, READMISSION_WINDOW_DAYS)
    with_admissions = with_nearby_events(
        readmissions.withColumn(
            "looked_from", coalesce("index_discharge_date", "index_admission_date")
        ),
        MEMBER_ID,
        "looked_from",
        stays.selectExpr(MEMBER_ID, "admission_date AS day", "claim_id"),
        daily=[
            count("claim_id").alias("admitted"),
            F.min("claim_id").alias("claim_id"),
        ],
        figures=[
            F.sum("admitted").over(window).alias("admitted"),
            first("claim_id", ignorenulls=True).over(window).alias("earliest_claim_id"),
            F.min(expr("if(admitted > 0, day, NULL)"))
            .over(window)
            .alias("earliest_day"),
        ],
        spread_by="index_claim_id",
    )
    self_match_count = is_readmission(
        "index_discharge_date", "index_admission_date"
    ).cast("int")
    other_stay_count = when(
        isnotnull("index_discharge_date"), col("admitted") - self_match_count
    )

    def first_other_stay_sql(earliest_col: str, next_col: str) -> str:
        return f"if(stays_in_window = 0, NULL, if(earliest_claim_id = index_claim_id, {next_col}, {earliest_col}))"

    return with_admissions.withColumn(
        "stays_in_window", coalesce(other_stay_count, lit(0))
    ).selectExpr(
        MEMBER_ID,
        "index_claim_id AS claim_id",
        "stays_in_window",
        f"{first_other_stay_sql('earliest_claim_id', 'readmit_claim_id')} AS first_claim_id",
        f"datediff({first_other_stay_sql('earliest_day', 'readmit_admission_date')}, index_discharge_date) AS days_to_first",
        "is_30d_readmit",
    )


def follow_up_care(readmissions: DataFrame, other_services: DataFrame) -> DataFrame:
    """For each eligible discharge, summarize visits on days 1 to 30 and find the first drug fill on days 0 to 30."""
    visit_window, fill_window = (
        day_range_window(MEMBER_ID, start, READMISSION_WINDOW_DAYS) for start in (1, 0)
    )
    is_fill = col("claim_type") == DRUG.claim_type
    with_follow_up = with_nearby_events(
        eligible(readmissions).where("index_discharge_date IS NOT NULL"),
        MEMBER_ID,
        "index_discharge_date",
        other_services,
        daily=[
            F.max(when(~is_fill, col("day"))).alias("visit_day"),
            F.max(when(is_fill, col("day"))).alias("fill_day"),
        ],
        figures=[
            count("visit_day").over(visit_window).cast("int").alias("visit_days"),
            datediff(F.min("visit_day").over(visit_window), "day").alias(
                "days_to_visit"
            ),
            datediff(F.min("fill_day").over(fill_window), "day").alias("days_to_fill"),
        ],
        spread_by="index_claim_id",
    )
    timely_visit_sql = "visit_days > 0 AND (NOT is_30d_readmit OR days_to_visit < days_to_readmit) AS seen_before_return"
    return with_follow_up.selectExpr(
        *READMISSION_KEY,
        "is_30d_readmit",
        "visit_days",
        "days_to_visit",
        "days_to_fill",
        timely_visit_sql,
    )


def spend_in_window(stays: DataFrame, other_services: DataFrame) -> DataFrame:
    """Sum payments per feed on days 1 to 30 after each discharge, excluding the index stay's payment."""
    window = day_range_window(MEMBER_ID, 1, READMISSION_WINDOW_DAYS)
    with_spend = with_nearby_events(
        stays.where("discharge_date IS NOT NULL"),
        MEMBER_ID,
        "discharge_date",
        _union_payments(stays, other_services),
        daily=[F.sum(column).alias(column) for column in _SPEND_COLUMNS],
        figures=[
            money_or_zero(F.sum(column).over(window)).alias(column)
            for column in _SPEND_COLUMNS
        ],
        spread_by="claim_id",
    )
    index_payment = money_or_zero(
        when(
            is_readmission("discharge_date", "admission_date"),
            col("total_claim_payment"),
        )
    )
    adjusted = with_spend.withColumn(
        "inpatient_spend",
        (col("inpatient_spend") - index_payment).cast(MONEY_TOTAL_TYPE),
    )
    return adjusted.selectExpr(
        *STAY_KEY, *_SPEND_COLUMNS, f"{_TOTAL_SPEND_SQL} AS total_spend"
    )


def yearly_spend(
    summaries: DataFrame, stays: DataFrame, other_services: DataFrame
) -> DataFrame:
    """Compute spend by feed, in total and per covered month for each member and year. All sources share one shuffle."""
    payments = _union_payments(stays, other_services).withColumn(
        "calendar_year", year("day")
    )
    member_years = (
        union_all(
            [payments, summaries.select(MEMBER_ID, "calendar_year", "part_a_months")]
        )
        .groupBy(MEMBER_ID, "calendar_year")
        .agg(
            expr("bool_or(claim_type IS NULL) AS has_summary"),
            expr("count_if(claim_type = 'inpatient') AS stays"),
            *(money_or_zero(F.sum(column)).alias(column) for column in _SPEND_COLUMNS),
            F.max("part_a_months").alias("months"),
        )
    )
    return (
        member_years.withColumn("total_spend", expr(_TOTAL_SPEND_SQL))
        .withColumn(
            "spend_per_month",
            expr("if(months BETWEEN 1 AND 12, double(total_spend) / months, NULL)"),
        )
        .drop("months")
    )


def first_admission_after_discharge(spark: SparkSession, source: str) -> DataFrame:
    """Find the first admission in each stay's window, even after a transfer, to cross-check the next-stay rule.

    Returns one row per stay, with the count of the member's other admissions 1 to 30 days after discharge. If the count
    is positive but ``is_30d_readmit`` is false, an overlapping stay has masked a readmission.
    """
    stays = Models(spark, source).reusable_stays()
    return admissions_in_window(stays, link_stays(stays))


def post_discharge_followup(spark: SparkSession, source: str) -> DataFrame:
    """Find each discharge's first follow-up visit and drug fill, and whether the visit came before any readmission.

    Returns one row per eligible stay with a discharge date. Visits are outpatient or physician claims on days 1 to 30,
    while fills also count on the discharge date. Early follow-up is a health plan's main way to prevent readmissions.
    """
    models = Models(spark, source)
    return follow_up_care(
        models.readmissions, extract_services(models.tables.feeds(*OTHER_FEEDS))
    )


def post_discharge_spend(spark: SparkSession, source: str) -> DataFrame:
    """Sum payments across all four claim feeds in the 30 days after each discharge.

    Returns one row per stay with a discharge date, as in a bundled payment. Only the index stay's payment is excluded.
    A claim that falls in two windows counts in both, so spend is not additive across rows.
    """
    models = Models(spark, source)
    return spend_in_window(
        models.reusable_stays("total_claim_payment"),
        extract_services(models.tables.feeds(*OTHER_FEEDS)),
    )


def member_year_spend(spark: SparkSession, source: str) -> DataFrame:
    """Build one row per member and year with spend from all four claim feeds and spend per covered month.

    A year is included if the member has a summary or any dated claim in it. Stays are attributed to their admission
    year. Spend per month is null unless the member has 1 to 12 months of Part A coverage.
    """
    models = Models(spark, source)
    return yearly_spend(
        models.summaries,
        models.stays,
        extract_services(models.tables.feeds(*OTHER_FEEDS)),
    )
