"""Readmission rates stratified by member attributes.

Every measure pre-aggregates stays per member, or per member and day, before joining the member attributes. A member
with a very large number of stays therefore contributes only a few rows and does not skew the join.
"""

from datetime import date
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    datediff,
    desc,
    expr,
    grouping,
    grouping_id,
    least,
    lit,
    product,
    row_number,
    when,
)

from bounceback.functions.bands import age_band, burden_band
from bounceback.functions.dates import age_in_years
from bounceback.functions.rates import (
    money_or_zero,
    readmit_rate,
    stay_counts,
    sum_counts,
)
from bounceback.models.lookup import Models
from bounceback.models.marts import MEMBER_ID, eligible, link_stays
from bounceback.operators.ordered import LeadColumn
from bounceback.sources.schemas import CONDITION_COLUMNS

_COUNT_COLUMNS = ("admissions", "readmissions")


def _count_by_person_and_year(readmissions: DataFrame) -> DataFrame:
    year = F.year("index_admission_date").alias("admission_year")
    return eligible(readmissions).groupBy(MEMBER_ID, year).agg(*stay_counts())


def with_age_band(df: DataFrame, members: DataFrame, on: str) -> DataFrame:
    """Add the member's ``age`` and ``age_band`` as of the date column ``on``. Expects few rows per member."""
    with_birth_date = df.join(
        members.select(MEMBER_ID, "birth_date"), MEMBER_ID, "left"
    )
    return with_birth_date.withColumn("age", age_in_years("birth_date", on)).withColumn(
        "age_band", age_band("age")
    )


def rates_by_age(readmissions: DataFrame, members: DataFrame) -> DataFrame:
    """Compute the readmission rate by age band at admission."""
    daily = (
        eligible(readmissions)
        .groupBy(MEMBER_ID, "index_admission_date")
        .agg(*stay_counts())
    )
    bands = (
        with_age_band(daily, members, "index_admission_date")
        .groupBy("age_band")
        .agg(*sum_counts(*_COUNT_COLUMNS))
    )
    return bands.select("*", readmit_rate())


def rates_by_coverage(
    readmissions: DataFrame, summaries: DataFrame, full_months: int
) -> DataFrame:
    """Compute the yearly readmission rate by Part A coverage: ``continuous``, ``interrupted`` or ``no_summary``."""
    yearly_coverage = summaries.groupBy(
        MEMBER_ID, col("calendar_year").alias("admission_year")
    ).agg(F.max(col("part_a_months").eqNullSafe(full_months)).alias("is_full"))
    coverage = expr(
        "CASE is_full WHEN true THEN 'continuous' WHEN false THEN 'interrupted' ELSE 'no_summary' END"
    )
    return (
        _count_by_person_and_year(readmissions)
        .join(yearly_coverage, [MEMBER_ID, "admission_year"], "left")
        .groupBy("admission_year", coverage.alias("coverage"))
        .agg(*sum_counts(*_COUNT_COLUMNS))
        .select("*", readmit_rate())
    )


def rate_cube(readmissions: DataFrame, members: DataFrame) -> DataFrame:
    """Build a cube of counts and readmission rates over year, state, sex and race; ``rolled_up`` is the grouping ID.

    Each member has one state, sex and race, so member counts are additive across those dimensions. When years are
    rolled up, members count only in their first year. The exact distinct count is therefore a plain sum, and the cube
    runs on pre-aggregated cells rather than member-level rows.
    """
    dimensions = ("admission_year", "state_cd", "sex", "race_cd")
    cells = (
        _count_by_person_and_year(readmissions)
        .withColumn(
            "first_year", F.min("admission_year").over(Window.partitionBy(MEMBER_ID))
        )
        .join(members, MEMBER_ID, "left")
        .groupBy(*dimensions)
        .agg(
            count("*").alias("people"),
            expr("count_if(admission_year = first_year) AS new_people"),
            *sum_counts(*_COUNT_COLUMNS),
        )
    )
    member_count = when(grouping("admission_year") == 1, F.sum("new_people")).otherwise(
        F.sum("people")
    )
    cube = cells.cube(*dimensions).agg(
        grouping_id().cast("int").alias("rolled_up"),
        member_count.alias("members"),
        *sum_counts(*_COUNT_COLUMNS),
    )
    return cube.select(
        "rolled_up", *dimensions, "members", *_COUNT_COLUMNS, readmit_rate()
    )


def costliest_case_groups(stays: DataFrame, members: DataFrame, top: int) -> DataFrame:
    """Return the ``top`` index-stay DRGs in each state, ranked by total payment for their readmissions."""
    linked = link_stays(stays, next_payment=LeadColumn("total_claim_payment"))
    member_totals = (
        linked.where("is_30d_readmit AND index_drg_cd IS NOT NULL")
        .groupBy(MEMBER_ID, col("index_drg_cd").alias("drg_cd"))
        .agg(count("*").alias("readmissions"), F.sum("next_payment").alias("paid"))
    )
    cost_window = Window.partitionBy("state_cd").orderBy(
        desc("readmit_payment"), "drg_cd"
    )
    return (
        member_totals.join(members.where("state_cd IS NOT NULL"), MEMBER_ID)
        .groupBy("state_cd", "drg_cd")
        .agg(
            *sum_counts("readmissions"),
            money_or_zero(F.sum("paid")).alias("readmit_payment"),
        )
        .withColumn("cost_rank", row_number().over(cost_window))
        .where(col("cost_rank") <= top)
        .select("state_cd", "cost_rank", "drg_cd", "readmissions", "readmit_payment")
    )


def rates_by_conditions(
    readmissions: DataFrame, members: DataFrame, min_share: Fraction
) -> DataFrame:
    """Compute the readmission rate for each condition set found in at least ``min_share`` of members' eligible stays.

    A member's conditions are encoded as a bitmask. Stays are pre-aggregated to these 2,048 profiles before exploding.
    Each profile then adds its counts to its own subsets, and its stays to the overall total of every set.
    """
    bits = {
        condition: 1 << index
        for index, condition in enumerate(sorted(CONDITION_COLUMNS))
    }
    bitmask = expr(
        " + ".join(f"{bit} * int(has_{condition})" for condition, bit in bits.items())
    )
    member_totals = (
        eligible(readmissions)
        .groupBy(MEMBER_ID)
        .agg(*stay_counts())
        .join(members, MEMBER_ID)
    )
    count_columns = ("members", *_COUNT_COLUMNS)
    sums = (
        expr(f"sum({column}) FILTER (WHERE (subset & profile) = subset) AS {column}")
        for column in count_columns
    )
    subsets = (
        member_totals.groupBy(bitmask.alias("profile"))
        .agg(count("*").alias("members"), *sum_counts(*_COUNT_COLUMNS))
        .withColumn("subset", expr(f"explode(sequence(1, {sum(bits.values())}))"))
        .groupBy("subset")
        .agg(*sums, F.sum("admissions").alias("all_admissions"))
    )
    is_frequent = (
        col("admissions") * min_share.denominator
        >= col("all_admissions") * min_share.numerator
    )
    names_sql = ", ".join(
        f"if((subset & {bit}) > 0, '{condition}', NULL)"
        for condition, bit in bits.items()
    )
    return subsets.where(is_frequent).select(
        expr(f"concat_ws('+', {names_sql}) AS conditions"),
        bit_count("subset").alias("condition_count"),
        *count_columns,
        readmit_rate(),
    )


def survival_curves(
    readmissions: DataFrame, members: DataFrame, data_end: date, horizon_days: int
) -> DataFrame:
    """Compute Kaplan-Meier curves of the time from discharge to the next admission, per disease burden band.

    Stays are censored at death or ``data_end``. Times beyond the horizon are equivalent, so they are grouped early.
    """
    time_cap = lit(horizon_days + 1)
    discharges = (
        eligible(readmissions)
        .where("index_discharge_date IS NOT NULL")
        .groupBy(
            MEMBER_ID,
            "index_discharge_date",
            least("days_to_readmit", time_cap).alias("returned_after"),
        )
        .agg(count("*").alias("stays"))
    )
    censor_time = datediff(least("death_date", lit(data_end)), "index_discharge_date")
    counts_by_time = (
        discharges.join(members, MEMBER_ID)
        .withColumn("time", least("returned_after", censor_time))
        .groupBy(burden_band("chronic_condition_count").alias("burden"), "time")
        .agg(
            *sum_counts("stays"),
            F.sum(when(col("returned_after") <= censor_time, col("stays"))).alias(
                "events"
            ),
        )
    )
    risk_table = (
        counts_by_time.where("time >= 1")
        .withColumn(
            "day_no", expr(f"explode(sequence(1, least(time, {horizon_days})))")
        )
        .groupBy("burden", "day_no")
        .agg(
            F.sum("stays").alias("at_risk"),
            expr("coalesce(sum(if(time = day_no, events, 0)), 0) AS readmissions"),
        )
    )
    km_factor = 1 - col("readmissions") / col("at_risk")
    return risk_table.withColumn(
        "survival",
        product(km_factor).over(Window.partitionBy("burden").orderBy("day_no")),
    )


def readmission_by_age_band(spark: SparkSession, source: str) -> DataFrame:
    """Stratify the readmission rate by the member's age at admission.

    Age is in completed years. Children and members of unknown age have their own bands, so the rows reconcile with
    the overall totals.
    """
    models = Models(spark, source)
    return rates_by_age(models.readmissions, models.members)


def continuous_coverage_rates(
    spark: SparkSession, source: str, full_months: int = 12
) -> DataFrame:
    """Compare readmission rates for members with and without full-year coverage.

    Returns one row per admission year and Part A coverage status in that year's summary. Readmissions during a
    coverage gap are billed to another payer, which biases the rate downward.
    """
    models = Models(spark, source)
    return rates_by_coverage(models.readmissions, models.summaries, full_months)


def readmission_rate_cube(spark: SparkSession, source: str) -> DataFrame:
    """Precompute readmission rates for every combination of year, state, sex and race, for reporting tools.

    ``rolled_up`` is a bitmask of the rolled-up dimensions (year 8, state 4, sex 2, race 1), which distinguishes totals
    from null values. ``members`` is an exact distinct count, which a reporting tool cannot derive by summing rows.
    """
    models = Models(spark, source)
    return rate_cube(models.readmissions, models.members)


def top_readmission_drgs(spark: SparkSession, source: str, top: int = 10) -> DataFrame:
    """Find the diagnosis-related groups (DRGs) with the highest readmission cost in each state.

    The DRG comes from the index stay and the cost from the readmission, so the ranking shows where prevention would
    save the most. State is the member's state of residence.
    """
    models = Models(spark, source)
    return costliest_case_groups(models.stays, models.members, top)


def condition_combination_rates(
    spark: SparkSession, source: str, min_share: Fraction = Fraction(1, 200)
) -> DataFrame:
    """Find all frequent combinations of chronic conditions and their readmission rates, since cohorts overlap.

    Returns one row per condition set found in at least ``min_share`` of members' eligible stays, regardless of any
    additional conditions.
    """
    models = Models(spark, source)
    return rates_by_conditions(models.readmissions, models.members, min_share)


def time_to_readmission(
    spark: SparkSession,
    source: str,
    data_end: date = date(2010, 12, 31),
    horizon_days: int = 90,
) -> DataFrame:
    """Estimate readmission-free survival after discharge, censoring at death and at the end of the data.

    Returns one row per disease burden band and day since discharge, with the Kaplan-Meier ``survival`` estimate. The
    crude rate, by contrast, counts members who died or have incomplete follow-up as not readmitted.
    """
    models = Models(spark, source)
    return survival_curves(models.readmissions, models.members, data_end, horizon_days)
