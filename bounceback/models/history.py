"""Member attribute history (SCD Type 2), which the latest-year member dimension does not retain."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, col, count_if, expr, isnull, lag, lead

from bounceback.models.lookup import Models
from bounceback.models.marts import MEMBER_ID
from bounceback.models.staging import CONDITION_FLAGS

_TRACKED_COLUMNS = ("state_cd", "county_cd", "esrd_ind")


def build_member_history(summaries: DataFrame) -> DataFrame:
    """Collapse a member's consecutive years with the same residence, ESRD status and condition flags into one row.

    Summaries are deduplicated first, so each member's window partition has one row per year.
    """
    bitmask = expr(
        " + ".join(
            f"{1 << index} * int({flag})" for index, flag in enumerate(CONDITION_FLAGS)
        )
    )
    member_years = summaries.select(
        MEMBER_ID, "calendar_year", *_TRACKED_COLUMNS, bitmask.alias("flags")
    ).distinct()
    window = Window.partitionBy(MEMBER_ID).orderBy("calendar_year")
    is_unchanged = lag("calendar_year").over(window) == col("calendar_year") - 1
    for column in (*_TRACKED_COLUMNS, "flags"):
        is_unchanged &= lag(column).over(window).eqNullSafe(col(column))
    return (
        member_years.withColumns(
            {
                "changed": ~is_unchanged,
                "is_last": isnull(lead("calendar_year").over(window)),
            }
        )
        .withColumn("version", count_if("changed").over(window))
        .groupBy(MEMBER_ID, "version", *_TRACKED_COLUMNS, "flags")
        .agg(
            F.min("calendar_year").alias("from_year"),
            F.max("calendar_year").alias("to_year"),
            F.max("is_last").alias("is_current"),
        )
        .withColumn("chronic_condition_count", bit_count("flags"))
        .select(
            MEMBER_ID,
            "from_year",
            "to_year",
            *_TRACKED_COLUMNS,
            "chronic_condition_count",
            "is_current",
        )
    )


def beneficiary_history(spark: SparkSession, source: str) -> DataFrame:
    """Build the SCD Type 2 history of each member's residence and conditions.

    Returns one row per run of consecutive years with the same state, county, ESRD status and condition flags. A year
    without a summary ends a run. Use this for point-in-time analysis, as the dimension keeps only the latest year.
    """
    return build_member_history(Models(spark, source).summaries)
