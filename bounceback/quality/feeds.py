"""Data quality checks on source feeds: row counts, freshness and weekly volume."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    date_sub,
    expr,
    get,
    lead,
    lit,
    max_by,
    size,
    sort_array,
    trunc,
    when,
)

from bounceback.functions.dates import timestamp_ntz_literal
from bounceback.functions.literals import literal_table
from bounceback.operators.keyed import union_all
from bounceback.sources.schemas import Feed
from bounceback.sources.tables import InputTables

# The row counts published for the first sample of the synthetic Medicare claims files.
PUBLISHED_ROW_COUNTS = {
    "beneficiary_2008": 116352,
    "beneficiary_2009": 114538,
    "beneficiary_2010": 112137,
    "inpatient_claims": 66773,
    "outpatient_claims": 790790,
    "carrier_claims": 5209572,
    "prescription_drug_events": 3418797,
}

WARN_AFTER_HOURS, ERROR_AFTER_HOURS = 48, 168
BASELINE_WEEKS = 8


def reconcile_counts(tables: InputTables, expected: Mapping[str, int]) -> DataFrame:
    """Compare each table's ``row_count`` with its ``expected`` count and report the result in ``matches``."""
    counts = union_all(
        tables[name].selectExpr(
            f"'{name.upper()}' AS t",
            "count(*) AS row_count",
            f"bigint({total}) AS expected",
        )
        for name, total in expected.items()
    )
    return counts.withColumn("matches", expr("row_count = expected")).orderBy("t")


def _get_feed_loads(feeds: Mapping[Feed, DataFrame]) -> DataFrame:
    loads = union_all(
        df.select(lit(feed.table).alias("raw_table"), "loaded_at")
        for feed, df in feeds.items()
    )
    return loads.where("loaded_at IS NOT NULL")


def check_freshness(
    spark: SparkSession, feeds: Mapping[Feed, DataFrame], as_of: datetime
) -> DataFrame:
    """Return each feed's latest load, its age and a status: ``pass``, ``warn`` or ``error`` (also if never loaded)."""
    load_counts = _get_feed_loads(feeds).groupBy("raw_table", "loaded_at").count()
    all_feeds = literal_table(
        spark, ({"raw_table": feed.table} for feed in feeds), "raw_table string"
    )
    age_seconds = (
        (timestamp_ntz_literal(as_of) - col("last_loaded_at"))
        .cast("decimal(24,6)")
        .cast("double")
    )
    age = col("age_hours")
    status = (
        when(age <= WARN_AFTER_HOURS, "pass")
        .when(age <= ERROR_AFTER_HOURS, "warn")
        .otherwise("error")
    )
    return (
        union_all([load_counts, all_feeds])
        .groupBy("raw_table")
        .agg(
            F.max("loaded_at").alias("last_loaded_at"),
            coalesce(max_by("count", "loaded_at"), lit(0)).alias("last_load_rows"),
        )
        .withColumn("age_hours", age_seconds / 3600)
        .withColumn("freshness", status)
    )


def weekly_volume(feeds: Mapping[Feed, DataFrame]) -> DataFrame:
    """Compare each feed's weekly row count, including empty weeks, with the median of the preceding eight weeks."""
    load_week = trunc(col("loaded_at").cast("date"), "week").alias("monday")
    weekly_counts = _get_feed_loads(feeds).groupBy("raw_table", load_week).count()
    next_load_week = lead("monday").over(
        Window.partitionBy("raw_table").orderBy("monday")
    )
    fill_end = coalesce(date_sub(next_load_week, 7), "monday")
    gap_filled_counts = (
        weekly_counts.withColumn("until", fill_end)
        .withColumn(
            "week_start", expr("explode(sequence(monday, until, INTERVAL 7 DAYS))")
        )
        .selectExpr(
            "raw_table", "week_start", "if(week_start = monday, count, 0) AS row_count"
        )
    )

    baseline_window = (
        Window.partitionBy("raw_table")
        .orderBy("week_start")
        .rowsBetween(-BASELINE_WEEKS, -1)
    )
    prior_counts = col("earlier")
    median = (
        get(prior_counts, (BASELINE_WEEKS - 1) // 2)
        + get(prior_counts, BASELINE_WEEKS // 2)
    ) / 2
    anomaly = "CASE WHEN row_count < baseline / 2 THEN 'low' WHEN row_count > baseline * 2 THEN 'high' ELSE 'none' END"
    return (
        gap_filled_counts.withColumn(
            "earlier", sort_array(collect_list("row_count").over(baseline_window))
        )
        .withColumn("baseline", when(size(prior_counts) == BASELINE_WEEKS, median))
        .withColumn("anomaly", expr(anomaly))
        .drop("earlier")
    )


def rowcount_reconciliation(
    spark: SparkSession, source: str, expected: Mapping[str, int] = PUBLISHED_ROW_COUNTS
) -> DataFrame:
    """Compare each raw table's row count with its published total. ``matches`` is false on a mismatch.

    Run this before building downstream tables to catch missing, truncated or double-loaded files.
    """
    return reconcile_counts(InputTables(spark, source), expected)


def source_freshness(
    spark: SparkSession, source: str, as_of: datetime = datetime(2011, 4, 1)
) -> DataFrame:
    """Report the age of each claim feed's latest load at ``as_of``, with its status in ``freshness``.

    The status is ``pass`` up to two days, ``warn`` up to a week, and ``error`` if older or never loaded. The system
    clock is not used, so pass the current time for a live check.
    """
    return check_freshness(spark, InputTables(spark, source).feeds(), as_of)


def reload_anomalies(spark: SparkSession, source: str) -> DataFrame:
    """Flag weeks in which a feed's volume is under half or over twice its baseline, to catch outages and double loads.

    Returns one row per feed and week (starting Monday), including weeks with no loads. The baseline is the median of
    the preceding eight weeks, which is robust to a single outlier.
    """
    return weekly_volume(InputTables(spark, source).feeds())
