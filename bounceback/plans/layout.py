"""Claim storage layouts that reduce scans: partitioning by type and year, and clustering by member and date."""

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    datediff,
    lag,
    lit,
    unix_date,
)

from bounceback.functions.dates import ymd_date
from bounceback.functions.rates import MONEY_TOTAL_TYPE, money_or_zero
from bounceback.models.lookup import Models
from bounceback.models.marts import MEMBER_ID, STAY_KEY, STAYS
from bounceback.operators.joins import join_by_day
from bounceback.operators.keyed import union_all
from bounceback.session import run_concurrently
from bounceback.sources.schemas import FEEDS, Feed
from bounceback.sources.tables import InputTables
from bounceback.sources.warehouse import TableFiles, Warehouse

ALL_CLAIMS = "raw.claims"
LOOKBACK_DAYS = 365


def claim_partition_columns(feed: Feed) -> dict[str, Column]:
    """Return the partition columns for a feed's raw rows. Rows without a valid date go to the null-year partition."""
    return {
        "claim_type": lit(feed.claim_type),
        "claim_year": F.year(ymd_date(feed.service_date)),
    }


def total_amount() -> Column:
    """Return an aggregate expression for the exact total paid across raw rows from any feed."""
    return (
        F.sum(coalesce(*dict.fromkeys(feed.amount for feed in FEEDS)))
        .cast(MONEY_TOTAL_TYPE)
        .alias("total_amount")
    )


def _write_partitions(warehouse: Warehouse, df: DataFrame) -> TableFiles:
    return warehouse.write(ALL_CLAIMS, df, partition_by=["claim_type", "claim_year"])


def overwrite_claims(warehouse: Warehouse, feeds: Mapping[Feed, DataFrame]) -> None:
    """Overwrite the combined claims table. Each feed's files keep their own schema; the table schema is their union."""
    claims_by_feed = {
        feed: df.withColumns(claim_partition_columns(feed))
        for feed, df in feeds.items()
    }
    files_by_feed = run_concurrently(
        warehouse.spark,
        lambda feed: _write_partitions(warehouse, claims_by_feed[feed]),
        claims_by_feed,
    )
    folders = [folder for files in files_by_feed.values() for folder in files.folders]
    warehouse.publish(
        {ALL_CLAIMS: TableFiles(union_all(claims_by_feed.values()).schema, folders)}
    )


def reload_claim_year(
    warehouse: Warehouse, feed: Feed, year: int | None, df: DataFrame
) -> None:
    """Overwrite one claim type and year partition with the feed's rows for that year, leaving the others unchanged."""
    partition_df = df.withColumns(claim_partition_columns(feed)).where(
        col("claim_year").eqNullSafe(year)
    )
    partition_suffix = f"/claim_type={feed.claim_type}/claim_year={'__HIVE_DEFAULT_PARTITION__' if year is None else year}"
    current_files = warehouse.files(ALL_CLAIMS)
    retained_folders = [
        folder
        for folder in current_files.folders
        if not folder.endswith(partition_suffix)
    ]
    warehouse.publish(
        {
            ALL_CLAIMS: replace(
                current_files,
                folders=[
                    *retained_folders,
                    *_write_partitions(warehouse, partition_df).folders,
                ],
            )
        }
    )


def with_prior_utilization(
    df: DataFrame,
    stays_df: DataFrame,
    on: str = "admission_date",
    claim: str = "claim_id",
) -> DataFrame:
    """Add the member's inpatient utilization for the 365 days before the admission date in column ``on``.

    Stays are pre-aggregated by member and admission date, so the window size is bounded by calendar days rather than by
    the number of stays.
    """
    daily_df = stays_df.groupBy(MEMBER_ID, col("admission_date").alias(on)).agg(
        count("*").alias("stays"),
        F.sum("length_of_stay_days").alias("days"),
        F.sum("total_claim_payment").alias("paid"),
    )
    member_window = Window.partitionBy(MEMBER_ID).orderBy("day_number")
    lookback_window = member_window.rangeBetween(-LOOKBACK_DAYS, -1)
    utilization_df = daily_df.withColumn("day_number", unix_date(on)).select(
        MEMBER_ID,
        on,
        coalesce(F.sum("stays").over(lookback_window), lit(0)).alias("prior_stays"),
        coalesce(F.sum("days").over(lookback_window), lit(0)).alias("prior_days"),
        money_or_zero(F.sum("paid").over(lookback_window)).alias("prior_payment"),
        datediff(on, lag(on).over(member_window)).alias("days_since_last_admission"),
    )
    return join_by_day(df, utilization_df, MEMBER_ID, on, "inner", spread_by=claim)


def partition_raw_claims(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    claim_type: str | None = None,
    claim_year: int | None = None,
) -> DataFrame:
    """Write all four claim feeds partitioned by claim type and year, and return a summary of each partition.

    This enables partition pruning by type or year. Rows without a valid service date go to the null-year partition. If
    ``claim_type`` is set, only its ``claim_year`` partition is reloaded, or its null-year one if no year is given.
    """
    warehouse = Warehouse(spark, target)
    tables = InputTables(spark, source)
    feeds = {feed.claim_type: feed for feed in FEEDS}
    if claim_type is None and claim_year is None:
        overwrite_claims(warehouse, tables.feeds())
    elif claim_type in feeds:
        reload_claim_year(
            warehouse, feeds[claim_type], claim_year, tables[feeds[claim_type].table]
        )
    else:
        raise ValueError(f"the claim type to reload must be one of {', '.join(feeds)}")
    return (
        warehouse.table(ALL_CLAIMS)
        .groupBy("claim_type", "claim_year")
        .agg(
            count("*").alias("row_count"),
            count_distinct("desynpuf_id").alias("beneficiaries"),
            total_amount(),
        )
    )


def admission_lookback(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write the stays clustered by member and date, and return each with the member's prior-year utilization.

    The lookback sums stays, days and payments for admissions 1 to 365 days earlier, the strongest predictors of
    readmission. ``days_since_last_admission`` is not limited to the lookback window.
    """
    sort_columns = [MEMBER_ID, "admission_date", "claim_id"]
    stays_df = Warehouse(spark, target).save(
        STAYS, Models(spark, source).stays, arrange_by=sort_columns
    )
    return with_prior_utilization(
        stays_df.select(*STAY_KEY, "admission_date"), stays_df
    ).select(
        *STAY_KEY,
        "admission_date",
        "prior_stays",
        "prior_days",
        "prior_payment",
        "days_since_last_admission",
    )
