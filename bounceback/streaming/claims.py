"""Streaming jobs for inpatient claims: deduplication, stay upserts and feed monitoring.

Claims can arrive months late, so none of these streams uses a watermark and late rows are never dropped.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_if,
    datediff,
    expr,
    isnull,
    sha2,
    struct,
    to_json,
    unhex,
    window,
)

from bounceback.functions.dates import ymd_date
from bounceback.functions.rates import money_or_zero
from bounceback.models.marts import (
    STAY_KEY,
    STAY_SOURCE_COLUMNS,
    STAYS,
    merge_partial_stays,
    to_partial_stays,
)
from bounceback.models.staging import HAS_BOTH_IDS, stage_claims
from bounceback.operators.joins import is_broadcastable, prefilter_by_batch_keys
from bounceback.operators.keyed import union_all
from bounceback.plans.incremental import read_matching_rows, upsert_large_batch
from bounceback.sources.schemas import FILE_SCHEMAS, INPATIENT
from bounceback.sources.warehouse import TableFiles, Warehouse
from bounceback.streaming.replay import DEFAULT_DELIVERY_COUNT, replay_feeds
from bounceback.streaming.runtime import (
    FeedColumns,
    StreamJob,
    upsert,
    make_upsert_writer,
)

FIRST_DELIVERIES = "staging.first_deliveries"
ARRIVAL_WINDOWS = "audit.arrival_windows"
LATE_AFTER_DAYS = 90

_ALL_COLUMNS = FeedColumns(INPATIENT, FILE_SCHEMAS[INPATIENT.table].names)
_MONITORED_COLUMNS = FeedColumns(
    INPATIENT,
    ("desynpuf_id", "clm_id", "clm_admsn_dt", "nch_bene_dschrg_dt", "clm_pmt_amt"),
)
_PARTIAL_STAY_COLUMNS = FeedColumns(INPATIENT, STAY_SOURCE_COLUMNS)


def deduplicate_batch(batch: DataFrame, existing_df: DataFrame | None) -> DataFrame:
    """Add a SHA-256 ``fingerprint`` and keep the earliest row for each one that isn't already in ``existing_df``.

    Each task deduplicates locally before the batch's only shuffle. For a small batch, ``existing_df`` is prefiltered
    to the batch's claim IDs.
    """
    fingerprint = unhex(sha2(to_json(struct(*_ALL_COLUMNS.names)), 256))
    row_number = F.row_number().over(
        Window.partitionBy("fingerprint").orderBy(asc_nulls_last("loaded_at"))
    )
    deduped_df = (
        batch.withColumn("fingerprint", fingerprint)
        .withColumn("place", row_number)
        .where("place = 1")
        .drop("place")
    )
    if existing_df is None:
        return deduped_df
    existing_df = prefilter_by_batch_keys(existing_df, batch, "clm_id")
    # Avoid an anti join: Spark would push it below the window, shuffling all duplicates of a row to one task.
    joined_df = deduped_df.join(
        existing_df.selectExpr("fingerprint", "true AS was_seen"), "fingerprint", "left"
    )
    return joined_df.where("was_seen IS NULL").selectExpr(*deduped_df.columns)


def drop_repeats(warehouse: Warehouse, inbox: str) -> StreamJob:
    """Build a job that appends incoming claims, deduplicated on all columns except ``loaded_at``.

    The target table holds the deduplication state. ``dropDuplicates`` isn't used because it keeps an arbitrary
    duplicate within a batch rather than the earliest.
    """

    def process_batch(batch: DataFrame, _: int) -> dict[str, TableFiles]:
        deduped_df = deduplicate_batch(
            batch,
            (
                warehouse.table(FIRST_DELIVERIES)
                if FIRST_DELIVERIES in warehouse
                else None
            ),
        )
        new_files = warehouse.write(FIRST_DELIVERIES, deduped_df)
        return {
            FIRST_DELIVERIES: warehouse.appended(
                FIRST_DELIVERIES, new_files, arrange_by=["clm_id"]
            )
        }

    claims_df = _ALL_COLUMNS.watch(warehouse.spark, inbox).where(HAS_BOTH_IDS)
    return StreamJob("drop_repeats", warehouse, claims_df, process_batch)


def keep_stays(warehouse: Warehouse, inbox: str) -> StreamJob:
    """Build a job that merges each batch's claim segments into the stays table, which is the stream's only state."""

    def merge_stays(partial_stays_df: DataFrame) -> DataFrame:
        return merge_partial_stays(
            partial_stays_df, F.max("last_loaded_at").alias("last_loaded_at")
        )

    def process_batch(batch: DataFrame, _: int) -> dict[str, TableFiles]:
        partial_stays_df = to_partial_stays(
            stage_claims(batch, "loaded_at AS last_loaded_at")
        )
        if not is_broadcastable(batch):
            return {
                STAYS: upsert_large_batch(
                    warehouse,
                    STAYS,
                    partial_stays_df,
                    STAY_KEY,
                    merge_stays,
                    arrange_by=STAY_KEY,
                )
            }
        stays_df = merge_stays(
            union_all(
                [
                    partial_stays_df,
                    *read_matching_rows(warehouse, STAYS, partial_stays_df, STAY_KEY),
                ]
            )
        )
        return {STAYS: upsert(warehouse, STAYS, stays_df, STAY_KEY)[0]}

    return StreamJob(
        "keep_stays",
        warehouse,
        _PARTIAL_STAY_COLUMNS.watch(warehouse.spark, inbox),
        process_batch,
    )


def monitor_arrivals(warehouse: Warehouse, inbox: str) -> StreamJob:
    """Build a job that counts total, invalid and late rows over a 7-day sliding window on load time.

    The window slides by one day, so the streaming state is one row per day.
    """
    days_since_discharge = datediff(
        col("loaded_at").cast("date"), ymd_date("nch_bene_dschrg_dt")
    )
    metrics_df = (
        _MONITORED_COLUMNS.watch(warehouse.spark, inbox)
        .select(
            "loaded_at",
            "clm_pmt_amt",
            expr(f"NOT ({HAS_BOTH_IDS}) AS missing_id"),
            isnull(ymd_date("clm_admsn_dt")).alias("bad_date"),
            (days_since_discharge > LATE_AFTER_DAYS).alias("late"),
        )
        .groupBy(window("loaded_at", "7 days", "1 day"))
        .agg(
            count("*").alias("row_count"),
            *(
                count_if(flag).alias(f"{flag}_rows")
                for flag in ("missing_id", "bad_date", "late")
            ),
            money_or_zero(F.sum("clm_pmt_amt")).alias("total_paid"),
        )
        .select(col("window.start").cast("date").alias("window_start"), "*")
        .drop("window")
    )
    return StreamJob(
        "monitor_arrivals",
        warehouse,
        metrics_df,
        make_upsert_writer(warehouse, ARRIVAL_WINDOWS, ("window_start",)),
    )


def stream_claim_dedup(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    deliveries: int = DEFAULT_DELIVERY_COUNT,
) -> DataFrame:
    """Stream inpatient claims, dropping duplicates but keeping corrections.

    A duplicate matches an earlier row of any age on every column except load time. Full rows are stored, but only the
    main columns are returned.
    """
    deduped_df = replay_feeds(
        spark, source, target, drop_repeats, [_ALL_COLUMNS], deliveries
    ).table(FIRST_DELIVERIES)
    detail_columns = (
        "clm_admsn_dt",
        "nch_bene_dschrg_dt",
        "clm_drg_cd",
        "clm_pmt_amt",
        "loaded_at",
    )
    return deduped_df.select("desynpuf_id", "clm_id", "segment", *detail_columns)


def stream_fct_admission(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    deliveries: int = DEFAULT_DELIVERY_COUNT,
) -> DataFrame:
    """Stream inpatient claims and upsert them into the stays table, however late a segment arrives.

    The final table matches ``fct_admission``, plus each stay's latest load time.
    """
    return replay_feeds(
        spark, source, target, keep_stays, [_PARTIAL_STAY_COLUMNS], deliveries
    ).table(STAYS)


def stream_arrival_monitor(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    deliveries: int = DEFAULT_DELIVERY_COUNT,
) -> DataFrame:
    """Stream inpatient claims and monitor their volume, lateness and data quality over a sliding window.

    Returns one row per 7-day window of load time, with a window starting every midnight. A row is late if it is loaded
    more than 90 days after discharge.
    """
    return replay_feeds(
        spark, source, target, monitor_arrivals, [_MONITORED_COLUMNS], deliveries
    ).table(ARRIVAL_WINDOWS)
