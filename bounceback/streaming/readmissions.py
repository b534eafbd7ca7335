"""Streaming jobs that depend on member history: readmission alerts, the monthly trend and follow-up visits.

Per-key streaming state would grow without bound for the house account, a hot key. These streams are therefore stateless
and keep the history in a warehouse table. A small batch reads and upserts only the rows it affects. A batch that is
large relative to the table rebuilds it in one pass, with parallelism sized to the row count.
"""

from collections.abc import Callable
from dataclasses import replace
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    coalesce,
    col,
    date_sub,
    expr,
    greatest,
    lit,
    struct,
    when,
)

from bounceback.functions.dates import truncate_to_month, ymd_date
from bounceback.functions.rates import readmit_rate, sum_counts
from bounceback.measures.headline import to_monthly_snapshot
from bounceback.models.marts import (
    MEMBER_ID,
    READMISSION_KEY,
    STAY_KEY,
    eligible,
    link_stays,
)
from bounceback.models.relinking import stays_near
from bounceback.models.staging import stage_claims
from bounceback.operators.joins import find_hot_keys, rows_sharing
from bounceback.operators.keyed import union_all
from bounceback.operators.ordered import LeadColumn
from bounceback.plans.incremental import read_matching_rows
from bounceback.session import bind_to_session, session_for_grouping
from bounceback.sources.schemas import CARRIER, INPATIENT
from bounceback.sources.snapshots import write_snapshot
from bounceback.sources.warehouse import TableFiles, Warehouse
from bounceback.streaming.replay import DEFAULT_DELIVERY_COUNT, replay_feeds
from bounceback.streaming.runtime import FeedColumns, StreamJob, upsert

ALERT_STAYS = "alerts.linked_stays"
ALERT_LOG = "alerts.events"
TREND_STAYS = "trend.linked_stays"
MONTHLY_COUNTS = "trend.monthly_counts"
FOLLOW_UPS = "marts.discharge_follow_ups"
FOLLOW_UP_MARKS = "intermediate.follow_up_marks"

# A visit qualifies as a follow-up if it occurs within 7 days of discharge and its claim is loaded within 120 days.
VISIT_WITHIN_DAYS, LOADED_WITHIN_DAYS = 7, 120

# Once a batch reaches this fraction of the stored stays, finding neighbouring stays costs more than a full relink.
FULL_RELINK_THRESHOLD = 0.125

_STAY_DATE_COLUMNS = FeedColumns(
    INPATIENT, ("desynpuf_id", "clm_id", "clm_admsn_dt", "nch_bene_dschrg_dt")
)
_DISCHARGE_COLUMNS = FeedColumns(INPATIENT, ("desynpuf_id", "nch_bene_dschrg_dt"))
_VISIT_COLUMNS = FeedColumns(CARRIER, ("desynpuf_id", "clm_from_dt"))

_ALERT_COLUMNS = (
    "readmit_claim_id",
    "index_discharge_date",
    "days_to_readmit",
    "both_seen_at",
)

_BITMAP_COLUMNS = [f"marks_{gap}" for gap in range(VISIT_WITHIN_DAYS + 1)]
_BLOCK_KEY = (MEMBER_ID, "block")


def _stage_dated_segments(batch: DataFrame, *keep: str) -> DataFrame:
    return stage_claims(batch, *keep).where("admission_date IS NOT NULL")


def _first_seen_columns(stays: DataFrame) -> list[str]:
    """Return ``["first_seen_at"]`` if ``stays`` has that column, otherwise an empty list."""
    return [name for name in stays.columns if name == "first_seen_at"]


def _drop_link_columns(known: DataFrame, *keep: str) -> DataFrame:
    """Select the index stay's IDs and dates from linked stays, plus the ``keep`` expressions."""
    index_columns = (
        f"index_{name} AS {name}"
        for name in ("claim_id", "admission_date", "discharge_date")
    )
    return known.selectExpr(MEMBER_ID, *index_columns, *keep)


def _linked_to_partial_stays(known: DataFrame) -> DataFrame:
    """Convert linked stays to partial stays, keeping previous values in ``was`` to detect changes without a join."""
    return _drop_link_columns(
        known,
        *_first_seen_columns(known),
        f"struct(* EXCEPT ({MEMBER_ID}, index_claim_id, was)) AS was",
    )


def _merge_and_link_stays(parts: DataFrame, spread: bool = True) -> DataFrame:
    """Merge partial stays and link them. Return the rows flagged ``relink``, with a ``changed`` flag added."""
    first_seen_columns = _first_seen_columns(parts)
    agg_funcs = {
        "admission_date": F.min,
        "discharge_date": F.max,
        **dict.fromkeys(first_seen_columns, F.min),
        "relink": F.max,
    }
    previous_values = F.max("was") if "was" in parts.columns else lit(None)
    stays_df = parts.groupBy(*STAY_KEY).agg(
        *(func(name).alias(name) for name, func in agg_funcs.items()),
        previous_values.alias("was"),
    )
    lead_columns = (
        {"both_seen_at": LeadColumn("first_seen_at")} if first_seen_columns else {}
    )
    linked_df = (
        link_stays(
            stays_df,
            [*first_seen_columns, "was", "relink"],
            spread=spread,
            **lead_columns,
        )
        .where("relink")
        .drop("relink")
    )
    if first_seen_columns:
        linked_df = linked_df.withColumn(
            "both_seen_at", greatest("first_seen_at", "both_seen_at")
        )
    current_values = struct(*linked_df.drop(*READMISSION_KEY, "was").columns)
    # In the first batch ``was`` is an untyped null. The always-false branch coerces it to the struct type.
    typed_df = linked_df.withColumn(
        "was", coalesce("was", when(lit(False), current_values))
    )
    return typed_df.withColumn("changed", ~current_values.eqNullSafe(col("was")))


def get_changed_links(parts: DataFrame, known: DataFrame | None) -> DataFrame:
    """Return the linked stays that new segments insert or update, with previous values in ``was`` (null for inserts).

    ``known`` holds the latest linked row of every existing stay for the same members. Stays near the new segments are
    relinked together with them.
    """
    neighbour_dfs = (
        [] if known is None else [stays_near(_linked_to_partial_stays(known), parts)]
    )
    return (
        _merge_and_link_stays(
            union_all([parts.withColumn("relink", lit(True)), *neighbour_dfs])
        )
        .where("changed")
        .drop("changed")
    )


def all_links(parts: DataFrame, *known: DataFrame) -> DataFrame:
    """Relink all ``known`` and new stays, clustered by member. Rows flagged ``changed`` match ``get_changed_links``.

    One range shuffle on member ID covers merging, linking and clustering. Only hot keys, members with too many stays
    for one task, are spread across tasks, which takes three shuffles.
    """
    combined_df = union_all([parts, *map(_linked_to_partial_stays, known)]).withColumn(
        "relink", lit(True)
    )
    hot_keys = list(find_hot_keys(combined_df, MEMBER_ID))
    is_hot_key = col(MEMBER_ID).isin(hot_keys)
    linked_df = _merge_and_link_stays(
        combined_df.where(~is_hot_key).repartitionByRange(MEMBER_ID), spread=False
    )
    if hot_keys:
        linked_df = linked_df.unionByName(
            _merge_and_link_stays(combined_df.where(is_hot_key))
        )
    return linked_df.withColumn("was", when(col("changed"), col("was")))


def links_afresh(parts: DataFrame, *known: DataFrame) -> DataFrame:
    """Run ``all_links`` treating every stay as new, so only IDs and dates are shuffled, not previous values."""
    return all_links(union_all([parts, *map(_drop_link_columns, known)]))


class _RelinkResult(NamedTuple):
    """The new files of a linked stays table, the changed rows, and whether it was a full relink (``whole``)."""

    files: TableFiles
    changed: DataFrame
    whole: bool


def _relink(
    warehouse: Warehouse,
    table: str,
    parts: DataFrame,
    relink_all: Callable[..., DataFrame],
) -> _RelinkResult:
    """Merge partial stays into a linked stays table: incrementally for a small batch, otherwise with ``relink_all``."""
    existing_files = [warehouse.files(table)] if table in warehouse else []
    new_count = parts.count()
    existing_count = sum(
        warehouse.read(replace(files, key=())).count() for files in existing_files
    )
    if new_count < FULL_RELINK_THRESHOLD * existing_count:
        member_filter = partial(
            rows_sharing, batch=parts, key=MEMBER_ID, spread_by="index_claim_id"
        )
        links_df = get_changed_links(parts, warehouse.table(table, member_filter))
        return _RelinkResult(
            *upsert(warehouse, table, links_df, READMISSION_KEY), whole=False
        )
    tuned_warehouse = Warehouse(
        session_for_grouping(warehouse.spark, new_count + existing_count),
        warehouse.root,
    )
    new_files = warehouse.write(
        table,
        relink_all(
            bind_to_session(tuned_warehouse.spark, parts),
            *map(tuned_warehouse.read, existing_files),
        ),
    )
    changed_df = warehouse.read(new_files).where("changed").drop("changed")
    return _RelinkResult(
        replace(new_files, schema=changed_df.schema, key=READMISSION_KEY),
        changed_df,
        whole=True,
    )


def build_alert_events(changed: DataFrame) -> DataFrame:
    """Derive ``raised``, ``changed`` and ``withdrawn`` alert events from the output of ``get_changed_links``."""
    alert_unchanged = " AND ".join(
        f"{column} <=> was.{column}" for column in _ALERT_COLUMNS
    )
    event = f"""CASE WHEN was.is_30d_readmit IS NOT TRUE THEN if(is_30d_readmit, 'raised', NULL)
                     WHEN NOT is_30d_readmit THEN 'withdrawn'
                     WHEN NOT ({alert_unchanged}) THEN 'changed' END"""
    return changed.selectExpr(
        *READMISSION_KEY, *_ALERT_COLUMNS, f"{event} AS event"
    ).where("event IS NOT NULL")


def raise_alerts(warehouse: Warehouse, inbox: str) -> StreamJob:
    """Build a job that logs the readmission alerts raised, changed or withdrawn by each batch of inpatient claims."""

    def process_batch(batch: DataFrame, batch_id: int) -> dict[str, TableFiles]:
        segments_df = _stage_dated_segments(batch, "loaded_at AS first_seen_at")
        stay_files, changed_df, _ = _relink(
            warehouse, ALERT_STAYS, segments_df, all_links
        )
        event_files = warehouse.write(
            ALERT_LOG, build_alert_events(changed_df).withColumn("batch", lit(batch_id))
        )
        return {
            ALERT_STAYS: stay_files,
            ALERT_LOG: warehouse.appended(ALERT_LOG, event_files),
        }

    return StreamJob(
        "raise_alerts",
        warehouse,
        _STAY_DATE_COLUMNS.watch(warehouse.spark, inbox),
        process_batch,
    )


def build_monthly_deltas(changed: DataFrame) -> DataFrame:
    """Convert changed links to monthly count deltas that retract each stay's previous version and add its new one."""
    versions_df = union_all(
        [
            changed.selectExpr("*", "1L AS sign"),
            changed.selectExpr("was.*", "-1L AS sign"),
        ]
    )
    return eligible(versions_df).select(
        truncate_to_month("index_admission_date").alias("month"),
        col("sign").alias("admissions"),
        expr("if(is_30d_readmit, sign, 0) AS readmissions"),
    )


def keep_monthly_trend(warehouse: Warehouse, inbox: str) -> StreamJob:
    """Build a job that incrementally updates and exports the monthly counts after each batch of inpatient claims.

    A batch that triggers a full relink also recomputes every month, which is cheaper than detecting the changes.
    """

    def process_batch(batch: DataFrame, _: int) -> dict[str, TableFiles]:
        stay_files, changed_df, is_full_relink = _relink(
            warehouse, TREND_STAYS, _stage_dated_segments(batch), links_afresh
        )
        existing_counts = [] if is_full_relink else [warehouse.table(MONTHLY_COUNTS)]
        by_month = union_all(
            [*existing_counts, build_monthly_deltas(changed_df)]
        ).groupBy("month")
        counts_df = by_month.agg(*sum_counts("admissions", "readmissions")).where(
            "admissions > 0"
        )
        return {
            TREND_STAYS: stay_files,
            MONTHLY_COUNTS: warehouse.write(MONTHLY_COUNTS, counts_df),
        }

    def export_snapshot() -> None:
        write_snapshot(
            to_monthly_snapshot(warehouse.table(MONTHLY_COUNTS)),
            f"{warehouse.root}/snapshots",
            "monthly",
        )

    claims_df = _STAY_DATE_COLUMNS.watch(warehouse.spark, inbox)
    return StreamJob(
        "keep_monthly_trend",
        warehouse,
        claims_df,
        process_batch,
        afterwards=export_snapshot,
    )


def build_follow_up_events(inpatient_df: DataFrame, carrier_df: DataFrame) -> DataFrame:
    """Build events keyed by member and ``day``: discharges with ``gap`` 0, and qualifying visits ``gap`` days later.

    Each visit is exploded to its seven candidate discharge dates. Both inputs can then be matched in one aggregation,
    which needs no join and is independent of arrival order.
    """
    member_id = col("desynpuf_id").alias(MEMBER_ID)
    discharges_df = inpatient_df.select(
        member_id, ymd_date("nch_bene_dschrg_dt").alias("day"), lit(0).alias("gap")
    )
    visits_df = (
        carrier_df.select(
            member_id, ymd_date("clm_from_dt").alias("visit_date"), "loaded_at"
        )
        .withColumn("gap", expr(f"explode(sequence(1, {VISIT_WITHIN_DAYS}))"))
        .withColumn("day", date_sub("visit_date", "gap"))
        .where(f"datediff(date(loaded_at), day) <= {LOADED_WITHIN_DAYS}")
    )
    return union_all([discharges_df, visits_df]).where(
        f"{MEMBER_ID} IS NOT NULL AND day IS NOT NULL"
    )


def encode_day_bitmaps(events_df: DataFrame) -> DataFrame:
    """Encode each event as one bit of a 64-day ``block``, using a separate bitmap column for each of the eight gaps."""
    bitmap_exprs = (
        f"if(gap = {gap}, shiftleft(1L, unix_date(day) & 63), 0) AS {name}"
        for gap, name in enumerate(_BITMAP_COLUMNS)
    )
    return events_df.selectExpr(
        MEMBER_ID, "unix_date(day) & -64 AS block", *bitmap_exprs
    )


def find_first_visits(bitmaps_df: DataFrame) -> DataFrame:
    """Decode the bitmaps into one row per member and discharge date, with the first qualifying visit, if any."""
    when_clauses = " ".join(
        f"WHEN getbit({name}, bit) = 1 THEN {gap}"
        for gap, name in enumerate(_BITMAP_COLUMNS)
        if gap
    )
    return (
        bitmaps_df.where("marks_0 != 0")
        .withColumn("bit", expr("explode(sequence(0, 63))"))
        .where("getbit(marks_0, bit) = 1")
        .withColumn("discharge_date", expr("date_from_unix_date(block + bit)"))
        .withColumn(
            "first_visit_date",
            expr(f"date_add(discharge_date, CASE {when_clauses} END)"),
        )
        .selectExpr(
            MEMBER_ID,
            "discharge_date",
            "first_visit_date",
            "first_visit_date IS NOT NULL AS followed_up",
        )
    )


def keep_follow_ups(warehouse: Warehouse, inbox: str) -> StreamJob:
    """Build a job that upserts discharges and their first follow-up visits from the inpatient and carrier feeds."""

    def process_batch(batch: DataFrame, _: int) -> dict[str, TableFiles]:
        new_bitmaps_df = encode_day_bitmaps(batch)
        combined_df = union_all(
            [
                new_bitmaps_df,
                *read_matching_rows(
                    warehouse, FOLLOW_UP_MARKS, new_bitmaps_df, _BLOCK_KEY
                ),
            ]
        )
        merged_df = combined_df.groupBy(*_BLOCK_KEY).agg(
            *(bit_or(name).alias(name) for name in _BITMAP_COLUMNS)
        )
        bitmap_files, changed_df = upsert(
            warehouse, FOLLOW_UP_MARKS, merged_df, _BLOCK_KEY
        )
        follow_up_files, _ = upsert(
            warehouse,
            FOLLOW_UPS,
            find_first_visits(changed_df),
            (MEMBER_ID, "discharge_date"),
        )
        return {FOLLOW_UP_MARKS: bitmap_files, FOLLOW_UPS: follow_up_files}

    events_df = build_follow_up_events(
        _DISCHARGE_COLUMNS.watch(warehouse.spark, inbox),
        _VISIT_COLUMNS.watch(warehouse.spark, inbox),
    )
    return StreamJob("keep_follow_ups", warehouse, events_df, process_batch)


def stream_readmission_alerts(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    deliveries: int = DEFAULT_DELIVERY_COUNT,
) -> DataFrame:
    """Stream inpatient claims, raising and withdrawing readmission alerts, and return the active alerts.

    An alert is raised in the batch that detects the readmission, while there is still time to act. A late claim may
    change or withdraw it. ``both_seen_at`` is the earliest time at which both stays had been loaded.
    """
    stays_df = replay_feeds(
        spark, source, target, raise_alerts, [_STAY_DATE_COLUMNS], deliveries
    ).table(ALERT_STAYS)
    return stays_df.where("is_30d_readmit").select(*READMISSION_KEY, *_ALERT_COLUMNS)


def stream_monthly_trend(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    deliveries: int = DEFAULT_DELIVERY_COUNT,
) -> DataFrame:
    """Stream inpatient claims and keep the monthly metrics current, restating months as late claims arrive.

    After every batch, the dashboard's monthly snapshot matches ``monthly_trend`` over all claims received so far.
    """
    warehouse = replay_feeds(
        spark, source, target, keep_monthly_trend, [_STAY_DATE_COLUMNS], deliveries
    )
    return warehouse.table(MONTHLY_COUNTS).select("*", readmit_rate())


def stream_followup_match(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    deliveries: int = DEFAULT_DELIVERY_COUNT,
) -> DataFrame:
    """Stream discharges and carrier (physician) claims, and track whether each discharge had a 7-day follow-up visit.

    Returns one row per member and discharge date. A visit qualifies if it occurs on days 1 to 7 after discharge and its
    claim is loaded by day 120, whether it arrives before or after the inpatient claim.
    """
    return replay_feeds(
        spark,
        source,
        target,
        keep_follow_ups,
        [_DISCHARGE_COLUMNS, _VISIT_COLUMNS],
        deliveries,
    ).table(FOLLOW_UPS)
