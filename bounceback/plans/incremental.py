"""Incremental updates of stored models.

Each batch is merged with only the existing rows it affects, and only the merged result is written. ``Backlog``
determines the batches to process.
"""

from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull

from bounceback.functions.dates import timestamp_ntz_literal
from bounceback.models import marts
from bounceback.models.marts import (
    MEMBER_YEAR_COLUMNS,
    MEMBERS,
    MEMBER_ID,
    READMISSION_KEY,
    READMISSIONS,
    STAY_KEY,
    STAYS,
)
from bounceback.models.relinking import READMISSION_DATE_KEY, STAY_DATE_KEY, stays_near
from bounceback.models.staging import (
    SEGMENT_KEY,
    latest_deliveries,
    stage_claims,
    stage_summaries,
)
from bounceback.operators.joins import (
    is_broadcastable,
    join_batch,
    prefilter_by_batch_keys,
    rows_sharing,
)
from bounceback.operators.keyed import union_all, semi_join
from bounceback.operators.recurring import find_recurring_keys
from bounceback.plans.backlog import Backlog, Changes
from bounceback.sources.schemas import INPATIENT
from bounceback.sources.scratch import stored
from bounceback.sources.tables import InputTables
from bounceback.sources.warehouse import TableFiles, Warehouse

CURRENT_SEGMENTS = "staging.current_claim_segments"
MART_CHANGES = "audit.readmission_changes"


def read_matching_rows(
    warehouse: Warehouse, table: str, batch: DataFrame, key: Sequence[str]
) -> list[DataFrame]:
    """Read the rows matching the batch's non-null keys. Return an empty list if the table doesn't exist yet."""
    if table not in warehouse:
        return []
    filter_to_batch = partial(
        join_batch, batch=batch.select(*key), on=key, how="left_semi"
    )
    return [warehouse.read(warehouse.files(table), only=filter_to_batch)]


def upsert_large_batch(
    warehouse: Warehouse,
    table: str,
    batch: DataFrame,
    key: Sequence[str],
    merge_fn: Callable[[DataFrame], DataFrame],
    arrange_by: Sequence[str],
) -> TableFiles:
    """Upsert a batch that is too large to broadcast, and return the table's resulting files.

    ``merge_fn`` reduces each key's new and existing rows to one row, and must preserve the values of a single-row key.
    It is therefore applied only to duplicate keys; all other rows are shuffled once, for clustering. New keys go to a
    separate append-only folder, whose size never triggers a table rewrite because it replaces no rows.
    """
    existing_files = [warehouse.files(table)] if table in warehouse else []
    duplicate_keys, matched_keys = find_recurring_keys(
        batch,
        key,
        *(warehouse.read(replace(files, key=())) for files in existing_files),
    )
    duplicates_df = union_all(
        [
            duplicate_keys.only(batch),
            *(warehouse.read(files, matched_keys.only) for files in existing_files),
        ]
    )
    merged_df = stored(merge_fn(duplicates_df))
    unique_df = duplicate_keys.without(batch).select(*merged_df.columns)
    insert_files = warehouse.write(
        table,
        union_all([unique_df, matched_keys.without(merged_df)]),
        arrange_by=arrange_by,
    )
    update_folders = (
        warehouse.write(
            table, matched_keys.only(merged_df), arrange_by=arrange_by
        ).folders
        if matched_keys.count
        else ()
    )
    written_files = replace(
        insert_files,
        folders=[*insert_files.folders, *update_folders],
        additions=insert_files.folders,
    )
    return warehouse.upserted(table, written_files, key, arrange_by)


def merge_segments(warehouse: Warehouse, raw_claims: DataFrame) -> Changes:
    """Upsert a batch into the table holding each claim segment's latest delivery, clustered by member."""
    batch = stage_claims(raw_claims, "loaded_at", "1L AS deliveries")
    if not is_broadcastable(batch):
        files = upsert_large_batch(
            warehouse, CURRENT_SEGMENTS, batch, SEGMENT_KEY, latest_deliveries, STAY_KEY
        )
        return {CURRENT_SEGMENTS: files}

    def filter_to_batch(table: DataFrame) -> DataFrame:
        return semi_join(
            prefilter_by_batch_keys(table, batch, "claim_id"), batch, SEGMENT_KEY
        )

    segments_df = (
        union_all([batch, warehouse.table(CURRENT_SEGMENTS, filter_to_batch)])
        if CURRENT_SEGMENTS in warehouse
        else batch
    )
    written_files = warehouse.write(
        CURRENT_SEGMENTS, latest_deliveries(segments_df), arrange_by=STAY_KEY
    )
    return {
        CURRENT_SEGMENTS: warehouse.upserted(
            CURRENT_SEGMENTS, written_files, SEGMENT_KEY, arrange_by=STAY_KEY
        )
    }


def merge_summaries(warehouse: Warehouse, summaries: DataFrame) -> Changes:
    """Upsert staged summaries into the member dimension, writing only new or changed rows."""
    matched_dfs = read_matching_rows(warehouse, MEMBERS, summaries, [MEMBER_ID])
    if not matched_dfs:
        written_files = warehouse.write(
            MEMBERS, marts.settled_members(summaries), arrange_by=[MEMBER_ID]
        )
    else:
        null_key_df = warehouse.read(warehouse.files(MEMBERS)).where(isnull(MEMBER_ID))
        existing_df = stored(union_all([*matched_dfs, null_key_df]))
        written_files = warehouse.write(
            MEMBERS, marts.settled_members(summaries, existing_df).subtract(existing_df)
        )
    return {
        MEMBERS: warehouse.upserted(
            MEMBERS,
            replace(written_files, hidden=MEMBER_YEAR_COLUMNS),
            [MEMBER_ID],
            arrange_by=[MEMBER_ID],
        )
    }


def _get_changed_readmissions(
    readmissions_df: DataFrame, before: DataFrame
) -> DataFrame:
    """Return the readmission rows that are new or differ from ``before``, with their previous values in ``was``."""
    value_struct = expr(
        f"struct({', '.join(name for name in readmissions_df.columns if name not in READMISSION_KEY)})"
    )
    joined_df = readmissions_df.join(
        before.select(*READMISSION_KEY, value_struct.alias("was")),
        list(READMISSION_KEY),
        "left",
    )
    return joined_df.where(~value_struct.eqNullSafe(col("was")))


def _initialize_marts(warehouse: Warehouse, partial_stays_df: DataFrame) -> Changes:
    stay_files = warehouse.write(
        STAYS, marts.merge_partial_stays(partial_stays_df), arrange_by=STAY_DATE_KEY
    )
    readmission_files = warehouse.write(
        READMISSIONS,
        marts.link_stays(warehouse.read(stay_files)),
        arrange_by=READMISSION_DATE_KEY,
    )
    changes = {STAYS: stay_files, READMISSIONS: readmission_files}
    if READMISSIONS in warehouse:
        changed_df = _get_changed_readmissions(
            warehouse.read(readmission_files), warehouse.table(READMISSIONS)
        )
        changes[MART_CHANGES] = warehouse.write(MART_CHANGES, changed_df)
    return changes


def refresh_marts(warehouse: Warehouse, raw_claims: DataFrame) -> Changes:
    """Merge a batch of raw claims into both marts, and audit changed readmissions with previous values in ``was``.

    Late-arriving segments are merged into existing stays. A new stay can also change an existing stay's readmission, so
    adjacent stays are relinked and any changed rows are written. If the stay mart doesn't exist, both marts are rebuilt
    from the batch.
    """
    partial_stays_df = marts.to_partial_stays(stage_claims(raw_claims))
    if STAYS not in warehouse:
        return _initialize_marts(warehouse, partial_stays_df)
    existing_df = warehouse.table(
        STAYS,
        only=partial(
            rows_sharing, batch=partial_stays_df, key=MEMBER_ID, spread_by="claim_id"
        ),
    )
    combined_df = union_all(
        [
            partial_stays_df.selectExpr("*", "true AS touched", "true AS relink"),
            stays_near(existing_df, partial_stays_df),
        ]
    )
    merged_df = stored(
        marts.merge_partial_stays(
            combined_df, *(F.max(flag).alias(flag) for flag in ("touched", "relink"))
        )
    )
    stay_files = warehouse.write(
        STAYS, merged_df.where("touched").drop("touched", "relink")
    )

    readmissions_df = (
        marts.link_stays(merged_df, keep=["relink"]).where("relink").drop("relink")
    )
    keys_df = merged_df.where("relink").select(*STAY_KEY).toDF(*READMISSION_KEY)
    change_files = warehouse.write(
        READMISSIONS,
        _get_changed_readmissions(
            readmissions_df,
            *read_matching_rows(warehouse, READMISSIONS, keys_df, keys_df.columns),
        ),
    )
    readmission_files = replace(change_files, schema=readmissions_df.schema)
    return {
        STAYS: warehouse.upserted(
            STAYS, stay_files, STAY_KEY, arrange_by=STAY_DATE_KEY
        ),
        READMISSIONS: warehouse.upserted(
            READMISSIONS,
            readmission_files,
            READMISSION_KEY,
            arrange_by=READMISSION_DATE_KEY,
        ),
        MART_CHANGES: change_files,
    }


def incremental_staging_merge(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    keep_history: bool = False,
) -> DataFrame:
    """Upsert inpatient claims into a staging table, so that corrections replace earlier versions of a segment.

    The table keeps the most recently loaded row per claim and segment, with a count of all its ``deliveries``. The
    initial run processes one batch per load year. Later runs with the same target merge any unprocessed loads or files,
    regardless of load time. If the source was overwritten, the table is rebuilt, unless ``keep_history`` indicates that
    the source holds only recent deliveries.
    """
    warehouse = Warehouse(spark, target)
    claims_df = InputTables(spark, source).with_delivery(INPATIENT.table)
    backlog = Backlog(
        warehouse, CURRENT_SEGMENTS, claims_df, F.year("loaded_at"), keep_history
    )
    for year in backlog.parts if backlog.is_new else ():
        warehouse.publish(backlog.take(merge_segments, [year]))
    if backlog.is_open:
        warehouse.publish(backlog.take(merge_segments))
    output_columns = (
        MEMBER_ID,
        "admission_date",
        "discharge_date",
        "drg_cd",
        "claim_payment_amount",
        "loaded_at",
        "deliveries",
    )
    return warehouse.table(CURRENT_SEGMENTS).select(*SEGMENT_KEY, *output_columns)


def incremental_mart_refresh(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    since: datetime = datetime(2010, 12, 1),
    keep_history: bool = False,
) -> DataFrame:
    """Merge newly loaded inpatient claims into the stay and readmission marts, and return the changed readmissions.

    The first run builds the marts from claims loaded before ``since``, then merges the rest as one batch. Later runs
    with the same target merge any unprocessed loads or files, regardless of load time or ``since``. If the source was
    overwritten, the marts are rebuilt, unless ``keep_history`` indicates that the source holds only recent deliveries.
    In either case, the result matches a full build.
    """
    warehouse = Warehouse(spark, target)
    claims_df = InputTables(spark, source).with_delivery(INPATIENT.table)
    backlog = Backlog(
        warehouse,
        STAYS,
        claims_df,
        col("loaded_at") >= timestamp_ntz_literal(since),
        keep_history,
    )
    is_first_run = backlog.is_new
    if is_first_run:
        warehouse.publish(backlog.take(refresh_marts, [0]))
    if is_first_run or backlog.is_open or MART_CHANGES not in warehouse:
        warehouse.publish(backlog.take(refresh_marts))
    return warehouse.table(MART_CHANGES).selectExpr(
        *READMISSION_KEY,
        "if(was IS NULL, 'insert', 'update') AS change_kind",
        "readmit_claim_id",
        "days_to_readmit",
        "is_30d_readmit",
        "is_transfer_or_overlap",
        "was.is_30d_readmit AS was_30d_readmit",
    )


def dim_beneficiary_upsert(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    years: tuple[int, ...] = (2008, 2010, 2009),
) -> DataFrame:
    """Upsert the summaries for ``years`` into the member dimension, without late files overwriting newer data.

    A member's row is replaced only by a later year, and members are never deleted. The upsert is therefore idempotent
    and order-independent: the values match a full build, even if a full build created the table. Returns each member
    with their ``source_year`` and ``first_year``.
    """
    warehouse = Warehouse(spark, target)
    raw_summaries = InputTables(spark, source).summaries()
    for year in years:
        warehouse.publish(
            merge_summaries(warehouse, stage_summaries({year: raw_summaries[year]}))
        )
    output_columns = (
        "birth_date",
        "death_date",
        "age_at_2010",
        "sex",
        "state_cd",
        "part_a_months",
        "chronic_condition_count",
    )
    return warehouse.read(warehouse.files(MEMBERS)).select(
        MEMBER_ID, *MEMBER_YEAR_COLUMNS, *output_columns
    )
