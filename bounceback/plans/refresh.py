"""Recurring incremental refresh: append newly landed files, then update the marts and snapshots."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, lit

from bounceback.functions.dates import timestamp_ntz_literal
from bounceback.functions.rates import money_or_zero, sum_counts
from bounceback.ingest.loading import (
    append_files,
    get_declared_table,
    read_loaded_files,
)
from bounceback.models.marts import MEMBERS, MEMBER_ID, READMISSIONS, STAYS, eligible
from bounceback.models.staging import stage_summaries
from bounceback.operators.keyed import union_all
from bounceback.plans import dashboard
from bounceback.plans.backlog import Backlog, Changes
from bounceback.plans.build import register_models
from bounceback.plans.incremental import merge_summaries, refresh_marts
from bounceback.session import run_concurrently
from bounceback.sources.landing import Landing, open_landing
from bounceback.sources.schemas import INPATIENT, RAW_TABLES, SUMMARY_TABLES
from bounceback.sources.tables import InputTables
from bounceback.sources.warehouse import TableFiles, Warehouse

_RUN_COUNT_KEY = "refresh/runs"


def _catch_up_marts(tables: InputTables) -> Changes:
    """Merge all unprocessed raw rows into the three marts, including any left by an interrupted run."""
    summaries = {
        year: tables.with_delivery(table) for year, table in SUMMARY_TABLES.items()
    }
    sources = {
        MEMBERS: (stage_summaries(summaries, "delivery"), merge_summaries),
        STAYS: (tables.with_delivery(INPATIENT.table), refresh_marts),
    }

    def process_backlog(mart: str) -> Changes:
        source_df, merge_fn = sources[mart]
        backlog = Backlog(tables.warehouse, mart, source_df)
        return backlog.take(merge_fn) if backlog.is_open else {}

    changes = run_concurrently(tables.spark, process_backlog, sources)
    return {**changes[MEMBERS], **changes[STAYS]}


def _build_run_report(
    tables: InputTables,
    appended_files: Mapping[str, TableFiles],
    loaded_at: datetime | None,
) -> DataFrame:
    warehouse = tables.warehouse

    def read_appended_rows(layer: str, metric: str) -> DataFrame:
        paths = [
            path
            for table in RAW_TABLES
            for path in warehouse.paths(appended_files[f"{layer}.{table}"])
        ]
        return (
            tables.spark.read.schema("file_path string")
            .parquet(*paths)
            .selectExpr(f"1 AS {metric}")
        )

    metric_by_layer = {
        "loaded_files": "new_files",
        "raw": "appended_rows",
        "rejected": "rejected_rows",
    }
    current_load_flag = (
        (col("loaded_at") == timestamp_ntz_literal(loaded_at))
        .cast("int")
        .alias("stamped_rows")
    )
    metric_dfs = [
        *(
            read_appended_rows(layer, metric)
            for layer, metric in metric_by_layer.items()
        ),
        *(df.selectExpr("1 AS raw_rows") for df in tables.summaries().values()),
        *(
            df.select(expr("1 AS raw_rows"), current_load_flag)
            for df in tables.feeds().values()
        ),
        warehouse.table(MEMBERS).where(isnotnull(MEMBER_ID)).selectExpr("1 AS members"),
        warehouse.table(STAYS).selectExpr("1 AS stays", "total_claim_payment"),
        eligible(warehouse.table(READMISSIONS)).selectExpr(
            "1 AS eligible", "int(is_30d_readmit) AS readmissions"
        ),
    ]
    return union_all(metric_dfs).agg(
        lit(warehouse.note(_RUN_COUNT_KEY)).alias("run_no"),
        *sum_counts(
            *metric_by_layer.values(), "raw_rows", "stamped_rows", "members", "stays"
        ),
        money_or_zero(F.sum("total_claim_payment")).alias("total_payment"),
        *sum_counts("eligible", "readmissions"),
    )


def refresh(
    warehouse: Warehouse, new_files: Landing, loaded_at: datetime | None
) -> DataFrame:
    """Append new files to the warehouse, refresh its marts and snapshots, and return the run report."""
    appended_files = append_files(
        warehouse,
        new_files,
        [get_declared_table(name, loaded_at) for name in RAW_TABLES],
    )
    tables = InputTables(warehouse.spark, warehouse.root)
    tables.warehouse.publish(
        _catch_up_marts(tables), {_RUN_COUNT_KEY: warehouse.note(_RUN_COUNT_KEY, 0) + 1}
    )
    dashboard.export(tables.warehouse, f"{warehouse.root}/snapshots")
    register_models(tables, tables.warehouse)
    return _build_run_report(tables, appended_files, loaded_at)


def refresh_from_files(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    loaded_at: datetime | None = None,
) -> DataFrame:
    """Append each feed's newly landed files to the raw tables, and refresh the marts and snapshots.

    Call once per run with the same target. Files are tracked by path and loaded once, as in ``raw_load``. New claim
    rows get this run's ``loaded_at``; existing rows keep theirs. Only members in the new files are refreshed, but the
    marts still match a full build. An interrupted run is completed by the next one. Returns a single row with this
    run's file, appended row and rejected row counts, followed by warehouse totals.
    """
    warehouse = Warehouse(spark, target)
    return refresh(
        warehouse,
        open_landing(
            spark, source, RAW_TABLES, read_loaded_files(warehouse, RAW_TABLES)
        ),
        loaded_at,
    )
