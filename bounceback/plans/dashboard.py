"""Export dashboard snapshots from the stored marts, and build the dashboard views from those snapshots."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, monotonically_increasing_id

from bounceback.functions.literals import explode_rows
from bounceback.measures.headline import (
    COHORTS,
    cohort_rates,
    monthly_rates,
    overall_figures,
)
from bounceback.models.lookup import Models
from bounceback.models.marts import MEMBERS, MEMBER_ID, READMISSIONS
from bounceback.operators.keyed import union_all
from bounceback.session import run_concurrently
from bounceback.sources.scratch import scratch_folder
from bounceback.sources.snapshots import read_snapshot, write_snapshot
from bounceback.sources.warehouse import Warehouse

# Maps each snapshot to its aggregation function and input marts.
_SNAPSHOTS: dict[str, tuple[Callable[..., DataFrame], Sequence[str]]] = {
    "headline": (overall_figures, [READMISSIONS]),
    "chronic": (cohort_rates, [READMISSIONS, MEMBERS]),
    "monthly": (monthly_rates, [READMISSIONS]),
}
SNAPSHOTS = tuple(_SNAPSHOTS)

_REQUIRED_COLUMNS = {
    READMISSIONS: (
        MEMBER_ID,
        "index_admission_date",
        "days_to_readmit",
        "is_30d_readmit",
        "is_transfer_or_overlap",
    ),
    MEMBERS: (MEMBER_ID, *COHORTS.values()),
}


def export(warehouse: Warehouse, folder: str, names: Sequence[str] = SNAPSHOTS) -> None:
    """Export the named snapshots from a warehouse's published marts, overwriting them in ``folder``."""

    def export_snapshot(name: str) -> None:
        aggregate, inputs = _SNAPSHOTS[name]
        write_snapshot(aggregate(*map(warehouse.table, inputs)), folder, name)

    run_concurrently(warehouse.spark, export_snapshot, names)


def _export_from_source(
    spark: SparkSession, source: str, target: str | None, names: Sequence[str]
) -> str:
    """Export from the source's marts. If any is missing, first materialize the required columns in scratch space."""
    models = Models(spark, source)
    warehouse = models.tables.warehouse
    input_marts = {mart for name in names for mart in _SNAPSHOTS[name][1]}
    if not all(mart in warehouse for mart in input_marts):
        warehouse, dfs = Warehouse(spark), {
            mart: models.mart(mart).select(*_REQUIRED_COLUMNS[mart])
            for mart in input_marts
        }
        warehouse.publish(warehouse.write_all(dfs))
    folder = target or scratch_folder(spark)
    export(warehouse, folder, names)
    return folder


def read_snapshot_cells(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Unpivot a snapshot file to one row per numeric cell, with the original row number and label."""
    snapshot_df = read_snapshot(spark, folder, name)
    measures = [
        column for column, data_type in snapshot_df.dtypes if data_type == "double"
    ]
    label = (
        lit(None) if snapshot_df.columns == measures else col(snapshot_df.columns[0])
    )
    numbered_df = snapshot_df.coalesce(1).withColumn(
        "row_no", (monotonically_increasing_id() + 1).cast("int")
    )
    return numbered_df.select(
        lit(name).alias("snapshot"),
        "row_no",
        label.cast("string").alias("row_label"),
        explode_rows(
            ["measure", "value"],
            [(measure.upper(), col(measure)) for measure in measures],
        ),
    )


def headline_tiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return the dashboard's four headline metrics. Index admissions are the eligible stays."""
    return read_snapshot(spark, folder, "headline").selectExpr(
        "bigint(coalesce(eligible, 0)) AS index_admissions",
        "bigint(coalesce(readmissions, 0)) AS readmissions",
        "readmit_rate_pct",
        "avg_days_readmit",
    )


def monthly_vs_overall_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Return the monthly chart data: admissions and readmission rate per month, alongside the overall rate."""
    overall_rate = (
        read_snapshot(spark, folder, "headline").select("readmit_rate_pct").scalar()
    )
    return read_snapshot(spark, folder, "monthly").select(
        "month",
        col("admissions").cast("bigint"),
        "readmit_rate_pct",
        overall_rate.alias("overall_rate_pct"),
    )


def export_snapshots(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Export the headline, cohort and monthly aggregates as three CSV files, and return their contents.

    The target is the dashboard's data folder, so the dashboard needs no warehouse access. The result has one row per
    numeric cell, read back from the files so that the round trip can be verified.
    """
    folder = _export_from_source(spark, source, target, SNAPSHOTS)
    return union_all(read_snapshot_cells(spark, folder, name) for name in SNAPSHOTS)


def dashboard_monthly_vs_overall(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Export the monthly and headline snapshots, and read back each month's rate alongside the overall rate.

    The overall rate is computed across all eligible stays, not as the mean of the monthly rates.
    """
    return monthly_vs_overall_rates(
        spark, _export_from_source(spark, source, target, ["headline", "monthly"])
    )
