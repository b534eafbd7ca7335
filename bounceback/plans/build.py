"""Build the models with write-audit-publish: a model is published only if all upstream checks pass."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Row, SparkSession

from bounceback.functions.literals import literal_table
from bounceback.models import marts, staging
from bounceback.models.lookup import Models
from bounceback.quality.checks import MODEL_CHECKS, REPORT_SCHEMA, Check, run_checks
from bounceback.session import run_concurrently
from bounceback.sources.tables import InputTables
from bounceback.sources.warehouse import TableFiles, Warehouse

log = logging.getLogger(__name__)

# Maps each staging view to its downstream marts. Each mart is derived from the preceding model.
_MART_LINEAGE: dict[str, dict[str, Callable[[DataFrame], DataFrame]]] = {
    staging.SUMMARIES: {marts.MEMBERS: marts.settled_members},
    staging.CLAIMS: {
        marts.STAYS: marts.collapse_segments,
        marts.READMISSIONS: marts.link_stays,
    },
}


@dataclass(frozen=True)
class BuiltModel:
    """A model and its check results. ``files`` is None for a view; ``blocked`` means an upstream check failed."""

    name: str
    files: TableFiles | None
    results: Sequence[Row]
    blocked: bool

    @property
    def failed_checks(self) -> int:
        return sum(not result.passed for result in self.results)


def _check_model(name: str, rows: DataFrame, checks: Sequence[Check] = ()) -> list[Row]:
    model = name.partition(".")[2]
    results = run_checks(model, rows, checks or MODEL_CHECKS[model]).collect()
    for result in results:
        if not result.passed:
            log.warning(
                "%s: %s(%s) has %d failures",
                model,
                result.check_kind,
                result.column_names,
                result.failures,
            )
    return results


def _write_mart(warehouse: Warehouse, name: str, rows: DataFrame) -> TableFiles:
    return replace(
        warehouse.write(name, rows),
        hidden=marts.MEMBER_YEAR_COLUMNS if name == marts.MEMBERS else (),
    )


def write_marts(models: Models, warehouse: Warehouse) -> dict[str, TableFiles]:
    """Write the three marts in dependency order, reading upstream marts back from storage. Nothing is published."""
    views = {staging.SUMMARIES: models.summaries, staging.CLAIMS: models.claims}

    def write_downstream_marts(view: str) -> dict[str, TableFiles]:
        df, mart_files = views[view], {}
        for name, transform in _MART_LINEAGE[view].items():
            mart_files[name] = _write_mart(warehouse, name, transform(df))
            df = warehouse.read(mart_files[name])
        return mart_files

    files_by_view = run_concurrently(
        warehouse.spark, write_downstream_marts, _MART_LINEAGE
    )
    return {
        name: files
        for mart_files in files_by_view.values()
        for name, files in mart_files.items()
    }


def check_models(
    models: Models, warehouse: Warehouse, mart_files: dict[str, TableFiles]
) -> list[BuiltModel]:
    """Check the staging views and the written marts, and return all five in dependency order."""
    model_dfs = {staging.SUMMARIES: models.summaries, staging.CLAIMS: models.claims}
    model_dfs |= {name: warehouse.read(files) for name, files in mart_files.items()}
    results = run_concurrently(
        warehouse.spark, lambda name: _check_model(name, model_dfs[name]), model_dfs
    )
    built = []
    for view, downstream_marts in _MART_LINEAGE.items():
        blocked = False
        for name in (view, *downstream_marts):
            built.append(BuiltModel(name, mart_files.get(name), results[name], blocked))
            blocked = blocked or built[-1].failed_checks > 0
    return built


def reserve_schemas(
    warehouse: Warehouse, staging_schema: str | None, marts_schema: str | None
) -> None:
    """Reserve the models' catalog schemas before the build starts.

    An explicit name is used as given, and rejected if another warehouse owns it. Otherwise, a layer keeps its current
    schema or gets one named after the warehouse folder.
    """
    warehouse.name_layer("staging", staging_schema)
    warehouse.name_layer("marts", marts_schema)


def register_models(tables: InputTables, warehouse: Warehouse) -> None:
    """Register the staging views and marts in the session catalog, where later loads and builds keep them current."""
    views = {
        staging.SUMMARIES: staging.summaries_view_sql(tables),
        staging.CLAIMS: staging.claims_view_sql(tables),
    }
    staging.publish_views(warehouse, views)
    warehouse.name_layer("marts")


def build_check_report(spark: SparkSession, built: Sequence[BuiltModel]) -> DataFrame:
    """Return a build's check results in the ``quality_report`` schema."""
    return literal_table(
        spark,
        (result.asDict() for model in built for result in model.results),
        REPORT_SCHEMA,
    )


def build_models(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    staging_schema: str | None = None,
    marts_schema: str | None = None,
) -> DataFrame:
    """Build and check the two staging views and three marts, blocking any model downstream of a failed check.

    A blocked mart is still computed, counted and checked, but its published version is kept. The others are replaced
    atomically at the end, so an interrupted build changes nothing and is safe to rerun. The models are registered in
    the catalog under the two schemas, by default ``<target's folder>_staging`` and ``<target's folder>_marts``.
    """
    models = Models(spark, source)
    warehouse = Warehouse(spark, target)
    reserve_schemas(warehouse, staging_schema, marts_schema)
    built = check_models(models, warehouse, write_marts(models, warehouse))
    warehouse.publish(
        {
            model.name: model.files
            for model in built
            if model.files and not model.blocked
        }
    )
    register_models(models.tables, warehouse)
    report = (
        {
            "model": model.name.partition(".")[2],
            "layer": model.name.partition(".")[0],
            "materialized": "table" if model.files else "view",
            "row_count": model.results[0].row_count,
            "checks": len(model.results),
            "failed_checks": model.failed_checks,
            "blocked": model.blocked,
        }
        for model in built
    )
    schema = "model string, layer string, materialized string, row_count bigint, checks int, failed_checks int"
    return literal_table(spark, report, f"{schema}, blocked boolean")


def replace_mart(
    warehouse: Warehouse, name: str, rows: DataFrame, checks: Sequence[Check] = ()
) -> DataFrame:
    """Replace one mart, log any failed checks, and publish the check results with it as the note ``checks/<name>``."""
    files = _write_mart(warehouse, name, rows)
    results = _check_model(name, warehouse.read(files), checks)
    warehouse.publish(
        {name: files}, {f"checks/{name}": [result.asDict() for result in results]}
    )
    return warehouse.table(name)


def dim_beneficiary(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Rebuild and check the member dimension: each member's latest summary, with age and condition count.

    The latest year's record is used as is, without filling nulls from earlier years. Age is 2010 minus the birth year.
    """
    members_df = marts.settled_members(Models(spark, source).summaries)
    return replace_mart(Warehouse(spark, target), marts.MEMBERS, members_df)


def fct_admission(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Rebuild and check the stay mart, which aggregates the segments of each inpatient claim into one row.

    Long stays are billed in segments, which would otherwise look like transfers. A stay runs from the earliest
    admission to the latest discharge of its rows, sums their payments, and takes the maximum length of stay and the
    maximum of each code. Rows without a valid admission date are excluded.
    """
    return replace_mart(
        Warehouse(spark, target),
        marts.STAYS,
        marts.collapse_segments(Models(spark, source).claims),
    )


def fct_readmission_30d(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Rebuild and check the readmission mart, which links each stay to the next and flags readmissions and transfers.

    One row per stay. A stay is flagged as a transfer if the member's next stay begins on or before its discharge, and
    as readmitted if it begins 1 to 30 days after. ``days_to_readmit`` is also populated for later readmissions.
    """
    return replace_mart(
        Warehouse(spark, target),
        marts.READMISSIONS,
        marts.link_stays(Models(spark, source).stays),
    )
