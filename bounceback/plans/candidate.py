"""Build an isolated candidate warehouse and diff it against production before release."""

from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from bounceback.functions.literals import literal_table
from bounceback.models import marts, staging
from bounceback.models.lookup import Models
from bounceback.operators.keyed import union_all
from bounceback.plans import build
from bounceback.quality.checks import CHECK_REPORT
from bounceback.session import session_for_grouping, run_concurrently
from bounceback.sources.warehouse import Warehouse

_MARTS = (marts.MEMBERS, marts.STAYS, marts.READMISSIONS)
_MODELS = (staging.SUMMARIES, staging.CLAIMS, *_MARTS)


def build_in_schemas(
    models: Models, warehouse: Warehouse, staging_schema: str, marts_schema: str
) -> None:
    """Publish all five models under two schemas and record the check results. Failed checks don't block publishing."""
    build.reserve_schemas(warehouse, staging_schema, marts_schema)
    mart_files = build.write_marts(models, warehouse)
    report_df = build.build_check_report(
        warehouse.spark, build.check_models(models, warehouse, mart_files)
    )
    warehouse.publish(
        {**mart_files, CHECK_REPORT: warehouse.write(CHECK_REPORT, report_df)}
    )
    build.register_models(models.tables, warehouse)


def tear_down(warehouse: Warehouse) -> None:
    """Drop a warehouse's models and release their schemas. Reports are kept; mart files become unreferenced."""
    for layer in ("staging", "marts"):
        warehouse.catalog.release(layer)
    warehouse.without(*_MARTS).publish({})


def diff_rows(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return rows whose counts differ, with the ``change`` (removed or added) and the difference as ``copies``."""
    signed_df = union_all(
        [before.withColumn("surplus", lit(-1)), after.withColumn("surplus", lit(1))]
    )
    # Grouping by one struct is faster than by dozens of columns, each of which needs generated code at every step.
    packed_df = signed_df.selectExpr("struct(* EXCEPT (surplus)) AS whole", "surplus")
    net_counts_df = packed_df.groupBy("whole").agg(F.sum("surplus").alias("surplus"))
    change_exprs = (
        "if(surplus < 0, 'removed', 'added') AS change",
        "abs(surplus) AS copies",
    )
    return net_counts_df.where("surplus != 0").selectExpr("whole.*", *change_exprs)


def _get_catalog_name(warehouse: Warehouse, name: str) -> str:
    layer, _, model = name.partition(".")
    if schema := warehouse.catalog.schema_of(layer):
        return f"{schema}.{model}"
    raise LookupError(
        f"{warehouse.root} has no {layer} schema; build_models gives it one"
    )


def compare_models(production: Warehouse, candidate: Warehouse) -> DataFrame:
    """Compare the models registered in the catalog, and save the ``diff_rows`` output in the candidate's ``diffs``."""
    spark = candidate.spark
    warehouses = (production, candidate)
    catalog_names = {
        name.partition(".")[2]: [_get_catalog_name(wh, name) for wh in warehouses]
        for name in _MODELS
    }
    row_counts = run_concurrently(
        spark, lambda name: spark.table(name).count(), chain(*catalog_names.values())
    )

    def diff_tables(pair: list[str]) -> DataFrame:
        session = session_for_grouping(spark, sum(row_counts[name] for name in pair))
        return diff_rows(*map(session.table, pair))

    candidate.publish(
        candidate.write_all(
            {
                f"diffs.{model}": diff_tables(pair)
                for model, pair in catalog_names.items()
            }
        )
    )

    def summarize_diff(model: str) -> dict[str, str | int]:
        production_count = row_counts[catalog_names[model][0]]
        change_counts = dict(
            candidate.table(f"diffs.{model}").groupBy("change").sum("copies").collect()
        )
        removed = change_counts.get("removed", 0)
        added = change_counts.get("added", 0)
        return {
            "model": model,
            "production_name": catalog_names[model][0],
            "candidate_name": catalog_names[model][1],
            "production_rows": production_count,
            "candidate_rows": production_count - removed + added,
            "same_rows": production_count - removed,
            "removed_rows": removed,
            "added_rows": added,
        }

    rows = list(run_concurrently(spark, summarize_diff, catalog_names).values())
    schema = ", ".join(
        f"{name} {'bigint' if name.endswith('_rows') else 'string'}" for name in rows[0]
    )
    return literal_table(spark, rows, schema)


def isolated_build_diff(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    production: str | None = None,
    staging_schema: str = "ci_staging",
    marts_schema: str = "ci_marts",
    teardown: bool = False,
) -> DataFrame:
    """Build and check an isolated candidate warehouse, and report how each model differs from production.

    The candidate is built from the source into the target, using the two schema names as given. ``production``
    (default: the source) is a warehouse whose models are in the catalog; its tables aren't modified. The result counts
    unchanged, removed and added rows per model. With ``teardown``, or without a target, the candidate is then dropped.
    """
    baseline = Warehouse(spark, production or source)
    candidate = Warehouse(spark, target)
    if candidate.root == baseline.root:
        raise ValueError("a candidate needs a folder of its own")
    try:
        build_in_schemas(Models(spark, source), candidate, staging_schema, marts_schema)
        return compare_models(baseline, candidate)
    finally:
        if teardown or not target:
            tear_down(candidate)
