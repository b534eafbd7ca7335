"""Declarative data quality checks for the five models. All checks for a model run in a single pass."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, lit, when

from bounceback.functions.literals import explode_rows
from bounceback.models.lookup import Models
from bounceback.models.marts import MEMBER_ID, READMISSIONS, link_stays
from bounceback.operators.keyed import union_all
from bounceback.session import session_for_grouping
from bounceback.sources.schemas import INPATIENT, SUMMARY_TABLES
from bounceback.sources.scratch import stored
from bounceback.sources.warehouse import TableFiles, Warehouse

CHECK_REPORT = "audit.quality_report"

# SQL expressions for the number of failures that each group of candidate rows contributes to a check.
_EVERY_ROW = "row_count"
_ONCE = "1"
_ONCE_IF_REPEATED = "int(row_count > 1)"


@dataclass(frozen=True)
class Check:
    """A SQL check that filters rows by ``suspect``, groups them by ``group_by`` and sums each group's ``failures``."""

    kind: str
    columns: tuple[str, ...]
    suspect: str
    group_by: tuple[str, ...] = ()
    failures: str = _EVERY_ROW


def not_null(column: str) -> Check:
    """Build a check that fails for each row where the column is null."""
    return Check("not_null", (column,), f"{column} IS NULL")


def unique(column: str) -> Check:
    """Build a check that fails for each duplicated non-null value."""
    return Check(
        "unique", (column,), f"{column} IS NOT NULL", (column,), _ONCE_IF_REPEATED
    )


def unique_combination(*columns: str) -> Check:
    """Build a check that fails for each duplicated combination of values, treating nulls as equal."""
    return Check("unique_combination", columns, "true", columns, _ONCE_IF_REPEATED)


def accepted_values(column: str, *values: str | int) -> Check:
    """Build a check that fails for each distinct non-null value not in ``values``."""
    return Check(
        "accepted_values",
        (column,),
        f"{column} NOT IN ({', '.join(map(repr, values))})",
        (column,),
        _ONCE,
    )


def accepted_range(column: str, minimum: float) -> Check:
    """Build a check that fails for each row with a value below ``minimum``. Nulls pass."""
    return Check("accepted_range", (column,), f"{column} < {minimum}")


MODEL_CHECKS = {
    "stg_beneficiaries": (
        not_null("beneficiary_id"),
        not_null("calendar_year"),
        accepted_values("calendar_year", *SUMMARY_TABLES),
        accepted_values("sex", "M", "F"),
        unique_combination("beneficiary_id", "calendar_year"),
    ),
    "stg_inpatient_claims": (
        not_null("claim_id"),
        not_null("beneficiary_id"),
        not_null("admission_date"),
        unique_combination("claim_id", "segment"),
    ),
    "dim_beneficiary": (
        unique("beneficiary_id"),
        not_null("beneficiary_id"),
        accepted_values("sex", "M", "F"),
    ),
    "fct_admission": (
        unique("claim_id"),
        not_null("claim_id"),
        not_null("beneficiary_id"),
        not_null("admission_date"),
    ),
    "fct_readmission_30d": (
        unique("index_claim_id"),
        not_null("index_claim_id"),
        not_null("is_30d_readmit"),
        accepted_range("days_to_readmit", minimum=0),
    ),
}
REPORT_SCHEMA = "model string, check_kind string, column_names string, failures bigint, passed boolean"


def _to_padded_strings(columns: Sequence[str], width: int) -> list[Column]:
    """Cast columns to strings and pad with nulls to ``width``, so that keys from different checks share a schema."""
    return [
        expr(f"string({column})")
        for column in (*columns, *["NULL"] * (width - len(columns)))
    ]


def run_checks(model: str, rows: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Return one row per check, with its ``failures`` count, ``passed`` flag and the model's ``row_count``.

    Each input row is exploded into one row per check whose predicate it matches, so all checks share one aggregation.
    """
    all_checks = [*checks, Check("all_rows", (), "true")]
    width = max(len(check.group_by) for check in all_checks)
    key_columns = [f"key_{index}" for index in range(width)]
    check_projections = [
        (when(expr(check.suspect), index), *_to_padded_strings(check.group_by, width))
        for index, check in enumerate(all_checks)
    ]
    groups_df = (
        rows.select(explode_rows(["check_no", *key_columns], check_projections))
        .where("check_no IS NOT NULL")
        .groupBy("check_no", *key_columns)
        .agg(count("*").alias("row_count"))
    )
    sum_exprs = (
        f"coalesce(sum({check.failures}) FILTER (WHERE check_no = {index}), 0)"
        for index, check in enumerate(all_checks)
    )
    totals = col("totals")
    results = [
        (model, check.kind, ",".join(check.columns), totals[index])
        for index, check in enumerate(checks)
    ]
    return (
        groups_df.agg(expr(f"array({', '.join(sum_exprs)}) AS totals"))
        .select(
            explode_rows(["model", "check_kind", "column_names", "failures"], results),
            "totals",
        )
        .withColumns({"passed": col("failures") == 0, "row_count": totals[len(checks)]})
        .drop("totals")
    )


def get_failing_rows(rows: DataFrame, check: Check, *figures: str) -> DataFrame:
    """Return the failing rows or, for a grouped check, the failing values with ``row_count`` and extra aggregates."""
    candidates_df = rows.where(check.suspect)
    if not check.group_by:
        return candidates_df
    groups_df = candidates_df.groupBy(*check.group_by).agg(
        *map(expr, ("count(*) AS row_count", *figures))
    )
    return groups_df.where(f"{check.failures} > 0")


def find_duplicate_keys(models: Mapping[str, DataFrame]) -> DataFrame:
    """Return the keys that violate the models' uniqueness checks, with their row and distinct member counts."""

    def get_duplicates(model: str, check: Check) -> DataFrame:
        duplicates_df = get_failing_rows(
            models[model], check, f"count(DISTINCT {MEMBER_ID}) AS beneficiaries"
        )
        key_columns = (
            column.alias(f"key_{index}")
            for index, column in enumerate(_to_padded_strings(check.group_by, 2), 1)
        )
        return duplicates_df.select(
            lit(model).alias("model"), *key_columns, "row_count", "beneficiaries"
        )

    return union_all(
        get_duplicates(model, check)
        for model in models
        for check in MODEL_CHECKS[model]
        if check.failures == _ONCE_IF_REPEATED
    )


def publish_check_results(
    warehouse: Warehouse, models: Mapping[str, DataFrame], report_df: DataFrame
) -> DataFrame:
    """Publish the report with a table of ``get_failing_rows`` output per check. Only failed checks scan their model."""
    table_files = {CHECK_REPORT: warehouse.write(CHECK_REPORT, report_df)}
    failed_results = (
        warehouse.read(table_files[CHECK_REPORT]).where("NOT passed").collect()
    )
    failed_checks = {
        (result.model, result.check_kind, result.column_names)
        for result in failed_results
    }
    for model, df in models.items():
        for check in MODEL_CHECKS[model]:
            table = f"failures.{'_'.join([model, check.kind, *check.columns])}"
            failures_df = get_failing_rows(df, check)
            has_failed = (model, check.kind, ",".join(check.columns)) in failed_checks
            table_files[table] = (
                warehouse.write(table, failures_df)
                if has_failed
                else TableFiles(failures_df.schema)
            )
    warehouse.publish(table_files)
    return warehouse.table(CHECK_REPORT)


def quality_report(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Run the twenty declared checks on the five models. Failures are reported in ``passed`` rather than raised.

    The checks verify that keys are unique and non-null, that codes have accepted values and that no readmission
    precedes its index discharge. If ``target`` is set, the report is written there along with a ``failures.<check>``
    table of failing rows for each check.
    """
    model_lookup = Models(spark, source)
    models = model_lookup.by_name()
    if not target and READMISSIONS not in model_lookup.tables.warehouse:
        stays_df = model_lookup.reusable_stays()
        models |= {
            "fct_admission": stays_df,
            "fct_readmission_30d": link_stays(stays_df),
        }
    report_df = union_all(
        run_checks(model, df, MODEL_CHECKS[model]) for model, df in models.items()
    ).drop("row_count")
    return (
        publish_check_results(Warehouse(spark, target), models, report_df)
        if target
        else report_df
    )


def duplicate_keys(spark: SparkSession, source: str) -> DataFrame:
    """List the keys that fail the uniqueness checks, so that they can be traced.

    Returns one row per model and duplicate key. A ``beneficiaries`` count above one means that a claim ID was reused
    for different members, rather than just delivered twice.
    """
    models = Models(spark, source)
    session = session_for_grouping(
        spark, max(models.summaries.count(), models.tables[INPATIENT.table].count())
    )
    return stored(find_duplicate_keys(Models(session, source).by_name()), reader=spark)
