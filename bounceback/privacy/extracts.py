"""Warehouse extracts for downstream consumers: per-tenant extracts for insurers, and a development sample."""

from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    concat_ws,
    expr,
    isnotnull,
    left,
    lit,
    lower,
    pmod,
    regexp_replace,
    sha2,
    xxhash64,
)

from bounceback.models.lookup import Models
from bounceback.models.marts import MEMBER_ID, READMISSION_KEY
from bounceback.operators.joins import HotKeys, broadcast_if_small, salted_join
from bounceback.operators.keyed import union_all
from bounceback.sources import filesystem
from bounceback.sources.schemas import FEEDS, RAW_TABLES, SUMMARY_TABLES
from bounceback.sources.tables import InputTables
from bounceback.sources.warehouse import Warehouse

_SAMPLE_BUCKETS = 1_000_000


def _tenant_folder() -> Column:
    """Build a filesystem-safe folder name that is unique per tenant, even for names that differ only in case."""
    slug = left(regexp_replace(lower("tenant"), "[^a-z0-9]+", "-"), lit(40))
    return concat_ws("-", slug, left(sha2("tenant", 256), lit(32)))


def build_tenant_rows(
    readmissions_df: DataFrame,
    members_df: DataFrame,
    plans_df: DataFrame,
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Return each readmission row once per tenant with a plan in the member's state, with its ``extract`` folder."""
    grants_df = (
        plans_df.select("tenant", "state_cd")
        .dropna()
        .distinct()
        .withColumn("extract", _tenant_folder())
    )
    member_states_df = members_df.select(MEMBER_ID, "state_cd")
    joined_df = salted_join(
        readmissions_df,
        member_states_df,
        [MEMBER_ID],
        "inner",
        hot=hot_keys,
        spread_by="index_claim_id",
    )
    output_columns = (
        "state_cd",
        "index_admission_date",
        "is_30d_readmit",
        "is_transfer_or_overlap",
    )
    return joined_df.join(broadcast_if_small(grants_df), "state_cd").select(
        "tenant", *READMISSION_KEY, *output_columns, "extract"
    )


def replace_extracts(df: DataFrame, root: str) -> DataFrame:
    """Overwrite ``<root>/extracts/extract=<tenant>/readmissions`` with each tenant's rows, and read them back.

    All previous extracts are withdrawn before any new one is published, so an interrupted run can leave a tenant with
    no rows, but never with a mix of revoked and new rows. Previous extracts are archived under ``restricted`` as an
    audit trail of what was disclosed.
    """
    spark = df.sparkSession
    run_dir = f"{root}/restricted/extracts/{uuid4().hex}"
    df.write.partitionBy("extract").parquet(run_dir)
    for existing_path in filesystem.glob_paths(
        spark, f"{root}/extracts/*/readmissions"
    ):
        filesystem.move(
            spark,
            existing_path,
            f"{run_dir}/withdrawn-{existing_path.split('/')[-2].removeprefix('extract=')}",
        )
    for staged_path in filesystem.glob_paths(spark, f"{run_dir}/extract=*"):
        tenant_dir = f"{root}/extracts/{staged_path.rpartition('/')[2]}"
        filesystem.make_folder(spark, tenant_dir)
        filesystem.move(spark, staged_path, f"{tenant_dir}/readmissions")
    extract_paths = [
        f"{tenant_dir}/readmissions"
        for tenant_dir in filesystem.glob_paths(spark, f"{root}/extracts/extract=*")
    ]
    for extract_path in extract_paths:
        filesystem.make_folder(spark, extract_path)
    return spark.read.schema(df.drop("extract").schema).parquet(*extract_paths)


def is_sampled(column: str, fraction: float, seed: int) -> Column:
    """Return whether an ID is sampled. Hashing only the ID and seed keeps all tables consistent without a join."""
    bucket = pmod(xxhash64(lit(seed), column), lit(_SAMPLE_BUCKETS))
    return isnotnull(column) & (bucket < fraction * _SAMPLE_BUCKETS)


def count_rows_per_person(tables: InputTables) -> DataFrame:
    """Count each member's rows in the summaries and in each claim feed."""
    kind_by_table = dict.fromkeys(SUMMARY_TABLES.values(), "summary") | {
        feed.table: feed.claim_type for feed in FEEDS
    }
    combined_df = union_all(
        tables[table].selectExpr(f"desynpuf_id AS {MEMBER_ID}", f"'{kind}' AS kind")
        for table, kind in kind_by_table.items()
    )
    count_exprs = (
        expr(f"count_if(kind = '{kind}') AS {kind}_rows")
        for kind in dict.fromkeys(kind_by_table.values())
    )
    return combined_df.groupBy(MEMBER_ID).agg(*count_exprs)


def tenant_extracts(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Write one extract per insurer, containing only the readmission rows for members in the states it serves.

    An insurer's states come from its plans in ``health_plans``. A stay is shared with every insurer serving the
    member's latest state, if any. Grant each insurer access only to its own folder under ``extracts``. The path is
    stable and each run overwrites its contents, leaving the extract empty if the insurer no longer serves any state.
    Returns the rows of all extracts.
    """
    models = Models(spark, source)
    extracts_df = build_tenant_rows(
        models.readmissions,
        models.members,
        models.tables["health_plans"],
        models.hot_people,
    )
    return replace_extracts(extracts_df, Warehouse(spark, target).root)


def member_sample(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    fraction: float = 0.05,
    seed: int = 1,
) -> DataFrame:
    """Write a small warehouse with the full history of a deterministic member sample, and return per-member row counts.

    The target can serve as the source of any other job.
    """
    tables = InputTables(spark, source)
    warehouse = Warehouse(spark, target)
    if warehouse.root == tables.warehouse.root:
        raise ValueError(
            "a sample needs a target of its own, or it would replace the raw tables"
        )
    sample_filter = is_sampled("desynpuf_id", fraction, seed)
    warehouse.publish(
        warehouse.write_all(
            {f"raw.{table}": tables[table].where(sample_filter) for table in RAW_TABLES}
        )
    )
    return count_rows_per_person(InputTables(spark, warehouse.root))
