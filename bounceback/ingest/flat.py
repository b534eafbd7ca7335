"""Load files delivered in a single folder, routing each to a raw table by file name."""

import re
from collections import ChainMap
from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    isnotnull,
    lit,
    translate,
    when,
)

from bounceback.functions.literals import nested_literal
from bounceback.ingest.loading import (
    get_declared_table,
    build_load_report,
    write_raw_tables,
)
from bounceback.session import run_concurrently
from bounceback.sources.landing import open_landing
from bounceback.sources.schemas import (
    CARRIER,
    DRUG,
    INPATIENT,
    OUTPATIENT,
    RAW_TABLES,
    SUMMARY_TABLES,
)
from bounceback.sources.warehouse import TableFiles, Warehouse

# The usual sender's file name patterns, mapped to raw tables. The first matching pattern takes precedence.
FILE_PATTERNS = {
    **{f"*Beneficiary_{year}*": table for year, table in SUMMARY_TABLES.items()},
    "*Inpatient*": INPATIENT.table,
    "*Outpatient*": OUTPATIENT.table,
    "*Carrier*A.csv": CARRIER.table,
    "*Carrier*": CARRIER.table,
    "*Drug*": DRUG.table,
}


def _first_matching_pattern(file_name: Column, patterns: Mapping[str, str]) -> Column:
    like_patterns = {
        pattern: re.sub(r"[\\%_]", r"\\\g<0>", pattern).replace("*", "%")
        for pattern in patterns
    }
    return coalesce(
        *(
            when(file_name.ilike(like_patterns[pattern]), pattern)
            for pattern in patterns
        )
    )


def load_flat_folder(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    patterns: Mapping[str, str] = FILE_PATTERNS,
    loaded_at: datetime | None = None,
) -> DataFrame:
    """Overwrite the seven raw tables with the files in one folder, routing each file by name pattern.

    Patterns are case-insensitive and must match the whole name, with ``*`` as a wildcard. Subfolders are included in
    the name, joined by hyphens. Matched files load as in ``raw_load``. Returns one row per file, so that unmatched
    files are reported too.
    """
    if not patterns or not set(patterns.values()) <= set(RAW_TABLES):
        raise ValueError(
            f"the patterns must send files to some of {', '.join(RAW_TABLES)}"
        )
    file_name = translate("file_path", "/", "-")
    pattern = _first_matching_pattern(file_name, patterns)
    target_table = nested_literal(patterns, "map<string, string>")[pattern]
    routed_path = concat(target_table, lit("/"), file_name)

    warehouse = Warehouse(spark, target)
    landing = open_landing(spark, source)
    # Match patterns once per file, then filter lines by a list of paths, which is cheap and is pushed down to the scan.
    paths_by_table = dict(
        landing.files.groupBy(target_table).agg(collect_list("file_path")).collect()
    )

    def write(raw_table: str) -> dict[str, TableFiles]:
        table_landing = landing.only(
            col("file_path").isin(paths_by_table.get(raw_table, []))
        )
        routed_landing = table_landing.renamed(concat(lit(f"{raw_table}/"), file_name))
        return write_raw_tables(
            warehouse, routed_landing, [get_declared_table(raw_table, loaded_at)]
        )

    warehouse.publish(ChainMap(*run_concurrently(spark, write, RAW_TABLES).values()))
    load_report = build_load_report(warehouse, RAW_TABLES)
    totals = load_report.groupBy("raw_table").agg(
        F.sum("loaded_rows").alias("table_rows")
    )
    columns = {
        "file_name": file_name,
        "file_pattern": pattern,
        "raw_table": target_table,
        "file_path": routed_path,
    }
    return (
        landing.files.withColumns(columns)
        .join(load_report.drop("raw_table"), "file_path", "left")
        .join(totals, "raw_table", "left")
        .fillna(0)
        .withColumn("table_rows", when(isnotnull("raw_table"), col("table_rows")))
        .select(
            "file_name",
            "file_pattern",
            "raw_table",
            "loaded_rows",
            "rejected_rows",
            "table_rows",
        )
    )
