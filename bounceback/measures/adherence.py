"""Medication adherence measures based on pharmacy fills."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, expr, year

from bounceback.functions.dates import ymd_date
from bounceback.functions.rates import percent
from bounceback.models.marts import MEMBER_ID
from bounceback.operators.joins import broadcast_if_small
from bounceback.sources.schemas import DRUG
from bounceback.sources.tables import InputTables

# Minimum fills for a therapy to be measured, and minimum percentage of days covered for it to count as adherent.
MIN_FILLS, ADHERENT_PCT = 2, 80

_THERAPY_KEY = (MEMBER_ID, "drug_id", "calendar_year")


def daily_fills(drug_events: DataFrame) -> DataFrame:
    """Deduplicate fills by member, drug and ``day``, keeping the longest days' ``supply`` to avoid double counting."""
    events = drug_events.select(
        col("desynpuf_id").alias(MEMBER_ID),
        col("prod_srvc_id").alias("drug_id"),
        ymd_date(DRUG.service_date).alias("day"),
        col("days_suply_num").alias("supply"),
    )
    return (
        events.dropna()
        .where("supply > 0")
        .groupBy(MEMBER_ID, "drug_id", "day")
        .agg(F.max("supply").alias("supply"))
    )


def map_to_drug_classes(fills: DataFrame, drug_classes: DataFrame) -> DataFrame:
    """Roll daily fills up to each of a drug's therapeutic classes, as ``drug_id``. Unclassified drugs are dropped."""
    classes = broadcast_if_small(
        drug_classes.withColumnRenamed("prod_srvc_id", "drug_id")
    )
    by_class = fills.join(classes, "drug_id").groupBy(
        MEMBER_ID, col("therapeutic_class").alias("drug_id"), "day"
    )
    return by_class.agg(F.max("supply").alias("supply"))


def compute_days_covered(fills: DataFrame) -> DataFrame:
    """Compute treatment days (first fill through year end) and covered days per member, drug and year.

    An early refill starts when the previous supply runs out. The total gap before a fill is therefore the running
    maximum of elapsed days minus previously supplied days. Each window partition has at most 366 rows.
    """
    running_window = (
        Window.partitionBy(*_THERAPY_KEY)
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    prior_supply = F.sum("supply").over(running_window) - col("supply")
    therapies = (
        fills.withColumn("calendar_year", year("day"))
        .withColumn(
            "shortfall",
            datediff("day", F.min("day").over(running_window)) - prior_supply,
        )
        .groupBy(*_THERAPY_KEY)
        .agg(
            count("*").alias("fills"),
            F.min("day").alias("first_fill_date"),
            F.sum("supply").alias("supplied"),
            F.max("shortfall").alias("uncovered_between_fills"),
        )
    )
    return (
        therapies.where(col("fills") >= MIN_FILLS)
        .withColumn(
            "treatment_days",
            expr("datediff(make_date(calendar_year, 12, 31), first_fill_date) + 1"),
        )
        .withColumn(
            "covered_days",
            expr("int(least(supplied, treatment_days - uncovered_between_fills))"),
        )
        .withColumn("covered_pct", percent("covered_days", "treatment_days"))
        .withColumn("is_adherent", col("covered_pct") >= ADHERENT_PCT)
        .drop("supplied", "uncovered_between_fills")
    )


def drug_adherence(
    spark: SparkSession, source: str, by_class: bool = False
) -> DataFrame:
    """Compute the annual proportion of days covered (PDC) for each member and drug.

    Returns one row per member, drug and year with at least two fill dates. The treatment period runs from the first
    fill through year end, early refills are carried forward, and a PDC of 80% or more is adherent. Non-adherence leads
    to readmissions, so care managers use this for outreach. With ``by_class``, drugs are grouped by the therapeutic
    classes in ``drug_classes``, so switching products does not interrupt a therapy.
    """
    tables = InputTables(spark, source)
    fills = daily_fills(tables[DRUG.table])
    return compute_days_covered(
        map_to_drug_classes(fills, tables["drug_classes"]) if by_class else fills
    )
