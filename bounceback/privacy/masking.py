"""Pseudonymized tables that analysts can join without identifying members, and re-identification risk metrics."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    expr,
    isnotnull,
    lit,
    sha2,
    when,
    year,
)

from bounceback.functions.literals import explode_rows, literal_table
from bounceback.models.lookup import Models
from bounceback.models.marts import MEMBER_ID, STAY_KEY
from bounceback.operators.joins import broadcast_if_small
from bounceback.operators.keyed import union_all
from bounceback.sources.scratch import stored
from bounceback.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

MASKED_MEMBERS = "masked.dim_beneficiary"
MASKED_STAYS = "masked.fct_admission"
TOKEN_MAP = "restricted.member_tokens"
EXAMPLE_SALT = "example-salt:"

# Smaller groups are unsafe to publish. Earlier birth years are clamped because they could identify the oldest members.
MIN_GROUP_SIZE = 11
EARLIEST_BIRTH_YEAR = 1920

# Quasi-identifiers that remain visible at each masking level.
MASKING_LEVELS = (
    ("birth_date", "birth_year", "sex", "state_cd", "county_cd"),
    ("birth_year", "sex", "state_cd", "county_cd"),
    ("birth_year", "sex", "state_cd"),
    ("birth_year", "sex"),
)


def tokenize_id(salt: str, column: str) -> Column:
    """Return the SHA-256 hash of the salt followed by the ID. Tokens are deterministic and need the salt to compute."""
    return sha2(concat(lit(salt), column), 256)


def mask_members(members_df: DataFrame, salt: str) -> DataFrame:
    """Mask the member dimension: tokenize IDs, generalize dates to years, drop counties and suppress rare states."""
    publishable_states_df = (
        members_df.groupBy("state_cd").count().where(col("count") >= MIN_GROUP_SIZE)
    )
    birth_year = year("birth_date")
    return members_df.join(
        broadcast_if_small(stored(publishable_states_df)), "state_cd", "left"
    ).select(
        tokenize_id(salt, MEMBER_ID).alias("member_token"),
        when(birth_year < EARLIEST_BIRTH_YEAR, EARLIEST_BIRTH_YEAR)
        .otherwise(birth_year)
        .alias("birth_year"),
        year("death_date").alias("death_year"),
        "sex",
        when(isnotnull("count"), col("state_cd")).alias("state_cd"),
        "chronic_condition_count",
    )


def mask_stays(stays_df: DataFrame, salt: str) -> DataFrame:
    """Tokenize each stay's member ID and claim ID, since a claim ID could also identify the member."""
    tokens = tokenize_id(salt, MEMBER_ID).alias("member_token"), tokenize_id(
        f"{salt}claim:", "claim_id"
    ).alias("claim_token")
    return stays_df.select(*tokens, "*").drop(*STAY_KEY)


def build_token_map(members_df: DataFrame, stays_df: DataFrame, salt: str) -> DataFrame:
    """Map every member token in the masked tables to its original ID."""
    member_ids_df = (
        members_df.select(MEMBER_ID).union(stays_df.select(MEMBER_ID)).distinct()
    )
    return member_ids_df.select(
        tokenize_id(salt, MEMBER_ID).alias("member_token"), MEMBER_ID
    )


def anonymity_group_sizes(members_df: DataFrame) -> DataFrame:
    """Count the k-anonymity groups and the members in undersized groups at each masking level."""
    quasi_identifiers = MASKING_LEVELS[0]
    counts_df = (
        members_df.withColumn("birth_year", year("birth_date"))
        .groupBy(*quasi_identifiers)
        .count()
    )
    level_projections = [
        (
            level,
            *(
                when(lit(name in visible_columns), col(name))
                for name in quasi_identifiers
            ),
        )
        for level, visible_columns in enumerate(MASKING_LEVELS)
    ]
    groups_df = (
        counts_df.select(
            explode_rows(["masking_level", *quasi_identifiers], level_projections),
            "count",
        )
        .groupBy("masking_level", *quasi_identifiers)
        .agg(F.sum("count").alias("people"))
    )
    level_rows = ({"masking_level": level} for level in range(len(MASKING_LEVELS)))
    return (
        union_all(
            [
                groups_df,
                literal_table(members_df.sparkSession, level_rows, "masking_level int"),
            ]
        )
        .groupBy("masking_level")
        .agg(
            count("people").alias("group_count"),
            expr("count_if(people = 1) AS unique_members"),
            expr(f"sum(if(people < {MIN_GROUP_SIZE}, people, 0)) AS members_at_risk"),
            F.min("people").alias("smallest_group"),
        )
    )


def masked_beneficiaries(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    salt: str = EXAMPLE_SALT,
) -> DataFrame:
    """Publish a masked member dimension and stay table, and return each masked member with their stay count.

    The token-to-ID map is written to the ``restricted`` folder, for authorized readers only. The salt is never
    persisted. The default salt is only an example; use a secret one for real data.
    """
    if target and salt == EXAMPLE_SALT:
        log.warning(
            "the tokens in %s use the example salt, so anyone who knows an id can find its rows",
            target,
        )
    models = Models(spark, source)
    warehouse = Warehouse(spark, target)
    tables = {
        MASKED_MEMBERS: mask_members(models.members, salt),
        MASKED_STAYS: mask_stays(models.stays, salt),
        TOKEN_MAP: build_token_map(models.members, models.stays, salt),
    }
    warehouse.publish(warehouse.write_all(tables))
    stay_counts_df = (
        warehouse.table(MASKED_STAYS)
        .groupBy("member_token")
        .agg(count("*").alias("stays"))
    )
    return (
        warehouse.table(MASKED_MEMBERS)
        .join(stay_counts_df, "member_token", "left")
        .fillna({"stays": 0})
    )


def reidentification_risk(spark: SparkSession, source: str) -> DataFrame:
    """Measure how many members could be re-identified by birth date, sex and residence at each masking level.

    Level 0 exposes birth date, sex, state and county. Level 1 generalizes the date to its year, level 2 also drops the
    county, and level 3 also drops the state. Members in groups of fewer than 11 are at risk. Run this before releasing
    masked tables.
    """
    return anonymity_group_sizes(Models(spark, source).members)
