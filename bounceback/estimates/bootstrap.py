"""Cluster bootstrap confidence intervals for the readmission rate, accounting for multiple stays per member."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode, lit, percentile, sequence

from bounceback.functions.rates import percent, stay_counts
from bounceback.models.lookup import Models
from bounceback.models.marts import MEMBER_ID, eligible

_REPLICATES_PER_BLOCK = 500
_BLOCK_SCHEMA = "admission_year int, members long, admissions long, readmissions long, rates array<double>"


def bootstrap_yearly_intervals(
    readmissions_df: DataFrame, blocks: int, seed: int
) -> DataFrame:
    """Compute each year's rate with the 2.5th and 97.5th percentiles of a member-level bootstrap.

    Members with the same admission and readmission counts are interchangeable. Sampling members with replacement is
    therefore equivalent to one multinomial draw over the few distinct count profiles, so the cost of a replicate is
    independent of the member count. Each block of replicates is a separate task with its own seed.
    """

    def resample(key: tuple[pa.Scalar, ...], profiles: pa.Table) -> pa.Table:
        year, block = (scalar.as_py() for scalar in key)
        profiles = profiles.sort_by(
            [("admissions", "ascending"), ("readmissions", "ascending")]
        )
        members, stays, readmits = (
            profiles[name].to_numpy()
            for name in ("people", "admissions", "readmissions")
        )
        rng = np.random.default_rng([seed, year, block])
        samples = rng.multinomial(
            members.sum(), members / members.sum(), _REPLICATES_PER_BLOCK
        )
        totals = {
            "members": members.sum(),
            "admissions": members @ stays,
            "readmissions": members @ readmits,
        }
        rates = 100.0 * (samples @ readmits) / (samples @ stays)
        return pa.Table.from_pylist(
            [{"admission_year": np.int32(year), **totals, "rates": rates}]
        )

    group_cols = ("admission_year", "members", "admissions", "readmissions")
    return (
        eligible(readmissions_df)
        .groupBy(F.year("index_admission_date").alias("admission_year"), MEMBER_ID)
        .agg(*stay_counts())
        .groupBy("admission_year", "admissions", "readmissions")
        .agg(count("*").alias("people"))
        .withColumn("block", explode(sequence(lit(1), lit(blocks))))
        .groupBy("admission_year", "block")
        .applyInArrow(resample, _BLOCK_SCHEMA)
        .select(*group_cols, explode("rates").alias("rate"))
        .groupBy(*group_cols)
        .agg(
            percent("readmissions", "admissions").alias("readmit_rate_pct"),
            percentile("rate", 0.025).alias("lower_pct"),
            percentile("rate", 0.975).alias("upper_pct"),
        )
        .drop("readmissions")
    )


def rate_bootstrap_interval(
    spark: SparkSession, source: str, blocks: int = 8, seed: int = 1
) -> DataFrame:
    """Compute a reproducible 95% confidence interval for each year's readmission rate.

    Uses ``blocks`` times 500 bootstrap replicates. Members are resampled with all their stays for the year. Resampling
    individual stays would make the interval too narrow, since a few members account for many of the readmissions.
    """
    return bootstrap_yearly_intervals(Models(spark, source).readmissions, blocks, seed)
