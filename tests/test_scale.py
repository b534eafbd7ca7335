"""Scalability tests: hot key skew handling, column pruning, and query plans without cross joins."""

import inspect
import re
from datetime import date, timedelta

import pytest
from pyspark.sql.functions import spark_partition_id

from bounceback.jobs import JOBS
from bounceback.operators import joins
from tests.awkward import HOT_MEMBER_ID
from tests.support import assert_same_rows, run_reference_query, claim, write_tables

_PARTITIONS = 12


@pytest.fixture
def cluster(spark, monkeypatch):
    """Return a session that simulates large tables by disabling broadcast joins and partition coalescing."""
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", -1)
    monkeypatch.setattr(joins, "MIN_HOT_ROWS", 0)
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", _PARTITIONS)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    return session


@pytest.fixture(scope="module")
def lopsided(tmp_path_factory):
    """Write a skewed synthetic dataset in which half of the stays belong to ``HOT_MEMBER_ID``."""

    def make_stay(i):
        day = int(f"{date(2009, 1, 1) + timedelta(i % 199):%Y%m%d}")
        return claim(HOT_MEMBER_ID if i % 2 else f"P{i // 4}", str(i), day, day)

    return write_tables(
        tmp_path_factory.mktemp("lopsided"),
        inpatient_claims=list(map(make_stay, range(12_000))),
    )


@pytest.mark.parametrize(
    "job",
    [
        "eligible_admissions",
        "orphan_admissions",
        "admission_lookback",
        "plan_attribution",
        "post_discharge_spend",
        "first_admission_after_discharge",
    ],
)
def test_hot_key_is_distributed_across_partitions(cluster, lopsided, job):
    partition_ids = (
        JOBS[job](cluster, lopsided)
        .withColumn("partition", spark_partition_id())
        .toArrow()["partition"]
    )
    assert (
        partition_ids.to_pandas().value_counts(normalize=True).max() < 2 / _PARTITIONS
    )


@pytest.mark.parametrize(
    "job",
    [
        "load_carrier_claims",
        "provider_scorecard",
        "tenant_extracts",
        "member_risk_scores",
        "incremental_mart_refresh",
        "stream_claim_dedup",
    ],
)
def test_salted_and_shuffle_joins_match_broadcast_results(cluster, awkward, job):
    assert_same_rows(JOBS[job](cluster, awkward), run_reference_query(awkward, job))


@pytest.mark.parametrize(
    "job", ["admission_lookback", "plan_attribution", "post_discharge_spend"]
)
def test_single_day_of_hot_key_is_distributed_across_partitions(
    cluster, tmp_path, monkeypatch, job
):
    monkeypatch.setattr(joins, "FEW_PARTITIONS", 0)
    stays = [
        claim(HOT_MEMBER_ID, str(101000000000000 + i), 20090101, 20090101)
        for i in range(6_000)
    ]
    result_df = JOBS[job](cluster, write_tables(tmp_path, inpatient_claims=stays))
    partition_ids = result_df.withColumn("partition", spark_partition_id()).toArrow()[
        "partition"
    ]
    assert (
        len(partition_ids) == len(stays)
        and partition_ids.to_pandas().value_counts(normalize=True).max()
        < 2 / _PARTITIONS
    )


@pytest.mark.parametrize(
    "job", ["readmission_chains", "first_admission_after_discharge", "fct_encounter"]
)
def test_splitting_skewed_days_preserves_results(cluster, awkward, monkeypatch, job):
    monkeypatch.setattr(joins, "shuffle_partitions", lambda _: 1_000)
    monkeypatch.setattr(joins, "PIECES_PER_PARTITION", 0.5)
    assert_same_rows(JOBS[job](cluster, awkward), run_reference_query(awkward, job))


def _explain_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


def _is_read_only(job):
    package = job.__module__.split(".")[1]
    return (
        package in ("measures", "quality")
        and "target" not in inspect.signature(job).parameters
    )


@pytest.mark.parametrize(
    "job", [name for name, job in JOBS.items() if _is_read_only(job)]
)
def test_plans_avoid_cartesian_products_nested_loops_and_python_udfs(
    spark, empty, capsys, job
):
    assert not re.findall(
        r"Cartesian|NestedLoop|EvalPython",
        _explain_plan(JOBS[job](spark, empty), capsys),
    )


@pytest.mark.parametrize(
    ("job", "scans"),
    [
        ("first_admission_after_discharge", 0),
        ("post_discharge_spend", 0),
        ("quality_report", 1),
        ("unplanned_readmissions", 1),
        ("plan_stratified_measure", 2),
    ],
)
def test_stays_are_derived_only_once(spark, empty, capsys, job, scans):
    assert (
        _explain_plan(JOBS[job](spark, empty), capsys).count("inpatient_claims.parquet")
        == scans
    )


def test_headline_kpis_reads_four_columns_in_one_scan(spark, sample, capsys):
    (read_schema,) = re.findall(
        r"ReadSchema: struct<(.*)>",
        _explain_plan(JOBS["headline_kpis"](spark, sample), capsys),
    )
    assert (
        read_schema
        == "desynpuf_id:string,clm_id:string,clm_admsn_dt:int,nch_bene_dschrg_dt:int"
    )
