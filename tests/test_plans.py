"""Tests for builds, exports, incremental merges and layouts: persisted output, crash recovery and idempotency."""

import logging
from datetime import datetime
from decimal import Decimal
from itertools import pairwise
from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest

from bounceback.measures.headline import headline_kpis
from bounceback.models.lookup import Models
from bounceback.models.marts import MEMBERS, READMISSIONS, STAYS
from bounceback.models.staging import stg_beneficiaries, stg_inpatient_claims
from bounceback.plans import build, dashboard, incremental, layout, rebuild
from bounceback.plans.backlog import get_applied_batches
from bounceback.quality.rules import orphan_admissions
from bounceback.sources.warehouse import Warehouse
from tests.support import (
    assert_same_rows,
    run_reference_query,
    claim,
    deliver,
    write_landing_file,
    to_sorted_rows,
    write_tables,
)

_VALID_CLAIMS = [
    claim("a", "1", 20080101, 20080105),
    claim("a", "2", 20080201, 20080203),
]
_SUMMARIES = [{"desynpuf_id": "a", "sp_chf": 1}]


class SimulatedCrash(Exception):
    """Raised to simulate a killed job."""


@pytest.fixture
def clean(tmp_path):
    return write_tables(
        tmp_path / "clean", inpatient_claims=_VALID_CLAIMS, beneficiary_2009=_SUMMARIES
    )


@pytest.fixture
def target(tmp_path):
    return str(tmp_path / "claims")


def test_staging_models_are_registered_as_temp_views(spark, clean):
    session = spark.newSession()
    stg_beneficiaries(session, clean)
    stg_inpatient_claims(session, clean)
    joined_df = session.sql(
        "SELECT claim_id, has_chf FROM stg_inpatient_claims NATURAL JOIN stg_beneficiaries"
    )
    assert to_sorted_rows(joined_df) == [("1", True), ("2", True)]


def test_staging_view_with_target_persists_across_sessions(spark, clean, tmp_path):
    stg_inpatient_claims(spark.newSession(), clean, str(tmp_path / "views"))
    assert spark.table("views_staging.stg_inpatient_claims").count() == 2


def test_failed_check_blocks_downstream_marts(spark, clean, target, tmp_path):
    clean_report_df = build.build_models(
        spark, clean, target, "held_staging", "held_marts"
    )
    assert clean_report_df.where("blocked OR failed_checks > 0").isEmpty()
    dirty_source = write_tables(
        tmp_path / "dirty",
        inpatient_claims=[
            *_VALID_CLAIMS,
            claim("b", "3", 20080301, None),
            claim("b", "4", 20080230, None),
        ],
        beneficiary_2009=[*_SUMMARIES, {"desynpuf_id": "b"}],
    )
    dirty_report_df = build.build_models(spark, dirty_source, target)
    blocked_df = dirty_report_df.where("blocked").select("model", "row_count")
    assert to_sorted_rows(blocked_df) == [
        ("fct_admission", 3),
        ("fct_readmission_30d", 3),
    ]

    published_counts = {MEMBERS: 2, STAYS: 2, READMISSIONS: 2}
    assert {
        name: Warehouse(spark, target).table(name).count() for name in published_counts
    } == published_counts
    catalog_counts = published_counts | {
        "staging.stg_beneficiaries": 2,
        "staging.stg_inpatient_claims": 4,
    }
    assert {
        name: spark.table(f"held_{name}").count() for name in catalog_counts
    } == catalog_counts
    assert headline_kpis(spark, target).first().readmit_rate_pct == 50
    assert orphan_admissions(spark, target).isEmpty()


def test_interrupted_build_publishes_nothing(spark, clean, target, monkeypatch):
    monkeypatch.setattr(build, "check_models", Mock(side_effect=SimulatedCrash))
    with pytest.raises(SimulatedCrash):
        build.build_models(spark, clean, target)
    assert Warehouse(spark, target).is_new


def test_single_mart_is_published_with_check_results(spark, target, tmp_path):
    source = write_tables(
        tmp_path / "source",
        inpatient_claims=[*_VALID_CLAIMS, claim("b", "1", 20080101, None)],
    )
    build.fct_admission(spark, source, target)
    results = Warehouse(spark, target).note(f"checks/{STAYS}")
    assert [
        (result["check_kind"], result["failures"])
        for result in results
        if not result["passed"]
    ] == [("unique", 1)]


def test_export_overwrites_single_file_snapshots(spark, clean, empty, tmp_path, caplog):
    export_dir = tmp_path / "not" / "there"
    dashboard.export_snapshots(spark, empty, str(export_dir))
    assert (export_dir / "headline.csv").read_text().splitlines()[1] == "0.0,,,,,"
    with caplog.at_level(logging.INFO, "bounceback"):
        dashboard.export_snapshots(spark, clean, str(export_dir))
    assert sorted(path.name for path in export_dir.glob("[!.]*")) == [
        "chronic.csv",
        "headline.csv",
        "monthly.csv",
    ]
    assert (export_dir / "monthly.csv").read_text().splitlines() == [
        "MONTH,ADMISSIONS,READMISSIONS,READMIT_RATE_PCT",
        "2008-01-01,1.0,1.0,100.0",
        "2008-02-01,1.0,0.0,0.0",
    ]
    assert "chronic.csv has 6 rows" in caplog.text


def test_missing_snapshot_error_includes_file_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="headline.csv"):
        dashboard.monthly_vs_overall_rates(spark, str(tmp_path))


@pytest.fixture
def landing(tmp_path):
    lines = [
        "desynpuf_id,clm_id,clm_admsn_dt,nch_bene_dschrg_dt",
        "a,1,20080101,20080105",
        "a,2,20080201,",
        "broken",
    ]
    write_landing_file(tmp_path / "landing", "inpatient_claims/a.csv", lines)
    write_landing_file(
        tmp_path / "landing", "beneficiary_2008/a.csv", ["desynpuf_id", "a"]
    )
    return str(tmp_path / "landing")


def test_interrupted_rebuild_resumes_at_first_incomplete_phase(
    spark, landing, target, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(dashboard, "export", Mock(side_effect=SimulatedCrash))
        rebuild.rebuild_from_files(spark, landing, target)
    assert to_sorted_rows(rebuild.rebuild_from_files(spark, landing, target)) == [
        (1, 2, 2, 1, 50.0, 27.0)
    ]

    warehouse = Warehouse(spark, target)
    assert warehouse.table(rebuild.CHECK_REPORT).where("passed").count() == 20
    assert warehouse.table(rebuild.RECONCILIATION).where("NOT matches").count() == 7
    for table in (
        "raw/inpatient_claims",
        "marts/fct_admission",
        "audit/quality_report",
    ):
        assert len(list(Path(target, table).glob("write=*"))) == 1


def test_strict_rebuild_fails_on_row_count_mismatch(spark, landing, target):
    with pytest.raises(rebuild.PhaseFailed, match="reconcile"):
        rebuild.rebuild_from_files(
            spark, landing, target, strict=True, expected={"inpatient_claims": 3}
        )
    warehouse = Warehouse(spark, target)
    assert to_sorted_rows(warehouse.table(rebuild.RECONCILIATION)) == [
        ("INPATIENT_CLAIMS", 2, 3, False)
    ]
    assert STAYS not in warehouse
    metrics_df = rebuild.rebuild_from_files(
        spark, landing, target, strict=True, expected={"inpatient_claims": 2}
    )
    assert metrics_df.first().stays == 2


def test_interrupted_merge_applies_each_batch_exactly_once(
    spark, target, tmp_path, monkeypatch
):
    def make_claim(year, month, amount):
        return claim(
            "a",
            "1",
            20080101,
            None,
            clm_pmt_amt=Decimal(amount),
            loaded_at=datetime(year, month, 1),
        )

    def run_merge(*new_rows):
        if new_rows:
            deliver(tmp_path / "source", new_rows)
        merged_df = incremental.incremental_staging_merge(
            spark, str(tmp_path / "source"), target
        )
        return to_sorted_rows(merged_df.select("claim_payment_amount", "deliveries"))

    original_publish = Warehouse.publish

    def publish_once_then_crash(warehouse, *changes):
        if not warehouse.is_new:
            raise SimulatedCrash
        original_publish(warehouse, *changes)

    claim_versions = [make_claim(2008, 1, 9), make_claim(2009, 1, 5)]
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Warehouse, "publish", publish_once_then_crash)
        run_merge(*claim_versions)
    assert run_merge() == run_merge() == [(5, 2)]
    assert run_merge(make_claim(2009, 6, 3)) == [(3, 3)]
    assert (
        len(get_applied_batches(Warehouse(spark, target), incremental.CURRENT_SEGMENTS))
        == 3
    )


def test_incremental_mart_refresh_matches_full_build(spark, awkward, target):
    first_run, second_run = (
        to_sorted_rows(incremental.incremental_mart_refresh(spark, awkward, target))
        for _ in range(2)
    )
    assert first_run == second_run
    warehouse = Warehouse(spark, target)
    assert_same_rows(
        warehouse.table(STAYS), run_reference_query(awkward, "fct_admission")
    )
    assert_same_rows(
        warehouse.table(READMISSIONS),
        run_reference_query(awkward, "fct_readmission_30d"),
    )
    assert spark.read.parquet(
        warehouse.paths(warehouse.files(READMISSIONS))[-1]
    ).count() == len(first_run)


def test_beneficiary_upsert_is_idempotent_and_order_independent(spark, awkward, target):
    incremental.dim_beneficiary_upsert(spark, awkward, target, years=(2010, 2009))
    members_df = incremental.dim_beneficiary_upsert(
        spark, awkward, target, years=(2009, 2008)
    )
    assert_same_rows(members_df, run_reference_query(awkward, "dim_beneficiary_upsert"))
    assert_same_rows(
        Models(spark, target).members, run_reference_query(awkward, "dim_beneficiary")
    )


def test_exports_snapshots_from_incrementally_built_warehouse(spark, sample, target):
    incremental.dim_beneficiary_upsert(spark, sample, target)
    incremental.incremental_mart_refresh(spark, sample, target)
    assert_same_rows(
        dashboard.export_snapshots(spark, target),
        run_reference_query(sample, "export_snapshots"),
    )


def test_partition_overwrite_preserves_other_partitions(spark, target, tmp_path):
    claims = [
        claim("a", str(day), None, None, clm_from_dt=day)
        for day in (20080101, 20090101, 0)
    ]
    source = write_tables(
        tmp_path / "source", carrier_claims=claims, inpatient_claims=claims
    )
    layout.partition_raw_claims(spark, source, target)
    original_dirs = set(Warehouse(spark, target).files(layout.ALL_CLAIMS).folders)
    reload_source = write_tables(tmp_path / "resent", carrier_claims=claims * 2)
    for year in (2009, None):
        layout.partition_raw_claims(spark, reload_source, target, "carrier", year)

    warehouse = Warehouse(spark, target)
    assert len(original_dirs & set(warehouse.files(layout.ALL_CLAIMS).folders)) == 4
    partition_counts_df = (
        warehouse.table(layout.ALL_CLAIMS).groupBy("claim_type", "claim_year").count()
    )
    assert to_sorted_rows(partition_counts_df.where("count != 1")) == [
        ("carrier", 2009, 2),
        ("carrier", None, 2),
    ]


def test_stays_are_written_sorted_by_member_and_date(spark, awkward, target):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    layout.admission_lookback(session, awkward, target)
    rows_per_file = []
    for path in Path(target).rglob("part-*.parquet"):
        columns = (
            pq.ParquetFile(path).read(["beneficiary_id", "admission_date"]).to_pydict()
        )
        rows_per_file.append(list(zip(*columns.values(), strict=True)))
    rows = [row for file_rows in sorted(rows_per_file) for row in file_rows]
    assert all(previous <= current for previous, current in pairwise(rows))
    assert max(map(len, rows_per_file)) < len(rows) / 3
