"""Reruns against the same target: no rows are lost or duplicated, and the catalog stays in sync. Claims are synthetic."""

from datetime import date, datetime, timedelta
from decimal import Decimal
from unittest.mock import Mock

import pytest

from bounceback.ingest import loading
from bounceback.models import marts
from bounceback.models.lookup import Models
from bounceback.models.marts import MEMBERS, READMISSIONS, STAYS
from bounceback.operators.joins import rows_sharing
from bounceback.plans import build, candidate, encounters, incremental, rebuild, refresh
from bounceback.quality.checks import CHECK_REPORT
from bounceback.sources.warehouse import Warehouse
from tests.awkward import HOT_MEMBER_ID
from tests.support import (
    assert_same_rows,
    claim,
    deliver,
    make_df,
    write_landing_file,
    to_sorted_rows,
    write_tables,
)

_HEADER = "desynpuf_id,clm_id,clm_admsn_dt,nch_bene_dschrg_dt,clm_pmt_amt"
_APRIL = datetime(2011, 4, 1)
_MAY = datetime(2011, 5, 1)


@pytest.fixture
def target(tmp_path):
    return str(tmp_path / "claims")


def _make_paid_claim(claim_id, admission_date, loaded_at):
    return claim(
        "a",
        claim_id,
        admission_date,
        admission_date,
        clm_pmt_amt=Decimal(100),
        loaded_at=loaded_at,
    )


def _read_payments(spark, target):
    return to_sorted_rows(
        Warehouse(spark, target)
        .table(STAYS)
        .select("claim_id", "total_claim_payment", "segment_count")
    )


def _assert_catalog_is_current(spark, target):
    models = Models(spark, target)
    for name, model_df in models.by_name().items():
        schema = models.tables.warehouse.catalog.schema_of(
            "staging" if name.startswith("stg_") else "marts"
        )
        assert spark.table(f"{schema}.{name}").columns == model_df.columns
        assert_same_rows(spark.table(f"{schema}.{name}"), model_df)


def test_rows_with_older_equal_or_null_load_times_are_counted_once(
    spark, tmp_path, target
):
    source = deliver(tmp_path / "source", [_make_paid_claim("2", 20080110, _MAY)])
    late_claims = [
        _make_paid_claim("1", 20080101, datetime(2008, 1, 1)),
        _make_paid_claim("3", 20080301, _MAY),
        _make_paid_claim("2", 20080110, None),
    ]
    for new_rows in ([], late_claims, []):
        deliver(tmp_path / "source", new_rows)
        segments = incremental.incremental_staging_merge(spark, source, target)
        incremental.incremental_mart_refresh(spark, source, target)
    assert to_sorted_rows(segments.select("claim_id", "deliveries")) == [
        ("1", 1),
        ("2", 2),
        ("3", 1),
    ]
    assert _read_payments(spark, target) == [
        ("1", 100, 1),
        ("2", 200, 2),
        ("3", 100, 1),
    ]
    assert_same_rows(
        Models(spark, target).readmissions, Models(spark, source).readmissions
    )


def test_moving_cutoff_into_merged_file_does_not_double_count_payments(
    spark, tmp_path, target
):
    source = deliver(
        tmp_path / "source",
        [
            _make_paid_claim("1", 20080101, _APRIL),
            _make_paid_claim("2", 20080110, _MAY),
        ],
    )
    incremental.incremental_mart_refresh(spark, source, target)
    incremental.incremental_mart_refresh(spark, source, target, since=_MAY)
    assert _read_payments(spark, target) == [("1", 100, 1), ("2", 100, 1)]


def test_moving_cutoff_after_interrupted_run_does_not_lose_claims(
    spark, tmp_path, target, monkeypatch
):
    rows = [
        _make_paid_claim("1", 20080101, datetime(2008, 1, 1)),
        _make_paid_claim("2", 20080110, _APRIL),
        _make_paid_claim("3", 20080301, _MAY),
    ]
    source = deliver(tmp_path / "source", rows)
    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(incremental, "stays_near", Mock(side_effect=InterruptedError))
        incremental.incremental_mart_refresh(spark, source, target)
    incremental.incremental_mart_refresh(spark, source, target, since=_MAY)
    assert _read_payments(spark, target) == [
        ("1", 100, 1),
        ("2", 100, 1),
        ("3", 100, 1),
    ]


def test_single_batch_sources_are_merged_into_history(spark, tmp_path, target):
    may_source = deliver(tmp_path / "may", [_make_paid_claim("2", 20080110, _MAY)])
    april_source = deliver(
        tmp_path / "april",
        [
            _make_paid_claim("1", 20080101, _APRIL),
            _make_paid_claim("2", 20080110, _APRIL),
        ],
    )
    for source in (may_source, april_source, may_source):
        segments = incremental.incremental_staging_merge(
            spark, source, target, keep_history=True
        )
        incremental.incremental_mart_refresh(spark, source, target, keep_history=True)
    assert to_sorted_rows(segments.select("claim_id", "loaded_at", "deliveries")) == [
        ("1", _APRIL, 1),
        ("2", _MAY, 2),
    ]
    assert _read_payments(spark, target) == [("1", 100, 1), ("2", 200, 2)]


def test_single_batch_cannot_overwrite_history_when_ledger_is_missing(
    spark, tmp_path, target
):
    build.fct_admission(
        spark,
        deliver(tmp_path / "april", [_make_paid_claim("1", 20080101, _APRIL)]),
        target,
    )
    may_source = deliver(tmp_path / "may", [_make_paid_claim("2", 20080110, _MAY)])
    with pytest.raises(ValueError, match="whole history"):
        incremental.incremental_mart_refresh(
            spark, may_source, target, keep_history=True
        )
    assert _read_payments(spark, target) == [("1", 100, 1)]


@pytest.mark.parametrize("load_times", [(None, None), (_APRIL, _MAY)])
def test_reload_and_refresh_do_not_double_count_payments(
    spark, tmp_path, target, load_times
):
    for batch_id, loaded_at in enumerate(load_times, 1):
        write_landing_file(
            tmp_path,
            f"inpatient_claims/{batch_id}.csv",
            [_HEADER, f"a,{batch_id},2008010{batch_id},2008010{batch_id},100"],
        )
        loading.load_inpatient_claims(spark, str(tmp_path), target, loaded_at)
        changes = incremental.incremental_mart_refresh(spark, target, target)
    assert _read_payments(spark, target) == [("1", 100, 1), ("2", 100, 1)]
    assert to_sorted_rows(changes.select("index_claim_id", "change_kind")) == [
        ("1", "update"),
        ("2", "insert"),
    ]


def test_redelivered_year_upserts_into_dimension_without_overwriting_later_year(
    spark, tmp_path, target
):
    initial_source = write_tables(
        tmp_path / "built",
        beneficiary_2010=[{"desynpuf_id": "a", "sp_state_code": "10"}],
    )
    build.dim_beneficiary(spark, initial_source, target)
    for member_ids in ("ab", "ac"):
        summaries = [
            {"desynpuf_id": member_id, "sp_state_code": "09"}
            for member_id in member_ids
        ]
        source = write_tables(tmp_path / member_ids, beneficiary_2009=summaries)
        incremental.dim_beneficiary_upsert(spark, source, target, years=(2009,))
    members = Models(spark, target).members
    assert to_sorted_rows(members.select("beneficiary_id", "state_cd")) == [
        ("a", "10"),
        ("b", "09"),
        ("c", "09"),
    ]


def test_refresh_interrupted_after_load_completes_on_next_run(
    spark, tmp_path, target, monkeypatch
):
    write_landing_file(
        tmp_path,
        "inpatient_claims/1.csv",
        [_HEADER, "a,2,20080201,20080202,100", "broken"],
    )
    write_landing_file(
        tmp_path, "beneficiary_2010/1.csv", ["desynpuf_id,sp_state_code", "a,10", ",10"]
    )
    refresh.refresh_from_files(spark, str(tmp_path), target, _MAY)
    write_landing_file(
        tmp_path,
        "inpatient_claims/2.csv",
        [_HEADER, "a,1,20080101,20080105,7", "a,2,20080201,20080203,50"],
    )
    write_landing_file(
        tmp_path,
        "beneficiary_2008/1.csv",
        ["desynpuf_id,sp_state_code", "a,08", "b,08", ",08"],
    )
    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(refresh, "_catch_up_marts", Mock(side_effect=InterruptedError))
        refresh.refresh_from_files(spark, str(tmp_path), target, _APRIL)

    report = refresh.refresh_from_files(spark, str(tmp_path), target, _APRIL)
    assert to_sorted_rows(report) == [(2, 0, 0, 0, 8, 2, 2, 2, 157, 2, 1)]
    warehouse = Warehouse(spark, target)
    assert to_sorted_rows(warehouse.table(MEMBERS).select("state_cd")) == [
        ("08",),
        ("10",),
        ("10",),
    ]
    assert warehouse.table("rejected.inpatient_claims").count() == 1
    assert (tmp_path / "claims/snapshots/monthly.csv").read_text().splitlines()[
        1
    ] == "2008-01-01,1.0,1.0,100.0"
    _assert_catalog_is_current(spark, target)


def test_single_hot_key_claim_relinks_only_neighbouring_stays(
    spark, tmp_path, target, monkeypatch, capsys
):
    days = [
        int(f"{date(2008, 1, 1) + timedelta(2 * (i % 500)):%Y%m%d}")
        for i in range(5_000)
    ]
    source = deliver(
        tmp_path / "source",
        [claim(HOT_MEMBER_ID, str(i), day, day) for i, day in enumerate(days)],
    )
    incremental.incremental_mart_refresh(spark, source, target)

    deliver(tmp_path / "source", [claim(HOT_MEMBER_ID, "400", 20080302, None)])
    link_stays_spy = Mock(wraps=marts.link_stays)
    monkeypatch.setattr(marts, "link_stays", link_stays_spy)
    assert incremental.incremental_mart_refresh(spark, source, target).count() == 3
    assert link_stays_spy.call_args.args[0].count() == 50
    assert_same_rows(
        Models(spark, target).readmissions, Models(spark, source).readmissions
    )

    batch_df = make_df(spark, "beneficiary_id string", [("a",), ("b",)])
    rows_sharing(
        Warehouse(spark, target).table(STAYS), batch_df, *marts.STAY_KEY
    ).explain("formatted")
    assert "In(beneficiary_id, [" in capsys.readouterr().out


def test_catalog_stays_in_sync_after_rebuild_reload_and_single_mart_build(
    spark, tmp_path, target
):
    write_landing_file(
        tmp_path, "inpatient_claims/1.csv", [_HEADER, "a,1,20080101,20080105,100"]
    )
    rebuild.rebuild_from_files(spark, str(tmp_path), target)
    _assert_catalog_is_current(spark, target)
    write_landing_file(
        tmp_path, "inpatient_claims/2.csv", [_HEADER, "a,2,20080201,20080202,100"]
    )
    write_landing_file(tmp_path, "beneficiary_2008/1.csv", ["desynpuf_id", "a"])
    loading.raw_load(spark, str(tmp_path), target)
    assert build.fct_admission(spark, target, target).count() == 2
    _assert_catalog_is_current(spark, target)


def test_schema_names_do_not_collide_across_warehouses(spark, tmp_path):
    production, development = (
        Warehouse(spark, str(tmp_path / env / "twins")) for env in ("prod", "dev")
    )
    for row_count, warehouse in enumerate((production, development)):
        warehouse.name_layer("marts")
        warehouse.save("marts.numbers", spark.range(row_count))
    assert spark.table("twins_marts.numbers").count() == 0
    assert spark.table(f"{development.catalog.schema_of('marts')}.numbers").count() == 1
    with pytest.raises(ValueError, match="in use"):
        development.name_layer("marts", " Twins_Marts ")


def test_candidate_build_is_diffed_and_torn_down_without_affecting_production(
    spark, tmp_path, target
):
    first = claim("a", "1", 20080101, 20080105)
    second = claim("a", "2", 20080201, None)
    build.build_models(
        spark,
        write_tables(tmp_path / "then", inpatient_claims=[first]),
        target,
        "live",
        "live_marts",
    )
    source = write_tables(tmp_path / "now", inpatient_claims=[first, first, second])
    candidate_target = str(tmp_path / "trial")
    report = candidate.isolated_build_diff(
        spark, source, candidate_target, target, " try ", "try_marts", teardown=True
    )
    assert to_sorted_rows(report.where("candidate_rows > 0").drop("model")) == [
        ("live.stg_inpatient_claims", "try.stg_inpatient_claims", 1, 3, 1, 0, 2),
        ("live_marts.fct_admission", "try_marts.fct_admission", 1, 2, 0, 1, 2),
        (
            "live_marts.fct_readmission_30d",
            "try_marts.fct_readmission_30d",
            1,
            2,
            0,
            1,
            2,
        ),
    ]
    candidate_warehouse = Warehouse(spark, candidate_target)
    assert READMISSIONS not in candidate_warehouse and not spark.catalog.databaseExists(
        "try_marts"
    )
    assert (
        candidate_warehouse.table(CHECK_REPORT).count(),
        candidate_warehouse.table("diffs.fct_admission").count(),
    ) == (20, 3)
    assert spark.table("live_marts.fct_admission").count() == 1


def test_encounter_uses_latest_delivery_of_each_segment(spark, tmp_path, target):
    def make_segment(segment, amount, loaded_at, service_date=20090105):
        fields = {
            "segment": segment,
            "clm_from_dt": service_date,
            "clm_thru_dt": service_date,
            "loaded_at": loaded_at,
        }
        return claim("a", "1", None, None, clm_pmt_amt=Decimal(amount), **fields)

    segments = [
        make_segment(1, 900, _APRIL, 20090101),
        make_segment(1, 10, _MAY),
        make_segment(1, 20, _MAY),
        make_segment(None, -5, _APRIL, 20090230),
    ]
    enrollments = [
        {
            "enrollment_id": 1,
            "desynpuf_id": "a",
            "plan_id": 7,
            "start_date": date(2009, 1, 5),
        }
    ]
    source = write_tables(
        tmp_path,
        outpatient_claims=segments,
        plan_enrollment=enrollments,
        health_plans=[{"plan_id": 7}],
    )
    expected_date = date(2009, 1, 5)
    assert to_sorted_rows(encounters.fct_encounter(spark, source, target)) == [
        ("outpatient", "a", "1", expected_date, expected_date, 15, 2, 4, 7)
    ]
    assert (
        spark.table(
            f"{Warehouse(spark, target).catalog.schema_of('staging')}.stg_outpatient_claims"
        ).count()
        == 4
    )
