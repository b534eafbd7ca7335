"""Streaming tests over a live input directory, with a restart for each delivery and injected mid-batch failures."""

from dataclasses import replace
from datetime import date, datetime
from decimal import Decimal
from itertools import count
from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from bounceback import session as session_module
from bounceback.models.marts import STAYS
from bounceback.operators import joins
from bounceback.sources import warehouse as warehouse_module
from bounceback.sources.landing import read_archived_lines, open_landing
from bounceback.sources.scratch import SHARED_FOLDER_SETTING
from bounceback.sources.warehouse import Warehouse
from bounceback.streaming import claims, files, readmissions, replay
from tests.support import (
    assert_same_rows,
    run_reference_query,
    claim,
    write_landing_file,
    to_sorted_rows,
    write_table,
)


class StreamHarness:
    """Run streams from an input directory into a warehouse. Only their files persist between runs."""

    def __init__(self, spark, folder: Path):
        self.spark = spark
        self.inbox = folder / "inbox"
        self.target = folder / "warehouse"
        self._numbers = count()

    def deliver(self, rows, table="inpatient_claims"):
        write_table(
            self.inbox / str(next(self._numbers)) / table / "rows.parquet", table, rows
        )

    def run(self, stream, **overrides):
        job = replace(
            stream(Warehouse(self.spark, str(self.target)), str(self.inbox)),
            **overrides,
        )
        job.start(availableNow=True).awaitTermination()

    def run_and_stop(self, stream, step):
        """Inject a failure in ``write_changes`` (before publishing) or ``afterwards`` (before the checkpoint commit)."""
        with pytest.raises(StreamingQueryException, match="stopped on purpose"):
            self.run(
                stream, **{step: Mock(side_effect=RuntimeError("stopped on purpose"))}
            )

    def rows(self, table, *columns):
        return to_sorted_rows(
            Warehouse(self.spark, str(self.target)).table(table).select(*columns)
        )


@pytest.fixture
def site(spark, tmp_path):
    return StreamHarness(spark, tmp_path)


@pytest.mark.parametrize("step", ["write_changes", "afterwards"])
def test_retried_batch_is_counted_once_in_stay_totals(site, step):
    segment = claim("a", "1", 20080101, 20080105, clm_pmt_amt=Decimal(10))
    site.deliver([segment])
    site.run_and_stop(claims.keep_stays, step)
    site.deliver(
        [segment | {"nch_bene_dschrg_dt": 20080109, "loaded_at": datetime(2008, 2, 1)}]
    )
    site.run(claims.keep_stays)
    actual = site.rows(
        STAYS,
        "discharge_date",
        "total_claim_payment",
        "segment_count",
        "last_loaded_at",
    )
    assert actual == [(date(2008, 1, 9), 20, 2, datetime(2010, 1, 1))]


def test_deduplicates_across_restarts(site):
    original = claim("a", "1", 20080101, None, at_physn_npi="7")
    site.deliver([original | {"loaded_at": datetime(2010, 1, 2)}, original])
    site.run_and_stop(claims.drop_repeats, "afterwards")
    duplicate = original | {"loaded_at": datetime(2011, 1, 1)}
    site.deliver([duplicate, duplicate | {"at_physn_npi": None, "op_physn_npi": "7"}])
    site.run(claims.drop_repeats)
    actual = site.rows(claims.FIRST_DELIVERIES, "loaded_at", "at_physn_npi")
    assert actual == [(datetime(2010, 1, 1), "7"), (datetime(2011, 1, 1), None)]


def test_arrival_windows_recover_after_failure(site):
    site.deliver([claim(None, "1", 20080101, 20080105)])
    site.run_and_stop(claims.monitor_arrivals, "afterwards")
    site.deliver([claim("a", "2", 0, None, loaded_at=datetime(2010, 1, 7, 23, 59))])
    site.run(claims.monitor_arrivals)
    windows = site.rows(claims.ARRIVAL_WINDOWS, "*")
    assert [window[1] for window in windows] == [1] * 6 + [2] + [1] * 6
    assert windows[6] == (date(2010, 1, 1), 2, 1, 1, 1, 0)


def test_late_claims_raise_change_and_withdraw_an_alert(site):
    site.deliver(
        [claim("a", "index", 20080101, 20080105), claim("a", "return", 20080125, None)]
    )
    site.run_and_stop(readmissions.raise_alerts, "afterwards")
    site.deliver(
        [claim("a", "sooner", 20080110, None), claim("b", "other", 20080110, None)]
    )
    site.run(readmissions.raise_alerts)
    site.deliver([claim("a", "index", 20080101, 20080110, segment=2)])
    site.run(readmissions.raise_alerts)
    assert site.rows(
        readmissions.ALERT_LOG, "batch", "index_claim_id", "event", "days_to_readmit"
    ) == [
        (0, "index", "raised", 20),
        (1, "index", "changed", 5),
        (2, "index", "withdrawn", None),
    ]


def test_month_is_removed_when_no_eligible_stays_remain(site):
    snapshot = site.target / "snapshots" / "monthly.csv"
    site.deliver([claim("a", "1", 20080128, 20080202)])
    site.run_and_stop(readmissions.keep_monthly_trend, "afterwards")
    site.run(readmissions.keep_monthly_trend)
    assert snapshot.read_text().splitlines()[1:] == ["2008-01-01,1.0,0.0,0.0"]
    site.deliver([claim("a", "2", 20080202, 20080204), claim("a", "3", 20080210, None)])
    site.run(readmissions.keep_monthly_trend)
    assert snapshot.read_text().splitlines()[1:] == ["2008-02-01,2.0,1.0,50.0"]


def test_visit_matches_discharge_regardless_of_arrival_order(site):
    def make_visit(member_id, visit_date, loaded_at):
        return {
            "desynpuf_id": member_id,
            "clm_from_dt": visit_date,
            "loaded_at": loaded_at,
        }

    deadline = datetime(2009, 5, 2)
    site.deliver(
        [make_visit("early", 20090108, datetime(2009, 1, 9))], "carrier_claims"
    )
    site.deliver(
        [
            claim(member_id, None, None, 20090101)
            for member_id in ("in time", "too late")
        ]
    )
    site.run_and_stop(readmissions.keep_follow_ups, "afterwards")
    site.deliver([claim("early", None, None, 20090101)])
    visits = [
        make_visit("in time", 20090102, deadline - datetime.resolution),
        make_visit("too late", 20090102, deadline),
    ]
    site.deliver(visits, "carrier_claims")
    site.run(readmissions.keep_follow_ups)
    actual = site.rows(readmissions.FOLLOW_UPS, "beneficiary_id", "first_visit_date")
    assert actual == [
        ("early", date(2009, 1, 8)),
        ("in time", date(2009, 1, 2)),
        ("too late", None),
    ]


def test_landed_files_are_loaded_exactly_once(site):
    write_landing_file(
        site.inbox,
        "carrier_claims/a.csv",
        ["clm_id,clm_from_dt", "1,20080101", "2,0", "made-up broken line"],
    )
    site.run_and_stop(files.ingest_files, "afterwards")
    write_landing_file(
        site.inbox, "carrier_claims/b.csv", ["CLM_FROM_DT,CLM_ID", "20090101,3"]
    )
    site.run(files.ingest_files)
    actual = site.rows("raw.carrier_claims", "clm_id", "claim_type", "claim_year")
    assert actual == [
        ("1", "carrier", 2008),
        ("2", "carrier", None),
        ("3", "carrier", 2009),
    ]
    assert site.rows("rejected.carrier_claims", "file_path", "reason") == [
        ("carrier_claims/a.csv", "malformed")
    ]


def test_batch_skips_writes_for_feeds_without_new_files(site):
    for name in ("carrier_claims/a.csv", "lab_results/a.csv", "carrier_claims/b.csv"):
        write_landing_file(site.inbox, name, ["clm_id", "1"])
        site.run(files.ingest_files)
    write_counts = [
        len(list(site.target.glob(f"raw/{table}/write=*")))
        for table in ("carrier_claims", "inpatient_claims")
    ]
    assert write_counts == [2, 1]
    assert site.rows("raw.carrier_claims", "clm_id") == [("1",)] * 2


def test_file_ingest_compacts_output_and_cleans_up_scratch(site, monkeypatch):
    monkeypatch.setattr(warehouse_module, "MAX_FOLDERS", 1)
    shared_folder = Path(site.spark.conf.get(SHARED_FOLDER_SETTING))
    scratch_before = set(shared_folder.iterdir())
    for name in ("plain", "odd [1] {a,b} 50% *?"):
        write_landing_file(
            site.inbox,
            f"carrier_claims/{name}.csv",
            ["clm_from_dt,clm_pmt_amt", "20080101,5", "made-up broken line"],
        )
        report = files.stream_file_ingest(site.spark, str(site.inbox), str(site.target))
    assert to_sorted_rows(report) == [("carrier_claims", 2008, 2, 2, 10)]
    assert site.rows("rejected.carrier_claims", "reason") == [("malformed",)] * 2
    assert (
        len(Warehouse(site.spark, str(site.target)).files("raw.carrier_claims").folders)
        == 1
    )
    assert set(shared_folder.iterdir()) == scratch_before


def test_archive_restored_in_parts_contains_each_line_once(spark, sample, tmp_path):
    folders = ["carrier_claims"]
    replay.split_archive_into_files(
        read_archived_lines(spark, sample, folders), 2, lines_per_part=25
    ).save(str(tmp_path / "files"))
    archived = open_landing(spark, sample, folders)
    restored = open_landing(spark, str(tmp_path / "files"))
    assert restored.headers.count() > archived.headers.count()
    assert set(to_sorted_rows(restored.headers.select("line_text"))) == set(
        to_sorted_rows(archived.headers.select("line_text"))
    )
    assert_same_rows(
        restored.body.select("line_text"), archived.body.select("line_text")
    )


def test_restart_fails_when_checkpoint_is_missing(site):
    Warehouse(site.spark, str(site.target)).publish({}, {"stream/drop_repeats": 4})
    site.deliver([claim("a", "1", 20080101, None)])
    with pytest.raises(FileNotFoundError, match="checkpoints/drop_repeats"):
        site.run(claims.drop_repeats)


@pytest.mark.parametrize("deliveries", [1, 4])
def test_replay_is_idempotent_and_independent_of_batch_count(
    spark, awkward, tmp_path, deliveries
):
    readmissions.stream_readmission_alerts(spark, awkward, str(tmp_path), deliveries)
    alerts = readmissions.stream_readmission_alerts(
        spark, awkward, str(tmp_path), deliveries
    )
    assert_same_rows(alerts, run_reference_query(awkward, "stream_readmission_alerts"))
    assert Warehouse(spark, str(tmp_path)).note("stream/raise_alerts") == deliveries - 1


def _run_mixed_size_batches(harness, stream, monkeypatch):
    """Run an initial batch of synthetic stays and three more of mixed size. Return the number of neighbour lookups."""
    monkeypatch.setattr(joins, "MIN_HOT_ROWS", 0)
    monkeypatch.setattr(readmissions, "stays_near", Mock(wraps=readmissions.stays_near))
    hot_key_claims = [
        claim("frequent", str(day), 20070100 + day, None) for day in range(1, 21)
    ]
    for batch in (
        [*hot_key_claims[::2], claim("a", "index", 20080101, 20080105)],
        [*hot_key_claims[1::2], claim("a", "return", 20080125, None)],
        [claim("a", "sooner", 20080110, None)],
        [
            *hot_key_claims,
            claim("a", "index", 20080101, 20080110),
            claim("frequent", "1", 20070101, 20070101),
        ],
    ):
        harness.deliver(batch)
        harness.run(stream)
    return readmissions.stays_near.call_count


def test_large_batches_raise_alerts_without_neighbour_lookup(site, monkeypatch):
    assert _run_mixed_size_batches(site, readmissions.raise_alerts, monkeypatch) == 1
    assert site.rows(
        readmissions.ALERT_LOG, "batch", "index_claim_id", "event", "days_to_readmit"
    ) == [
        (1, "index", "raised", 20),
        (2, "index", "changed", 5),
        (3, "1", "raised", 1),
        (3, "index", "withdrawn", None),
    ]


def test_large_batches_recompute_months_without_neighbour_lookup(site, monkeypatch):
    assert (
        _run_mixed_size_batches(site, readmissions.keep_monthly_trend, monkeypatch) == 1
    )
    assert site.rows(readmissions.MONTHLY_COUNTS, "*") == [
        (date(2007, 1, 1), 20, 1),
        (date(2008, 1, 1), 2, 0),
    ]


@pytest.mark.parametrize(
    "stream", [readmissions.keep_monthly_trend, readmissions.raise_alerts]
)
def test_stay_linking_bounds_rows_per_task_as_input_grows(
    spark, tmp_path, monkeypatch, stream
):
    monkeypatch.setattr(session_module, "GROUPED_ROWS_PER_TASK", 100)
    no_coalesce_session = session_module.clone_session(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )
    harness = StreamHarness(no_coalesce_session, tmp_path)
    # Two synthetic stays per member.
    for day in (20080101, 20080110):
        harness.deliver([claim(f"P{i}", str(day), day, day) for i in range(600)])
        harness.run(stream)
    rows_per_task = [
        pq.read_metadata(file).num_rows
        for file in harness.target.glob("*/linked_stays/*/*.parquet")
    ]
    assert sum(rows_per_task) == 600 + 1_200 and max(rows_per_task) <= 140


def test_large_batch_recomputes_months_from_ids_and_dates_only(site):
    # Synthetic stays. A late segment moves the first stay to January, and a new stay counts as its readmission.
    site.deliver([claim("a", "1", 20080201, 20080205), claim("b", "2", 20080301, None)])
    site.run(readmissions.keep_monthly_trend)
    site.deliver([claim("a", "1", 20080130, 20080201), claim("a", "3", 20080301, None)])
    site.run(readmissions.keep_monthly_trend)
    assert site.rows(readmissions.MONTHLY_COUNTS, "*") == [
        (date(2008, 1, 1), 1, 1),
        (date(2008, 3, 1), 2, 0),
    ]
    assert site.rows(readmissions.TREND_STAYS, "was") == [(None,)] * 3
