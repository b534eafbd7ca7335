"""Tests for CLI options and exit codes."""

import pytest

from bounceback import cli
from bounceback.jobs import JOBS, STREAMS
from bounceback.sources.warehouse import Warehouse
from bounceback.streaming.claims import FIRST_DELIVERIES
from tests.support import claim, to_sorted_rows, write_table

pytestmark = pytest.mark.usefixtures("spark")


def test_every_job_supports_help(capsys):
    for args in ([], *([name] for name in JOBS | STREAMS)):
        with pytest.raises(SystemExit, match="0"):
            cli.main([*args, "--help"])
    assert "30-day all-cause readmission rate" in capsys.readouterr().out


def test_result_is_written_to_parquet_or_printed(spark, sample, tmp_path, capsys):
    output_path = str(tmp_path / "result")
    assert (
        cli.main(
            ["top_readmission_drgs", sample, "--top", "1", "--output", output_path]
        )
        == cli.SUCCESS
    )
    assert to_sorted_rows(
        spark.read.parquet(output_path).select("cost_rank").distinct()
    ) == [(1,)]
    assert cli.main(["headline_kpis", sample]) == cli.SUCCESS
    assert "readmit_rate_pct" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("job", "options", "status"),
    [
        ("rowcount_reconciliation", ["--expected", '{"health_plans": 7}'], cli.SUCCESS),
        ("rowcount_reconciliation", [], cli.FINDINGS),
        ("source_freshness", ["--as-of", "2011-03-26"], cli.SUCCESS),
        ("source_freshness", ["--as-of", "2012-01-01"], cli.FINDINGS),
        ("quality_report", [], cli.FINDINGS),
    ],
)
def test_exit_code_reflects_data_quality_findings(awkward, job, options, status):
    assert cli.main([job, awkward, *options]) == status


def test_missing_source_returns_error(tmp_path):
    assert cli.main(["export_snapshots", str(tmp_path / "nowhere")]) == cli.ERROR


def test_stream_with_once_processes_available_data_and_stops(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    warehouse_path = str(tmp_path / "warehouse")
    write_table(
        input_dir / "monday/inpatient_claims/rows.parquet",
        "inpatient_claims",
        [claim("a", "1", None, None)] * 2,
    )
    assert (
        cli.main(["drop_repeats", str(input_dir), warehouse_path, "--once"])
        == cli.SUCCESS
    )
    assert Warehouse(spark, warehouse_path).table(FIRST_DELIVERIES).count() == 1
