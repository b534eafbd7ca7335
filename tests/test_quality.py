"""Tests for each type of data quality check, using rows that violate it."""

from unittest.mock import Mock

import pytest
from pyspark.sql.functions import spark_partition_id

from bounceback import session
from bounceback.models.lookup import Models
from bounceback.models.marts import READMISSIONS, link_stays
from bounceback.quality import checks, rules
from bounceback.sources.warehouse import Warehouse
from tests.support import claim, make_df, to_sorted_rows, write_tables

_ROWS = [
    ("a", 1, "M"),
    ("a", 1, "X"),
    ("a", None, "X"),
    ("b", -1, "Y"),
    (None, None, None),
    (None, None, "F"),
]

# Maps each check to its failing rows, or to its failing values and their counts.
_EXPECTED_FAILURES = {
    checks.not_null("id"): [(None, None, "F"), (None, None, None)],
    checks.unique("id"): [("a", 3)],
    checks.unique_combination("id", "days"): [(None, None, 2), ("a", 1, 2)],
    checks.accepted_values("sex", "M", "F"): [("X", 2), ("Y", 1)],
    checks.accepted_range("days", minimum=0): [("b", -1, "Y")],
    checks.accepted_range("days", minimum=-1): [],
}


@pytest.fixture(scope="module")
def model(spark):
    return make_df(spark, "id string, days int, sex string", _ROWS)


def test_report_includes_failure_counts_for_all_checks(model):
    report_df = checks.run_checks("people", model, list(_EXPECTED_FAILURES)).select(
        "failures", "passed", "row_count"
    )
    assert list(map(tuple, report_df.collect())) == [
        (len(rows), not rows, len(_ROWS)) for rows in _EXPECTED_FAILURES.values()
    ]


@pytest.mark.parametrize("check", _EXPECTED_FAILURES, ids=lambda check: check.kind)
def test_check_returns_failing_rows(model, check):
    assert (
        to_sorted_rows(checks.get_failing_rows(model, check))
        == _EXPECTED_FAILURES[check]
    )


def test_stored_failures_are_cleared_after_data_is_fixed(spark, tmp_path):
    target = str(tmp_path / "warehouse")
    failures_table = "failures.stg_inpatient_claims_not_null_admission_date"
    for admission_date, expected_failures in ((20080230, [("1",)]), (20080229, [])):
        source = write_tables(
            tmp_path / str(admission_date),
            inpatient_claims=[claim("a", "1", admission_date, None)],
        )
        assert checks.quality_report(spark, source, target).where(
            "NOT passed"
        ).count() == len(expected_failures)
        assert (
            to_sorted_rows(
                Warehouse(spark, target).table(failures_table).select("claim_id")
            )
            == expected_failures
        )


def test_admission_rules_detect_mart_with_wrong_readmission_window(spark, tmp_path):
    claims = [claim("a", "1", 20080101, 20080102), claim("a", "2", 20080301, None)]
    source = write_tables(tmp_path, inpatient_claims=claims)
    Warehouse(spark, source).save(
        READMISSIONS, link_stays(Models(spark, source).stays, window_days=90)
    )
    violations_df = rules.admission_rule_violations(spark, source)
    assert to_sorted_rows(violations_df.select("claim_id", "rule_name")) == [
        ("1", "readmit_outside_window")
    ]


def test_shuffle_partitions_scale_with_key_count(spark, tmp_path, monkeypatch, capsys):
    monkeypatch.setattr(session, "GROUPED_ROWS_PER_TASK", 100)
    monkeypatch.setattr(checks, "stored", Mock(wraps=checks.stored))
    no_coalesce_session = session.clone_session(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )
    claims = [claim("a", str(claim_id), 20080101, None) for claim_id in range(800)] * 2
    duplicates_df = checks.duplicate_keys(
        no_coalesce_session, write_tables(tmp_path, inpatient_claims=claims)
    )
    assert (
        to_sorted_rows(duplicates_df.drop("key_1"))
        == [("stg_inpatient_claims", "1", 2, 1)] * 800
    )
    assert (
        duplicates_df.sparkSession is no_coalesce_session
        and session.shuffle_partitions(no_coalesce_session) == 4
    )

    (grouped_df,) = checks.stored.call_args.args
    assert (
        grouped_df.select(spark_partition_id())
        .toArrow()[0]
        .to_pandas()
        .value_counts()
        .max()
        <= 100
    )
    grouped_df.explain("formatted")
    plan = capsys.readouterr().out
    assert not any(
        operator in plan for operator in ("Cartesian", "NestedLoop", "EvalPython")
    )
