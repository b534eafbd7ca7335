"""Tests for the business rules of the five models and the headline KPIs. All members and claims are synthetic."""

from datetime import date
from decimal import Decimal

import pytest

from bounceback.measures.headline import cohort_rates, monthly_rates, overall_figures
from bounceback.models.lookup import Models
from bounceback.models.marts import (
    collapse_segments,
    latest_members,
    link_stays,
    settled_members,
)
from bounceback.models.staging import stage_claims, stage_summaries
from tests.support import claim, make_raw_df, to_sorted_rows

# Each case lists its stays and the expected (days_to_readmit, is_30d_readmit, is_transfer_or_overlap) per stay.
_NO_NEXT_ADMISSION = (None, False, False)
_CASES = {
    "only stay": ([(20080101, 20080105)], [_NO_NEXT_ADMISSION]),
    "same day": (
        [(20080101, 20080105), (20080105, 20080106)],
        [(None, False, True), _NO_NEXT_ADMISSION],
    ),
    "overlap": (
        [(20080101, 20080105), (20080103, 20080104)],
        [(None, False, True), _NO_NEXT_ADMISSION],
    ),
    "day 1": (
        [(20080101, 20080105), (20080106, 20080107)],
        [(1, True, False), _NO_NEXT_ADMISSION],
    ),
    "day 30": (
        [(20080101, 20080105), (20080204, 20080205)],
        [(30, True, False), _NO_NEXT_ADMISSION],
    ),
    "day 31": (
        [(20080101, 20080105), (20080205, 20080206)],
        [(31, False, False), _NO_NEXT_ADMISSION],
    ),
    "no discharge": (
        [(20080101, 20080230), (20080110, 20080111)],
        [_NO_NEXT_ADMISSION, _NO_NEXT_ADMISSION],
    ),
    "nested": (
        [(20080101, 20080130), (20080105, 20080110), (20080210, 20080211)],
        [(None, False, True), (31, False, False), _NO_NEXT_ADMISSION],
    ),
    "tie": (
        [(20080101, 20080103), (20080101, 20080105), (20080120, 20080121)],
        [(None, False, True), (15, True, False), _NO_NEXT_ADMISSION],
    ),
}


def _build_stays(spark, claims):
    return collapse_segments(
        stage_claims(make_raw_df(spark, "inpatient_claims", claims))
    )


def _build_members(spark, rows_by_year, deduplicate=latest_members):
    raw_dfs = {
        year: make_raw_df(spark, f"beneficiary_{year}", rows)
        for year, rows in rows_by_year.items()
    }
    return deduplicate(stage_summaries(raw_dfs))


@pytest.fixture(scope="module")
def stays(spark):
    claims = [
        claim(case, str(i), *stay)
        for case, (dates, _) in _CASES.items()
        for i, stay in enumerate(dates)
    ]
    return _build_stays(spark, claims[::-1])


def test_readmission_outcome_depends_only_on_next_stay(stays):
    outcome_cols = ("days_to_readmit", "is_30d_readmit", "is_transfer_or_overlap")
    expected = [
        (case, str(i), *outcome)
        for case, (_, outcomes) in _CASES.items()
        for i, outcome in enumerate(outcomes)
    ]
    assert to_sorted_rows(
        link_stays(stays).select("beneficiary_id", "index_claim_id", *outcome_cols)
    ) == to_sorted_rows(expected)


def test_readmission_window_is_configurable(stays):
    readmitted_df = link_stays(stays, window_days=15).where("is_30d_readmit")
    assert to_sorted_rows(readmitted_df.select("beneficiary_id")) == [
        ("day 1",),
        ("tie",),
    ]


def test_headline_rate_excludes_transfers_from_denominator(stays):
    assert tuple(overall_figures(link_stays(stays)).first()) == (
        19,
        4,
        15,
        3,
        20,
        pytest.approx(46 / 3),
    )


def test_cohorts_can_overlap_and_empty_cohorts_sort_first(spark, stays):
    summaries = [
        {"desynpuf_id": "day 1", "sp_chf": 1, "sp_copd": 1},
        {"desynpuf_id": "day 31", "sp_chf": 1},
    ]
    rates_df = cohort_rates(link_stays(stays), _build_members(spark, {2008: summaries}))
    empty_cohorts = [
        (cohort, 0, None)
        for cohort in ("CKD", "Diabetes", "Ischemic Heart", "Stroke/TIA")
    ]
    assert list(map(tuple, rates_df.collect())) == [
        *empty_cohorts,
        ("COPD", 2, 50),
        ("CHF", 4, 25),
    ]


def test_segments_collapse_into_one_stay_per_member_and_claim(spark):
    claims = [
        claim(
            "a",
            "1",
            20080101,
            20080104,
            clm_utlztn_day_cnt=3,
            icd9_dgns_cd_1="V10",
            clm_pmt_amt=Decimal("100.10"),
        ),
        claim("a", "1", 20080102, 20080107, clm_utlztn_day_cnt=5, icd9_dgns_cd_1="410"),
        claim("a", "1", 2008022, 20090101, clm_pmt_amt=Decimal(9)),
        claim("b", "1", 20080229, None),
        claim(None, "2", 20080101, 20080102),
        claim("c", None, 20080101, 20080102),
    ]
    assert to_sorted_rows(_build_stays(spark, claims)) == [
        (
            "a",
            "1",
            date(2008, 1, 1),
            date(2008, 1, 7),
            5,
            None,
            None,
            None,
            "V10",
            Decimal("100.10"),
            2,
        ),
        ("b", "1", date(2008, 2, 29), None, None, None, None, None, None, None, 1),
    ]


def test_member_takes_all_fields_from_latest_summary(spark):
    earlier = {
        "desynpuf_id": "a",
        "bene_birth_dt": 19301231,
        "bene_sex_ident_cd": "1",
        "sp_chf": 1,
        "sp_copd": 1,
    }
    latest = {
        "desynpuf_id": "a",
        "bene_sex_ident_cd": "0",
        "sp_chf": 2,
        "sp_copd": 0,
        "sp_cncr": 1,
    }
    members_df = _build_members(
        spark, {2008: [earlier, earlier | {"desynpuf_id": "b"}], 2010: [latest, latest]}
    )
    actual_df = members_df.select(
        "beneficiary_id", "age_at_2010", "sex", "chronic_condition_count"
    )
    assert to_sorted_rows(actual_df) == [("a", None, None, 1), ("b", 80, "M", 2)]


def test_summary_conflict_resolution_is_order_independent(spark):
    rows = [
        {"desynpuf_id": "a", "sp_state_code": state} for state in ("02", None, "01")
    ]
    forward_df, reversed_df = (
        _build_members(spark, {2009: ordering}, settled_members)
        for ordering in (rows, rows[::-1])
    )
    assert to_sorted_rows(forward_df) == to_sorted_rows(reversed_df)


def test_monthly_rates_are_sorted_and_reconcile_with_headline_totals(spark, sample):
    readmissions_df = Models(spark, sample).readmissions
    overall = overall_figures(readmissions_df).first()
    months = monthly_rates(readmissions_df).collect()
    assert months == sorted(months)
    assert (
        sum(month.admissions for month in months)
        == overall.eligible
        == overall.total_admissions - overall.transfers
    )
    assert sum(month.readmissions for month in months) == overall.readmissions > 0
