"""Tests for measures against hand-calculated results, plus forecast backtests. All members and claims are synthetic."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from bounceback.measures.adherence import drug_adherence
from bounceback.measures.revisions import claim_completion, correction_impact
from tests.support import claim, to_sorted_rows, write_tables


def test_early_refill_supply_only_carries_forward(spark, tmp_path):
    fills_by_member = {
        "early": [(20091101, 30), (20091101, 30), (20091111, 30)],
        "lapsed": [(20091101, 10), (20091222, 90)],
        "once": [(20091101, 90), (20100101, 90), (20091201, 0)],
    }
    events = [
        {
            "desynpuf_id": member_id,
            "prod_srvc_id": "007",
            "srvc_dt": fill_date,
            "days_suply_num": days_supply,
        }
        for member_id in fills_by_member
        for fill_date, days_supply in fills_by_member[member_id]
    ]
    adherence_df = drug_adherence(
        spark, write_tables(tmp_path, prescription_drug_events=events)
    )
    actual_df = adherence_df.select(
        "beneficiary_id", "fills", "treatment_days", "covered_days", "is_adherent"
    )
    assert to_sorted_rows(actual_df) == [
        ("early", 2, 61, 60, True),
        ("lapsed", 2, 61, 20, False),
    ]


def test_correction_replaces_payment_and_can_reveal_readmission(spark, tmp_path):
    claims = [
        claim("a", "1", 20090101, 20090120, clm_pmt_amt=Decimal(100)),
        claim(
            "a",
            "1",
            20090101,
            20090102,
            clm_pmt_amt=Decimal(80),
            loaded_at=datetime(2010, 2, 1),
        ),
        claim("a", "2", 20090110, 20090111),
    ]
    impact_df = correction_impact(
        spark, write_tables(tmp_path, inpatient_claims=claims)
    )
    assert to_sorted_rows(impact_df) == [(date(2009, 1, 1), 2, 2, 0, 1, 180, 80)]


def test_claim_completion_forecast_approximates_actuals(spark, larger_sample):
    def get_nov_dec_totals(as_of):
        monthly_df = claim_completion(spark, larger_sample, as_of).where(
            "month BETWEEN '2009-11-01' AND '2009-12-01'"
        )
        return monthly_df.selectExpr(
            "sum(received_rows) AS received", "sum(expected_rows) AS expected"
        ).first()

    forecast = get_nov_dec_totals(date(2010, 1, 1))
    actual = get_nov_dec_totals(date(2011, 4, 1))
    assert forecast.received < 0.8 * actual.received
    assert forecast.expected == pytest.approx(actual.received, rel=0.1)
