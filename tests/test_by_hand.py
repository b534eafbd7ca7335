"""Run jobs on small synthetic datasets and check their edge cases against hand-calculated results.

Dates are given as day offsets from 1 January 2009, which is day 0.
"""

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from datetime import date, datetime, timedelta
from decimal import Decimal
from math import exp, log

import pytest

from bounceback.jobs import JOBS
from tests.support import assert_same_rows, claim, write_tables


def day(offset: int | None) -> date | None:
    return None if offset is None else date(2009, 1, 1) + timedelta(offset)


def ymd(offset: int | None) -> int | None:
    return None if offset is None else int(f"{day(offset):%Y%m%d}")


def make_stay(
    member_id,
    claim_id,
    admission_day,
    discharge_day,
    payment=None,
    at=None,
    **overrides,
) -> dict:
    defaults = {
        "clm_pmt_amt": payment and Decimal(payment),
        "prvdr_num": at,
        "clm_from_dt": ymd(admission_day),
    }
    return claim(
        member_id,
        claim_id,
        ymd(admission_day),
        ymd(discharge_day),
        **defaults | overrides,
    )


def make_feed_row(member_id, service_day, payment=None, **overrides) -> dict:
    """Build a row for the outpatient, carrier or prescription drug feed."""
    return make_stay(
        member_id,
        "1",
        service_day,
        None,
        payment,
        srvc_dt=ymd(service_day),
        tot_rx_cst_amt=payment and Decimal(payment),
        **overrides,
    )


def spans(*rows) -> list[dict]:
    """Build enrollment rows with sequential IDs from (member ID, plan ID, start day, end day) tuples."""
    return [
        {
            "enrollment_id": i,
            "desynpuf_id": member_id,
            "plan_id": plan_id,
            "start_date": day(start),
            "end_date": day(end),
        }
        for i, (member_id, plan_id, start, end) in enumerate(rows)
    ]


def members(member_ids, **overrides) -> list[dict]:
    return [
        {"desynpuf_id": member_id, "bene_birth_dt": 19400101} | overrides
        for member_id in member_ids
    ]


def codes(list_kind, *entries) -> list[dict]:
    return [
        dict(
            zip(
                ("list_kind", "category", "code_type", "code"),
                (list_kind, *entry),
                strict=True,
            )
        )
        for entry in entries
    ]


@dataclass
class Scenario:
    job: str
    tables: dict[str, list[dict]]
    shown: str
    expected: list[tuple]
    where: str = "true"
    options: dict = field(default_factory=dict)


PLANS = [{"plan_id": plan_id} for plan_id in (1, 2, 3)]
HIERARCHY_TABLES = {
    "risk_categories": [
        {"category": category, "weight": Decimal(weight), "outranked_by": parent}
        for category, weight, parent in [
            ("mild", "0.25", "middle"),
            ("middle", "0.5", "severe"),
            ("severe", "2", None),
        ]
    ],
    "code_lists": [
        *codes(
            "risk", ("mild", "dx", "M"), ("severe", "dx", "S"), ("unlisted", "dx", "U")
        ),
        *codes("planned", ("surgery", "proc", "P"), ("therapy", "dx", "T")),
    ],
}
CONDITION_TABLES = {
    "code_lists": codes("condition", ("chf", "dx", "428")),
    "inpatient_claims": [make_stay("admitted", "1", -1, 0, icd9_dgns_cd_7="428")],
    "outpatient_claims": [
        make_feed_row(member_id, 5, icd9_dgns_cd_2="428")
        for member_id in ("one day", "two days")
    ],
    "carrier_claims": [
        make_feed_row("one day", 5, icd9_dgns_cd_1="428"),
        make_feed_row("two days", 365, icd9_dgns_cd_1="428"),
    ],
    "beneficiary_2009": [
        *members(["admitted", "one day", "one day"], sp_chf=1),
        *members(["two days"], sp_chf=2),
    ],
}
# Two members transfer between hospitals A and B, one each way; two from B to C; only one from C to D, twice.
TRANSFER_TABLES = {
    "inpatient_claims": [
        *(
            make_stay("p", "1", 0, 5, at="A"),
            make_stay("p", "2", 5, 6, at="B"),
            make_stay("p", "3", 36, 37, at="B"),
        ),
        *(make_stay("q", "1", 0, 5, at="B"), make_stay("q", "2", 4, 6, at="A")),
        *(
            row
            for member_id in "rs"
            for row in (
                make_stay(member_id, "1", 0, 5, at="B"),
                make_stay(member_id, "2", 5, 6, at="C"),
            )
        ),
        *(
            row
            for offset in (0, 99)
            for row in (
                make_stay("t", f"{offset}a", offset, offset, at="C"),
                make_stay("t", f"{offset}b", offset, offset, at="D"),
            )
        ),
    ]
}
NESTED_STAY_TABLES = {
    "inpatient_claims": [
        make_stay("a", "long", 0, 20, 100, "A"),
        make_stay("a", "nested", 2, 3, None, "B"),
        make_stay("a", "touching", 20, 19, 5, "A"),
        make_stay("a", "next day", 21, None),
    ]
}
POST_DISCHARGE_TABLES = {
    "inpatient_claims": [
        make_stay("a", "1", -3, 0, 1000),
        make_stay("a", "2", 30, None, 70),
        make_stay("b", "1", -3, 0, 1000),
    ],
    "outpatient_claims": [
        make_feed_row("a", 0, 1),
        make_feed_row("a", 30, 2),
        make_feed_row("a", 31, 4),
        make_feed_row("b", 1, 8),
        make_feed_row("b", 1, 8),
    ],
    "carrier_claims": [make_feed_row("a", 30, -16), make_feed_row("b", 30)],
    "prescription_drug_events": [make_feed_row("a", 0, 32), make_feed_row("b", 31, 64)],
}


def make_submission_tables(member_ids, stays=(), enrollment=None, **tables) -> dict:
    """Build source tables for adult members who each have an inpatient stay from day 100 to day 105."""
    return tables | {
        "inpatient_claims": [
            *(make_stay(member_id, "1", 100, 105) for member_id in member_ids),
            *stays,
        ],
        "beneficiary_2009": members(member_ids),
        "plan_enrollment": enrollment
        or spans(*((member_id, 1, -999, None) for member_id in member_ids)),
        "health_plans": PLANS,
    }


ENROLLMENT_GAP_TABLES = make_submission_tables(
    ["45 days", "46 days", "two gaps", "gap after"],
    enrollment=spans(
        *[
            ("45 days", 1, -999, 0),
            ("45 days", 1, 46, 135),
            ("46 days", 1, -999, 0),
            ("46 days", 1, 47, None),
        ],
        *[("two gaps", 2, -999, 0), ("two gaps", 2, 2, 10), ("two gaps", 2, 12, None)],
        *[("gap after", 3, -999, 134), ("gap after", 3, 136, None)],
    ),
)
TOTAL_ROW_FILTER = "age_band = 'total'"

SCENARIOS = {
    "a gap of 45 days is forgiven and one of 46 isn't": Scenario(
        "enrollment_periods",
        {
            "plan_enrollment": spans(
                ("a", 1, 0, 10),
                ("a", 2, 56, 60),
                ("a", None, 107, None),
                ("a", 1, 90, 89),
            )
        },
        "period_start, period_end, span_count, plan_count",
        [(day(0), day(60), 2, 2), (day(107), None, 1, 0)],
    ),
    "of tied spans the greater id wins, and both ends count": Scenario(
        "plan_attribution",
        {
            "inpatient_claims": [
                make_stay("a", str(offset), offset, None)
                for offset in (-1, 0, 10, 20, 21)
            ],
            "plan_enrollment": spans(
                ("a", 2, 10, 20), ("a", 1, 10, 10), ("a", 3, 0, 20), ("a", 99, 15, None)
            ),
            "health_plans": PLANS,
        },
        "claim_id, plan_id, covering_spans",
        [("-1", None, 0), ("0", 3, 1), ("10", 1, 3), ("20", 2, 2), ("21", None, 0)],
    ),
    "a readmission counts for the plan that the person has left": Scenario(
        "plan_readmission_rates",
        {
            "inpatient_claims": [
                make_stay("a", "1", 0, 1),
                make_stay("a", "2", 31, 32),
                make_stay("b", "1", 0, 1),
            ],
            "plan_enrollment": spans(("a", 1, 0, 30), ("a", 2, 31, None)),
            "health_plans": PLANS,
        },
        "plan_id, members, admissions, readmissions, readmit_rate_pct",
        [
            (1, 1, 1, 1, 100.0),
            (2, 1, 1, 0, 0.0),
            (3, 0, 0, 0, None),
            (None, 1, 1, 0, 0.0),
        ],
    ),
    "a person belongs to the plan in force": Scenario(
        "dim_plan",
        {
            "plan_enrollment": spans(
                ("a", 1, 0, None),
                ("a", 2, 729, None),
                ("b", 2, 0, 729),
                ("c", 3, 0, 728),
            ),
            "beneficiary_2008": members("a", sp_chf=1),
            "health_plans": PLANS,
        },
        "plan_id, members, members_with_summary, mean_age, mean_conditions",
        [(1, 0, 0, None, None), (2, 2, 1, 70.0, 1.0), (3, 0, 0, None, None)],
    ),
    "the first of a month decides, also in a report of six years": Scenario(
        "plan_admissions_per_1000",
        {
            "inpatient_claims": [
                make_stay("a", str(offset), offset, None) for offset in (30, 58, 59, 89)
            ],
            "plan_enrollment": spans(
                ("a", 1, 1, 32), ("a", 2, 33, 59), ("b", 2, 59, 89), ("c", 3, 334, None)
            ),
            "health_plans": PLANS,
        },
        "plan_id, month, members, admissions, admissions_per_1000",
        [
            (1, day(31), 1, 1, 12000.0),
            (2, day(59), 2, 2, 12000.0),
            (3, day(334), 1, 0, 0.0),
        ],
        options={"first_month": date(2004, 1, 1), "months": 72},
    ),
    "enrollment must reach from 365 days before to 30 days after": Scenario(
        "plan_stratified_measure",
        {
            "inpatient_claims": [
                *(
                    make_stay(member_id, "1", 0, 0, icd9_dgns_cd_1="S")
                    for member_id in "abc"
                ),
                make_stay("a", "2", 9, 9),
            ],
            "plan_enrollment": spans(
                ("a", 1, -365, 30), ("b", 1, -364, None), ("c", 1, -999, 29)
            ),
            "beneficiary_2009": members("abc"),
            "health_plans": PLANS,
            **HIERARCHY_TABLES,
        },
        "plan_id, age_band, admissions, unplanned_readmissions, mean_risk_score",
        [(1, "65-74", 1, 1, 2.0)],
    ),
    "any procedure makes a return planned, but only the primary diagnosis": Scenario(
        "unplanned_readmissions",
        {
            "inpatient_claims": [
                *(
                    make_stay(member_id, "1", 0, 0)
                    for member_id in (
                        "procedure",
                        "primary",
                        "secondary",
                        "lower case",
                        "late",
                    )
                ),
                make_stay("procedure", "2", 1, 1, icd9_prcdr_cd_6="P"),
                make_stay("primary", "2", 30, 30, icd9_dgns_cd_1="T"),
                make_stay("secondary", "2", 30, 30, icd9_dgns_cd_2="T"),
                make_stay("lower case", "2", 1, 1, icd9_dgns_cd_1="t"),
                make_stay("late", "2", 31, 31, icd9_dgns_cd_1="T"),
            ],
            **HIERARCHY_TABLES,
        },
        "beneficiary_id, int(readmit_is_planned), int(is_unplanned_readmit)",
        [
            ("procedure", 1, 0),
            ("primary", 1, 0),
            ("secondary", 0, 1),
            ("lower case", 0, 1),
            ("late", 0, 0),
        ],
        "index_claim_id = '1'",
    ),
    "a category is outranked through one that is absent, within its year": Scenario(
        "member_risk_scores",
        {
            "inpatient_claims": [
                make_stay("a", "1", -1, 0, icd9_dgns_cd_1="M", icd9_dgns_cd_2="M"),
                make_stay("a", "2", 0, 0, icd9_dgns_cd_10="M"),
                make_stay("a", "3", 364, 365, icd9_dgns_cd_3="S"),
                make_stay("a", "4", 365, 365, icd9_dgns_cd_1="U"),
            ],
            **HIERARCHY_TABLES,
        },
        "calendar_year, categories, category_count, double(risk_score)",
        [(2008, "mild", 1, 0.25), (2009, "severe", 1, 2.0), (2010, "", 0, 0.0)],
    ),
    "a condition needs one hospital day or two others within two years": Scenario(
        "conditions_from_claims",
        CONDITION_TABLES,
        "beneficiary_id, calendar_year, inpatient_days, other_days, first_date",
        [
            ("admitted", 2008, 1, 0, day(-1)),
            ("admitted", 2009, 1, 0, day(-1)),
            ("two days", 2010, 0, 2, day(5)),
        ],
    ),
    "flags are confirmed by the same year's claims": Scenario(
        "condition_flag_agreement",
        CONDITION_TABLES,
        "condition_name, in_both, flag_only, claims_only, in_neither, confirmed_pct",
        [("chf", 1, 1, 0, 1, 50.0), ("copd", 0, 0, 0, 3, None)],
        "condition_name IN ('chf', 'copd')",
    ),
    "a nested stay doesn't end an episode, and the next day starts one": Scenario(
        "care_episodes",
        NESTED_STAY_TABLES,
        "episode_start, episode_end, first_claim_id, stays, providers, total_payment",
        [
            (day(0), day(20), "long", 3, 2, 105),
            (day(21), day(21), "next day", 1, 0, None),
        ],
    ),
    "episodes are readmitted from their last day": Scenario(
        "episode_readmission_rates",
        NESTED_STAY_TABLES,
        "episodes, merged_episodes, readmitted_episodes, episode_rate_pct, stay_rate_pct",
        [(2, 1, 1, 50.0, 200 / 3)],
    ),
    "the window sees past a nested stay, and no stay is in its own": Scenario(
        "first_admission_after_discharge",
        NESTED_STAY_TABLES,
        "claim_id, stays_in_window, first_claim_id, days_to_first, is_30d_readmit",
        [
            ("long", 1, "next day", 1, False),
            ("nested", 2, "touching", 17, True),
            ("touching", 1, "next day", 2, True),
            ("next day", 0, None, None, False),
        ],
    ),
    "days 1 and 30 continue a chain, and days 0 and 31 end it": Scenario(
        "readmission_chains",
        {
            "inpatient_claims": [
                make_stay("a", str(i), offset, offset, 2**i)
                for i, offset in enumerate((0, 1, 31, 62, 70, 70, 75))
            ]
        },
        "first_claim_id, last_claim_id, stays, readmit_payment",
        [("0", "2", 3, 6), ("3", "4", 2, 16), ("5", "6", 2, 64)],
    ),
    "a death and the end of the data censor a stay": Scenario(
        "time_to_readmission",
        {
            "inpatient_claims": [
                *(
                    make_stay("returns", "1", 0, 0),
                    make_stay("returns", "2", 2, None),
                    make_stay("recent", "1", 726, 726),
                ),
                *(
                    make_stay("dies", "1", 0, 0),
                    make_stay("dies", "2", 3, None),
                    make_stay("stays out", "1", 0, 0),
                ),
            ],
            "beneficiary_2009": members(["returns", "recent", "stays out"])
            + members(["dies"], bene_death_dt=ymd(1)),
        },
        "day_no, at_risk, readmissions, survival",
        [
            (1, 4, 0, 1.0),
            (2, 3, 1, 2 / 3),
            (3, 2, 0, 2 / 3),
            (4, 1, 0, 2 / 3),
            (90, 1, 0, 2 / 3),
        ],
        "day_no NOT BETWEEN 5 AND 89",
    ),
    "a hospital is expected to do as its case groups do": Scenario(
        "provider_scorecard",
        {
            "inpatient_claims": [
                *(
                    make_stay(member_id, "1", 0, 0, at=provider_id, clm_drg_cd="risky")
                    for member_id, provider_id in zip("abcd", "ABBB", strict=True)
                ),
                make_stay("a", "2", 30, 30, at="C"),
            ]
        },
        "provider_id, admissions, readmissions, returned_elsewhere, expected_readmissions, oe_ratio",
        [
            ("A", 1, 1, 1, 0.25, 4.0),
            ("B", 3, 0, 0, 0.75, 0.0),
            ("C", 1, 0, 0, 0.0, None),
        ],
    ),
    "flows have a direction": Scenario(
        "transfer_flows",
        TRANSFER_TABLES,
        "from_provider || to_provider, transfers, members, same_day_transfers, later_readmitted, share_of_outflow",
        [
            ("AB", 1, 1, 1, 1, 1.0),
            ("BA", 1, 1, 0, 0, 1 / 3),
            ("BC", 2, 2, 2, 0, 2 / 3),
            ("CD", 2, 1, 2, 0, 1.0),
        ],
    ),
    "a link takes two people in either direction": Scenario(
        "transfer_networks",
        TRANSFER_TABLES,
        "provider_id, network_id, network_size, links, network_rate_pct",
        [
            ("A", "A", 3, 1, 20.0),
            ("B", "A", 3, 2, 20.0),
            ("C", "A", 3, 1, 20.0),
            ("D", "D", 1, 0, 0.0),
        ],
    ),
    "visits count on days 1 to 30, fills from day 0, and the day of return is too late": Scenario(
        "post_discharge_followup",
        POST_DISCHARGE_TABLES,
        "beneficiary_id, visit_days, days_to_visit, days_to_fill, seen_before_return",
        [("a", 1, 30, 0, False), ("b", 2, 1, None, True)],
    ),
    "spending counts on days 1 to 30, with repeats and refunds": Scenario(
        "post_discharge_spend",
        POST_DISCHARGE_TABLES,
        "beneficiary_id, inpatient_spend, outpatient_spend, carrier_spend, drug_spend, total_spend",
        [("a", 70, 2, -16, 0, 56), ("b", 0, 16, 0, 0, 16)],
    ),
    "the look-back reaches 365 days and leaves out the same day": Scenario(
        "admission_lookback",
        {
            "inpatient_claims": [
                make_stay("a", str(i), offset, offset, 2**i)
                for i, offset in enumerate((0, 0, 365, 366))
            ]
        },
        "claim_id, prior_stays, prior_payment, days_since_last_admission",
        [("0", 0, 0, None), ("1", 0, 0, None), ("2", 2, 3, 365), ("3", 1, 4, 1)],
    ),
    "someone born on a leap day ages on the first of March": Scenario(
        "readmission_by_age_band",
        {
            "inpatient_claims": [
                make_stay("a", "1", 58, 58),
                make_stay("a", "2", 59, 59),
                make_stay("stranger", "1", 0, 0),
            ],
            "beneficiary_2008": members("a", bene_birth_dt=19440229),
        },
        "age_band, admissions, readmissions",
        [("55-64", 1, 1), ("65-74", 1, 0), ("unknown", 1, 0)],
    ),
    "exactly half or twice the usual week is no anomaly": Scenario(
        "reload_anomalies",
        {
            "carrier_claims": [
                {"loaded_at": datetime(2009, 1, 11, 23, 59) + timedelta(weeks=week)}
                for week, row_count in enumerate([4] * 8 + [2, 8, 0, 9])
                for _ in range(row_count)
            ]
        },
        "week_start, row_count, baseline, anomaly",
        [
            (day(60), 2, 4.0, "none"),
            (day(67), 8, 4.0, "none"),
            (day(74), 0, 4.0, "low"),
            (day(81), 9, 4.0, "high"),
        ],
        "baseline IS NOT NULL",
    ),
    "a value that replaces null is drift": Scenario(
        "case_mix_drift",
        {
            "inpatient_claims": [
                make_stay("a", "1", -1, 0, at="A"),
                make_stay("a", "2", 0, 0, at="A", clm_drg_cd="new"),
            ]
        },
        "column_name, admission_year, categories, new_categories, psi",
        [
            ("drg_cd", 2009, 2, 1, log(3)),
            ("primary_dx", 2009, 1, 0, 0.0),
            ("provider_id", 2009, 1, 0, 0.0),
        ],
    ),
    "every raw row is accounted for": Scenario(
        "measure_attrition",
        {
            "inpatient_claims": [
                make_stay(None, "1", 0, 0),
                make_stay("a", "undated", None, 0),
                *NESTED_STAY_TABLES["inpatient_claims"] * 2,
            ]
        },
        "step_no, remaining, removed",
        [(1, 10, None), (2, 9, 1), (3, 8, 1), (4, 4, 4), (5, 3, 1), (6, 2, 1)],
    ),
    "a stay is rebilled only with the same hospital and dates": Scenario(
        "rebilled_stays",
        {
            "inpatient_claims": [
                *(
                    make_stay("a", "1", 0, 5, 70, "A"),
                    make_stay("a", "2", 0, 5, 100, "A"),
                ),
                *(make_stay("a", "3", 0, 5, 1, "B"), make_stay("a", "4", 0, 6, 1, "A")),
            ]
        },
        "claims, first_claim_id, total_payment, payment_in_doubt",
        [(2, "1", 170, 70)],
    ),
    "a skipped year ends a version": Scenario(
        "beneficiary_history",
        {
            "beneficiary_2008": members("ab"),
            "beneficiary_2009": members("a"),
            "beneficiary_2010": members("ab"),
        },
        "beneficiary_id, from_year, to_year, is_current",
        [("a", 2008, 2010, True), ("b", 2008, 2008, False), ("b", 2010, 2010, True)],
    ),
    "a switch of product continues a therapeutic class": Scenario(
        "drug_adherence",
        {
            "prescription_drug_events": [
                make_feed_row("a", offset, prod_srvc_id=f"{offset}", days_suply_num=30)
                for offset in (305, 335)
            ],
            "drug_classes": [
                {"prod_srvc_id": drug_id, "therapeutic_class": "statin"}
                for drug_id in ("305", "335", "335")
            ],
        },
        "drug_id, fills, treatment_days, covered_days",
        [("statin", 2, 60, 60)],
        options={"by_class": True},
    ),
    "neither one early row nor none makes a month complete, by months older than the report": Scenario(
        "claim_completion",
        {
            "carrier_claims": [
                *[make_feed_row("a", 0, loaded_at=datetime(2009, 2, 1))] * 100,
                make_feed_row("a", 90, loaded_at=datetime(2009, 4, 2)),
            ]
        },
        "month, received_rows, complete_pct, expected_rows, older_months",
        [(day(59), 0, 0.0, None, 1), (day(90), 1, 0.0, None, 1)],
        options={"as_of": date(2009, 5, 1), "months": 2},
    ),
    "a month grows as the older ones did, whatever one mistyped date says": Scenario(
        "claim_completion",
        {
            "carrier_claims": [
                *(
                    make_feed_row("a", 0, loaded_at=datetime(2009, month, 9))
                    for month in [1] * 50 + [2] * 150
                ),
                *(
                    make_feed_row("a", service_day, loaded_at=datetime(2009, 2, 9))
                    for service_day in [31] * 80 + [-9000]
                ),
            ]
        },
        "month, received_rows, complete_pct, expected_rows, older_months",
        [(day(0), 200, 100.0, 200.0, 0), (day(31), 80, 25.0, 320.0, 1)],
        options={"as_of": date(2009, 3, 1), "months": 2},
    ),
    "the submission forgives one gap of 45 days before a discharge and none after": Scenario(
        "certified_plan_measure",
        ENROLLMENT_GAP_TABLES,
        "plan_id, index_stays",
        [(1, 1)],
        TOTAL_ROW_FILTER,
    ),
    "the submission's gap rules can be loosened": Scenario(
        "certified_plan_measure",
        ENROLLMENT_GAP_TABLES,
        "plan_id, index_stays",
        [(1, 2), (2, 1)],
        TOTAL_ROW_FILTER,
        {"max_gaps": 2, "gap_days": 46},
    ),
    "supplied lists exclude hospice users, deaths and stays that aren't acute": Scenario(
        "certified_plan_measure",
        make_submission_tables(
            ["counts", "hospice bill", "to hospice", "died", "hospice last year"],
            [make_stay("counts", "2", 110, 120, clm_drg_cd="945")],
            carrier_claims=[
                make_feed_row("hospice bill", 364, hcpcs_cd="Q5"),
                make_feed_row("hospice last year", -1, hcpcs_cd="Q5"),
            ],
            discharge_dispositions=[
                {"desynpuf_id": member_id, "clm_id": "1", "disposition": disposition}
                for member_id, disposition in [
                    ("to hospice", "hospice"),
                    ("died", "died"),
                    ("died", "home"),
                    ("counts", "home"),
                ]
            ],
            exclusion_codes=[
                {"reason": "hospice", "code_type": "hcpcs", "code": "Q5"},
                {"reason": "non_acute", "code_type": "drg", "code": "945"},
            ],
        ),
        "members, index_stays, observed_readmissions",
        [(2, 2, 0)],
        TOTAL_ROW_FILTER,
    ),
    "supplied weights set what is expected, and the outlier threshold who counts": Scenario(
        "certified_plan_measure",
        make_submission_tables(
            ["once", "twice"],
            [make_stay("twice", "2", 110, 120)],
            carrier_claims=[
                make_feed_row("once", -260, icd9_dgns_cd_1="M"),
                make_feed_row("once", -261, icd9_dgns_cd_1="S"),
            ],
            measure_weights=[
                {"term": term, "weight": Decimal(weight)}
                for term, weight in {
                    "intercept": "-3",
                    "65-74": "0.5",
                    "mild": "1",
                    "severe": "9",
                }.items()
            ],
            **HIERARCHY_TABLES,
        ),
        "outlier_members, index_stays, expected_readmissions",
        [(1, 1, 1 / (1 + exp(1.5)))],
        TOTAL_ROW_FILTER,
        {"outlier_stays": 2},
    ),
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Yield a future per selected scenario. Jobs run concurrently, as each uses only one core on tables this small."""

    def run_scenario(scenario, source_dir):
        result_df = JOBS[scenario.job](
            spark.newSession(),
            write_tables(source_dir, **scenario.tables),
            **scenario.options,
        )
        return (
            result_df.where(scenario.where)
            .selectExpr(*scenario.shown.split(", "))
            .toArrow()
        )

    selected_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        name: pool.submit(
            run_scenario, SCENARIOS[name], tmp_path_factory.mktemp("case")
        )
        for name in selected_names
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", SCENARIOS)
def test_job_matches_hand_calculated_result(results, name):
    assert_same_rows(results[name].result(), SCENARIOS[name].expected)
