"""Validate sketches against exact counts, fits against dense solutions, and models against holdouts or ground truth."""

from collections import defaultdict
from datetime import date
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest

from bounceback.estimates import (
    bootstrap,
    case_mix,
    prediction,
    ridge,
    segments,
    standardized,
    submission,
    summaries,
)
from bounceback.estimates.mixed import WEIGHT_VARIANCE, fit_random_intercepts
from bounceback.models.lookup import Models
from bounceback.sources.warehouse import Warehouse
from tests.support import (
    assert_same_rows,
    run_reference_query,
    claim,
    make_df,
    to_sorted_rows,
    write_tables,
)


@pytest.fixture(params=["awkward", "sample"])
def source(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize(
    "job",
    [
        bootstrap.rate_bootstrap_interval,
        prediction.readmission_risk_model,
        ridge.hospital_drg_effects,
        ridge.risk_weight_calibration,
        segments.member_segments,
        standardized.risk_standardized_rates,
        submission.certified_plan_measure,
        summaries.approx_distinct_members,
        summaries.approx_stay_quantiles,
    ],
)
def test_empty_input_returns_no_estimates(spark, empty, job):
    assert to_sorted_rows(job(spark, empty)) == []


def test_approx_distinct_rollup_matches_exact_counts(spark, source):
    members_by_group = defaultdict(list)
    query = "SELECT claim_type, day, beneficiary_id FROM result WHERE day IS NOT NULL AND beneficiary_id IS NOT NULL"
    for claim_type, day, member_id in to_sorted_rows(
        run_reference_query(source, "feed_rows", query)
    ):
        for period in (f"{day:%Y-%m}", f"{day:%Y}", "all"):
            members_by_group[claim_type, period].append(member_id)
            members_by_group["all", period].append(member_id)
    expected = [
        (*group, len(member_ids), len(set(member_ids)))
        for group, member_ids in members_by_group.items()
    ]
    assert_same_rows(summaries.approx_distinct_members(spark, source), expected)


def test_approx_distinct_is_within_tolerance_at_high_cardinality(spark):
    visits_df = spark.range(600_000).selectExpr(
        "string(id % 200000) AS beneficiary_id",
        "'drug' AS claim_type",
        "make_date(2008, int(id % 7) + 1, 1) AS day",
    )
    total = (
        summaries.roll_up_sketches(summaries.build_monthly_sketches(visits_df))
        .where("period_name = 'all'")
        .first()
    )
    assert total.approx_members == pytest.approx(200_000, rel=0.03)


def test_approx_quantile_rank_error_is_within_one_percent(spark, source):
    stays = run_reference_query(source, "fct_admission").to_pylist()
    groups = defaultdict(list)
    for column in ("total_claim_payment", "length_of_stay_days"):
        for stay in stays:
            if stay[column] is not None:
                groups[stay["drg_cd"], column].append(float(stay[column]))
    result = to_sorted_rows(summaries.approx_stay_quantiles(spark, source))
    assert {row[:2]: row[2] for row in result} == {
        group: len(values) for group, values in groups.items()
    }
    for drg, column, count, *estimates in result:
        values = np.array(groups[drg, column])
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            assert (values < estimate).sum() <= (quantile + 0.01) * count + 1
            assert (values <= estimate).sum() >= (quantile - 0.01) * count - 1


def test_confidence_interval_matches_member_level_bootstrap(spark, source):
    query = "SELECT year(index_admission_date), count(*), sum(is_30d_readmit::INT)::INT FROM result"
    member_totals = np.array(
        to_sorted_rows(
            run_reference_query(
                source, "eligible_admissions", f"{query} GROUP BY 1, beneficiary_id"
            )
        )
    )
    result = to_sorted_rows(bootstrap.rate_bootstrap_interval(spark, source))
    assert result == to_sorted_rows(bootstrap.rate_bootstrap_interval(spark, source))
    assert {row[0] for row in result} == set(member_totals[:, 0])
    for year, member_count, admissions, rate, lower, upper in result:
        _, stays, readmissions = member_totals[member_totals[:, 0] == year].T
        assert (member_count, admissions, rate) == (
            len(stays),
            stays.sum(),
            pytest.approx(100 * readmissions.sum() / admissions),
        )
        resample_idx = np.random.default_rng(0).integers(
            member_count, size=(20_000, member_count)
        )
        bounds = np.percentile(
            100.0
            * readmissions[resample_idx].sum(axis=1)
            / stays[resample_idx].sum(axis=1),
            [1.5, 3.5, 96.5, 98.5],
        )
        assert bounds[0] <= lower <= bounds[1] and bounds[2] <= upper <= bounds[3]


def test_hospital_drg_effects_match_dense_ridge_solution(spark, source):
    query = "SELECT this.provider_id AS provider, this.drg_cd AS drg, readmitted::INT AS y FROM result"
    stays = (
        run_reference_query(source, "stay_pairs", f"{query} WHERE NOT transferred")
        .to_pandas()
        .dropna()
    )
    design = pd.get_dummies(stays[["provider", "drg"]], prefix_sep="|", dtype=int)
    effects = np.linalg.solve(
        design.T @ design + 50 * np.eye(design.shape[1]),
        design.T @ (stays.y - stays.y.mean()),
    )
    expected = [
        (
            *name.split("|", 1),
            design[name].sum(),
            design[name] @ stays.y,
            float(100 * (stays.y.mean() + effect)),
        )
        for name, effect in zip(design, effects, strict=True)
    ]
    assert_same_rows(ridge.hospital_drg_effects(spark, source), expected)


def test_calibrated_weights_match_dense_ridge_solution(spark, source):
    annual_payments = defaultdict(Decimal)
    query = "SELECT beneficiary_id, year(admission_date), coalesce(claim_payment_amount, 0) FROM result"
    for member_id, year, amount in to_sorted_rows(
        run_reference_query(source, "stg_inpatient_claims", query)
    ):
        annual_payments[member_id, year] += amount
    examples = run_reference_query(source, "member_risk_scores").to_pandas()
    target = np.log1p(
        [
            float(max(annual_payments[key], 0))
            for key in zip(examples.beneficiary_id, examples.calendar_year)
        ]
    )
    design = examples.categories.str.get_dummies(",")
    names = [*design, None]
    design = np.column_stack([design, np.ones(len(design), int)])
    coefficients = np.linalg.solve(
        design.T @ design + np.diag([10] * (len(names) - 1) + [0]), design.T @ target
    )
    expected = zip(names, design.sum(axis=0), coefficients.tolist(), strict=True)
    assert_same_rows(ridge.risk_weight_calibration(spark, source), expected)


def test_kmeans_segments_are_deterministic_and_converged(spark, source):
    result = segments.member_segments(spark, source).toArrow()
    assert to_sorted_rows(result) == to_sorted_rows(
        segments.member_segments(spark, source)
    )
    query = "SELECT beneficiary_id, age_at_2010, chronic_condition_count FROM result WHERE age_at_2010 IS NOT NULL"
    assert_same_rows(
        result.select(range(3)), run_reference_query(source, "dim_beneficiary", query)
    )

    members = result.to_pandas()
    stay_counts = (
        run_reference_query(source, "fct_admission")
        .to_pandas()
        .beneficiary_id.value_counts()
    )
    assert list(members.stays) == [
        stay_counts.get(member_id, 0) for member_id in members.beneficiary_id
    ]
    features = np.column_stack(
        [members.age_at_2010, members.chronic_condition_count, np.log1p(members.stays)]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = np.array(
        [
            features[members.segment_no == segment_no].mean(axis=0)
            for segment_no in range(6)
        ]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert list(squared_distances.argmin(axis=1)) == list(members.segment_no)
    assert squared_distances.min(axis=1).sum() <= 0.42 * (features**2).sum()


def test_members_with_identical_features_share_one_segment(spark, tmp_path):
    members = [
        {"desynpuf_id": member_id, "bene_birth_dt": 19400101} for member_id in "abc"
    ]
    result_df = segments.member_segments(
        spark, write_tables(tmp_path, beneficiary_2008=members)
    )
    assert to_sorted_rows(result_df.select("segment_no")) == [(0,)] * 3


def test_risk_model_meets_holdout_auc_and_is_persisted(spark, larger_sample, tmp_path):
    predictions = prediction.readmission_risk_model(
        spark, larger_sample, str(tmp_path)
    ).toArrow()
    holdout_query = "SELECT beneficiary_id, index_claim_id, is_30d_readmit FROM result WHERE year(index_admission_date) > 2009"
    assert_same_rows(
        predictions.drop("risk"),
        run_reference_query(larger_sample, "eligible_admissions", holdout_query),
    )
    risk = predictions["risk"].to_numpy()
    readmitted = predictions["is_30d_readmit"].to_numpy()
    auc = (np.sign(risk[readmitted, None] - risk[~readmitted]).mean() + 1) / 2
    assert auc >= 0.6
    assert risk.mean() == pytest.approx(readmitted.mean(), abs=0.03)
    assert (
        tmp_path / Warehouse(spark, str(tmp_path)).note(prediction.MODEL_METADATA_KEY)
    ).is_dir()
    assert_same_rows(
        prediction.readmission_risk_model(
            spark, larger_sample, str(tmp_path), retrain=False
        ),
        predictions,
    )
    assert len(list((tmp_path / prediction.MODEL_METADATA_KEY).iterdir())) == 1


def test_scoring_without_retraining_requires_persisted_model(spark, awkward):
    with pytest.raises(LookupError, match="no trained model"):
        prediction.readmission_risk_model(spark, awkward, retrain=False)


def test_risk_model_scores_edge_case_stays(spark, awkward):
    risks = [
        row[-1]
        for row in to_sorted_rows(prediction.readmission_risk_model(spark, awkward))
    ]
    assert risks and all(0 < risk < 1 for risk in risks)
    untrained_scores_df = prediction.readmission_risk_model(
        spark, awkward, score_from=date(1000, 1, 1)
    )
    assert to_sorted_rows(untrained_scores_df.select("risk").distinct()) == [(0.5,)]


def test_features_do_not_leak_future_data(spark, tmp_path):
    past_tables = {
        "inpatient_claims": [
            claim("a", "1", 20081201, 20081203),
            claim("a", "2", 20090301, 20090305),
        ],
        "beneficiary_2008": [{"desynpuf_id": "a", "sp_chf": 1}],
    }
    future_tables = {
        "inpatient_claims": [
            *past_tables["inpatient_claims"],
            claim("a", "3", 20090310, 20090311),
        ],
        "beneficiary_2008": [
            {"desynpuf_id": "a", "sp_chf": 1, "bene_death_dt": 20090311}
        ],
        "beneficiary_2009": [{"desynpuf_id": "a", "sp_copd": 1}],
    }

    def build_features(name, tables):
        models = Models(spark, write_tables(tmp_path / name, **tables))
        stay_df = prediction.build_examples(models.stays, models.summaries).where(
            "index_claim_id = '2'"
        )
        return to_sorted_rows(stay_df.drop("is_30d_readmit"))

    assert build_features("past", past_tables) == build_features(
        "future", future_tables
    )


@pytest.fixture(scope="module")
def hospitals():
    """Simulate stays from a known model in which worse-performing hospitals also have higher-risk patients."""
    rng = np.random.default_rng(3)
    effects = rng.normal(0, 0.5, 60)
    weights = np.array([0.8, -0.4, 0.0, -2.0])
    hospital_ids = rng.choice(
        60, 40_000, p=np.r_[20, np.ones(39), np.full(20, 0.05)] / 60
    )
    feature_probs = np.column_stack(
        [
            0.3 + 0.2 * np.tanh(effects[hospital_ids]),
            *np.tile([[0.5], [0], [1]], len(hospital_ids)),
        ]
    )
    design = rng.random(feature_probs.shape) < feature_probs
    outcome = rng.random(len(hospital_ids)) < 1 / (
        1 + np.exp(-(design @ weights) - effects[hospital_ids])
    )
    rows = [
        (f"{hospital_id:02d}", bool(y), np.flatnonzero(x).tolist())
        for hospital_id, y, x in zip(hospital_ids, outcome, design)
    ]
    return {
        "effects": effects,
        "weights": weights,
        "hospital": hospital_ids,
        "design": design,
        "y": outcome,
        "rows": rows,
    }


def test_random_intercepts_maximize_penalized_likelihood(spark, hospitals):
    examples_df = make_df(
        spark, "group string, outcome boolean, terms array<int>", hospitals["rows"]
    )
    fit = fit_random_intercepts(examples_df, 4)
    effects, variances = np.array(
        fit.effects.orderBy("group").drop("group").collect()
    ).T
    design = hospitals["design"]
    hospital_ids = hospitals["hospital"]
    residual = hospitals["y"] - 1 / (
        1 + np.exp(-(design @ fit.weights) - effects[hospital_ids])
    )
    assert design.T @ residual == pytest.approx(fit.weights / WEIGHT_VARIANCE, abs=0.05)
    assert np.bincount(hospital_ids, residual) == pytest.approx(
        effects / fit.group_variance, abs=0.05
    )
    assert fit.weights[:3] == pytest.approx(hospitals["weights"][:3], abs=0.08)
    assert fit.group_variance == pytest.approx(hospitals["effects"].var(), rel=0.3)
    abs_z_scores = np.abs(effects - hospitals["effects"]) / variances**0.5
    assert (abs_z_scores < 1.96).mean() >= 0.88


def test_better_and_worse_labels_match_true_hospital_effects(spark, hospitals):
    stays_df = make_df(
        spark,
        "provider_id string, is_30d_readmit boolean, terms array<int>",
        hospitals["rows"],
    )
    rates = (
        standardized.compute_standardized_rates(stays_df, 4, confidence=0.99)
        .orderBy("provider_id")
        .toArrow()
        .to_pandas()
    )
    true_effects = hospitals["effects"]
    assert (
        true_effects[rates.comparison == "better"].max()
        < 0
        < true_effects[rates.comparison == "worse"].min()
    )
    assert (
        np.corrcoef(true_effects[:40], np.log(rates.standardized_rate_pct[:40]))[0, 1]
        > 0.95
    )
    interval_widths = np.log(rates.upper_pct / rates.lower_pct)
    assert interval_widths[:40].max() < interval_widths[40:].min()


def test_case_mix_fit_recovers_true_weights_from_aggregated_stays(spark, hospitals):
    stays_df = make_df(
        spark, "at string, readmitted boolean, terms array<int>", hospitals["rows"]
    ).where("at = '00'")
    true_weights = hospitals["weights"] + [0, 0, 0, hospitals["effects"][0]]
    assert case_mix.fit_logistic_weights(stays_df, "readmitted", 4) == pytest.approx(
        true_weights, abs=0.12
    )


def test_every_hospital_has_standardized_rate_within_its_interval(spark, source):
    result = standardized.risk_standardized_rates(spark, source).toArrow()
    query = "SELECT provider_id, admissions, readmissions FROM result WHERE provider_id IS NOT NULL"
    assert_same_rows(
        result.select(range(3)),
        run_reference_query(source, "provider_scorecard", query),
    )
    rates = result.to_pandas()
    assert rates.eval("0 < lower_pct < standardized_rate_pct < upper_pct < 100").all()
    assert rates.predicted_readmissions.sum() == pytest.approx(
        rates.readmissions.sum(), abs=0.5
    )


def test_submission_applies_each_exclusion(spark, tmp_path):
    stays = {
        "readmitted": [
            (20090301, 20090305),
            (20090305, 20090310),
            (20090409, 20090409),
        ],
        "planned return": [(20090301, 20090305)],
        "outlier": [
            (20090101 + 200 * month, 20090103 + 200 * month) for month in range(4)
        ],
        "late in the year": [(20091201, 20091202)],
        **dict.fromkeys(["died", "child", "new member"], [(20090301, 20090305)]),
    }
    claims = [
        claim(member_id, str(i), *stay)
        for member_id in stays
        for i, stay in enumerate(stays[member_id])
    ]
    overrides = {
        "died": {"bene_death_dt": 20090305},
        "child": {"bene_birth_dt": 20000101},
    }
    enrollment_starts = dict.fromkeys(stays, date(2007, 1, 1)) | {
        "new member": date(2008, 3, 6)
    }
    source = write_tables(
        tmp_path,
        inpatient_claims=[
            *claims,
            claim("planned return", "9", 20090310, 20090310, icd9_prcdr_cd_3="P"),
        ],
        beneficiary_2009=[
            {
                "desynpuf_id": member_id,
                "bene_birth_dt": 19400101,
                **overrides.get(member_id, {}),
            }
            for member_id in stays
        ],
        plan_enrollment=[
            {
                "enrollment_id": i,
                "desynpuf_id": member_id,
                "plan_id": 1,
                "start_date": start,
            }
            for i, (member_id, start) in enumerate(enrollment_starts.items())
        ],
        health_plans=[{"plan_id": 1}],
        code_lists=[
            {
                "list_kind": "planned",
                "category": "surgery",
                "code_type": "proc",
                "code": "P",
            }
        ],
    )
    metric_columns = (
        "members",
        "outlier_members",
        "index_stays",
        "observed_readmissions",
        "reportable",
    )
    result = submission.certified_plan_measure(spark, source).toArrow()
    assert to_sorted_rows(result.select(["age_band", *metric_columns])) == [
        (band, 3, 1, 2, 1, False) for band in ("65-74", "total")
    ]
    assert result["expected_readmissions"].to_pylist() == pytest.approx(
        [1, 1], abs=1e-3
    )


def test_submission_expected_readmissions_match_observed_after_refit(spark, source):
    result = (
        submission.certified_plan_measure(spark, source, refit=True)
        .toArrow()
        .to_pandas()
    )
    metric_columns = ["index_stays", "observed_readmissions", "expected_readmissions"]
    totals = result.groupby(result.age_band == "total")[metric_columns].sum()
    assert list(totals.loc[True]) == pytest.approx(list(totals.loc[False]))
    assert totals.expected_readmissions[True] == pytest.approx(
        totals.observed_readmissions[True], rel=1e-3
    )
    assert totals.observed_readmissions[True] > 0
