"""Registry of jobs that can be run by name. Each takes a SparkSession and a source folder, and returns a DataFrame."""

from bounceback.estimates import (
    bootstrap,
    prediction,
    ridge,
    segments,
    standardized,
    submission,
    summaries,
)
from bounceback.ingest import flat, inference, loading
from bounceback.measures import (
    adherence,
    aftercare,
    codes,
    enrollment,
    episodes,
    headline,
    hospitals,
    revisions,
    risk,
    strata,
)
from bounceback.models import history, staging
from bounceback.plans import (
    build,
    candidate,
    dashboard,
    encounters,
    incremental,
    layout,
    rebuild,
    refresh,
)
from bounceback.privacy import extracts, masking
from bounceback.quality import checks, distributions, feeds, rules
from bounceback.streaming import claims, files, readmissions

_BATCH_JOBS = (
    inference.infer_raw_schemas,
    inference.load_inferred_tables,
    loading.raw_load,
    loading.load_inpatient_claims,
    loading.load_beneficiary_summaries,
    loading.load_carrier_claims,
    loading.load_rejected_lines,
    loading.load_drug_events_by_position,
    flat.load_flat_folder,
    history.beneficiary_history,
    staging.stg_beneficiaries,
    staging.stg_inpatient_claims,
    build.dim_beneficiary,
    build.fct_admission,
    build.fct_readmission_30d,
    build.build_models,
    encounters.fct_encounter,
    candidate.isolated_build_diff,
    refresh.refresh_from_files,
    dashboard.export_snapshots,
    dashboard.dashboard_monthly_vs_overall,
    incremental.incremental_staging_merge,
    incremental.incremental_mart_refresh,
    incremental.dim_beneficiary_upsert,
    layout.partition_raw_claims,
    layout.admission_lookback,
    rebuild.rebuild_from_files,
    checks.quality_report,
    checks.duplicate_keys,
    distributions.distribution_checks,
    distributions.case_mix_drift,
    feeds.rowcount_reconciliation,
    feeds.source_freshness,
    feeds.reload_anomalies,
    rules.summary_value_violations,
    rules.orphan_admissions,
    rules.admission_rule_violations,
    rules.rebilled_stays,
    rules.measure_attrition,
    adherence.drug_adherence,
    aftercare.first_admission_after_discharge,
    aftercare.post_discharge_followup,
    aftercare.post_discharge_spend,
    aftercare.member_year_spend,
    codes.unplanned_readmissions,
    codes.conditions_from_claims,
    codes.condition_flag_agreement,
    enrollment.enrollment_periods,
    enrollment.dim_plan,
    enrollment.plan_attribution,
    enrollment.plan_readmission_rates,
    enrollment.plan_stratified_measure,
    enrollment.plan_admissions_per_1000,
    episodes.care_episodes,
    episodes.episode_readmission_rates,
    episodes.readmission_chains,
    episodes.readmission_causes,
    headline.eligible_admissions,
    headline.headline_kpis,
    headline.chronic_cohort_rates,
    headline.monthly_trend,
    headline.readmission_window_sensitivity,
    hospitals.provider_scorecard,
    hospitals.transfer_flows,
    hospitals.transfer_networks,
    revisions.monthly_restatement,
    revisions.correction_impact,
    revisions.claim_completion,
    risk.member_risk_scores,
    strata.readmission_by_age_band,
    strata.continuous_coverage_rates,
    strata.readmission_rate_cube,
    strata.top_readmission_drgs,
    strata.condition_combination_rates,
    strata.time_to_readmission,
    extracts.tenant_extracts,
    extracts.member_sample,
    masking.masked_beneficiaries,
    masking.reidentification_risk,
    bootstrap.rate_bootstrap_interval,
    prediction.readmission_risk_model,
    ridge.hospital_drg_effects,
    ridge.risk_weight_calibration,
    segments.member_segments,
    standardized.risk_standardized_rates,
    submission.certified_plan_measure,
    summaries.approx_distinct_members,
    summaries.approx_stay_quantiles,
    summaries.frequent_diagnoses,
    claims.stream_claim_dedup,
    claims.stream_fct_admission,
    claims.stream_arrival_monitor,
    files.stream_file_ingest,
    readmissions.stream_readmission_alerts,
    readmissions.stream_monthly_trend,
    readmissions.stream_followup_match,
)
JOBS = {job.__name__: job for job in _BATCH_JOBS}

# For each validation job, a SQL predicate that selects the result rows needing review.
FINDINGS_FILTERS = {
    "load_rejected_lines": "true",
    "build_models": "failed_checks > 0",
    "quality_report": "NOT passed",
    "duplicate_keys": "true",
    "distribution_checks": "NOT passed",
    "rowcount_reconciliation": "NOT matches",
    "source_freshness": "freshness = 'error'",
    "reload_anomalies": "anomaly != 'none'",
    "summary_value_violations": "true",
    "orphan_admissions": "true",
    "admission_rule_violations": "true",
}

_STREAMING_JOBS = (
    files.ingest_files,
    claims.drop_repeats,
    claims.keep_stays,
    claims.monitor_arrivals,
    readmissions.raise_alerts,
    readmissions.keep_monthly_trend,
    readmissions.keep_follow_ups,
)

# Streaming jobs that can monitor a live inbox directory. Each takes a warehouse and the inbox path.
STREAMS = {stream.__name__: stream for stream in _STREAMING_JOBS}
