"""Risk-standardized hospital readmission rates, from a logistic model with a random intercept per hospital.

A hospital's rate is the overall rate times the ratio of predicted readmissions (its case mix with its own intercept) to
expected readmissions (its case mix with the average intercept). See Normand and Shahian, "Statistical and Clinical
Aspects of Hospital Outcomes Profiling" (2007). Rates for small hospitals shrink towards the mean, with wide intervals.
"""

from statistics import NormalDist

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, sqrt, when

from bounceback.estimates.case_mix import PatientTerms, log_odds, probability
from bounceback.estimates.mixed import fit_random_intercepts
from bounceback.functions.bands import age_band
from bounceback.functions.dates import age_in_years
from bounceback.functions.rates import percent, stay_counts
from bounceback.measures.risk import load_risk_hierarchy, get_stay_categories
from bounceback.models.lookup import Models
from bounceback.models.marts import MEMBER_ID, STAY_KEY, eligible, link_stays
from bounceback.models.staging import CONDITION_FLAGS
from bounceback.operators.joins import broadcast_if_small, salted_join
from bounceback.sources.scratch import stored


def build_stay_features(models: Models, terms: PatientTerms) -> DataFrame:
    """Build the ``terms`` features for eligible stays with a known hospital.

    Risk categories use only the stay's own diagnoses. Using the whole year's would leak the readmission label.
    """
    stays_df = models.stays.join(
        get_stay_categories(models.claims, terms.hierarchy), list(STAY_KEY), "left"
    )
    linked_df = eligible(link_stays(stays_df, keep=["provider_id", "kept"])).where(
        "provider_id IS NOT NULL"
    )
    return (
        salted_join(
            linked_df,
            models.members,
            [MEMBER_ID],
            "left",
            hot=models.hot_people,
            spread_by="index_claim_id",
        )
        .withColumn("age", age_in_years("birth_date", "index_admission_date"))
        .withColumn("age_band", age_band("age"))
        .select("provider_id", "is_30d_readmit", terms.column())
    )


def compute_standardized_rates(
    stays_df: DataFrame, term_count: int, confidence: float
) -> DataFrame:
    """Compute each hospital's observed rate, standardized rate and interval, and comparison with the overall rate."""
    overall_rate = (
        stays_df.selectExpr("100 * avg(int(is_30d_readmit))").first()[0] or 0.0
    )
    examples_df = stays_df.withColumnsRenamed(
        {"provider_id": "group", "is_30d_readmit": "outcome"}
    )
    margin = sqrt("variance") * NormalDist().inv_cdf((1 + confidence) / 2)
    fit = fit_random_intercepts(examples_df, term_count)
    effects_df = fit.effects.select(
        col("group").alias("provider_id"), "effect", margin.alias("margin")
    )

    def predict_readmissions(effect_sql: str) -> Column:
        return F.sum(probability(expr(f"log_odds + {effect_sql}")))

    effect_exprs = {
        "standardized_rate_pct": "effect",
        "lower_pct": "effect - margin",
        "upper_pct": "effect + margin",
    }
    comparison = when(col("upper_pct") < overall_rate, "better").when(
        col("lower_pct") > overall_rate, "worse"
    )
    return (
        stays_df.withColumn("log_odds", log_odds(fit.weights.tolist()))
        .join(broadcast_if_small(effects_df), "provider_id")
        .groupBy("provider_id")
        .agg(
            *stay_counts(),
            percent(count_if("is_30d_readmit"), count("*")).alias("observed_rate_pct"),
            predict_readmissions("0").alias("expected_readmissions"),
            predict_readmissions("effect").alias("predicted_readmissions"),
            *(
                (
                    predict_readmissions(effect_sql)
                    / predict_readmissions("0")
                    * overall_rate
                ).alias(name)
                for name, effect_sql in effect_exprs.items()
            ),
        )
        .withColumn("comparison", comparison.otherwise("no_different"))
    )


def risk_standardized_rates(
    spark: SparkSession, source: str, confidence: float = 0.95
) -> DataFrame:
    """Compute each hospital's risk-standardized readmission rate with an interval estimate.

    This is the rate the hospital would have with an average case mix, adjusting for age, sex, chronic conditions and
    risk categories. ``comparison`` is ``better`` or ``worse`` only if the interval excludes the overall rate.
    """
    models = Models(spark, source)
    terms = PatientTerms(load_risk_hierarchy(models), CONDITION_FLAGS)
    return compute_standardized_rates(
        stored(build_stay_features(models, terms)), len(terms), confidence
    )
