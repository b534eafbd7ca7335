"""Training, persistence and scoring for the 30-day readmission risk model."""

from datetime import date
from uuid import uuid4

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, year

from bounceback.models.lookup import Models
from bounceback.models.marts import (
    MEMBER_ID,
    READMISSION_KEY,
    condition_count,
    eligible,
    link_stays,
)
from bounceback.models.staging import CONDITION_FLAGS
from bounceback.operators.joins import HotKeys, salted_join
from bounceback.plans.layout import with_prior_utilization
from bounceback.sources.scratch import stored
from bounceback.sources.warehouse import Warehouse

MODEL_METADATA_KEY = "models/readmission_risk"

_AGE_SQL = "year(index_admission_date) - year(birth_date)"

# Features are scaled to roughly unit variance because all coefficients share one penalty. Nulls are treated as zero.
_NUMERIC_FEATURES = {
    "stay_length": "log1p(greatest(index_length_of_stay, 0)) - 1.7",
    "earlier_stays": "log1p(least(prior_stays, 20))",
    "recency": "exp(-days_since_last_admission / 60)",
    "age": f"if({_AGE_SQL} BETWEEN 18 AND 110, ({_AGE_SQL} - 75) / 15, NULL)",
    "burden": "(chronic_condition_count - 2) / 2",
    "kidney_failure": "esrd_ind = 'Y'",
    "no_summary": "chronic_condition_count IS NULL",
    "no_discharge": "10 * int(index_discharge_date IS NULL)",
    **{flag: flag for flag in CONDITION_FLAGS},
}
_CATEGORICAL_FEATURES = ("index_drg_cd", "provider_id")

# The L2 penalty equals a Gaussian prior with this variance on each coefficient, so it weakens as the data grows.
_PRIOR_VARIANCE = 0.05
_NUM_HASHED_FEATURES = 1 << 15


def build_examples(
    stays_df: DataFrame, summaries_df: DataFrame, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Build a labeled example for each eligible stay, using only features available at discharge.

    Features come from the stay itself, the member's prior stays, and their summary for the year before admission.
    """
    linked_df = eligible(link_stays(stays_df, keep=["provider_id"]))
    linked_df = with_prior_utilization(
        linked_df, stays_df, on="index_admission_date", claim="index_claim_id"
    )
    summary_cols = ("birth_date", "esrd_ind", *CONDITION_FLAGS)
    yearly_df = summaries_df.groupBy(MEMBER_ID, "calendar_year").agg(
        *(F.max(name).alias(name) for name in summary_cols)
    )
    enriched_df = salted_join(
        linked_df.withColumn("calendar_year", year("index_admission_date") - 1),
        yearly_df.select("*", condition_count()),
        [MEMBER_ID, "calendar_year"],
        "left",
        hot=hot_keys,
        spread_by="index_claim_id",
    )
    numeric_exprs = (
        f"double({expression}) AS {name}"
        for name, expression in _NUMERIC_FEATURES.items()
    )
    return enriched_df.selectExpr(
        *READMISSION_KEY,
        "index_admission_date",
        "is_30d_readmit",
        *numeric_exprs,
        *_CATEGORICAL_FEATURES,
    )


def train_and_publish_model(warehouse: Warehouse, training_df: DataFrame) -> None:
    """Fit and publish a logistic regression. An empty training set clears the warehouse's published model."""
    model_dir, row_count = None, training_df.count()
    if row_count:
        hasher = FeatureHasher(
            inputCols=[*_NUMERIC_FEATURES, *_CATEGORICAL_FEATURES],
            outputCol="features",
            numFeatures=_NUM_HASHED_FEATURES,
        )
        regression = LogisticRegression(
            family="binomial",
            regParam=1 / (_PRIOR_VARIANCE * row_count),
            standardization=False,
            tol=1e-3,
        )
        labeled_df = training_df.withColumn(
            "label", col("is_30d_readmit").cast("double")
        )
        model = Pipeline(stages=[hasher, regression]).fit(labeled_df)
        model_dir = f"{MODEL_METADATA_KEY}/{uuid4().hex}"
        model.save(f"{warehouse.root}/{model_dir}")
    warehouse.publish({}, {MODEL_METADATA_KEY: model_dir})


def score(warehouse: Warehouse, examples_df: DataFrame) -> DataFrame:
    """Add a ``risk`` column using the warehouse's published model, defaulting to 0.5 if there is no model."""
    model_dir = warehouse.note(MODEL_METADATA_KEY)
    if not model_dir:
        return examples_df.withColumn("risk", lit(0.5))
    scored_df = PipelineModel.load(f"{warehouse.root}/{model_dir}").transform(
        examples_df
    )
    return scored_df.select(
        *examples_df.columns, vector_to_array("probability")[1].alias("risk")
    )


def readmission_risk_model(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    score_from: date = date(2010, 1, 1),
    retrain: bool = True,
) -> DataFrame:
    """Train and save a readmission model on stays admitted before ``score_from``, then score the remaining stays.

    Returns one row per eligible stay in the scoring period, with its ``risk`` and observed outcome. The model is a
    logistic regression on features available at discharge, so follow-up calls can be prioritized by risk. If
    ``retrain`` is false, the model already saved in the target is used.
    """
    models = Models(spark, source)
    warehouse = Warehouse(spark, target)
    if not retrain and not warehouse.note(MODEL_METADATA_KEY):
        raise LookupError(f"{warehouse.root} has no trained model")
    examples_df = stored(
        build_examples(models.stays, models.summaries, models.hot_people)
    )
    is_training = col("index_admission_date") < score_from
    if retrain:
        train_and_publish_model(warehouse, examples_df.where(is_training))
    return score(warehouse, examples_df.where(~is_training)).select(
        *READMISSION_KEY, "is_30d_readmit", "risk"
    )
