"""Patient-level risk adjustment: the odds of readmission by age band, sex and risk category.

Each stay is sparsely encoded as ``terms``, the indices of the patient's active binary features. Its log odds are the
sum of those terms' weights.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, avg, col, count, exp, expr, lit

from bounceback.functions.bands import ADULT_AGE_BANDS
from bounceback.functions.literals import nested_literal
from bounceback.measures.risk import RiskHierarchy
from bounceback.sources.scratch import stored

# Minimal regularization to keep the weights of rare or collinear terms finite.
_L2_PENALTY = 1e-3


@dataclass(frozen=True)
class PatientTerms:
    """Model terms in index order: risk categories, age bands, sex, any ``flags``, and the intercept."""

    hierarchy: RiskHierarchy
    flags: Sequence[str] = ()

    @property
    def _conditions(self) -> list[str]:
        return [
            *(f"age_band = '{band}'" for band in ADULT_AGE_BANDS),
            "sex = 'M'",
            *self.flags,
            "true",
        ]

    def __len__(self) -> int:
        return len(self.hierarchy.names) + len(self._conditions)

    def weights_of(self, weights_by_name: Mapping[str, float]) -> list[float]:
        """Convert named weights to a list in term order, defaulting missing terms to 0.

        Each name is a risk category, an age band, ``male``, a flag or ``intercept``.
        """
        names = [
            *self.hierarchy.names,
            *ADULT_AGE_BANDS,
            "male",
            *self.flags,
            "intercept",
        ]
        return [float(weights_by_name.get(name, 0)) for name in names]

    def column(self) -> Column:
        """Build the ``terms`` column from ``kept`` (risk category indices), ``age_band``, ``sex`` and the flags."""
        indexed_conditions = enumerate(self._conditions, len(self.hierarchy.names))
        terms_sql = ", ".join(
            f"if({condition}, {index}, NULL)" for index, condition in indexed_conditions
        )
        return expr(
            f"concat(coalesce(kept, array()), array_compact(array({terms_sql}))) AS terms"
        )


def fit_logistic_weights(
    stays_df: DataFrame, label_col: str, term_count: int
) -> list[float]:
    """Fit a logistic regression on a boolean label and return the term weights.

    Stays with identical terms are aggregated before fitting.
    """
    rate = avg(col(label_col).cast("double")).alias("label")
    patterns_df = stored(stays_df.groupBy("terms").agg(rate, count("*").alias("stays")))
    if patterns_df.isEmpty():
        return [0.0] * term_count
    vocabulary = [str(index) for index in range(term_count - 1)]
    encoder = CountVectorizerModel.from_vocabulary(
        vocabulary, inputCol="terms", outputCol="features"
    )
    regression = GeneralizedLinearRegression(
        family="binomial", weightCol="stays", regParam=_L2_PENALTY, tol=1e-4
    )
    model = regression.fit(
        encoder.transform(
            patterns_df.withColumn("terms", col("terms").cast("array<string>"))
        )
    )
    return [*model.coefficients.tolist(), model.intercept]


def log_odds(weights: Sequence[float]) -> Column:
    """Compute each row's log odds by summing the weights of its ``terms``."""
    weight_array = nested_literal(weights, "array<double>")
    return aggregate("terms", lit(0.0), lambda acc, index: acc + weight_array[index])


def probability(logit: Column) -> Column:
    """Convert log odds to a probability."""
    return 1 / (1 + exp(-logit))
