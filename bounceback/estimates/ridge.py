"""Two ridge regressions, solved exactly. Spark aggregates the examples; only coefficients are held on the driver."""

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    approx_count_distinct,
    array_append,
    col,
    collect_list,
    count,
    explode,
    expr,
    inline,
    lit,
    struct,
)

from bounceback.functions.literals import literal_table, nested_literal
from bounceback.functions.rates import stay_counts, sum_counts
from bounceback.measures.risk import (
    RiskHierarchy,
    load_risk_hierarchy,
    get_yearly_categories,
)
from bounceback.models.lookup import Models
from bounceback.models.marts import eligible, link_stays
from bounceback.operators.joins import broadcast_if_small, collect_bounded
from bounceback.sources.scratch import stored

# Absolute tolerance for the effects, which are measured in readmissions per stay.
_TOLERANCE = 1e-11
_MAX_ITERATIONS = 500


def _conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray],
    rhs: np.ndarray,
    diagonal: np.ndarray,
    max_residual: float,
) -> np.ndarray:
    """Solve a positive definite system from its matrix-vector product, preconditioned by an approximate diagonal."""
    solution, residual = np.zeros_like(rhs), rhs
    direction = residual / diagonal
    for _ in range(_MAX_ITERATIONS):
        if np.linalg.norm(residual) <= max_residual:
            return solution
        product = matvec(direction)
        residual_dot = residual @ (residual / diagonal)
        step = residual_dot / (direction @ product)
        solution = solution + step * direction
        residual = residual - step * product
        direction = (
            residual / diagonal
            + residual @ (residual / diagonal) / residual_dot * direction
        )
    raise ArithmeticError(f"no convergence in {_MAX_ITERATIONS} steps")


def fit_two_way_effects(stays_df: DataFrame, penalty: float) -> DataFrame:
    """Fit additive, regularized hospital and DRG effects on readmission, reported as rates around the overall mean.

    Given one factor's effects, each effect of the other has a closed form over its own cells. Substituting it leaves a
    system with one unknown per level of the lower-cardinality factor, which conjugate gradient solves in about ten
    passes over the other factor's rows. Alternating updates would need more passes as the number of stays grows.
    """
    spark = stays_df.sparkSession
    count_cols = ("admissions", "readmissions")
    linked_df = eligible(link_stays(stays_df, keep=["provider_id"]))
    non_null_df = linked_df.selectExpr(
        "provider_id AS provider", "index_drg_cd AS drg", "is_30d_readmit"
    ).dropna()
    cells_df = stored(non_null_df.groupBy("provider", "drg").agg(*stay_counts()))
    cardinalities = cells_df.agg(
        *(approx_count_distinct(factor).alias(factor) for factor in ("drg", "provider"))
    ).first()
    small_factor, large_factor = sorted(
        cardinalities.asDict(), key=lambda factor: cardinalities[factor]
    )
    groups = sorted(
        cells_df.groupBy(small_factor).agg(*sum_counts(*count_cols)).collect()
    )
    admissions, readmissions = (
        np.array([group[name] for group in groups], float) for name in count_cols
    )
    mean_rate = float(readmissions.sum() / max(admissions.sum(), 1))

    index_rows = (
        {small_factor: group[small_factor], "number": index}
        for index, group in enumerate(groups)
    )
    large_factor_df = stored(
        cells_df.join(
            broadcast_if_small(
                literal_table(spark, index_rows, f"{small_factor} string, number int")
            ),
            small_factor,
        )
        .groupBy(large_factor)
        .agg(
            *sum_counts(*count_cols),
            collect_list(struct("number", "admissions")).alias("mix"),
        )
    )
    excess_readmissions = col("readmissions") - mean_rate * col("admissions")

    def regularized_mean(total: Column) -> Column:
        return total / (col("admissions") + penalty)

    def weighted_effect_sum(effects: np.ndarray) -> Column:
        effect_array = nested_literal(effects.tolist(), "array<double>")
        return aggregate(
            "mix",
            lit(0.0),
            lambda acc, cell: acc + cell["admissions"] * effect_array[cell["number"]],
        )

    def sum_by_group(large_factor_effect: Column) -> np.ndarray:
        exploded_df = large_factor_df.withColumn("effect", large_factor_effect).select(
            "effect", inline("mix")
        )
        totals = (
            exploded_df.groupBy("number")
            .agg(expr("sum(admissions * effect) AS total"))
            .collect()
        )
        return np.array([row.total for row in sorted(totals)])

    group_effects = _conjugate_gradient(
        lambda effects: (admissions + penalty) * effects
        - sum_by_group(regularized_mean(weighted_effect_sum(effects))),
        readmissions
        - mean_rate * admissions
        - sum_by_group(regularized_mean(excess_readmissions)),
        diagonal=admissions + penalty,
        max_residual=_TOLERANCE * penalty,
    )

    group_rows = (
        {
            **group.asDict(),
            "factor": small_factor,
            "factor_value": group[small_factor],
            "adjusted_rate_pct": rate,
        }
        for group, rate in zip(
            groups, (100 * (mean_rate + group_effects)).tolist(), strict=True
        )
    )
    schema = "factor string, factor_value string, admissions bigint, readmissions bigint, adjusted_rate_pct double"
    large_factor_rate = 100 * (
        mean_rate
        + regularized_mean(excess_readmissions - weighted_effect_sum(group_effects))
    )
    return literal_table(spark, group_rows, schema).union(
        large_factor_df.select(
            lit(large_factor), large_factor, *count_cols, large_factor_rate
        )
    )


def fit_risk_weights(
    claims_df: DataFrame, hierarchy: RiskHierarchy, penalty: float
) -> DataFrame:
    """Fit a ridge regression of log payments per member-year on risk categories, with an unpenalized intercept.

    Examples are grouped by category set, then aggregated into the normal equations, which have one row and column per
    category.
    """
    intercept_idx = len(hierarchy.names)
    patterns_df = (
        get_yearly_categories(claims_df, hierarchy)
        .groupBy(array_append("kept", intercept_idx).alias("terms"))
        .agg(
            count("*").alias("examples"),
            expr("sum(log1p(greatest(double(paid), 0))) AS target"),
        )
    )
    entries_df = (
        patterns_df.withColumn("row", explode("terms"))
        .withColumn("column", explode("terms"))
        .groupBy("row", "column")
        .agg(*sum_counts("examples", "target"))
    )
    gram_matrix, target_sums = np.zeros((2, intercept_idx + 1, intercept_idx + 1))
    for row, column, example_count, target_sum in collect_bounded(
        entries_df, gram_matrix.size, "pairs of categories"
    ):
        gram_matrix[row, column], target_sums[row, column] = example_count, target_sum

    terms = np.flatnonzero(gram_matrix.diagonal())
    penalty_matrix = np.diag(np.where(terms == intercept_idx, 0.0, penalty))
    coefficients = np.linalg.solve(
        gram_matrix[np.ix_(terms, terms)] + penalty_matrix,
        target_sums.diagonal()[terms],
    )
    names = [*hierarchy.names, None]
    rows = (
        {
            "category": names[term],
            "member_years": int(gram_matrix[term, term]),
            "coefficient": coefficient,
        }
        for term, coefficient in zip(terms, coefficients.tolist(), strict=True)
    )
    return literal_table(
        claims_df.sparkSession,
        rows,
        "category string, member_years bigint, coefficient double",
    )


def hospital_drg_effects(
    spark: SparkSession, source: str, penalty: float = 50.0
) -> DataFrame:
    """Separate hospital effects from DRG effects to produce adjusted rates that are stable for small hospitals.

    Returns one row per hospital and per DRG: the overall rate plus its ridge regression effect. Each effect is shrunk
    towards zero as if it had ``penalty`` additional stays at the average rate.
    """
    return fit_two_way_effects(Models(spark, source).stays, penalty)


def risk_weight_calibration(
    spark: SparkSession, source: str, penalty: float = 10.0
) -> DataFrame:
    """Recalibrate the risk category weights against the hospital payments in the source data.

    Returns one row per observed category, with its ridge coefficient for log payments per member-year. The null
    category is the intercept. Use these to validate weights published for another population.
    """
    models = Models(spark, source)
    return fit_risk_weights(models.claims, load_risk_hierarchy(models), penalty)
