"""Logistic regression with a random intercept per group, which Spark ML doesn't support.

The model is fitted by penalized quasi-likelihood (Schall, "Estimation in Generalized Linear Models with Random
Effects", 1991). Each Newton step is one Spark pass that sums derivatives over the examples, and convergence takes about
six steps regardless of data size. Per-group values stay in a DataFrame; only term-by-term matrices are collected.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    element_at,
    lit,
    sort_array,
    struct,
    transform,
)

from bounceback.functions.literals import nested_literal
from bounceback.operators.joins import is_broadcastable
from bounceback.sources.scratch import stored

# Weak prior variances on the log-odds scale: one for each weight, and one for the groups, weighted as one extra group.
WEIGHT_VARIANCE, USUAL_GROUP_VARIANCE = 25.0, 0.04

# Maximum step size and stopping tolerance, in log odds. Convergence is quadratic, so the final error is far smaller
# than the last step.
_LONGEST_STEP, _LAST_STEP = 2.0, 0.01
_MAX_STEPS, _VARIANCE_UPDATES = 50, 20


@dataclass(frozen=True)
class MixedModelFit:
    """Fixed-effect ``weights``, each ``group``'s ``effect`` and posterior ``variance``, and between-group variance."""

    weights: np.ndarray
    effects: DataFrame
    group_variance: float


def _compute_derivatives(
    examples_df: DataFrame, weights: np.ndarray
) -> tuple[np.ndarray, DataFrame]:
    """Compute the Fisher information and gradient, as a matrix row per term and a ``sums`` array per group.

    Each holds the cross-information with every term, followed by the gradient.
    """
    term_count = len(weights)

    def sum_derivatives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            design = np.zeros((batch.num_rows, term_count))
            design[
                pc.list_parent_indices(batch["terms"]).to_numpy(),
                batch["terms"].flatten().to_numpy(),
            ] = 1
            prob = 1 / (1 + np.exp(-design @ weights - batch["effect"].to_numpy()))
            residual = batch["outcome"].to_numpy(zero_copy_only=False) - prob
            derivatives = np.column_stack(
                [design * (prob * (1 - prob))[:, None], residual]
            )
            group_ids = batch["group"].dictionary_encode().indices.to_numpy()
            order = np.argsort(group_ids)
            offsets = np.unique(group_ids[order], return_index=True)[1]
            group_partials = order[offsets].repeat(term_count + 1), np.add.reduceat(
                derivatives[order], offsets
            )
            term_partials = pa.nulls(term_count * (term_count + 1), pa.int64()), (
                design.T @ derivatives
            ).reshape(1, -1)
            for indices, sums in (group_partials, term_partials):
                entries = (
                    batch.select(["group", "effect"])
                    .take(indices)
                    .append_column("value", pa.array(sums.ravel()))
                )
                yield entries.append_column(
                    "place", pa.array(np.indices(sums.shape)[1].ravel())
                )

    partials_df = examples_df.mapInArrow(
        sum_derivatives, "group string, effect double, value double, place long"
    )
    totals_df = partials_df.groupBy("group", "effect", "place").agg(
        F.sum("value").alias("value")
    )
    ordered_sums = sort_array(collect_list(struct("place", "value")))["value"].alias(
        "sums"
    )
    sums_df = stored(totals_df.groupBy("group", "effect").agg(ordered_sums))
    term_row = sums_df.where("group IS NULL").first()
    return np.reshape(
        term_row.sums if term_row else [0.0] * term_count * (term_count + 1),
        (term_count, -1),
    ), sums_df.dropna(subset="group")


def _compute_group_moments(
    groups_df: DataFrame, term_count: int, group_variance: float
) -> np.ndarray:
    """Sum ``outer(z, z) / precision ** power`` over all groups, for powers 0, 1 and 2.

    A group's ``z`` concatenates its cross-information, its gradient extrapolated to a zero effect, its effect, and 1.
    """
    shape = (3, term_count + 3, term_count + 3)

    def sum_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            effects = batch["effect"].to_numpy()
            sums = batch["sums"].flatten().to_numpy().reshape(len(batch), -1)
            z = np.column_stack(
                [
                    sums[:, :-1],
                    sums[:, -1] + sums[:, -2] * effects,
                    effects,
                    np.ones(len(batch)),
                ]
            )
            moments = np.ravel(
                [
                    z.T / (sums[:, -2] + 1 / group_variance) ** power @ z
                    for power in range(3)
                ]
            )
            yield pa.record_batch({"place": np.arange(moments.size), "value": moments})

    totals = (
        groups_df.mapInArrow(sum_moments, "place long, value double")
        .groupBy("place")
        .sum("value")
        .toArrow()
    )
    result = np.zeros(shape)
    result.flat[totals[0].to_numpy()] = totals[1].to_numpy()
    return result


def _newton_step(
    term_derivatives: np.ndarray,
    groups_df: DataFrame,
    weights: np.ndarray,
    group_variance: float,
) -> tuple[np.ndarray, np.ndarray, float]:
    """Return the Newton step and covariance for the weights, and the updated between-group variance.

    Each example belongs to exactly one group, so the random effects can be eliminated with a Schur complement.
    """
    moment0, moment1, moment2 = _compute_group_moments(
        groups_df, len(weights), group_variance
    )
    terms = slice(len(weights))
    gradient_idx = -3
    effect_idx = -2
    constant_idx = -1
    covariance = np.linalg.inv(
        term_derivatives[:, :-1]
        + np.eye(len(weights)) / WEIGHT_VARIANCE
        - moment1[terms, terms]
    )
    step = covariance @ (
        term_derivatives[:, -1]
        - weights / WEIGHT_VARIANCE
        - moment1[terms, gradient_idx]
        + moment0[terms, effect_idx]
    )
    effect_coefs = np.append(-step, [1, 0, 0])
    variance_sum = (
        moment1[constant_idx, constant_idx] + (covariance * moment2[terms, terms]).sum()
    )
    effective_dof = moment0[constant_idx, constant_idx] - variance_sum / group_variance
    return (
        step,
        covariance,
        (effect_coefs @ moment2 @ effect_coefs + USUAL_GROUP_VARIANCE)
        / (effective_dof + 1),
    )


def _dot_shared_information(factors: Column) -> Column:
    """Compute the dot product of a group's cross-information vector and ``factors``."""
    products = transform(factors, lambda factor, index: factor * col("sums")[index])
    return aggregate(products, lit(0.0), lambda acc, product: acc + product)


def _update_group_effects(
    groups_df: DataFrame,
    step: np.ndarray,
    covariance: np.ndarray,
    group_variance: float,
) -> DataFrame:
    """Add each group's effect update (``change``) for the given weight step, and its posterior ``variance``."""
    information = element_at("sums", -2)
    gradient = element_at("sums", -1)
    precision = information + 1 / group_variance
    step_correction = _dot_shared_information(
        nested_literal(step.tolist(), "array<double>")
    )
    weight_uncertainty = _dot_shared_information(
        transform(
            nested_literal(covariance.tolist(), "array<array<double>>"),
            _dot_shared_information,
        )
    )
    effect_step = (
        gradient - col("effect") / group_variance - step_correction
    ) / precision
    return groups_df.withColumns(
        {
            "change": effect_step,
            "variance": (1 + weight_uncertainty / precision) / precision,
        }
    )


def fit_random_intercepts(examples_df: DataFrame, term_count: int) -> MixedModelFit:
    """Fit the model to materialized examples with a boolean ``outcome``, a non-null ``group`` and ``terms``.

    ``terms`` holds the active term indices. The last term is the intercept and must be active in every example.
    """
    examples_df = examples_df.select("group", "terms", "outcome")
    can_broadcast = is_broadcastable(examples_df.select("group").distinct())
    weights = np.zeros(term_count)
    next_variance = USUAL_GROUP_VARIANCE
    current_df = examples_df.withColumn("effect", lit(0.0))
    for _ in range(_MAX_STEPS):
        term_derivatives, groups_df = _compute_derivatives(current_df, weights)
        for _ in range(_VARIANCE_UPDATES):
            group_variance = float(next_variance)
            step, covariance, next_variance = _newton_step(
                term_derivatives, groups_df, weights, group_variance
            )
            if abs(next_variance / group_variance - 1) < _LAST_STEP:
                break
        groups_df = _update_group_effects(groups_df, step, covariance, group_variance)
        step_norm = float(
            max(
                np.abs(step).max(),
                groups_df.agg(F.max(F.abs("change"))).first()[0] or 0,
            )
        )
        damping = _LONGEST_STEP / max(step_norm, _LONGEST_STEP)
        weights = weights + damping * step
        effects_df = groups_df.withColumn(
            "effect", col("effect") + damping * col("change")
        )
        if step_norm < _LAST_STEP:
            return MixedModelFit(
                weights,
                effects_df.select("group", "effect", "variance"),
                group_variance,
            )
        effects_df = effects_df.select("group", "effect")
        current_df = examples_df.join(
            broadcast(effects_df) if can_broadcast else effects_df, "group"
        )
    raise ArithmeticError(f"the fit didn't settle in {_MAX_STEPS} steps")
