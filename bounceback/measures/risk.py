"""Diagnosis-based risk scores using weighted, hierarchical categories where severe ones supersede milder ones."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    array_join,
    array_position,
    col,
    collect_set,
    explode,
    expr,
    flatten,
    lit,
    posexplode,
    size,
    sort_array,
    transform,
    year,
)

from bounceback.functions.literals import nested_literal
from bounceback.measures.codes import get_diagnosis_categories
from bounceback.models.lookup import Models
from bounceback.models.marts import MEMBER_ID, STAY_KEY
from bounceback.models.staging import DIAGNOSIS_COLUMNS
from bounceback.operators.joins import broadcast_if_small

_SCORE_TYPE = "decimal(12,3)"


def _get_ancestors(category: str, parents: Mapping[str, str | None]) -> set[str]:
    """Return the category's ancestors in the hierarchy, stopping if a cycle is detected."""
    visited = {category}
    parent = parents[category]
    while parent in parents and parent not in visited:
        visited.add(parent)
        parent = parents[parent]
    return visited - {category}


@dataclass(frozen=True)
class RiskHierarchy:
    """Risk categories, indexed from 0 in name order, and the diagnosis codes that map to them."""

    names: Sequence[str]
    weights: Sequence[Decimal]
    outranks: Sequence[Sequence[int]]
    codes: DataFrame

    @classmethod
    def load(cls, risk_categories: DataFrame, code_lists: DataFrame) -> "RiskHierarchy":
        """Load the hierarchy, ignoring codes that map to unknown categories.

        The categories are safe to collect to the driver because the list is fixed and does not grow with claim volume.
        """
        rows = sorted(risk_categories.collect(), key=lambda row: row.category)
        names = [row.category for row in rows]
        parents = {row.category: row.outranked_by for row in rows}
        ancestor_sets = [_get_ancestors(name, parents) for name in names]
        outranks = [
            [
                index
                for index, ancestors in enumerate(ancestor_sets)
                if name in ancestors
            ]
            for name in names
        ]
        category_index = (
            array_position(
                nested_literal(names, "array<string>"), col("category")
            ).cast("int")
            - 1
        )
        mapped_codes = get_diagnosis_categories(code_lists, "risk").where(
            category_index >= 0
        )
        codes = mapped_codes.groupBy("code").agg(
            sort_array(collect_set(category_index)).alias("numbers")
        )
        return cls(
            names, [row.weight for row in rows], outranks, broadcast_if_small(codes)
        )

    def kept(self, indices: Column) -> Column:
        """Return the sorted category indices that are not superseded by another category in the array."""
        outranks = nested_literal(self.outranks, "array<array<int>>")
        return sort_array(
            array_except(
                indices, flatten(transform(indices, lambda index: outranks[index]))
            )
        )

    def score(self, indices: Column) -> Column:
        """Sum the weights for an array of category indices using exact decimal arithmetic."""
        weights = nested_literal(self.weights, f"array<{_SCORE_TYPE}>")
        return aggregate(
            indices,
            lit(0).cast(_SCORE_TYPE),
            lambda acc, index: (acc + weights[index]).cast(_SCORE_TYPE),
        )

    def listed(self, indices: Column) -> Column:
        """Format an array of category indices as a comma-separated string of names."""
        names = nested_literal(self.names, "array<string>")
        return array_join(transform(indices, lambda index: names[index]), ",")


def get_stay_categories(claims: DataFrame, hierarchy: RiskHierarchy) -> DataFrame:
    """Return each stay's category indices after applying the hierarchy (``kept``), omitting stays with none."""
    return (
        claims.where("admission_date IS NOT NULL")
        .select(*STAY_KEY, explode(array(*DIAGNOSIS_COLUMNS)).alias("code"))
        .join(hierarchy.codes, "code")
        .groupBy(*STAY_KEY)
        .agg(collect_set("numbers").alias("found"))
        .select(*STAY_KEY, hierarchy.kept(flatten("found")).alias("kept"))
    )


def get_yearly_categories(claims: DataFrame, hierarchy: RiskHierarchy) -> DataFrame:
    """Return retained category indices (``kept``) and total payments (``paid``) per member and admission year."""
    exploded_diagnoses = posexplode(array(*DIAGNOSIS_COLUMNS)).alias("slot", "code")
    total_paid = expr("sum(claim_payment_amount) FILTER (WHERE slot = 0) AS paid")
    return (
        claims.where("admission_date IS NOT NULL")
        .withColumn("calendar_year", year("admission_date"))
        .select(MEMBER_ID, "calendar_year", "claim_payment_amount", exploded_diagnoses)
        .join(hierarchy.codes, "code", "left")
        .where("slot = 0 OR numbers IS NOT NULL")
        .groupBy(MEMBER_ID, "calendar_year")
        .agg(collect_set("numbers").alias("found"), total_paid)
        .select(
            MEMBER_ID,
            "calendar_year",
            hierarchy.kept(flatten("found")).alias("kept"),
            "paid",
        )
    )


def risk_scores(claims: DataFrame, hierarchy: RiskHierarchy) -> DataFrame:
    """Return the retained risk categories and the sum of their weights per member and admission year."""
    category_indices = col("kept")
    return get_yearly_categories(claims, hierarchy).select(
        MEMBER_ID,
        "calendar_year",
        hierarchy.listed(category_indices).alias("categories"),
        size(category_indices).alias("category_count"),
        hierarchy.score(category_indices).alias("risk_score"),
    )


def load_risk_hierarchy(models: Models) -> RiskHierarchy:
    """Load the risk hierarchy from the ``risk_categories`` and ``code_lists`` source tables."""
    return RiskHierarchy.load(
        models.tables["risk_categories"], models.tables["code_lists"]
    )


def member_risk_scores(spark: SparkSession, source: str) -> DataFrame:
    """Compute each member's annual risk score from inpatient claim diagnoses.

    Returns one row per member and admission year. ``code_lists`` maps diagnoses to categories. Each category adds its
    weight from ``risk_categories`` once, unless a more severe category in the same hierarchy is also present.
    """
    models = Models(spark, source)
    return risk_scores(models.claims, load_risk_hierarchy(models))
