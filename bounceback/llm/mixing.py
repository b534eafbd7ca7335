"""Mix data sources to target weights using systematic sampling (Madow 1949).

All documents in a source have the same fractional expected copy count. The cumulative sum of these counts, shifted by
one random offset per source, assigns each document an interval, and the document is sampled once per integer in it.
Documents are sorted by size, so a source's sampled word count is within its longest document's size of the target.
"""

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from bounceback.functions.literals import nested_literal
from bounceback.llm.frames import (
    nest_columns,
    materialize,
    unnest_columns,
    with_exclusive_prefix_sums,
)
from bounceback.llm.texts import Words, map_texts
from bounceback.operators.joins import broadcast_if_small
from bounceback.session import shuffle_partitions

# Maps a source's name and zero-based rank to its weight. Sources are ranked in code point order, nulls last.
type Weights = Callable[[Column, Column], Column]

# Copy counts use fixed-point arithmetic, so adjacent intervals stay contiguous regardless of summation order.
_UNITS_PER_COPY = 10**12


def word_count() -> Column:
    """Return the number of words in ``text``, or 0 if it is null."""
    return map_texts(lambda texts: pa.array(Words(texts).counts), "long")


def cyclic_weights(weights: Sequence[float]) -> Weights:
    """Assign weights to sources round-robin, in rank order."""
    return lambda _, rank: nested_literal(list(weights), "array<double>")[
        (rank % len(weights)).cast("int")
    ]


def named_weights(weights: dict[str, float], default_weight: float = 0.0) -> Weights:
    """Look up weights by source name, using ``default_weight`` for unlisted or null sources."""
    return lambda name, _: coalesce(
        nested_literal(weights, "map<string, double>")[name], lit(default_weight)
    )


def _compute_source_weights(sized_documents: DataFrame, weights: Weights) -> DataFrame:
    sources = sized_documents.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = sources.withColumns(
        {"place": struct(isnull("source").alias("last"), "source"), "one": lit(1)}
    )
    partitioned = materialize(
        sources.repartitionByRange("place").withColumn("stripe", spark_partition_id())
    )
    ranked = with_exclusive_prefix_sums(
        partitioned, {"rank": "one"}, by=[], order=["stripe", "place"]
    )
    weight = greatest(weights(col("source"), col("rank")), lit(0.0))
    return materialize(
        ranked.select("source", "source_size", "rank", weight.alias("weight"))
    )


def _words_per_weight(sources: DataFrame, volume: float, max_copies: float) -> float:
    """Compute words per unit of weight by water-filling, redistributing any excess over each source's cap."""
    rate, cap = 0.0, col("source_size") * max_copies
    while True:
        is_capped = col("weight") * rate >= cap
        remaining_budget = F.sum("source_size") * volume - F.sum(
            when(is_capped, cap).otherwise(0)
        )
        remaining_words, uncapped_weight = sources.agg(
            remaining_budget, F.sum(when(~is_capped, col("weight")))
        ).first()
        if not uncapped_weight or remaining_words / uncapped_weight <= rate:
            return rate
        rate = remaining_words / uncapped_weight


def _sample_copy_counts(
    documents: DataFrame,
    weights: Weights,
    size: Column,
    volume: float,
    max_copies: float,
    seed: int,
) -> DataFrame:
    size = coalesce(size.cast("long"), lit(0))
    doc_hash = xxhash64("doc_id", lit(seed))
    sized_documents = materialize(
        nest_columns(
            documents, source=col("source").cast("string"), size=size, draw=doc_hash
        )
    )
    sources = _compute_source_weights(sized_documents, weights)
    rate = _words_per_weight(sources, volume, max_copies)
    plan = sources.withColumn(
        "target", least(col("weight") * rate, col("source_size") * max_copies)
    ).selectExpr(
        "source AS name",
        "rank",
        "source_size",
        "target",
        f"CAST(coalesce(try_divide(target, source_size), 0) * {_UNITS_PER_COPY} AS decimal(28, 0)) AS expected",
        f"pmod(xxhash64(source, {seed:d}), {_UNITS_PER_COPY}) AS shift",
    )
    joined = sized_documents.join(
        broadcast_if_small(plan), col("source").eqNullSafe(col("name"))
    )
    bucketed = joined.withColumn(
        "stripe", pmod("draw", lit(shuffle_partitions(documents.sparkSession)))
    )
    cumulative = with_exclusive_prefix_sums(
        bucketed, {"before": "expected"}, by=["rank"], order=["size", "stripe", "draw"]
    )
    copies_expr = f"(shift + before + expected) DIV {_UNITS_PER_COPY} - (shift + before) DIV {_UNITS_PER_COPY}"
    return cumulative.withColumn("copies", expr(copies_expr).cast("int"))


def plan_mix(
    documents: DataFrame,
    weights: Weights,
    *,
    size: Column,
    volume: float = 1.0,
    max_copies: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """Add the number of ``copies`` to sample for each row, along with its source's ``source_size`` and ``target``.

    A budget of ``volume`` times the total size is allocated to sources by weight. Each target is capped at
    ``max_copies`` times its source's size and the excess is redistributed to the other sources, so no document is
    sampled more than ``ceil(max_copies)`` times.

    A null source forms its own group. Null sizes and null or negative weights are treated as 0. Sources of size 0 are
    not sampled. Documents of equal size are ordered by a hash of ``doc_id``, so results are deterministic. Duplicate
    rows are counted separately, empty input produces empty output, and existing output columns are replaced.
    """
    return unnest_columns(
        _sample_copy_counts(documents, weights, size, volume, max_copies, seed),
        "source_size",
        "target",
        "copies",
    )


def mix_documents(
    documents: DataFrame,
    weights: Weights,
    *,
    size: Column,
    volume: float = 1.0,
    max_copies: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """Return each input row unchanged, repeated by the copy count that ``plan_mix`` assigns to it."""
    sampled = _sample_copy_counts(documents, weights, size, volume, max_copies, seed)
    return unnest_columns(
        sampled.select("row", explode(array_repeat(lit(True), "copies")))
    )
