"""Token count statistics from an exact histogram of tokenized document lengths.

The corpus is tokenized once and aggregated to one row per distinct length. Suffix sums over the histogram give the
total token count, length quantiles, and the tokens retained under any context limit, without rescanning the text.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, expr, lit

from bounceback.functions.literals import nested_literal
from bounceback.llm.frames import (
    nest_columns,
    materialize,
    unnest_columns,
    with_exclusive_prefix_sums,
)
from bounceback.llm.texts import map_texts
from bounceback.llm.tokens import ENCODE_BATCH_BYTES, broadcast_encoder

_LENGTHS_PER_WINDOW = 4096


def count_tokens(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add or replace ``n_tokens``, the token count of the full ``text`` excluding special tokens.

    Null and empty texts have a count of 0.
    """
    encoder = broadcast_encoder(documents.sparkSession, tokenizer_path)
    lengths = map_texts(
        lambda texts: pa.array(np.diff(encoder().encode(texts)[1])),
        "long",
        ENCODE_BATCH_BYTES,
    )
    return unnest_columns(nest_columns(documents, n_tokens=lengths), "n_tokens")


def length_histogram(token_counts: DataFrame) -> DataFrame:
    """Build a histogram with one row per distinct ``n_tokens`` value, returned as ``length``.

    ``documents`` counts the documents of exactly that length. ``longer_documents`` counts those that exceed it, and
    ``longer_tokens`` sums their tokens. ``quantile`` is the fraction of documents at or below that length.
    ``truncated_tokens`` is how many of ``total_tokens`` remain if all ``total_documents`` are truncated to that length.

    Null counts are treated as 0, duplicate rows are counted separately, and empty input produces empty output.
    """
    length = coalesce(col("n_tokens").cast("long"), lit(0)).alias("length")
    bins = materialize(
        token_counts.groupBy(length).agg(count("*").alias("documents"))
    ).selectExpr(
        "*",
        "length * documents AS tokens",
        f"-(length DIV {_LENGTHS_PER_WINDOW}) AS stripe",
        "-length AS downward",
    )
    total_documents, total_tokens = (
        lit(total).cast("long")
        for total in bins.agg(F.sum("documents"), F.sum("tokens")).first()
    )
    suffix_sums = {"longer_documents": "documents", "longer_tokens": "tokens"}
    return with_exclusive_prefix_sums(
        bins, suffix_sums, by=[], order=["stripe", "downward"]
    ).select(
        "length",
        "documents",
        *suffix_sums,
        ((total_documents - col("longer_documents")) / total_documents).alias(
            "quantile"
        ),
        (total_tokens - expr("longer_tokens - length * longer_documents")).alias(
            "truncated_tokens"
        ),
        total_documents.alias("total_documents"),
        total_tokens.alias("total_tokens"),
    )


def length_quantiles(histogram: DataFrame, probabilities: Sequence[float]) -> DataFrame:
    """For each probability (``share``), return the smallest ``length`` whose ``quantile`` is at least that value."""
    exploded = histogram.withColumn(
        "share", explode(nested_literal(list(probabilities), "array<double>"))
    )
    return (
        exploded.where("quantile >= share")
        .groupBy("share")
        .agg(F.min("length").alias("length"))
    )


def truncation_losses(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Return truncation statistics per ``context_limit``: ``cut_documents``, ``lost_tokens`` and ``kept_tokens``.

    All counts are corpus-wide. A limit need not match any document's length, because the results are derived from the
    suffix sums at the next greater length.
    """
    exploded = histogram.withColumn(
        "context_limit", explode(nested_literal(list(limits), "array<long>"))
    )
    over_limit = exploded.groupBy("context_limit", "total_tokens").agg(
        expr(
            "max(if(length > context_limit, longer_documents + documents, 0)) AS cut_documents"
        ),
        expr(
            "max(if(length > context_limit, longer_tokens + length * documents, 0)) AS their_tokens"
        ),
    )
    losses = over_limit.withColumn(
        "lost_tokens", expr("their_tokens - context_limit * cut_documents")
    )
    return losses.selectExpr(
        "context_limit",
        "cut_documents",
        "lost_tokens",
        "total_tokens - lost_tokens AS kept_tokens",
    )
