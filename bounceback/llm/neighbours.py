"""Maximum inner product search with one-bit quantization, based on Gao and Long, "RaBitQ" (2024).

Each vector's residual from the mean is randomly rotated and quantized to one sign bit per dimension, plus three scalars
that make the inner product estimate unbiased and bound its error. Search scans the codes and computes exact products
only for candidates whose upper bound could reach a query's top k. Queries and codes are cogrouped in fixed-size tiles.
"""

from collections.abc import Iterator
from math import ceil, sqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    exists,
    explode,
    expr,
    forall,
    isnotnull,
    posexplode,
    row_number,
)

from bounceback.llm.arrays import to_binary_array
from bounceback.llm.frames import materialize
from bounceback.llm.parcels import cogroup_per_bucket
from bounceback.llm.texts import Texts
from bounceback.session import shuffle_partitions

# Vector components on each side of a tile, and the number of vectors per side that a task compares at a time.
_TILE_COMPONENTS = 1 << 22
_VECTORS_PER_BATCH = 512
_COMPONENTS_PER_BATCH = 1 << 17


class QuantizedIndex(NamedTuple):
    """A vector index: the ``entries`` with their codes, the entry count, the centroid and the rotation seed."""

    entries: DataFrame
    size: int
    centre: np.ndarray
    seed: int


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    vectors = vectors.selectExpr("CAST(vec_id AS long) AS vec_id", "embedding")
    is_finite = forall(
        "embedding", lambda value: value.isNotNull() & (F.abs(value) < float("inf"))
    )
    return vectors.where(
        isnotnull("vec_id") & is_finite & exists("embedding", lambda value: value != 0)
    )


def _to_matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert vectors to rows of a float64 matrix, zero-padded or truncated to ``width``."""
    column = pc.list_slice(column, 0, width)
    matrix = np.zeros((len(column), width))
    matrix[np.arange(width) < pc.list_value_length(column).to_numpy()[:, None]] = (
        pc.list_flatten(column).to_numpy()
    )
    return matrix


def _random_rotation(dimensions: int, seed: int) -> np.ndarray:
    """Sample a uniformly random orthogonal transform whose output dimension is rounded up to a multiple of 64."""
    q, r = np.linalg.qr(
        np.random.default_rng(seed).normal(
            size=(64 * ceil(dimensions / 64), dimensions)
        )
    )
    return (q * np.sign(np.diag(r))).T


def _quantize(
    vectors: np.ndarray, centroid: np.ndarray, rotation: np.ndarray
) -> dict[str, np.ndarray | pa.Array]:
    """Quantize residuals to sign-bit codes, with the estimator's ``scale`` and standard ``error`` for a unit query."""
    residuals = vectors - centroid
    rotated = residuals @ rotation
    num_bits = rotated.shape[1]
    squared_norms = np.square(rotated).sum(axis=1)
    scale = squared_norms / np.maximum(
        np.abs(rotated).sum(axis=1), np.finfo(float).tiny
    )
    return {
        "code": to_binary_array(
            np.packbits(rotated > 0, axis=1), np.arange(len(vectors) + 1)
        ),
        "scale": scale,
        "error": np.sqrt(
            np.maximum(num_bits * scale**2 - squared_norms, 0) / (num_bits - 1)
        ),
        "along_centre": residuals @ centroid,
    }


def build_index(vectors: DataFrame, seed: int = 0) -> QuantizedIndex:
    """Build a quantized index from the ``vec_id`` and ``embedding`` columns.

    Rows with a null id are dropped, as are vectors that are null, all zero, or contain a null or non-finite component.
    Shorter vectors are treated as zero-padded. Other columns are ignored.
    """
    valid_vectors = _filter_valid_vectors(vectors)
    components = valid_vectors.select(posexplode("embedding")).groupBy("pos")
    dimension_stats = sorted(
        components.agg(F.sum(col("col").cast("double")), count("*")).collect()
    ) or [(0, 0.0, 0)]
    num_vectors = dimension_stats[0][2]
    centroid = np.array([total for _, total, _ in dimension_stats]) / max(
        num_vectors, 1
    )

    def quantize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rotation = _random_rotation(len(centroid), seed)
        for batch in batches:
            for start in range(0, len(batch), _VECTORS_PER_BATCH):
                rows = batch.slice(start, _VECTORS_PER_BATCH)
                codes = _quantize(
                    _to_matrix(rows["embedding"], len(centroid)), centroid, rotation
                )
                yield pa.record_batch(
                    {"vec_id": rows["vec_id"], "embedding": rows["embedding"], **codes}
                )

    embedding_type = valid_vectors.schema["embedding"].dataType.simpleString()
    schema = f"vec_id long, embedding {embedding_type}, code binary, scale double, error double, along_centre double"
    return QuantizedIndex(
        materialize(valid_vectors.mapInArrow(quantize_batches, schema)),
        num_vectors,
        centroid,
        seed,
    )


class _TopK:
    """Running top ``k`` exact scores and their vector ids for each query, sorted by descending score."""

    def __init__(self, num_queries: int, k: int):
        self.scores = np.full((num_queries, k), -np.inf)
        self.ids = np.zeros((num_queries, k), np.int64)

    def offer(
        self, query_indices: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        num_queries, k = self.scores.shape
        is_candidate = scores >= self.scores[query_indices, -1]
        query_indices = np.concatenate(
            [np.repeat(np.arange(num_queries), k), query_indices[is_candidate]]
        )
        ids = np.append(self.ids, ids[is_candidate])
        scores = np.append(self.scores, scores[is_candidate])
        order = np.lexsort((ids, -scores, query_indices))
        top_indices = order[
            np.searchsorted(query_indices[order], np.arange(num_queries))[:, None]
            + np.arange(k)
        ]
        self.ids, self.scores = ids[top_indices], scores[top_indices]


def _inner_products(
    left: np.ndarray, right: np.ndarray, left_rows: np.ndarray, right_rows: np.ndarray
) -> np.ndarray:
    """Compute inner products row by row, so identical vectors get identical scores regardless of position."""
    num_batches = len(left_rows) * left.shape[1] // _COMPONENTS_PER_BATCH + 1
    batches = zip(
        np.array_split(left_rows, num_batches),
        np.array_split(right_rows, num_batches),
        strict=True,
    )
    return np.concatenate(
        [
            (left[left_batch] * right[right_batch]).sum(axis=1)
            for left_batch, right_batch in batches
        ]
    )


def _scan_index(
    entries: pa.Table,
    queries: pa.Table,
    centroid: np.ndarray,
    rotation: np.ndarray,
    k: int,
    confidence: float,
) -> pa.Table:
    query_ids = queries["vec_id"].to_numpy()
    query_vectors = _to_matrix(queries["embedding"], len(centroid))
    rotated = (query_vectors - centroid) @ rotation
    margins = confidence * np.linalg.norm(rotated, axis=1)
    centroid_scores = query_vectors @ centroid
    top_k = _TopK(len(queries), k)
    for start in range(0, len(entries), _VECTORS_PER_BATCH):
        batch = entries.slice(start, _VECTORS_PER_BATCH)
        ids, scale, error, correction = (
            batch[name].to_numpy()
            for name in ("vec_id", "scale", "error", "along_centre")
        )
        signs = (
            np.unpackbits(Texts.of(batch["code"]).data).reshape(len(batch), -1) * 2.0
            - 1
        )
        estimates = rotated @ signs.T * scale + correction + centroid_scores[:, None]
        is_pruned = estimates + np.outer(margins, error) < top_k.scores[:, -1:]
        query_indices, entry_indices = np.nonzero(
            ~is_pruned & (query_ids[:, None] != ids)
        )
        top_k.offer(
            query_indices,
            ids[entry_indices],
            _inner_products(
                query_vectors,
                _to_matrix(batch["embedding"], len(centroid)),
                query_indices,
                entry_indices,
            ),
        )
    has_match = top_k.scores > -np.inf
    columns = {
        "query_id": query_ids[np.nonzero(has_match)[0]],
        "vec_id": top_k.ids[has_match],
        "score": top_k.scores[has_match],
    }
    return pa.table(columns)


def search_index(
    index: QuantizedIndex, queries: DataFrame, k: int, confidence: float = 1.9
) -> DataFrame:
    """Find up to ``k`` approximate nearest neighbours per query by inner product, excluding the query's own id.

    Returns ``query_id``, a one-based ``rank``, ``vec_id`` and the exact ``score``, with ties broken by the smaller id.
    An entry is pruned only if its estimate is more than ``confidence`` standard errors below the current k-th score.
    Queries use the same columns and validation rules as indexed rows. Duplicate entries are ranked separately, while
    queries are deduplicated by id. The result is empty if there are no entries or no queries.
    """
    centroid, seed = index.centre, index.seed
    unique_queries = materialize(
        _filter_valid_vectors(queries)
        .groupBy("vec_id")
        .agg(F.min("embedding").alias("embedding"))
    )
    min_blocks = ceil(sqrt(shuffle_partitions(queries.sparkSession)))
    num_entry_blocks, num_query_blocks = (
        max(min_blocks, ceil(num_rows * len(centroid) / _TILE_COMPONENTS))
        for num_rows in (index.size, unique_queries.count())
    )
    # Tile ``i * num_query_blocks + j`` pairs entry block ``i`` with query block ``j``.
    entry_tiles = f"transform(sequence(0, {num_query_blocks - 1}), j -> pmod(hash(vec_id), {num_entry_blocks}) * {num_query_blocks} + j)"
    query_tiles = f"transform(sequence(0, {num_entry_blocks - 1}), i -> i * {num_query_blocks} + pmod(hash(vec_id), {num_query_blocks}))"

    def search_tile(_: int, entries: pa.Table, query_block: pa.Table) -> pa.Table:
        rotation, entries = _random_rotation(len(centroid), seed), entries.sort_by(
            "vec_id"
        )
        batches = (
            query_block.slice(start, _VECTORS_PER_BATCH)
            for start in range(0, len(query_block) or 1, _VECTORS_PER_BATCH)
        )
        return pa.concat_tables(
            _scan_index(entries, batch, centroid, rotation, k, confidence)
            for batch in batches
        )

    candidates = cogroup_per_bucket(
        index.entries.withColumn("bucket", explode(expr(entry_tiles))),
        unique_queries.withColumn("bucket", explode(expr(query_tiles))),
        search_tile,
        "query_id long, vec_id long, score double",
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        col("rank") <= k
    )
