"""Test nearest-neighbour search against brute force."""

import numpy as np
import pyarrow as pa
import pytest

from bounceback.llm import jobs, neighbours
from tests.llm.corpora import write_source
from tests.support import assert_same_rows, make_df


def test_recall_and_exact_scores_on_vectors_of_unequal_norms(spark, tmp_path):
    rng = np.random.default_rng(0)
    vectors = (
        (rng.normal(size=(8000, 48)) + 0.3) * rng.uniform(0.5, 1.5, (8000, 1))
    ).astype(np.float32)
    table = pa.table(
        {
            "vec_id": range(8000),
            "embedding": list(vectors),
            "score": range(8000),
            "bucket": range(8000),
        }
    )
    actual = (
        jobs.nearest_vectors(spark, write_source(tmp_path, table, "embeddings"))
        .toArrow()
        .to_pandas()
    )
    actual = actual.sort_values(["query_id", "rank"])
    exact_scores = vectors[::20].astype(float) @ vectors.T.astype(float)
    exact_scores[np.arange(400), np.arange(0, 8000, 20)] = -np.inf
    assert actual["rank"].tolist() == list(range(1, 21)) * 400
    np.testing.assert_allclose(
        actual.score, exact_scores[actual.query_id // 20, actual.vec_id], rtol=1e-12
    )
    assert (np.diff(actual.score.to_numpy().reshape(400, 20)) <= 0).all()
    exact_top_k = np.argsort(-exact_scores)[:, :20]
    assert (actual.vec_id.to_numpy().reshape(400, 20, 1) == exact_top_k[:, None]).any(
        axis=2
    ).mean() > 0.97


def test_error_bounds_prune_most_exact_inner_products(monkeypatch):
    vectors = np.random.default_rng(1).normal(size=(20_000, 128))
    rerank_counts = []
    inner_products = neighbours._inner_products
    monkeypatch.setattr(
        neighbours,
        "_inner_products",
        lambda *args: rerank_counts.append(len(args[2])) or inner_products(*args),
    )
    centroid = vectors.mean(axis=0)
    rotation = neighbours._random_rotation(128, 0)
    codes = neighbours._quantize(vectors, centroid, rotation)
    entries = pa.table(
        {"vec_id": range(len(vectors)), "embedding": list(vectors), **codes}
    )
    assert (
        len(neighbours._scan_index(entries, entries[:10], centroid, rotation, 10, 1.9))
        == 100
    )
    assert len(entries["code"][0].as_py()) == 16 and sum(
        rerank_counts
    ) < 0.2 * 10 * len(vectors)


def test_handles_invalid_vectors_ties_and_duplicates(spark):
    invalid = [
        (10, None),
        (11, []),
        (12, [0, 0]),
        (13, [1, None]),
        (14, [np.nan, 1]),
        (15, [-np.inf, 1]),
        (None, [9]),
    ]
    rows = [(0, [1, 0]), (0, [1, 0]), (3, [2, 1]), (2, [2, -1]), (1, [-1]), *invalid]
    vectors = make_df(spark, "vec_id long, embedding array<float>", rows)
    actual = neighbours.search_index(
        neighbours.build_index(vectors), vectors.where("vec_id NOT IN (1, 2)"), k=9
    )
    first_query_matches = [(0, 1, 2, 2.0), (0, 2, 3, 2.0), (0, 3, 1, -1.0)]
    assert_same_rows(
        actual,
        [
            *first_query_matches,
            (3, 1, 2, 3.0),
            (3, 2, 0, 2.0),
            (3, 3, 0, 2.0),
            (3, 4, 1, -2.0),
        ],
    )


@pytest.mark.parametrize("count", [0, 1, 3000])
def test_breaks_ties_between_identical_vectors_by_smallest_id(spark, count):
    vectors = spark.range(count).selectExpr(
        "id AS vec_id", "array(0.3F, 0.1F, 0.7F) AS embedding"
    )
    actual = neighbours.search_index(
        neighbours.build_index(vectors), vectors.where("vec_id = 0"), k=3
    )
    assert [row.vec_id for row in actual.orderBy("rank").collect()] == [1, 2, 3][
        : max(count - 1, 0)
    ]
