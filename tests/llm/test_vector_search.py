"""Tests for nearest-neighbour search against a brute-force reference."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from ninefold.llm.projection_forest import ProjectionForest
from ninefold.llm.queries import nearest_embeddings
from ninefold.llm.vector_search import (
    SearchSettings,
    find_exact_neighbours,
    measure_recall,
    find_nearest_neighbours,
)
from ninefold.runtime import checkpoint, create_small_df
from tests.support import assert_same_rows, read_rows

SCHEMA = "vec_id long, embedding array<float>"


def brute_force_knn(vectors: dict[int, list[float]], k: int) -> list[tuple]:
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()), np.float32).astype(float)
    rows = []
    for query_idx in np.flatnonzero(ids % 20 == 0):
        scores = (matrix * matrix[query_idx]).sum(axis=1)
        top_k = [i for i in np.lexsort((ids, -scores)) if i != query_idx][:k]
        rows += [
            (int(ids[query_idx]), rank, int(ids[i]), float(scores[i]))
            for rank, i in enumerate(top_k, 1)
        ]
    return rows


def test_search_has_high_recall_and_exact_scores(spark, medium_data):
    vectors = {
        row["vec_id"]: row["embedding"] for row in read_rows(medium_data, "embeddings")
    }
    ground_truth = {
        (query_id, vec_id): (rank, score)
        for query_id, rank, vec_id, score in brute_force_knn(vectors, len(vectors))
    }
    rows = sorted(nearest_embeddings(spark, medium_data).collect())
    assert [row.rank for row in rows] == [*range(1, 21)] * (len(vectors) // 20)
    assert rows == sorted(rows, key=lambda row: (row.query_id, -row.score))
    assert [row.score for row in rows] == pytest.approx(
        [ground_truth[row.query_id, row.vec_id][1] for row in rows], 1e-12
    )
    assert (
        np.mean([ground_truth[row.query_id, row.vec_id][0] <= 20 for row in rows])
        >= 0.9
    )


def test_recall_holds_across_cells_with_varying_norms_and_many_duplicates(spark):
    rng = np.random.default_rng(0)
    clustered = rng.normal(size=(20, 12)).repeat(100, axis=0) + rng.normal(
        0, 0.3, (2000, 12)
    )
    points = np.vstack(
        [clustered * rng.uniform(0.5, 2, (2000, 1)), np.full((1000, 12), 2.0)]
    )
    vectors = dict(enumerate(rng.permutation(points).tolist()))
    vectors_df = create_small_df(spark, list(vectors.items()), SCHEMA).coalesce(2)
    search_args = (
        vectors_df,
        vectors_df.filter("vec_id % 20 = 0"),
        10,
        SearchSettings(trees=8, shard_rows=300, block_rows=40),
    )
    exact_df = checkpoint(find_exact_neighbours(*search_args))
    assert_same_rows(exact_df, brute_force_knn(vectors, 10))
    assert measure_recall(find_nearest_neighbours(*search_args), exact_df) >= 0.9


def test_clustered_vectors_need_few_candidates():
    rng = np.random.default_rng(1)
    points = rng.normal(size=(100, 32)).repeat(80, axis=0) + rng.normal(
        0, 0.2, (8000, 32)
    )
    forest = ProjectionForest(
        points / np.linalg.norm(points, axis=1, keepdims=True), trees=16, leaf_size=24
    )
    assert sorted(forest.walk(points[0])) == list(range(len(forest.leaves)))
    assert (
        len(
            forest.candidates(
                points[0],
                forest.leaves_for_recall(points[::200], 20, 0.95),
                at_least=20,
            )
        )
        < 400
    )


def test_ignores_invalid_vectors_and_breaks_ties_by_smaller_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ]
    rows = [(0, [1.0, 0.0]), (3, [2.0, 5.0]), (2, [2.0]), (2, [2.0]), (2, [1.0, 1.0])]
    rows += [(1, [-1.0, 0.0]), (None, [9.0, 9.0])]
    vectors_df = create_small_df(
        spark,
        rows + [(20 * i, vector) for i, vector in enumerate(invalid_vectors, 1)],
        SCHEMA,
    ).coalesce(1)
    vectors_df = vectors_df.withColumns(
        dict.fromkeys(["cell", "score", "rank", "shard"], F.lit("mine"))
    )
    neighbours_df = find_nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id % 20 = 0")
    )
    assert_same_rows(neighbours_df, [(0, 1, 2, 2.0), (0, 2, 3, 2.0), (0, 3, 1, -1.0)])


def test_empty_input_returns_no_neighbours(spark, empty_data):
    neighbours_df = nearest_embeddings(spark, empty_data)
    assert (neighbours_df.columns, neighbours_df.collect()) == (
        ["query_id", "rank", "vec_id", "score"],
        [],
    )
