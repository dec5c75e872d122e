"""Test graph-based nearest-neighbour search against brute force."""

from dataclasses import replace

import numpy as np
import pytest

from ringtally.llm import queries
from ringtally.llm.graph_search import build_index, search
from ringtally.llm.neighbour_graph import NNDescentConfig
from tests.llm.support import table_rows, with_conflicting_columns
from tests.support.tables import assert_same_rows, records

VECTOR_SCHEMA = "vec_id long, embedding array<float>"


def brute_force_knn(vectors: dict[int, list[float]], query_ids, k: int) -> list[dict]:
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()), np.float32).astype(float)
    neighbours = []
    for query_id in query_ids:
        query = matrix[ids == query_id][0]
        scores = (matrix * query).sum(axis=1) / (
            np.linalg.norm(matrix, axis=1) * np.linalg.norm(query)
        )
        top_indices = [i for i in np.lexsort((ids, -scores)) if ids[i] != query_id][:k]
        neighbours += [
            (query_id, rank, int(ids[i]), scores[i])
            for rank, i in enumerate(top_indices, 1)
        ]
    return [
        dict(zip(("query_id", "rank", "vec_id", "score"), row)) for row in neighbours
    ]


def recall(actual, expected) -> float:
    actual, expected = (
        {(row["query_id"], row["vec_id"]) for row in records(rows)}
        for rows in (actual, expected)
    )
    return len(actual & expected) / len(expected)


def test_search_has_high_recall_on_sample_data(spark, sample_dir):
    vectors = {
        row["vec_id"]: row["embedding"] for row in table_rows(sample_dir, "embeddings")
    }
    expected = brute_force_knn(
        vectors, [vec_id for vec_id in vectors if vec_id % 50 == 0], 5
    )
    assert recall(queries.run_nearest_neighbours(spark, sample_dir), expected) >= 0.95


def test_narrow_beam_has_high_recall_for_unindexed_queries_in_tight_clusters(spark):
    rng = np.random.default_rng(1)
    cluster_ids = rng.choice(8, 3_060, p=[0.3] + [0.1] * 7)
    points = (
        rng.normal(size=(8, 12))[cluster_ids]
        + rng.normal(size=(3_060, 12)) * np.where(cluster_ids, 0.2, 1e-3)[:, None]
    )
    vectors = dict(enumerate(points.tolist()))
    embeddings = spark.createDataFrame(list(vectors.items()), VECTOR_SCHEMA)
    index = build_index(
        embeddings.filter("vec_id < 3000"), NNDescentConfig(degree=12, block_nodes=250)
    )
    assert index.graph.count() == 3_000
    indexed_vectors = {vec_id: vectors[vec_id] for vec_id in range(3_000)}
    expected = [
        row
        for query_id in range(3_000, 3_060)
        for row in brute_force_knn(
            indexed_vectors | {query_id: vectors[query_id]}, [query_id], 5
        )
    ]
    assert (
        recall(
            search(
                index, embeddings.filter("vec_id >= 3000"), 5, beam=24, min_recall=0
            ),
            expected,
        )
        >= 0.95
    )


def test_indexed_queries_have_high_recall_in_disconnected_clusters(spark):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(150, 64)).repeat(20, axis=0) + 0.1 * rng.normal(
        size=(3_000, 64)
    )
    vectors = dict(enumerate(points.tolist()))
    embeddings = spark.createDataFrame(list(vectors.items()), VECTOR_SCHEMA)
    actual = search(
        build_index(embeddings, NNDescentConfig(degree=12)),
        embeddings.filter("vec_id % 50 = 0"),
        5,
        beam=16,
        min_recall=0,
    )
    assert recall(actual, brute_force_knn(vectors, range(0, 3_000, 50), 5)) >= 0.95


@pytest.fixture(scope="module")
def unstructured(spark):
    """Return a sparse index of random vectors, more queries than the search samples for tuning, and their exact neighbours."""
    vectors = dict(
        enumerate(np.random.default_rng(1).normal(size=(2_000, 48)).tolist())
    )
    embeddings = spark.createDataFrame(list(vectors.items()), VECTOR_SCHEMA)
    return (
        build_index(embeddings, NNDescentConfig(degree=8)),
        embeddings.filter("vec_id < 400"),
        brute_force_knn(vectors, range(400), 5),
    )


def test_search_widens_beam_when_recall_is_low(unstructured):
    index, query_vectors, expected = unstructured
    assert recall(search(index, query_vectors, 5, beam=24), expected) >= 0.95


def test_search_finds_neighbours_without_incoming_edges(unstructured):
    index, query_vectors, expected = unstructured
    assert_same_rows(
        search(
            replace(index, graph=index.graph.limit(0)), query_vectors, 5, beam=2_000
        ),
        expected,
        1e-12,
    )


@pytest.mark.parametrize("copies", [1, 300])
def test_search_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark, copies):
    valid_vectors = {-3: [1.0, 2.0], 2: [2.0, 4.0], 4: [-1.0, 0.5]} | {
        1_000 - n: [3.0, 0.25] for n in range(copies)
    }
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [None, 1.0],
        [float("nan"), 1.0],
        [float("inf"), 1.0],
        [1.0, 2.0, 3.0],
    ]
    rows = [
        *valid_vectors.items(),
        *enumerate(invalid_vectors, 10),
        (4, valid_vectors[4]),
        (None, [1.0, 1.0]),
    ]
    embeddings = with_conflicting_columns(spark.createDataFrame(rows, VECTOR_SCHEMA))
    assert_same_rows(
        search(build_index(embeddings), embeddings, 5),
        brute_force_knn(valid_vectors, valid_vectors, 5),
        1e-12,
    )


def test_single_vector_has_no_neighbours(spark):
    embeddings = spark.createDataFrame([(0, [1.0])], VECTOR_SCHEMA)
    assert search(build_index(embeddings), embeddings, 5).isEmpty()
