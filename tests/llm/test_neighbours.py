"""Test graph-based approximate nearest neighbour search against brute-force k-NN."""

import math

import numpy as np
import pytest

from postpulse.llm import neighbours, queries
from postpulse.runtime import create_local_dataframe
from tests.llm.support import stored
from tests.support import assert_rows, rows, get_data_dir


def make_embeddings_df(spark, vectors):
    records = ((vec_id, vector, 0, 0, 0) for vec_id, vector in vectors)
    schema = "vec_id BIGINT, embedding ARRAY<FLOAT>, node INT, vector INT, score INT"
    return create_local_dataframe(spark, records, schema).repartition(3)


def brute_force_knn(vectors, query_vectors, k=20):
    ids = np.array([vec_id for vec_id, _ in vectors])
    matrix = np.float32([vector for _, vector in vectors]).astype(float)
    for query_id, query in query_vectors:
        scores = (matrix * np.float32(query)).sum(axis=1)
        order = np.lexsort([ids, -scores])
        for rank, i in enumerate(order[ids[order] != query_id][:k], start=1):
            yield query_id, rank, int(ids[i]), float(scores[i])


def recall(result_df, expected):
    actual_scores = {
        (query_id, vec_id): score for query_id, _, vec_id, score in rows(result_df)
    }
    expected_scores = {
        (query_id, vec_id): score for query_id, _, vec_id, score in expected
    }
    assert len(actual_scores) == len(expected_scores)
    assert all(
        math.isclose(actual_scores[pair], expected_scores[pair])
        for pair in actual_scores.keys() & expected_scores.keys()
    )
    return len(actual_scores.keys() & expected_scores.keys()) / len(expected_scores)


def test_recall_on_standard_embeddings(spark):
    vectors = stored(get_data_dir("sf0.1"), "embeddings", "vec_id", "embedding")
    expected = brute_force_knn(vectors, [row for row in vectors if row[0] % 20 == 0])
    assert (
        recall(queries.nearest_neighbours(spark, get_data_dir("sf0.1")), expected)
        > 0.98
    )


def test_recall_with_clusters_varying_norms_duplicates_and_unseen_queries(spark):
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(12, 24))
    points = centroids[rng.integers(12, size=4600)] + rng.normal(0, 0.6, (4600, 24))
    points *= rng.lognormal(0, 0.3, (4600, 1))
    points[:4500:3] = 2 * points[0]
    vectors = list(enumerate(points.tolist()))
    indexed_vectors = vectors[:4500]
    query_vectors = vectors[:100] + vectors[4500:]
    index = neighbours.build_index(
        make_embeddings_df(spark, indexed_vectors), degree=16
    )
    assert index.neighbourhoods.count() == 3001
    result_df = neighbours.search(
        index, make_embeddings_df(spark, query_vectors), beam=40
    )
    assert recall(result_df, brute_force_knn(indexed_vectors, query_vectors)) > 0.95


def test_recall_when_near_duplicates_exceed_beam_width(spark):
    rng = np.random.default_rng(1)
    # Two clusters, with intra-cluster cosine similarities of about 0.999 and 0.9999999.
    clusters = [
        rng.normal(rng.normal(size=64), noise, (2000, 64)) for noise in (0.03, 3e-4)
    ]
    points = np.concatenate(clusters)
    vectors = list(
        enumerate((points / np.linalg.norm(points, axis=1, keepdims=True)).tolist())
    )
    query_vectors = vectors[::40]
    result_df = neighbours.search(
        neighbours.build_index(make_embeddings_df(spark, vectors)),
        make_embeddings_df(spark, query_vectors),
    )
    assert recall(result_df, brute_force_knn(vectors, query_vectors)) > 0.98


def test_search_is_exact_on_small_input_with_edge_cases(spark):
    valid_rows = [
        (0, [1, 0]),
        (1, [1, 0]),
        (2, [1, 5]),
        (3, [-2, 0]),
        (4, [3, 0]),
        (20, [0, 1e-3]),
    ]
    invalid_vectors = [None, [], [0, -0.0], [1, None], [1, math.nan], [math.inf, 1]]
    edge_case_rows = [
        *enumerate(invalid_vectors, start=40),
        (None, [9, 9]),
        (2, [1, 5]),
        (4, [3]),
    ]
    embeddings_df = make_embeddings_df(spark, valid_rows + edge_case_rows)
    index = neighbours.build_index(embeddings_df)
    assert_rows(
        neighbours.search(index, embeddings_df), brute_force_knn(valid_rows, valid_rows)
    )
    with pytest.raises(ValueError, match="components"):
        neighbours.search(index, make_embeddings_df(spark, [(0, [1, 2, 3])]))
