"""Tests for approximate nearest neighbour search against brute-force results."""

import math
from dataclasses import replace

import numpy as np
import pyarrow.parquet as pq
import pytest

from pricetrail.llm import queries
from pricetrail.llm.neighbours import BinaryEncoder, HashIndex, IndexConfig
from tests.llm.corpora import documents

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<float>"


def recall(results, vectors):
    """Return recall@10 for the search results, asserting that scores and ranks are correct."""
    vectors, n_hits = np.array(vectors, np.float64), 0
    query_ids = range(0, len(vectors), 100)
    for query_id in query_ids:
        distances = np.linalg.norm(vectors - vectors[query_id], axis=1)
        distances[query_id] = np.inf
        neighbours = sorted(row[1:] for row in results if row.query_id == query_id)
        ranks, ids, scores = map(list, zip(*neighbours))
        assert ranks == list(range(1, 11)) and scores == sorted(scores)
        assert scores == pytest.approx(distances[ids], rel=1e-12)
        n_hits += len(set(ids) & set(np.argsort(distances, kind="stable")[:10]))
    return n_hits / (10 * len(query_ids))


@pytest.mark.parametrize("dimensions", [3, 100])
def test_recall_over_shards_and_query_blocks(spark, dimensions):
    rng = np.random.default_rng(0)
    centres = 5 + 3 * rng.normal(size=(30, dimensions))
    vectors = centres[rng.integers(30, size=3_000)] + rng.normal(
        size=(3_000, dimensions)
    )
    vectors[::3] = vectors[0]
    vectors = vectors.astype(np.float32).tolist()
    embeddings_df = documents(spark, list(enumerate(vectors)), EMBEDDINGS_SCHEMA)
    index = HashIndex.build(
        embeddings_df, IndexConfig(sample_rows=1_000, rows_per_shard=800)
    )
    queries_df = embeddings_df.where("vec_id % 100 = 0")
    measured_recall = recall(index.search(queries_df).collect(), vectors)
    assert measured_recall >= 0.9 and index.radius < 24
    assert index.recall(queries_df) == pytest.approx(measured_recall)


def test_learned_rotation_has_lower_quantization_error_than_random():
    rng = np.random.default_rng(0)
    sample = rng.normal(size=(2_000, 64)) * np.linspace(0.2, 3, 64)
    learned_rotation = BinaryEncoder.learn(sample, seed=0).projection
    assert learned_rotation.T @ learned_rotation == pytest.approx(np.eye(64), abs=1e-9)
    random_rotation = np.linalg.qr(rng.normal(size=(64, 64)))[0]
    assert (
        np.abs(sample @ learned_rotation).mean()
        > 1.03 * np.abs(sample @ random_rotation).mean()
    )


def test_search_ignores_invalid_and_duplicate_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [1.0] * 3,
    ]
    rows = [
        (0, [1.0, 0.0]),
        (7, [1.0, 1.0]),
        (7, [1.0, 1.0]),
        (5, [1.0, -1.0]),
        (9, [-2.0, 4.0]),
    ]
    embeddings_df = documents(
        spark,
        [*rows, (None, [1.0, 0.0]), *enumerate(invalid_vectors, 100)],
        EMBEDDINGS_SCHEMA,
    )
    index = replace(HashIndex.build(embeddings_df), radius=0, rows_per_shard=1)
    assert sorted(
        index.search(embeddings_df.where("vec_id IN (0, 9) OR vec_id >= 100")).collect()
    ) == [
        (0, 1, 5, 1.0),
        (0, 2, 7, 1.0),
        (0, 3, 9, 5.0),
        (9, 1, 7, math.sqrt(18)),
        (9, 2, 0, 5.0),
        (9, 3, 5, math.sqrt(34)),
    ]


def test_nearest_neighbours_query_meets_recall_target(spark, medium_folder):
    table = pq.read_table(f"{medium_folder}/embeddings.parquet").sort_by("vec_id")
    results = queries.nearest_neighbours(spark, medium_folder).collect()
    assert recall(results, table["embedding"].to_pylist()) >= 0.9
