"""Tests that compare multi-index hashing with brute-force nearest neighbor search."""

import numpy as np
import pytest

from claimspark.llm import queries, vector_search
from claimspark.llm.vector_search import HashIndex, SubstringTables, learn_rotation
from tests.helpers import (
    INF,
    NAN,
    assert_rows_equal,
    create_df,
    collect_records,
    read_stored_records,
    collect_sorted_tuples,
)
from tests.llm.texts import with_conflicting_columns

SCHEMA = "vec_id long, embedding array<float>"


def check_hits_and_compute_recall(
    hits: list[tuple], vectors: np.ndarray, query_ids: range
) -> float:
    """Check the hits' scores and ranking, and return recall@5 against the exact nearest neighbors."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    true_positives = 0
    for query_id in query_ids:
        similarities = unit_vectors @ unit_vectors[query_id]
        similarities[query_id] = -2
        _, ranks, ids, scores = zip(*(hit for hit in hits if hit[0] == query_id))
        assert ranks == (1, 2, 3, 4, 5) and list(scores) == sorted(scores, reverse=True)
        assert scores == pytest.approx(similarities[list(ids)], abs=1e-12)
        true_positives += len(set(ids) & set(np.argsort(-similarities)[:5]))
    assert len(hits) == 5 * len(query_ids)
    return true_positives / len(hits)


@pytest.mark.parametrize("count", [3, 700, 20_000])
def test_probe_returns_each_code_within_radius_once(count):
    codes = np.random.default_rng(count).integers(0, 2**64, count, np.uint64)
    tables = SubstringTables(codes)
    query_codes = codes[:3] ^ np.uint64(0x1001)
    candidates = []
    distances = np.bitwise_count(query_codes[:, None] ^ codes)
    for radius in range(30):
        candidates += zip(*tables.probe(query_codes, radius, np.full(3, 64)))
        assert set(zip(*np.nonzero(distances <= radius))) <= set(candidates)
        assert radius > 8 or len(candidates) / len(query_codes) < 2 + count / 10
    assert len(candidates) == len(set(candidates))


def test_rotation_is_orthogonal_and_reduces_quantization_error():
    sample = np.random.default_rng(0).standard_normal((2000, 64)) * np.linspace(
        0.1, 2, 64
    )
    rotation = learn_rotation(sample, 1)
    assert rotation.T @ rotation == pytest.approx(np.eye(64), abs=1e-9)
    assert np.abs(sample @ rotation).sum() > 1.1 * np.abs(sample).sum()


def test_query_meets_recall_target(spark, data_dir):
    rows = sorted(
        read_stored_records(data_dir, "embeddings"), key=lambda row: row["vec_id"]
    )
    hits = collect_sorted_tuples(queries.nearest_embeddings(spark, data_dir))
    assert (
        check_hits_and_compute_recall(
            hits, np.array([row["embedding"] for row in rows]), range(0, len(rows), 50)
        )
        >= 0.9
    )


@pytest.mark.parametrize("dimensions", [16, 200])
def test_recall_on_clustered_vectors_in_many_blocks(spark, monkeypatch, dimensions):
    monkeypatch.setattr(vector_search, "BLOCK_NUMBERS", 300 * dimensions)
    rng = np.random.default_rng(dimensions)
    centroids = 1 + rng.standard_normal((30, dimensions))
    vectors = (
        rng.choice(centroids, 2000) + 0.5 * rng.standard_normal((2000, dimensions))
    ).astype(np.float32)
    embeddings_df = create_df(spark, enumerate(vectors.tolist()), SCHEMA)
    index = HashIndex.build(embeddings_df, max_fit_numbers=500 * dimensions)
    queries_df = embeddings_df.filter("vec_id % 5 = 0")
    recall = check_hits_and_compute_recall(
        collect_sorted_tuples(index.search(queries_df)),
        vectors.astype(float),
        range(0, 2000, 5),
    )
    assert recall >= 0.9 and index.measure_recall(queries_df) == pytest.approx(recall)


def test_search_skips_invalid_vectors_and_breaks_ties_by_id(spark):
    invalid_rows = [
        (1, None),
        (2, [0.0, 0.0]),
        (3, [NAN, 1.0]),
        (4, [INF, 1.0]),
        (5, [None, 1.0]),
        (6, []),
        (7, [1.0]),
    ]
    rows = [
        *invalid_rows,
        (None, [1.0, 0.0]),
        (8, [-1.0, 0.0]),
        (10, [3.0, 4.0]),
        *((n, [3.0, 4.0]) for n in range(10, 90)),
    ]
    embeddings_df = with_conflicting_columns(
        create_df(spark, rows, SCHEMA), "vector", "code", "score"
    )
    hits_df = HashIndex.build(embeddings_df).search(
        embeddings_df.filter("vec_id <= 10"), k=2
    )
    assert_rows_equal(
        hits_df,
        [(8, 1, 10, -0.6), (8, 2, 11, -0.6), (10, 1, 11, 1.0), (10, 2, 12, 1.0)],
    )


def test_search_with_fewer_than_k_rows(spark):
    embeddings_df = create_df(spark, [(0, [1.0, 0.0]), (1, [-2.0, 0.0])], SCHEMA)
    index = HashIndex.build(embeddings_df)
    assert_rows_equal(index.search(embeddings_df), [(0, 1, 1, -1.0), (1, 1, 0, -1.0)])
    assert not collect_records(index.search(embeddings_df.limit(0)))
    assert not collect_records(
        HashIndex.build(embeddings_df.limit(0)).search(embeddings_df)
    )
