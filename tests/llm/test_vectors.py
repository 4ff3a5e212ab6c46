"""Test embedding deduplication and exact top-k search against brute-force results."""

import math

import numpy as np
import pytest

from tests.comparison import collect_tuples
from tests.llm.corpora import (
    embeddings,
    brute_force_components,
    with_conflicting_columns,
)
from txnlake.llm.pivot_search import score_with_pruning, top_k_search
from txnlake.llm.quantizer import fit_quantizer
from txnlake.llm.vector_dedup import IndexConfig, find_near_duplicate_vectors

INVALID_VECTORS = [None, [1.0, None], [1.0, math.nan], [1.0, math.inf]]


def generate_clustered_vectors(
    num_vectors: int, num_clusters: int, dim: int = 32, noise: float = 0.135
) -> np.ndarray:
    """Generate clustered vectors with a third in one cluster, many cosine similarities near 0.98 and some exact duplicates."""
    rng = np.random.default_rng(1)
    cluster_ids = np.where(
        rng.random(num_vectors) < 1 / 3, 0, rng.integers(num_clusters, size=num_vectors)
    )
    vectors = rng.normal(size=(num_clusters, dim))[cluster_ids] + noise * rng.normal(
        size=(num_vectors, dim)
    )
    vectors[-20:] = vectors[:4].repeat(5, axis=0)
    return vectors.astype(np.float32).astype(float)


def brute_force_adjacency(vectors: np.ndarray, labels: np.ndarray) -> np.ndarray:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return (
        (unit_vectors @ unit_vectors.T >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(len(labels), dtype=bool)
    )


def test_probing_all_inverted_lists_matches_brute_force(cramped_spark):
    vectors = generate_clustered_vectors(400, 40)
    labels = np.arange(400) % 2
    vectors_df = embeddings(
        cramped_spark, zip(range(400), vectors.tolist(), labels.tolist())
    )
    actual = collect_tuples(
        find_near_duplicate_vectors(
            vectors_df,
            index=IndexConfig(lists=5, probe_deviations=math.inf, block_rows=32),
        )
    )
    adjacency = brute_force_adjacency(vectors, labels)
    components = brute_force_components(range(400), np.argwhere(adjacency).tolist())
    assert actual == [
        (
            vec_id,
            adjacency[vec_id].sum(),
            components[vec_id],
            components[vec_id] == vec_id,
        )
        for vec_id in range(400)
    ]


def test_default_index_fitted_on_sample_has_high_recall(spark):
    vectors = generate_clustered_vectors(3000, 500)
    labels = np.zeros(3000, int)
    vectors_df = embeddings(spark, zip(range(3000), vectors.tolist(), labels.tolist()))
    actual = np.array(
        [
            n_links
            for _, n_links in collect_tuples(
                find_near_duplicate_vectors(
                    vectors_df, index=IndexConfig(sample_size=1000)
                ),
                "vec_id",
                "n_links",
            )
        ]
    )
    expected = brute_force_adjacency(vectors, labels).sum(axis=1)
    assert (actual <= expected).all() and actual.sum() >= 0.97 * expected.sum()


def test_quantization_error_bounds_distance_error():
    unit_vectors = (vectors := generate_clustered_vectors(600, 200)) / np.linalg.norm(
        vectors, axis=1, keepdims=True
    )
    quantizer = fit_quantizer(unit_vectors[:300], lists=1, subspaces=8)
    _, codes, errors = quantizer.encode(unit_vectors)
    exact_distances = np.linalg.norm(unit_vectors[:50, None] - unit_vectors, axis=2)
    assert (
        np.abs(quantizer.coded_distances(unit_vectors[:50], 0, codes) - exact_distances)
        <= errors + 1e-6
    ).all()


def test_invalid_or_incomparable_vectors_have_no_duplicates(spark):
    isolated_vectors = [
        *INVALID_VECTORS,
        *INVALID_VECTORS,
        [],
        [],
        [0.0, 0.0],
        [0.0, 0.0],
        [1.0, 2.0, 0.0],
    ]
    rows = [
        (1, [1.0, 2.0], 0),
        (1, [1.0, 2.0], 0),
        (2, [1e30, 2e30], 0),
        (3, [1.0, 2.0], None),
        (4, [1.0, 2.0], None),
    ]
    rows += [
        (5, [1.0, 2.0], 1),
        *((vec_id, vector, 0) for vec_id, vector in enumerate(isolated_vectors, 6)),
        (None, [1.0, 2.0], 0),
    ]
    actual = collect_tuples(
        find_near_duplicate_vectors(with_conflicting_columns(embeddings(spark, rows)))
    )
    singletons = [(vec_id, 0, vec_id, True) for vec_id, _, _ in rows[3:]]
    assert actual == [(1, 2, 1, True), (1, 2, 1, True), (2, 2, 1, False), *singletons]


@pytest.mark.parametrize("width, block_values", [(3, 2**20), (32, 1500)])
def test_search_matches_brute_force_including_ties(spark, width, block_values):
    vectors = generate_clustered_vectors(500, 30, width) * np.linspace(
        0.001, 0.05, 500
    )[:, None].astype(np.float32)
    vectors_df = embeddings(
        spark, [(vec_id, vector, 0) for vec_id, vector in enumerate(vectors.tolist())]
    )
    quantized = np.floor(256 * vectors.astype(np.float32).astype(float)).astype(int)
    expected = [
        (query_id, rank, neighbor_id, quantized[query_id] @ quantized[neighbor_id])
        for query_id in range(0, 500, 5)
        for rank, neighbor_id in enumerate(
            [
                vec_id
                for vec_id in np.argsort(
                    -quantized @ quantized[query_id], kind="stable"
                )
                if vec_id != query_id
            ][:5],
            1,
        )
    ]
    assert (
        collect_tuples(
            top_k_search(
                vectors_df.filter("vec_id % 5 = 0"),
                vectors_df,
                block_values=block_values,
            )
        )
        == expected
    )


def test_search_prunes_candidates_with_upper_bound_below_top_k():
    vectors = np.arange(1000, 0, -1)[:, None]
    scored_candidates, scores = score_with_pruning(
        np.array([1]), vectors, np.arange(1000), vectors[:, 0] + 30.0, k=2
    )
    assert 32 <= len(scored_candidates) < 100 and list(scores[:2]) == [1000, 999]


def test_search_skips_invalid_rows_and_may_return_fewer_than_k(spark):
    rows = [
        (0, [1.0, -0.001], 0),
        (1, [0.5], None),
        (1, [0.5], None),
        (2, [], 0),
        (None, [1.0, 1.0], 0),
    ]
    vectors_df = with_conflicting_columns(
        embeddings(spark, rows + [(50, vector, 0) for vector in INVALID_VECTORS])
    )
    assert collect_tuples(
        top_k_search(vectors_df.filter("vec_id % 50 = 0"), vectors_df)
    ) == [(0, 1, 1, 32_768), (0, 2, 1, 32_768), (0, 3, 2, 0)]


def test_search_raises_on_potential_score_overflow(spark):
    vectors_df = embeddings(spark, [(0, [1e10], 0), (1, [1e10], 0)])
    with pytest.raises(Exception, match="might not fit 64 bits"):
        top_k_search(vectors_df, vectors_df)


def test_empty_input_returns_no_rows(spark):
    empty_df = embeddings(spark, [])
    assert (
        find_near_duplicate_vectors(empty_df).isEmpty()
        and top_k_search(empty_df, empty_df).isEmpty()
    )
