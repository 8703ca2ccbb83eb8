from collections import Counter

import numpy as np
import pytest

from coopwatch.llm.binary_codes import Quantizer, rotate
from coopwatch.llm.embedding_dedup import cluster_embeddings
from coopwatch.runtime import ROWS_PER_TASK
from tests.llm.corpus import to_multiset, component_ids, with_clashing_columns

RESULT_COLUMNS = ["vec_id", "n_links", "component_id", "kept"]


def table(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>").coalesce(
        3
    )


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_vectors_at_cosine(rng, vectors, cosine):
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal = l2_normalize(
        orthogonal - vectors * (orthogonal * vectors).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def brute_force_links(vectors):
    return (l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.9) & ~np.eye(
        len(vectors), dtype=bool
    )


def test_single_cell_matches_brute_force(spark):
    vectors = np.random.default_rng(0).normal(size=(150, 5))
    adjacency = brute_force_links(vectors)
    ids = list(range(150))
    components = component_ids(ids, np.argwhere(adjacency).tolist())
    expected = Counter(
        zip(
            ids,
            adjacency.sum(axis=1).tolist(),
            components,
            np.equal(ids, components).tolist(),
        )
    )
    assert (
        to_multiset(
            cluster_embeddings(table(spark, list(enumerate(vectors.tolist())))),
            *RESULT_COLUMNS,
        )
        == expected
    )


def test_recall_at_threshold_with_many_cells_and_skew(spark):
    rng = np.random.default_rng(1)
    originals = l2_normalize(rng.normal(size=(1000, 64)))
    clustered = make_vectors_at_cosine(
        rng, np.repeat(l2_normalize(rng.normal(size=(1, 64))), 1200, axis=0), 0.99
    )
    vectors = np.vstack(
        [
            originals,
            make_vectors_at_cosine(rng, originals, 0.9001),
            make_vectors_at_cosine(rng, originals, 0.8999),
            clustered,
        ]
    )
    result = (
        cluster_embeddings(
            table(spark, list(enumerate(vectors.tolist()))), tile_rows=256
        )
        .orderBy("vec_id")
        .toArrow()
    )
    n_links = result["n_links"].to_numpy()
    expected = brute_force_links(vectors).sum(axis=1)
    assert (n_links <= expected).all()
    assert n_links[:3000].sum() >= 0.97 * expected[:3000].sum()
    assert n_links[3000:].sum() >= 0.99 * expected[3000:].sum()
    assert set(result["component_id"].to_pylist()[3000:]) == {3000}


@pytest.mark.parametrize("n_topics", [3, 600])
def test_cell_partitioning_preserves_all_similar_pairs(spark, configure, n_topics):
    configure({ROWS_PER_TASK: 60})
    rng = np.random.default_rng(4)
    # Few topics produce compact cells that get pruned; many produce wide cells that are probed over multiple passes.
    originals = l2_normalize(rng.normal(size=(600, 64)))
    clustered = make_vectors_at_cosine(
        rng,
        np.repeat(
            l2_normalize(rng.normal(size=(n_topics, 64))), 1200 // n_topics, axis=0
        ),
        0.99,
    )
    vectors = np.vstack(
        [originals, make_vectors_at_cosine(rng, originals, 0.9001), clustered]
    )
    result = (
        cluster_embeddings(
            table(spark, list(enumerate(vectors.tolist()))), tile_rows=64
        )
        .orderBy("vec_id")
        .toArrow()
    )
    adjacency = brute_force_links(vectors)
    assert result["n_links"].to_numpy().sum() == adjacency.sum()
    assert result["n_links"].to_pylist() == adjacency.sum(axis=1).tolist()
    assert result["component_id"].to_pylist() == component_ids(
        list(range(len(vectors))), np.argwhere(adjacency).tolist()
    )


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ]
    rows = [
        *enumerate(invalid_vectors),
        (10, [1.0, 0.0]),
        (10, [1.0, 0.0]),
        (None, [1e300, 1e299]),
        (11, [1e-300, 0.0]),
    ]
    rows += [
        (12, [1.0, 0.0, 0.0]),
        (None, [-1.0, 0.0]),
        (13, [2.0]),
        (14, [3.0]),
        (15, [1.0] * 20_000),
    ]
    result = cluster_embeddings(
        with_clashing_columns(table(spark, rows), "vector", "kept", "length")
    )
    expected = [
        (vec_id, 0, vec_id, True)
        for vec_id in [*range(len(invalid_vectors)), 12, None, 15]
    ]
    expected += [(10, 3, 10, True)] * 2 + [(None, 3, 10, False), (11, 3, 10, False)]
    expected += [(13, 1, 13, True), (14, 1, 13, False)]
    assert to_multiset(result, *RESULT_COLUMNS) == Counter(expected)


def test_empty_table(spark):
    assert cluster_embeddings(table(spark, [])).collect() == []


def test_rotation_preserves_inner_products():
    vectors = np.random.default_rng(2).normal(size=(5, 7))
    rotated = rotate(vectors, 64, seed=0)
    assert np.allclose(rotated @ rotated.T, vectors @ vectors.T)


def test_quantizer_estimates_are_unbiased_and_within_error_bounds():
    rng = np.random.default_rng(3)
    vector = l2_normalize(rng.normal(size=(1, 64)) + 0.5)
    query = make_vectors_at_cosine(rng, vector, 0.9)
    centroid = np.full(64, 0.05)
    quantizers = [Quantizer(centroid, seed) for seed in range(1000)]
    estimates, deviations = (
        np.array([q.estimate(q.encode(vector), query) for q in quantizers]).squeeze().T
    )
    assert abs(estimates.mean() - 0.9) < 0.003
    assert estimates.std() < deviations.mean() < 0.06
    assert (abs(estimates - 0.9) < 4 * deviations).all()
