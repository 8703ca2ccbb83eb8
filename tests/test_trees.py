import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from coopwatch.functions import trees
from coopwatch.schema import NODES_SCHEMA
from tests import brute_force

small_tables = arrays(
    float,
    st.tuples(st.integers(1, 40), st.just(3)),
    elements=st.sampled_from([-2.0, 0.0, 0.5, 9.0]),
)


def test_expected_depth():
    assert trees.expected_depth([1, 2, 3, 4, 256]) == pytest.approx(
        [0, 1, 1.207392, 1.851656, 10.244771], abs=1e-6
    )


def test_value_equal_to_threshold_goes_to_left_child():
    nodes = dict(
        zip(
            NODES_SCHEMA, zip((7, 1, 1, 0.5, 4), (7, 2, -1, 0.0, 3), (7, 3, -1, 0.0, 1))
        )
    )
    evaluator = trees.PathLengthEvaluator(
        {name: np.array(values) for name, values in nodes.items()}
    )
    path_lengths = evaluator(np.array([[9.0, 0.5], [-9.0, np.nextafter(0.5, 1)]]))
    assert -(2 ** -trees.normalize_path_length(path_lengths, 4)) == pytest.approx(
        [-0.437660, -0.687744], abs=1e-6
    )


def test_extreme_value_does_not_prevent_splits_on_other_features():
    points = np.random.default_rng(0).normal(size=(50, 3))
    points[0, 0] = 1e14
    nodes = trees.grow_trees_from_pool(
        points, len(points), n_trees=100, size=len(points), seed=0
    )
    assert (
        np.bincount(nodes["feature_no"][nodes["node_no"] == 1], minlength=3).min() > 15
    )


@settings(database=None, deadline=None)
@given(small_tables, st.integers(0, 99))
def test_node_counts_and_splits_match_training_rows(points, seed):
    nodes = trees.grow_trees_from_pool(
        points, len(points), n_trees=3, size=len(points), seed=seed
    )
    unvisited = {
        (tree, node): rest
        for tree, node, *rest in zip(*(values.tolist() for values in nodes.values()))
    }
    max_depth = np.ceil(np.log2(max(len(points), 2)))

    def visit(tree: int, node: int, rows: np.ndarray) -> None:
        feature, threshold, n_rows = unvisited.pop((tree, node))
        assert n_rows == len(rows) > 0
        if node.bit_length() - 1 == max_depth or (rows == rows[0]).all():
            assert (feature, threshold) == (trees.LEAF, 0)
        else:
            visit(tree, 2 * node, rows[rows[:, feature] <= threshold])
            visit(tree, 2 * node + 1, rows[rows[:, feature] > threshold])

    for tree in range(3):
        visit(tree, 1, points)
    assert not unvisited


@settings(database=None, deadline=None)
@given(small_tables, small_tables)
def test_vectorized_traversal_matches_brute_force(train_points, points):
    nodes = trees.grow_trees_from_pool(
        train_points, len(train_points), n_trees=5, size=len(train_points), seed=1
    )
    scores = -(
        2.0
        ** -trees.normalize_path_length(
            trees.PathLengthEvaluator(nodes)(points), len(train_points)
        )
    )
    assert scores == pytest.approx(
        brute_force.raw_scores(nodes, len(train_points), points), abs=1e-12
    )


@pytest.mark.parametrize("size", [256, 600])
def test_deep_tree_traversal_matches_brute_force_across_row_blocks(monkeypatch, size):
    monkeypatch.setattr(trees, "_WALK_WORDS", 1_500)
    points = np.random.default_rng(0).normal(size=(700, 4)).round(1)
    nodes = trees.grow_trees_from_pool(points, 700, n_trees=5, size=size, seed=1)
    scores = -(
        2.0
        ** -trees.normalize_path_length(trees.PathLengthEvaluator(nodes)(points), size)
    )
    assert scores == pytest.approx(
        brute_force.raw_scores(nodes, size, points), abs=1e-12
    )


def test_batch_and_single_row_path_lengths_match():
    points = np.random.default_rng(0).normal(size=(700, 11))
    evaluator = trees.PathLengthEvaluator(
        trees.grow_trees_from_pool(points, 700, n_trees=100, size=256, seed=1)
    )
    assert evaluator(points).tolist() == [evaluator(point[None])[0] for point in points]


def test_root_splits_sample_feature_and_threshold_uniformly():
    points = np.array([[0.0, 0.0, 5.0, 0.0], [1.0, 1.0, 5.0, 1.0]])
    nodes = trees.grow_trees_from_pool(points, 2, n_trees=6_000, size=2, seed=3)
    is_root = nodes["node_no"] == 1
    assert np.bincount(nodes["feature_no"][is_root]) == pytest.approx(
        [2_000, 2_000, 0, 2_000], rel=0.1
    )
    assert np.histogram(nodes["threshold"][is_root], 4, (0, 1))[0] == pytest.approx(
        [1_500] * 4, rel=0.1
    )


def test_adjacent_doubles_can_be_split():
    nodes = trees.grow_trees_from_pool(
        np.array([[1.0], [np.nextafter(1.0, 2)]]), 2, n_trees=50, size=2, seed=0
    )
    assert sorted(nodes["n_rows"]) == [1] * 100 + [2] * 50
