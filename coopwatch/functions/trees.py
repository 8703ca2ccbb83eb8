"""Isolation trees as NumPy arrays (Liu, Ting and Zhou, "Isolation Forest", ICDM 2008).

A forest is a mapping from ``tree_no``, ``node_no``, ``feature_no``, ``threshold`` and ``n_rows``
to arrays of equal length. The root is node 1, node k has children 2k and 2k+1, and a leaf has
feature number -1.
"""

import sys
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Nodes = Mapping[str, np.ndarray]

LEAF = -1
_EULER_GAMMA = 0.5772156649

# Means of equal values can differ in the last bit. A range this small relative to both the z-score's magnitude and
# the node's widest feature range is rounding error; splitting on it would make trees depend on summation order.
_EPSILON = 1e-12

# Memory budget per traversal batch, in 64-bit words; small enough to fit in the CPU cache.
_WALK_WORDS = 200_000


def as_matrix(columns) -> np.ndarray:
    """Convert Arrow columns to a matrix of doubles with one row per record."""
    return np.column_stack(
        [column.to_numpy(zero_copy_only=False) for column in columns]
    ).astype(float)


def pack_nodes(nodes: Nodes) -> pa.StructArray:
    """Serialize a forest to a single Arrow struct of lists."""
    lists = [
        pa.ListArray.from_arrays([0, len(values)], values) for values in nodes.values()
    ]
    return pa.StructArray.from_arrays(lists, names=list(nodes))


def unpack_nodes(packed: pa.StructScalar) -> Nodes:
    """Deserialize a forest produced by :func:`pack_nodes`."""
    return {name: values.values.to_numpy() for name, values in packed.items()}


def expected_depth(n_rows) -> np.ndarray:
    """Return c(n), the expected number of additional splits needed to isolate one of ``n_rows`` rows."""
    n = np.maximum(n_rows, 3.0)
    estimate = 2 * (np.log(n - 1) + _EULER_GAMMA) - 2 * (n - 1) / n
    return np.where(np.greater(n_rows, 2), estimate, np.subtract(n_rows, 1.0))


def normalize_path_length(mean_path_length, max_samples: int):
    """Divide the mean path length by its expected value. Return 1 for single-row trees, which are uninformative."""
    expected = float(expected_depth(max_samples))
    return mean_path_length / expected if expected else mean_path_length * 0.0 + 1.0


def grow_trees_from_pool(
    pool: np.ndarray, n_rows: int, n_trees: int, size: int, seed: int
) -> Nodes:
    """Grow each tree on ``size`` rows, as if sampled from all ``n_rows`` without replacement.

    ``pool`` is a prefix of a random permutation of those rows. Each tree samples indices from
    ``range(n_rows)``, and the k-th smallest distinct index across all trees maps to the k-th row of the pool.
    """
    rng = np.random.default_rng(seed)
    row_indices = np.concatenate(
        [rng.choice(n_rows, size, replace=False) for _ in range(n_trees)]
    )
    samples = pool[np.unique(row_indices, return_inverse=True)[1]]
    return grow_trees(samples.reshape(n_trees, size, -1), rng)


def grow_trees(samples: np.ndarray, rng: np.random.Generator) -> Nodes:
    """Grow one tree per sample, breadth-first and vectorized across trees."""
    n_trees, size, n_features = samples.shape
    max_depth = (max(size, 2) - 1).bit_length()
    points = np.ascontiguousarray(samples.reshape(-1, n_features).T)
    tree = np.arange(n_trees)
    node = np.ones(n_trees, int)
    count = np.full(n_trees, size)
    levels = []
    for depth in range(max_depth + 1):
        feature, threshold = _choose_splits(points, count, rng)
        is_internal = (feature != LEAF) & (depth < max_depth)
        levels.append(
            (
                tree,
                node,
                np.where(is_internal, feature, LEAF),
                np.where(is_internal, threshold, 0.0),
                count,
            )
        )
        if not is_internal.any():
            break
        active_indices = np.flatnonzero(np.repeat(is_internal, count))
        parent = np.repeat(np.flatnonzero(is_internal), count[is_internal])
        child = 2 * parent + (
            points[feature[parent], active_indices] > threshold[parent]
        )
        points = points.take(active_indices[np.argsort(child, kind="stable")], axis=1)
        child, count = np.unique(child, return_counts=True)
        tree = tree[child // 2]
        node = 2 * node[child // 2] + child % 2
    tree, node, feature, threshold, count = (
        np.concatenate(part) for part in zip(*levels)
    )
    return {
        "tree_no": tree.astype(np.int32),
        "node_no": node.astype(np.int32),
        "feature_no": feature.astype(np.int32),
        "threshold": threshold,
        "n_rows": count.astype(np.int32),
    }


def _choose_splits(
    points: np.ndarray, count: np.ndarray, rng: np.random.Generator
) -> tuple[np.ndarray, ...]:
    """Choose a random non-constant feature and threshold for each node's run of ``count`` points."""
    starts = np.cumsum(count) - count
    low = np.minimum.reduceat(points, starts, axis=1)
    high = np.maximum.reduceat(points, starts, axis=1)
    is_splittable = high - low > _EPSILON * np.minimum(
        np.abs(high) + 1, (high - low).max(axis=0)
    )
    feature = np.where(is_splittable, rng.random(is_splittable.shape), -1).argmax(
        axis=0
    )
    low, high = (bound[feature, np.arange(len(count))] for bound in (low, high))
    threshold = np.minimum(
        low + rng.random(len(count)) * (high - low), np.nextafter(high, low)
    )
    return np.where(is_splittable.any(axis=0), feature, LEAF), threshold


class PathLengthEvaluator:
    """Callable that computes each row's mean path length through a forest.

    The rows at a node are stored as a bitset, so one operation applies a split to 64 rows. Every
    tree is padded to the same depth with left branches, and a row's branch bits encode its leaf index.
    """

    def __init__(self, nodes: Nodes):
        tree_ids, tree_index = np.unique(nodes["tree_no"], return_inverse=True)
        depth = np.frexp(nodes["node_no"])[1] - 1
        slot = (tree_index << depth) + nodes["node_no"] - (1 << depth)
        is_leaf = nodes["feature_no"] == LEAF
        self.n_trees = len(tree_ids)
        self.height = int(depth.max())
        self.lengths = np.zeros(self.n_trees << self.height)
        self.lengths[(slot << (self.height - depth))[is_leaf]] = depth[
            is_leaf
        ] + expected_depth(nodes["n_rows"][is_leaf])

        # Index the splits by feature, then by threshold.
        splits = np.flatnonzero(~is_leaf & (depth < self.height))
        splits = splits[
            np.lexsort((nodes["threshold"][splits], nodes["feature_no"][splits]))
        ]
        features, starts = np.unique(
            nodes["feature_no"][splits].astype(np.intp), return_index=True
        )
        self.thresholds = dict(
            zip(features, np.split(nodes["threshold"][splits], starts[1:]))
        )
        self.n_splits = len(splits)

        # Per level: split indices, their positions among the incoming branches, tree indices and tree start offsets.
        self.levels = []
        depth = depth[splits]
        slot = slot[splits]
        branches = np.arange(self.n_trees)
        for level in range(self.height):
            split_by_slot = np.full(self.n_trees << level, -1)
            split_by_slot[slot[depth == level]] = np.flatnonzero(depth == level)
            positions = np.flatnonzero(split_by_slot[branches] >= 0)
            positions = positions[np.argsort(branches[positions])]
            internal_slots = branches[positions]
            self.levels.append(
                (
                    split_by_slot[internal_slots],
                    positions,
                    *np.unique(internal_slots >> level, return_index=True),
                )
            )
            branches = np.concatenate([2 * internal_slots, 2 * internal_slots + 1])

    def __call__(self, points: np.ndarray) -> np.ndarray:
        batch_size = max(_WALK_WORDS // (self.n_trees + self.n_splits // 64), 1)
        means = np.empty(len(points))
        for start in range(0, len(points), batch_size):
            means[start : start + batch_size] = self._walk(
                points[start : start + batch_size]
            )
        return means

    def _walk(self, points: np.ndarray) -> np.ndarray:
        left_masks = self._at_or_below(points)
        n_words = left_masks.shape[1]
        branches = ~np.zeros((self.n_trees, n_words), np.uint64)
        leaves = np.zeros(
            (self.n_trees, len(points)), np.min_scalar_type((1 << self.height) - 1)
        )
        for splits, positions, trees, starts in self.levels:
            node_bitsets = branches.take(positions, axis=0)
            branches = np.empty((2 * len(splits), n_words), np.uint64)
            left = np.bitwise_and(
                node_bitsets,
                left_masks.take(splits, axis=0),
                out=branches[: len(splits)],
            )
            right = np.bitwise_xor(node_bitsets, left, out=branches[len(splits) :])
            branch_bits = np.zeros((self.n_trees, n_words), "<u8")
            branch_bits[trees] = np.bitwise_or.reduceat(right, starts)
            leaves += leaves
            leaves += np.unpackbits(
                branch_bits.view(np.uint8), axis=1, count=len(points), bitorder="little"
            )
        slots = np.ascontiguousarray(leaves.T) + (
            np.arange(self.n_trees) << self.height
        )
        # All indices are in range; "wrap" is used only because it is NumPy's fastest gather mode.
        return self.lengths.take(slots, mode="wrap").mean(axis=1)

    def _at_or_below(self, points: np.ndarray) -> np.ndarray:
        """Return a bitset per split of the rows that do not exceed its threshold."""
        word_index, bit_index = np.divmod(np.arange(len(points)), 64)
        bit_masks = np.uint64(1) << bit_index.astype(np.uint64)
        n_words = word_index[-1] + 1
        bitsets = np.empty((self.n_splits, n_words), np.uint64)
        start = 0
        for feature, thresholds in self.thresholds.items():
            # Set each row's bit at the first threshold it does not exceed; cumsum propagates it to all higher ones.
            threshold_index = np.searchsorted(
                thresholds, np.fmax(points[:, feature], -np.inf)
            )
            deltas = np.zeros((len(thresholds) + 1, n_words), np.uint64)
            np.add.at(deltas.ravel(), threshold_index * n_words + word_index, bit_masks)
            np.cumsum(deltas[:-1], axis=0, out=bitsets[start : start + len(thresholds)])
            start += len(thresholds)
        return bitsets
