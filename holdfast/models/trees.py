"""Vectorized tree ensemble inference on Arrow batches.

In SQL, an ensemble needs thousands of nested CASE expressions, more than Spark can compile. With arrays, a whole
batch advances one tree level in a few numpy operations. Shallow trees share their split conditions and route
rows as bitmasks, 64 rows per word.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from holdfast.operators.arrays import to_matrix, to_vectors, vector

LEAF = -1

# Rows per block, sized to stay in the CPU cache between trees.
_CACHE_BLOCK_ROWS = 12_000

# Maximum depth of a shallow tree, so that a path fits in one byte, and the limit on distinct shared split conditions.
_SHALLOW_DEPTH, _SHARED_TESTS = 8, 8192

# Binary layout of a serialized node: the fields of `Tree`, in order.
_NODE_DTYPE = np.dtype("<i4, <f8, <i4, <i4, ?, <f8, <f8")


class Tree(NamedTuple):
    """A tree as parallel arrays indexed by node, root first. A leaf has feature `LEAF` and is its own child."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    missing_left: np.ndarray
    leaf: np.ndarray
    cover: np.ndarray

    def packed(self) -> bytes:
        """Serialize the nodes to bytes, which are cheap to pass through stages that do not read them."""
        return np.rec.fromarrays(self, _NODE_DTYPE).tobytes()

    @classmethod
    def unpacked(cls, nodes: bytes) -> "Tree":
        """Deserialize a tree from the output of `packed`."""
        return cls(
            *(
                np.frombuffer(nodes, _NODE_DTYPE)[field].copy()
                for field in _NODE_DTYPE.names
            )
        )


def create_leaves(
    values: Sequence[float], covers: Sequence[float], start_index: int = 0
) -> Tree:
    """Create leaf nodes numbered from `start_index`. A single leaf at index 0 is a constant tree."""
    count = len(values)
    node_ids = np.arange(start_index, start_index + count, dtype=np.int32)
    features = np.full(count, LEAF, np.int32)
    missing_left = np.zeros(count, bool)
    return Tree(
        features,
        np.zeros(count),
        node_ids,
        node_ids,
        missing_left,
        np.asarray(values),
        np.asarray(covers),
    )


def goes_left(tree: Tree, node: np.ndarray | int, value: np.ndarray) -> np.ndarray:
    """Return whether each value is below its node's threshold, or is missing at a node that defaults left."""
    below = value < tree.threshold.take(node)
    return (
        below | (np.isnan(value) & tree.missing_left.take(node))
        if tree.missing_left.any()
        else below
    )


def find_leaves(tree: Tree, values: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Return the leaf index for each selected row of a (feature, row) matrix."""
    feature_offsets = tree.feature.astype(np.intp) * values.shape[1]
    children = np.stack([tree.right, tree.left], axis=1).astype(np.intp)
    node = np.zeros(len(rows), np.intp)
    while (offset := feature_offsets.take(node)).max(initial=LEAF) >= 0:
        node = children.take(
            2 * node + goes_left(tree, node, values.take(offset + rows))
        )
    return node


def summed_leaves(trees: Iterable[Tree], values: np.ndarray) -> np.ndarray:
    """Sum the leaf values across trees for each row of a (feature, row) matrix."""
    rows = np.arange(values.shape[1])
    return sum(
        (tree.leaf.take(find_leaves(tree, values, rows)) for tree in trees),
        np.zeros(len(rows)),
    )


class _SharedTests:
    """Ensemble evaluator that unrolls shallow trees into split condition IDs per level and leaf values per path."""

    def __init__(self, trees: Iterable[Tree]):
        self._tests: dict[tuple[int, float, bool], int] = {}
        self._trees = [self._unfolded(tree) or tree for tree in trees]

    def _unfolded(self, tree: Tree) -> tuple[list[np.ndarray], np.ndarray] | None:
        nodes = np.zeros(1, np.intp)
        levels = []
        is_split = tree.feature != LEAF
        while is_split[nodes].any():
            if len(levels) == _SHALLOW_DEPTH or len(self._tests) >= _SHARED_TESTS:
                return None
            levels.append(nodes)
            nodes = np.concatenate([tree.right[nodes], tree.left[nodes]])
        conditions = zip(
            *(
                column[is_split].tolist()
                for column in (tree.feature, tree.threshold, tree.missing_left)
            )
        )
        # A leaf is its own child, so its condition ID does not matter.
        condition_ids = np.zeros(len(is_split), np.intp)
        condition_ids[is_split] = [
            self._tests.setdefault(condition, len(self._tests))
            for condition in conditions
        ]
        return [condition_ids[level] for level in levels], tree.leaf[nodes]

    def summed_leaves(self, values: np.ndarray) -> np.ndarray:
        """Sum the leaf values across trees for each row of a (feature, row) matrix."""
        rows = np.arange(values.shape[1])
        num_words = values.shape[1] // 64 + 1
        split_masks = np.empty((len(self._tests), num_words), np.uint64)
        is_left = np.zeros(64 * num_words, bool)
        for mask, (feature, threshold, missing_left) in zip(split_masks, self._tests):
            below = values[feature] < np.float64(threshold)
            is_left[: len(rows)] = (
                below | np.isnan(values[feature]) if missing_left else below
            )
            mask[:] = np.packbits(is_left).view(np.uint64)
        output = np.zeros(len(rows))
        node_masks = np.empty((1 << _SHALLOW_DEPTH, num_words), np.uint64)
        for tree in self._trees:
            if isinstance(tree, Tree):
                output += tree.leaf.take(find_leaves(tree, values, rows))
                continue
            (levels, leaves), paths, node_masks[0] = (
                tree,
                np.zeros(len(rows), np.uint8),
                ~np.uint64(0),
            )
            for condition_ids in levels:
                right = node_masks[: len(condition_ids)]
                left = node_masks[len(condition_ids) : 2 * len(condition_ids)]
                right ^= np.bitwise_and(
                    right, split_masks.take(condition_ids, axis=0), out=left
                )
                paths += np.unpackbits(
                    np.bitwise_or.reduce(left).view(np.uint8), count=len(rows)
                ) * len(condition_ids)
            output += leaves.take(paths)
        return output


@dataclass(frozen=True)
class TreeModel:
    """An additive tree ensemble. If `log_odds` is set, the summed leaf values are converted to a probability."""

    features: tuple[str, ...]
    trees: tuple[Tree, ...]
    log_odds: bool

    @cached_property
    def _shared(self) -> _SharedTests:
        return _SharedTests(self.trees)

    def predict(self, values: np.ndarray) -> np.ndarray:
        """Predict the probability or value for each row of a (feature, row) matrix."""
        blocks = np.array_split(
            values, values.shape[1] // _CACHE_BLOCK_ROWS + 1, axis=1
        )
        output = np.concatenate(
            [
                self._shared.summed_leaves(np.ascontiguousarray(block))
                for block in blocks
            ]
        )
        return np.exp(-np.logaddexp(0, -output)) if self.log_odds else output

    def prediction(self) -> Column:
        """Return a Column that predicts the probability or value from the model's feature columns."""

        def predict(vectors: pa.Array) -> pa.Array:
            return pa.array(self.predict(to_matrix(vectors, len(self.features))))

        return F.arrow_udf(predict, "double")(F.expr(vector(self.features)))


def predictions(models: Sequence[TreeModel], features: Sequence[str]) -> Column:
    """Return an array Column of predictions from models with the same features, converting each row only once."""

    def predict(vectors: pa.Array) -> pa.Array:
        values = to_matrix(vectors, len(features))
        return to_vectors(np.array([model.predict(values) for model in models]))

    return F.arrow_udf(predict, "array<double>")(F.expr(vector(features)))
