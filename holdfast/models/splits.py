"""Executor-side steps of level-wise tree growth: build partial histograms, then find splits in the merged histogram.

Each row contributes two additive statistics, a residual G and a weight H. The leaf value is G/H
and the node score is G^2/H, with optional L1 and L2 regularization. With the gradient and Hessian of a
loss, this is the second-order gradient boosting criterion. With a 0/1 label and a count of 1, it is
the Gini criterion used by random forests.
"""

import math
from collections.abc import Iterable, Sequence
from functools import lru_cache
from typing import NamedTuple

import numpy as np

from holdfast.models.trees import Tree, find_leaves, create_leaves

# Maximum leaves evaluated per tree per step, to bound histogram size. Remaining leaves stay queued for the next step.
LEAVES_PER_STEP = 2048


class TreeParams(NamedTuple):
    """Hyperparameters for growing a tree.

    `draw_odds[k]` is the probability that a row is sampled at most k times. Setting `positive_weight` marks the
    statistics as label counts and sets the positive class weight, which applies to everything except node size.
    """

    draw_odds: tuple[float, ...]
    split_features: int
    features_per_node: bool
    max_depth: float
    min_leaf_size: float
    min_split_size: float = 0.0
    positive_weight: float | None = None
    leaf_scale: float = 1.0
    min_gain: float = 0.0
    l1: float = 0.0
    l2: float = 0.0


class GrowingTree(NamedTuple):
    """Training state for a tree of ensemble `member`, with bin indices as thresholds and cumulative gain per feature.

    `open` is the queue of leaves that may still split, and `depths` holds their depths. An empty queue ends growth.
    """

    member: int
    seed: tuple[int, int]
    rules: TreeParams
    tree: Tree
    open: np.ndarray
    depths: np.ndarray
    gains: np.ndarray


class Splits(NamedTuple):
    """Result of one step: the value and size of each evaluated leaf, and of both children of the leaves at `slots`."""

    examined: np.ndarray
    slots: np.ndarray
    features: np.ndarray
    thresholds: np.ndarray
    gains: np.ndarray
    children: np.ndarray


def init_tree(
    member: int, seed: tuple[int, int], params: TreeParams, features: int
) -> GrowingTree:
    """Initialize a tree with only a root node."""
    root = np.zeros(1, np.intp)
    return GrowingTree(
        member,
        seed,
        params,
        create_leaves([0.0], [0.0]),
        root,
        root,
        np.zeros(features),
    )


def _shuffle_features(
    seed: tuple[int, ...], num_leaves: int, features: int
) -> np.ndarray:
    return np.random.default_rng(seed).random((num_leaves, features)).argsort()


@lru_cache(maxsize=1024)
def _get_tree_feature_order(seed: tuple[int, int], features: int) -> np.ndarray:
    return _shuffle_features((*seed, 1), 1, features)


def get_histogram_layout(
    state: GrowingTree, bin_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the candidate features for each leaf in this step, and their bin offsets in the flat histogram."""
    params = state.rules
    num_leaves = min(len(state.open), LEAVES_PER_STEP)
    if params.features_per_node:
        shuffled = _shuffle_features(
            (*state.seed, 1 + state.open[0]), num_leaves, len(bin_counts)
        )
    else:
        shuffled = _get_tree_feature_order(state.seed, len(bin_counts))
    features = np.broadcast_to(
        shuffled[:, : params.split_features], (num_leaves, params.split_features)
    )
    widths = bin_counts[features]
    return features, widths.cumsum().reshape(widths.shape) - widths


def draw_sample_counts(state: GrowingTree, keys: np.ndarray) -> np.ndarray:
    """Return how many times each row is sampled. Deterministic per key, so a retried task draws the same sample."""
    multiplier = np.random.SeedSequence(state.seed).generate_state(
        1, np.uint64
    ) | np.uint64(1)
    hashes = (keys * multiplier) >> np.uint64(11)
    sample_counts = np.zeros(len(keys), np.uint8)
    for cumulative_prob in state.rules.draw_odds:
        sample_counts += hashes >= math.ceil(cumulative_prob * 2**53)
    return sample_counts


def build_histogram(
    state: GrowingTree, bin_counts: np.ndarray, blocks: Iterable[tuple[np.ndarray, ...]]
) -> np.ndarray:
    """Sum the statistics in (keys, bins, statistics) blocks by open leaf, candidate feature and bin."""
    features, offsets = get_histogram_layout(state, bin_counts)
    node_to_slot = np.full(len(state.tree.feature), -1)
    node_to_slot[state.open[: len(features)]] = np.arange(len(features))
    # Pack both statistics into a complex number so that a single scatter-add updates them together.
    histogram = np.zeros(bin_counts[features].sum(), complex)
    for keys, bins, (residuals, weights) in blocks:
        sample_counts = draw_sample_counts(state, keys)
        rows = np.flatnonzero(sample_counts)
        slots = node_to_slot[find_leaves(state.tree, bins, rows)]
        rows, slots = rows[slots >= 0], slots[slots >= 0]
        sampled_stats = (residuals[rows] + 1j * weights[rows]) * sample_counts[rows]
        if state.rules.features_per_node:
            for feature_offsets, offset in zip(features.T * len(keys), offsets.T):
                np.add.at(
                    histogram,
                    offset.take(slots) + bins.take(feature_offsets.take(slots) + rows),
                    sampled_stats,
                )
        else:
            leaf_offsets = offsets[slots, 0]
            for feature, offset in zip(features[0], offsets[0]):
                np.add.at(
                    histogram[offset:],
                    leaf_offsets + bins[feature].take(rows),
                    sampled_stats,
                )
    return histogram


def _compute_value_and_score(
    sums: np.ndarray, params: TreeParams
) -> tuple[np.ndarray, np.ndarray]:
    residual, weight = sums.real, sums.imag
    if params.positive_weight:
        residual, weight = residual * params.positive_weight, weight + residual * (
            params.positive_weight - 1
        )
    if params.l1:
        residual = residual - residual.clip(-params.l1, params.l1)
    value = residual / np.maximum(weight + params.l2, 1e-12)
    return value, value * residual


def _select_best_gains(
    gain: np.ndarray, bounds: np.ndarray, min_gain: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the leaves whose best gain exceeds `min_gain`, and each one's best split within its `bounds`.

    Ties within floating-point tolerance go to the first candidate, so summation order does not affect the result.
    """
    best_gain = np.zeros(len(min_gain))
    num_candidates = np.diff(bounds)
    best_gain[num_candidates > 0] = np.maximum.reduceat(
        gain, bounds[:-1][num_candidates > 0]
    )
    cutoff = np.where(best_gain > min_gain, best_gain * (1 - 1e-9), np.inf)
    best = np.flatnonzero(gain >= cutoff.repeat(num_candidates))
    slots = np.flatnonzero(best_gain > min_gain)
    return slots, best[np.searchsorted(best, bounds[slots])]


def find_splits(
    state: GrowingTree, bin_counts: np.ndarray, histogram: np.ndarray
) -> Splits:
    """Find the best splits with sufficient gain, given `build_histogram` output summed over all partitions."""
    return find_best_splits(
        state.rules, *get_histogram_layout(state, bin_counts), histogram
    )


def find_best_splits(
    params: TreeParams, features: np.ndarray, offsets: np.ndarray, histogram: np.ndarray
) -> Splits:
    """Find the best splits with sufficient gain, given `get_histogram_layout` output and the histogram of all rows."""
    features = features.ravel()
    offsets = offsets.ravel()
    # Each non-empty bin is a candidate split: that bin and all earlier bins go left.
    nonempty_bins = np.flatnonzero(histogram.imag != 0)
    feature_bounds = np.append(
        np.searchsorted(nonempty_bins, offsets), len(nonempty_bins)
    )
    prefix_sums = np.zeros(len(nonempty_bins) + 1, complex)
    leaf_bounds = feature_bounds[:: params.split_features]
    left = histogram.take(nonempty_bins).cumsum(out=prefix_sums[1:])
    num_candidates = np.diff(leaf_bounds)
    totals = np.diff(prefix_sums.take(feature_bounds))[:: params.split_features]
    left -= prefix_sums.take(feature_bounds[:-1]).repeat(np.diff(feature_bounds))
    right = totals.repeat(num_candidates)
    right -= left
    parent_scores = _compute_value_and_score(totals, params)[1]
    gain = _compute_value_and_score(left, params)[1]
    gain += _compute_value_and_score(right, params)[1]
    gain -= parent_scores.repeat(num_candidates)
    gain[np.minimum(left.imag, right.imag) < max(params.min_leaf_size, 1e-6)] = 0
    slots, best = _select_best_gains(
        gain, leaf_bounds, np.maximum(params.min_gain, 1e-9 * parent_scores + 1e-12)
    )

    def compute_leaf_stats(sums: np.ndarray) -> np.ndarray:
        return np.array(
            [_compute_value_and_score(sums, params)[0] * params.leaf_scale, sums.imag]
        )

    children = compute_leaf_stats(np.column_stack([left[best], right[best]]).ravel())
    feature_indices = np.searchsorted(feature_bounds, best, side="right") - 1
    thresholds = nonempty_bins[best] - offsets[feature_indices] + 1
    return Splits(
        compute_leaf_stats(totals),
        slots,
        features[feature_indices],
        thresholds,
        gain[best],
        children,
    )


def apply_splits(state: GrowingTree, splits: Splits) -> GrowingTree:
    """Return the state with the splits applied. Children that are at max depth, too small or pure are not queued."""
    params = state.rules
    evaluated = state.open[:LEAVES_PER_STEP]
    parents = evaluated[splits.slots]
    children = create_leaves(*splits.children, len(state.tree.feature))
    tree = Tree(*map(np.concatenate, zip(state.tree, children)))
    tree.leaf[evaluated], tree.cover[evaluated] = splits.examined
    tree.feature[parents], tree.threshold[parents] = splits.features, splits.thresholds
    tree.left[parents], tree.right[parents] = children.left[::2], children.left[1::2]
    depths = state.depths[splits.slots].repeat(2) + 1
    can_split = (depths < params.max_depth) & (
        children.cover >= max(params.min_split_size, 2 * params.min_leaf_size)
    )
    if params.positive_weight:
        can_split &= np.abs(children.leaf - 0.5) < 0.5 - 1e-12
    return state._replace(
        tree=tree,
        open=np.append(state.open[LEAVES_PER_STEP:], children.left[can_split]),
        depths=np.append(state.depths[LEAVES_PER_STEP:], depths[can_split]),
        gains=state.gains
        + np.bincount(splits.features, splits.gains, len(state.gains)),
    )


def gain_shares(features: Sequence[str], gains: np.ndarray) -> dict[str, float]:
    """Return each feature's importance as its share of the total gain."""
    return dict(zip(features, (gains / (gains.sum() or 1)).tolist(), strict=True))
