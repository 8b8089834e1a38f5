"""Sparsity-aware random forests whose training cost scales with the number of populated cells.

Spark ML stores a bootstrap count for every (patient, tree) pair and traverses the tree again for each pair at every
level. This module caches patients in the sparse blocks from ``boosting`` and derives bootstrap counts from a hash. At
each level, tasks count patients by node and bin. The counts are then reduced by tree, and the reducing task splits
that tree's nodes using Spark ML's rules. The fitted forest is independent of the number of partitions.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark import StorageLevel
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)

from cohortloom.learning.bins import Bins, gather_in_chunks
from cohortloom.learning.boosting import (
    PatientBlock,
    FitSpec,
    compute_class_weights,
    get_feature_subset_size,
    partition_into_blocks,
    layout,
    rehash_for_tree,
)
from cohortloom.learning.trees import LEAF, Tree, to_spark_model, predict_leaves

SETTINGS = {
    "numTrees",
    "maxDepth",
    "maxBins",
    "minInstancesPerNode",
    "featureSubsetStrategy",
    "bootstrap",
}

MIN_ROWS_PER_TASK = 10_000
# Gains below this threshold are rounding noise.
MIN_GAIN = 1e-20
# Poisson(1) inverse CDF table that maps the top 16 bits of a patient's hash to a bootstrap count.
POISSON_LOOKUP = np.searchsorted(
    np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)]),
    (np.arange(2**16) + 0.5) / 2**16,
).astype(np.uint8)


class TreeParams(NamedTuple):
    """Parameters shared by all trees.

    ``competing`` is the number of candidate features per node, and ``fewest`` is the minimum row count per child.
    """

    bins: Bins
    weights: np.ndarray
    competing: int
    fewest: int
    bootstrap: bool
    seed: int

    def weighed(self, counts: np.ndarray) -> np.ndarray:
        """Convert patient counts by outcome to class-weighted ``Tree`` totals, with the outcome as the target."""
        negative, positive = self.weights[:, None] * counts
        return np.stack([counts.sum(axis=0), negative + positive, positive])


class TreeLevel(NamedTuple):
    """The current state of tree ``number``, with the ``nodes`` that can still be split."""

    number: int
    tree: Tree
    nodes: np.ndarray

    def candidates(
        self, rules: TreeParams
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Sample features for each node and return the node index, feature and histogram offset of every pair."""
        rng = np.random.default_rng([rules.seed % 2**64, self.number, self.tree.depth])
        order = rng.random((len(self.nodes), len(rules.bins.usual))).argpartition(
            rules.competing - 1, axis=1
        )
        features = np.sort(order[:, : rules.competing]).ravel()
        starts = np.append(0, np.diff(rules.bins.starts)[features].cumsum())
        return np.repeat(np.arange(len(self.nodes)), rules.competing), features, starts


def competing(estimator: RandomForestClassifier, features: int) -> int:
    """Return the number of candidate features per node."""
    strategy = estimator.getFeatureSubsetStrategy().lower()
    use_sqrt = strategy == "auto" and estimator.getNumTrees() > 1
    return min(
        features, get_feature_subset_size("sqrt" if use_sqrt else strategy, features)
    )


def fit_forest(spec: FitSpec) -> RandomForestClassificationModel:
    """Fit a random forest with one pass over the data per tree level."""
    spark = spec.rows.sparkSession
    estimator = spec.estimator
    bins = spec.bins
    settings = (
        estimator.getMinInstancesPerNode(),
        estimator.getBootstrap(),
        estimator.getSeed(),
    )
    rules = TreeParams(
        bins,
        compute_class_weights(spec.counts[0]),
        competing(estimator, len(bins.usual)),
        *settings,
    )
    root = Tree.leaves(np.zeros((3, 1)))
    levels = {
        tree_id: TreeLevel(tree_id, root, np.array([0]))
        for tree_id in range(estimator.getNumTrees())
    }
    num_partitions, partitions_per_model = layout([spec], MIN_ROWS_PER_TASK)
    blocks = partition_into_blocks(
        [spec], num_partitions, partitions_per_model
    ).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        for _ in range(estimator.getMaxDepth()):
            active = {
                tree_id: level for tree_id, level in levels.items() if len(level.nodes)
            }
            if not active:
                break
            counts = blocks.mapPartitions(
                partial(_compute_partition_counts, rules, active)
            ).reduceByKey(np.add, num_partitions)
            levels |= {
                level.number: level
                for level in counts.map(partial(_split_level, rules, active)).collect()
            }
    finally:
        blocks.unpersist()
    return to_spark_model(
        spark,
        estimator,
        bins,
        [(1.0, _prune_tree(level.tree)) for level in levels.values()],
    )


def _compute_partition_counts(
    rules: TreeParams, levels: Mapping[int, TreeLevel], blocks: Iterable[PatientBlock]
) -> Iterator[tuple[int, np.ndarray]]:
    """Count sampled patients by tree and outcome in each candidate's stored bins, followed by the node totals."""
    bins, counts = rules.bins, {}
    candidates = {tree_id: level.candidates(rules) for tree_id, level in levels.items()}
    # Reserve the last group for out-of-bag patients and those in nodes that can no longer be split.
    stride = max(len(level.nodes) for level in levels.values()) + 1
    index_dtype = np.min_scalar_type(stride * len(bins.usual))
    for block in blocks:
        rows = block.rows
        bin_ids = np.repeat(
            np.arange(len(bins.bounds), dtype=np.int32), np.diff(rows.offsets)
        )
        feature_offsets = (bins.features(bin_ids) * stride).astype(index_dtype)
        for level, leaf_ids in zip(
            levels.values(),
            predict_leaves([state.tree for state in levels.values()], rows),
        ):
            (node_indices, features, starts), num_nodes = candidates[level.number], len(
                level.nodes
            )
            hashes = rehash_for_tree(block.lots, level.number)
            sample_counts = (
                POISSON_LOOKUP.take(hashes >> 16)
                if rules.bootstrap
                else np.ones(rows.size)
            )
            node_to_group = np.full(len(level.tree.slots), stride - 1, index_dtype)
            node_to_group[level.nodes] = np.arange(num_nodes)
            groups = np.maximum(
                gather_in_chunks(node_to_group, leaf_ids),
                (sample_counts == 0) * index_dtype.type(stride - 1),
            )
            is_candidate, bin_offsets = (
                np.zeros(stride * len(bins.usual), dtype) for dtype in (bool, np.int32)
            )
            is_candidate[features * stride + node_indices] = True
            bin_offsets[features * stride + node_indices] = (
                starts[:-1] - bins.starts[features]
            )
            pair_ids = gather_in_chunks(groups, rows.members) + feature_offsets
            matches = np.flatnonzero(gather_in_chunks(is_candidate, pair_ids))
            flat_indices = bin_offsets.take(pair_ids.take(matches)) + bin_ids.take(
                matches
            )
            if level.number not in counts:
                counts[level.number] = np.zeros((2, starts[-1] + num_nodes))
            histogram = counts[level.number][block.outcome]
            histogram[:-num_nodes] += np.bincount(
                flat_indices, sample_counts.take(rows.members.take(matches)), starts[-1]
            )
            histogram[-num_nodes:] += np.bincount(groups, sample_counts, stride)[
                :num_nodes
            ]
    yield from counts.items()


def _split_level(
    rules: TreeParams, levels: Mapping[int, TreeLevel], counted: tuple[int, np.ndarray]
) -> TreeLevel:
    """Grow a tree by one level, choosing the split that most reduces Gini impurity at each node."""
    level, bins = levels[counted[0]], rules.bins
    node_indices, features, starts = level.candidates(rules)
    bin_counts, node_counts = np.split(counted[1].copy(), [starts[-1]], axis=1)
    bin_offsets = starts[:-1] - bins.starts[features]
    num_bins = np.diff(starts)
    bin_counts[:, bin_offsets + bins.usual[features]] = node_counts[
        :, node_indices
    ] - np.add.reduceat(bin_counts, starts[:-1], axis=1)
    bin_counts[:, starts[1:] - 1] -= node_counts[:, node_indices]
    cum_counts = bin_counts.cumsum(axis=1)
    bin_to_node = np.repeat(node_indices, num_bins)
    left = rules.weighed(cum_counts)
    right = rules.weighed(node_counts[:, bin_to_node] - cum_counts)
    with np.errstate(divide="ignore", invalid="ignore"):
        gini_reduction = (
            2
            * left[1]
            * right[1]
            * ((left[2] / left[1] - right[2] / right[1]) / (left[1] + right[1])) ** 2
        )
    gains = np.where(
        (left[0] >= rules.fewest) & (right[0] >= rules.fewest), gini_reduction, 0.0
    )
    best = np.lexsort((-gains, bin_to_node))[starts[: -1 : rules.competing]]
    best = best[gains[best] > MIN_GAIN]
    children = np.stack([left[:, best], right[:, best]], axis=2).reshape(3, -1)
    tree = level.tree if level.tree.depth else Tree.leaves(rules.weighed(node_counts))
    is_splittable = (
        (children[0] >= 2 * rules.fewest)
        & (children[2] > 0)
        & (children[2] < children[1])
    )
    new_tree = tree.split(
        level.nodes[bin_to_node[best]],
        best - np.repeat(bin_offsets, num_bins)[best],
        gains[best],
        children,
    )
    return TreeLevel(
        level.number, new_tree, len(tree.slots) + np.flatnonzero(is_splittable)
    )


def _prune_tree(tree: Tree) -> Tree:
    """Collapse splits whose two leaves predict the same class, matching Spark ML's pruning."""
    lefts = tree.lefts.copy()
    labels = tree.predictions > 0.5
    keep_mask = np.ones(len(tree.lefts), bool)
    for node in np.flatnonzero(lefts != LEAF)[::-1]:
        left = lefts[node]
        if lefts[left] == lefts[left + 1] == LEAF and labels[left] == labels[left + 1]:
            lefts[node], labels[node], keep_mask[left : left + 2] = (
                LEAF,
                labels[left],
                False,
            )
    arrays = (
        np.where(lefts == LEAF, LEAF, array)[keep_mask]
        for array in (tree.slots, keep_mask.cumsum()[lefts] - 1, tree.gains)
    )
    return Tree(tree.depth, *arrays, tree.totals[:, keep_mask])
