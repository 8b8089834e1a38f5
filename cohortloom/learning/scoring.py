"""Vectorized batch scoring for tree ensembles.

Spark ML evaluates all trees for one row at a time, which has poor cache locality. Here, each task evaluates one tree
at a time over a whole batch. The probabilities match Spark ML's up to floating-point rounding in the sums.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import (
    GBTClassificationModel,
    RandomForestClassificationModel,
)
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, col, get, try_divide

from cohortloom.learning.trees import LEAF, NODE_SCHEMA
from cohortloom.shipping import ship_package
from cohortloom.sources.scratch import new_scratch_location

# Up to this tree size, evaluating every split on all rows is faster than looking up each row's current split.
SMALL_TREE_MAX_NODES = 63


class TreeNodes(NamedTuple):
    """A tree stored as node-indexed arrays, parents before children. Values at or below the threshold go left."""

    features: np.ndarray
    thresholds: np.ndarray
    lefts: np.ndarray
    rights: np.ndarray
    outputs: np.ndarray

    def leaves(self, inputs: np.ndarray) -> np.ndarray:
        """Return each patient's leaf node index. ``inputs`` has shape (n_features, n_patients)."""
        return (
            self._split_by_split(inputs)
            if len(self.lefts) <= SMALL_TREE_MAX_NODES
            else self._level_by_level(inputs)
        )

    def _split_by_split(self, inputs: np.ndarray) -> np.ndarray:
        nodes = np.zeros(inputs.shape[1], np.uint8)
        for node, (feature, threshold, left, right) in enumerate(
            zip(*(array.tolist() for array in self[:-1]))
        ):
            if left != LEAF:
                goes_right = (inputs[feature] > threshold).view(np.uint8)
                nodes += (nodes == node).view(np.uint8) * (
                    goes_right * (right - left) + (left - node)
                )
        return nodes

    def _level_by_level(self, inputs: np.ndarray) -> np.ndarray:
        is_leaf = self.lefts == LEAF
        patient_indices = np.arange(inputs.shape[1])
        children = np.where(
            is_leaf, np.arange(len(is_leaf)), [self.lefts, self.rights]
        ).T.copy()
        feature_offsets = np.maximum(self.features, 0).astype(np.intp) * len(
            patient_indices
        )
        nodes = np.zeros_like(patient_indices)
        level_nodes = np.array([0])
        while len(level_nodes := level_nodes[~is_leaf[level_nodes]]):
            goes_right = inputs.take(
                feature_offsets.take(nodes) + patient_indices
            ) > self.thresholds.take(nodes)
            nodes = children.take(2 * nodes + goes_right)
            level_nodes = children[level_nodes].ravel()
        return nodes


class TreeScorer(NamedTuple):
    """Batch scorer for a tree ensemble. Forest outputs are averaged; boosted outputs sum to half the log-odds."""

    trees: Sequence[TreeNodes]
    is_forest: bool

    @classmethod
    def of(
        cls,
        spark: SparkSession,
        model: GBTClassificationModel | RandomForestClassificationModel,
    ) -> TreeScorer:
        """Build a scorer from a Spark ML model, which only exposes its nodes through its saved files."""
        ship_package(spark)
        is_forest = isinstance(model, RandomForestClassificationModel)
        impurity_stats = col("impurityStats")
        fields = {
            "features": col("split.featureIndex"),
            "thresholds": get("split.leftCategoriesOrThreshold", 0),
            "lefts": col("leftChild"),
            "rights": col("rightChild"),
            "outputs": (
                try_divide(impurity_stats[1], impurity_stats[0] + impurity_stats[1])
                if is_forest
                else col("prediction")
            ),
        }
        scratch_dir = new_scratch_location(spark)
        try:
            model.save(str(scratch_dir))
            nodes_df = (
                spark.read.schema(NODE_SCHEMA)
                .parquet(str(scratch_dir / "data"))
                .select("treeID", "nodeData.*")
            )
            table = (
                nodes_df.withColumns(fields).select("treeID", "id", *fields).toArrow()
            )
        finally:
            scratch_dir.delete()
        table = table.sort_by([("treeID", "ascending"), ("id", "ascending")])
        roots = np.flatnonzero(table["id"].to_numpy() == 0)
        trees = [
            TreeNodes(*arrays)
            for arrays in zip(
                *(np.split(table[name].to_numpy(), roots[1:]) for name in fields)
            )
        ]
        if is_forest:
            # Exclude trees with an empty bootstrap sample from the average.
            return cls([tree for tree in trees if not np.isnan(tree.outputs[0])], True)
        weighted_trees = zip(trees, model.treeWeights)
        return cls(
            [
                tree._replace(outputs=weight * tree.outputs)
                for tree, weight in weighted_trees
            ],
            False,
        )

    def probability(self, inputs: Sequence[Column]) -> Column:
        """Return the positive-class probability, given one non-null double column per feature."""

        @arrow_udf("double")
        def tree_probability(*columns: pa.Array) -> pa.Array:
            return pa.array(
                self._probabilities(np.stack([column.to_numpy() for column in columns]))
            )

        return tree_probability(*inputs)

    def _probabilities(self, inputs: np.ndarray) -> np.ndarray:
        if np.isnan(inputs).any():
            raise ValueError("features must not be NaN")
        raw_scores = np.zeros(inputs.shape[1])
        for tree in self.trees:
            raw_scores += tree.outputs.take(tree.leaves(inputs))
        with np.errstate(over="ignore"):
            return (
                raw_scores / len(self.trees)
                if self.is_forest
                else 1 - 1 / (1 + np.exp(2 * raw_scores))
            )
