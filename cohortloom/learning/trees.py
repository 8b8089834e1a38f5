"""Trees that grow from totals per feature range, and their form as a Spark ML model."""

from __future__ import annotations

import json
import time
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.sql import SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cohortloom.learning.bins import BinnedRows, Bins
from cohortloom.sources.locations import Location
from cohortloom.sources.scratch import new_scratch_location

LEAF = -1
# Following a tree split by split pays off for as long as its nodes' numbers fit in a byte and it has many patients.
MAX_BYTE_NODES = 255
MIN_PATIENTS_PER_NODE = 50
SPLIT_CACHE_SIZE = 512
TREE_SCHEMA = "treeID int, metadata string, weights double"
NODE_SCHEMA = (
    "treeID int, nodeData struct<id int, prediction double, impurity double, impurityStats array<double>, "
    "rawCount long, gain double, leftChild int, rightChild int, "
    "split struct<featureIndex int, leftCategoriesOrThreshold array<double>, numCategories int>>"
)

Ensemble = GBTClassifier | RandomForestClassifier


class Tree(NamedTuple):
    """Arrays by node. Patients up to a node's ``slots`` entry go to its ``lefts`` entry, the others to the next."""

    depth: int
    slots: np.ndarray
    lefts: np.ndarray
    gains: np.ndarray
    # The number of patients, their weight, and the weighted sum of their targets.
    totals: np.ndarray

    @classmethod
    def leaves(cls, totals: np.ndarray) -> Tree:
        return cls(
            0,
            *(np.full(totals.shape[1], LEAF, dtype) for dtype in (int, int, float)),
            totals,
        )

    @property
    def predictions(self) -> np.ndarray:
        return np.divide(
            self.totals[2],
            self.totals[1],
            out=np.zeros(len(self.slots)),
            where=self.totals[1] > 0,
        )

    def split(
        self,
        nodes: np.ndarray,
        slots: np.ndarray,
        gains: np.ndarray,
        children: np.ndarray,
    ) -> Tree:
        """The tree with one more level. ``children`` holds the totals of each node's left and right child in turn."""
        grown = Tree(
            self.depth + 1,
            *(np.hstack(parts) for parts in zip(self[1:], Tree.leaves(children)[1:])),
        )
        grown.slots[nodes], grown.gains[nodes] = slots, gains
        grown.lefts[nodes] = len(self.slots) + 2 * np.arange(len(nodes))
        return grown


def predict_leaves(trees: Sequence[Tree], rows: BinnedRows) -> Iterator[np.ndarray]:
    """For each tree, the node in which every patient ends."""
    few = min(MAX_BYTE_NODES, rows.size // MIN_PATIENTS_PER_NODE)
    above = lru_cache(SPLIT_CACHE_SIZE)(rows.above)
    large = _level_by_level([tree for tree in trees if len(tree.slots) > few], rows)
    for tree in trees:
        yield (
            next(large) if len(tree.slots) > few else _split_by_split(tree, rows, above)
        )


def _split_by_split(
    tree: Tree, rows: BinnedRows, above: Callable[[int, int], np.ndarray]
) -> np.ndarray:
    nodes = np.zeros(rows.size, np.uint8)
    features = rows.bins.features(tree.slots)
    for node, (feature, slot, left) in enumerate(
        zip(features.tolist(), tree.slots.tolist(), tree.lefts.tolist())
    ):
        if left != LEAF:
            nodes += (nodes == node).view(np.uint8) * (
                above(feature, slot) + (left - node)
            )
    return nodes


def _level_by_level(trees: Sequence[Tree], rows: BinnedRows) -> Iterator[np.ndarray]:
    features = [rows.bins.features(tree.slots) for tree in trees]
    used = np.unique(np.concatenate([[LEAF], *features]))[1:]
    columns = rows.columns(used)
    patients = np.arange(rows.size)
    for tree, tested in zip(trees, features):
        is_leaf = tree.lefts == LEAF
        places = np.searchsorted(used, tested)
        lefts = np.where(is_leaf, np.arange(len(is_leaf)), tree.lefts)
        limits = np.where(is_leaf, len(rows.bins.bounds), tree.slots).astype(
            columns.dtype
        )
        nodes = (
            lefts[0] + (columns[places[0]] > limits[0])
            if tree.depth
            else np.zeros_like(patients)
        )
        for _ in range(1, tree.depth):
            nodes = lefts.take(nodes) + (
                columns.take((places * rows.size).take(nodes) + patients)
                > limits.take(nodes)
            )
        yield nodes


def to_spark_model(
    spark: SparkSession,
    estimator: Ensemble,
    bins: Bins,
    trees: Sequence[tuple[float, Tree]],
) -> GBTClassificationModel | RandomForestClassificationModel:
    """The weighted trees as an ordinary Spark ML model, which can only be made by loading it from files."""
    settings = {
        parameter.name: value
        for parameter, value in estimator.extractParamMap().items()
    }
    sizes = {"numFeatures": len(bins.starts) - 1, "numTrees": len(trees)}
    is_forest = isinstance(estimator, RandomForestClassifier)
    if is_forest:
        model = RandomForestClassificationModel
        tree_kind = "classification.DecisionTreeClassificationModel"
        sizes["numClasses"] = 2
    else:
        model = GBTClassificationModel
        tree_kind = "regression.DecisionTreeRegressionModel"

    def metadata(kind: str, **fields: object) -> str:
        origin = {
            "timestamp": int(time.time() * 1000),
            "sparkVersion": spark.version,
            "uid": estimator.uid,
        }
        return json.dumps(
            {
                "class": f"org.apache.spark.ml.{kind}",
                "defaultParamMap": {},
                **origin,
                **fields,
            }
        )

    member = metadata(tree_kind, paramMap={})
    members = [
        {"treeID": number, "metadata": member, "weights": weight}
        for number, (weight, _) in enumerate(trees)
    ]
    by_tree = (_iter_node_records(tree, bins, is_forest) for _, tree in trees)
    nodes = [
        {"treeID": number, "nodeData": node}
        for number, some in enumerate(by_tree)
        for node in some
    ]
    folder = new_scratch_location(spark)
    try:
        described = metadata(
            f"classification.{model.__name__}", paramMap=settings, **sizes
        )
        (folder / "metadata/part-00000").create_text(described)
        _write_parquet_table(folder / "treesMetadata", members, TREE_SCHEMA)
        _write_parquet_table(folder / "data", nodes, NODE_SCHEMA)
        return model.load(str(folder))
    finally:
        folder.delete()


def _iter_node_records(tree: Tree, bins: Bins, classifies: bool) -> Iterator[dict]:
    arrays = (
        tree.predictions,
        tree.totals.T,
        tree.gains,
        tree.lefts,
        bins.features(tree.slots),
        bins.bounds[tree.slots],
    )
    for number, fields in enumerate(zip(*(array.tolist() for array in arrays))):
        prediction, (patients, weight, total), gain, left, feature, bound = fields
        thresholds = [] if left == LEAF else [bound]
        # Neither scores nor importances need the targets' variance, so their squares are never summed.
        yield {
            "id": number,
            "prediction": float(prediction > 0.5) if classifies else prediction,
            "impurity": 2 * prediction * (1 - prediction) if classifies else np.nan,
            "impurityStats": (
                [weight - total, total] if classifies else [weight, total, np.nan]
            ),
            "rawCount": int(patients),
            "gain": gain,
            "leftChild": left,
            "rightChild": LEAF if left == LEAF else left + 1,
            "split": {
                "featureIndex": feature,
                "leftCategoriesOrThreshold": thresholds,
                "numCategories": -1,
            },
        }


def _write_parquet_table(folder: Location, records: list[dict], schema: str) -> None:
    content = pa.BufferOutputStream()
    pq.write_table(
        pa.Table.from_pylist(records, to_arrow_schema(StructType.fromDDL(schema))),
        content,
    )
    (folder / "part-00000.parquet").create_bytes(content.getvalue().to_pybytes())
