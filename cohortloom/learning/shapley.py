"""Exact Shapley values for boosted trees, in log-odds, computed against the full background dataset.

The value of a feature coalition is the mean prediction after substituting the patient's values for those features in
every background row (interventional TreeSHAP; Lundberg et al., Nature Machine Intelligence 2, 2020). A leaf's
contribution depends only on which of its path conditions a patient fails, and few such patterns occur in practice.
The computation therefore has two steps:

1. Aggregate background patient counts by leaf and pattern.
2. Scan the patients, comparing each patient's pattern with the background patterns for every leaf.

The cost is linear in the size of both datasets, so neither needs sampling, and trees may have any depth.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from cohortloom.clinical import PATIENT
from cohortloom.learning.explanations import create_empty_contributions
from cohortloom.learning.inputs import VECTOR_COLUMN
from cohortloom.learning.models import RiskModel
from cohortloom.shipping import ship_package
from cohortloom.sources.locations import Location
from cohortloom.sources.scratch import materialize

# Pattern counts are serialized in the task closure. Models above this limit take multiple passes over the patients.
PATTERNS_PER_PASS = 2_000_000
PAIRS_PER_CHUNK = 1_000_000


class Leaf(NamedTuple):
    """A tree leaf, reached when ``lows < input[features] <= highs`` holds for every feature on its path."""

    log_odds: float
    features: np.ndarray
    lows: np.ndarray
    highs: np.ndarray

    def patterns(self, inputs: np.ndarray) -> np.ndarray:
        """Return a bitmask of failed path conditions for each input row."""
        patterns = np.zeros(
            len(inputs), np.min_scalar_type(2 ** len(self.features) - 1)
        )
        for feature, low, high in zip(
            self.features[::-1], self.lows[::-1], self.highs[::-1]
        ):
            patterns += patterns + (
                (inputs[:, feature] <= low) | (inputs[:, feature] > high)
            ).view(np.uint8)
        return patterns

    def tally(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct patterns in ascending order and their counts. Only long paths require a sort."""
        if 2 ** len(self.features) > len(patterns):
            return np.unique(patterns.astype(np.int64), return_counts=True)
        counts = np.bincount(patterns)
        return np.flatnonzero(counts), counts[counts > 0]

    def shapley_values(
        self, own: np.ndarray, background: np.ndarray, frequencies: np.ndarray
    ) -> np.ndarray:
        """Compute each condition's Shapley value for each patient pattern in ``own``.

        The ``background`` patterns are weighted by their relative ``frequencies``. A coalition reaches the leaf if it
        includes every condition the background row fails and none that the patient fails.
        """
        bits = np.arange(len(self.features))
        failed = (own[:, None] >> bits) & 1
        required = (background[:, None] >> bits) & 1
        n_failed = failed.sum(axis=1, keepdims=True)
        n_required = required.sum(axis=1)
        factorials = np.cumprod(np.append(1.0, bits + 1))
        weights = (
            factorials[n_failed]
            * factorials[n_required]
            / factorials.take(n_failed + n_required, mode="clip")
        )
        weights *= self.log_odds * frequencies * (own[:, None] & background == 0)
        negative_terms = (
            failed * weights.sum(axis=1, keepdims=True) / np.maximum(n_failed, 1)
        )
        return weights / np.maximum(n_required, 1) @ required - negative_terms


def compute_tree_contributions(
    model: RiskModel,
    model_dir: Location,
    background_df: DataFrame,
    patients_df: DataFrame,
) -> DataFrame:
    """Return each patient's ``contributions`` array, with the mean background log-odds as ``base_value``.

    The contributions and base value sum to the patient's predicted log-odds.
    """
    if model.pipeline is None:
        return create_empty_contributions(patients_df).withColumn(
            "base_value", lit(0.0)
        )
    ship_package(patients_df.sparkSession)
    leaves = read_leaves(model, model_dir)
    batch_counts_df = _prepare_input_arrays(model, background_df).mapInPandas(
        partial(_count_leaf_patterns, leaves), "leaf long, pattern long, n long"
    )
    counts_df = materialize(
        batch_counts_df.groupBy("leaf", "pattern").agg(F.sum("n").alias("n"))
    )
    reached_fraction = F.sum(when(col("pattern") == 0, col("n")).otherwise(0)) / F.sum(
        "n"
    )
    leaf_stats = counts_df.groupBy("leaf").agg(
        count("*").alias("patterns"), reached_fraction.alias("reached")
    )
    leaf_stats = leaf_stats.toArrow().sort_by("leaf")
    base_value = float(
        leaf_stats["reached"].to_numpy() @ [leaf.log_odds for leaf in leaves]
    )
    _, pass_starts = np.unique(
        leaf_stats["patterns"].to_numpy().cumsum() // PATTERNS_PER_PASS,
        return_index=True,
    )

    contributions_df = _prepare_input_arrays(model, patients_df).withColumn(
        "contributions", lit([0.0] * len(model.inputs.features))
    )
    for start, end in pairwise([*pass_starts.tolist(), len(leaves)]):
        counts_pdf = (
            counts_df.where(col("leaf").between(start, end - 1))
            .toArrow()
            .to_pandas()
            .sort_values("pattern")
        )
        add_contributions = partial(
            _add_contributions, dict(enumerate(leaves[start:end], start)), counts_pdf
        )
        contributions_df = materialize(
            contributions_df.mapInPandas(
                add_contributions, contributions_df.schema.toNullable()
            )
        )
    return contributions_df.select(
        PATIENT, "contributions", lit(base_value).alias("base_value")
    )


def read_leaves(model: RiskModel, model_dir: Location) -> list[Leaf]:
    """Read all leaves and their path conditions from the saved model's node table."""
    stages_dir = model_dir / "stages"
    rows = model_dir.spark.read.parquet(
        str(stages_dir / f"{stages_dir.names()[-1]}/data")
    ).collect()
    nodes = {(row.treeID, row.nodeData.id): row.nodeData for row in rows}

    def iter_leaves(
        tree_id: int, weight: float, node_id: int, bounds: dict
    ) -> Iterator[Leaf]:
        node = nodes[tree_id, node_id]
        if node.leftChild < 0:
            lows, highs = np.reshape(list(bounds.values()), (-1, 2)).T
            # Spark's boosted tree outputs sum to half the log-odds.
            yield Leaf(
                2 * weight * node.prediction, np.array(list(bounds), int), lows, highs
            )
            return
        feature, (threshold,) = (
            node.split.featureIndex,
            node.split.leftCategoriesOrThreshold,
        )
        low, high = bounds.get(feature, (-math.inf, math.inf))
        yield from iter_leaves(
            tree_id,
            weight,
            node.leftChild,
            {**bounds, feature: (low, min(high, threshold))},
        )
        yield from iter_leaves(
            tree_id,
            weight,
            node.rightChild,
            {**bounds, feature: (max(low, threshold), high)},
        )

    return [
        leaf
        for tree_id, weight in enumerate(model.classifier.treeWeights)
        for leaf in iter_leaves(tree_id, weight, 0, {})
    ]


def _prepare_input_arrays(model: RiskModel, patients_df: DataFrame) -> DataFrame:
    return model.prepare(patients_df).select(
        PATIENT, vector_to_array(col(VECTOR_COLUMN)).alias("inputs")
    )


def _count_leaf_patterns(
    leaves: list[Leaf], batches: Iterator[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    for batch in batches:
        inputs = np.asfortranarray(np.stack(batch["inputs"]))
        leaves_per_chunk = PAIRS_PER_CHUNK // len(batch) + 1
        for start in range(0, len(leaves), leaves_per_chunk):
            chunk = leaves[start : start + leaves_per_chunk]
            patterns, counts = zip(
                *(leaf.tally(leaf.patterns(inputs)) for leaf in chunk)
            )
            leaf_ids = np.repeat(
                start + np.arange(len(counts)),
                [len(leaf_counts) for leaf_counts in counts],
            )
            yield pd.DataFrame(
                {
                    "leaf": leaf_ids,
                    "pattern": np.concatenate(patterns),
                    "n": np.concatenate(counts),
                }
            )


def _add_contributions(
    leaves: dict[int, Leaf], known: pd.DataFrame, batches: Iterator[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    rows_by_leaf = known.groupby("leaf").indices
    patterns = known["pattern"].to_numpy()
    counts = known["n"].to_numpy()
    for batch in batches:
        inputs, contributions = (
            np.asfortranarray(np.stack(batch[name]))
            for name in ("inputs", "contributions")
        )
        for leaf_id, leaf in leaves.items():
            rows, patient_patterns = rows_by_leaf[leaf_id], leaf.patterns(inputs)
            unique_patterns, _ = leaf.tally(patient_patterns)
            chunks = np.array_split(
                unique_patterns, len(unique_patterns) * len(rows) // PAIRS_PER_CHUNK + 1
            )
            frequencies = counts[rows] / counts[rows].sum()
            values = np.vstack(
                [
                    leaf.shapley_values(chunk, patterns[rows], frequencies)
                    for chunk in chunks
                ]
            )
            pattern_indices = np.searchsorted(unique_patterns, patient_patterns)
            for feature, values_by_pattern in zip(leaf.features, values.T):
                contributions[:, feature] += values_by_pattern.take(pattern_indices)
        yield batch.assign(contributions=list(np.ascontiguousarray(contributions)))
