"""Sparsity-aware gradient-boosted trees, with support for training multiple models at once.

Spark ML's boosting scans every feature of every patient, even when only a dozen out of thousands are populated. This
module caches patients across the cluster in sparse form, so cost scales with the number of populated cells. One
aggregation per tree level builds histograms by node and bin for all models, and splits follow Spark ML's rules.

Values are quantised so that their sums are exact, which makes each model independent of the number of partitions.
"""

from __future__ import annotations

import gc
import math
import pickle
from collections.abc import Generator, Iterable, Iterator, Mapping, Sequence
from functools import cache, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64

from cohortloom.clinical import PATIENT
from cohortloom.concurrency import map_concurrently
from cohortloom.learning.bins import BinnedRows, Bins, find_bins
from cohortloom.learning.trees import Ensemble, Tree, to_spark_model, predict_leaves
from cohortloom.operators.sets import union_all
from cohortloom.shipping import ship_package
from cohortloom.sources.locations import Location

SUPPORTED_PARAMS = {
    *("maxIter", "maxDepth", "maxBins", "stepSize", "minInstancesPerNode"),
    *("subsamplingRate", "featureSubsetStrategy", "validationShare", "validationTol"),
}

BLOCK_ROWS = 65_535
MIN_ROWS_PER_TASK = 50_000
MAX_ROWS_PER_TASK = 1_000_000
# Completed trees are sent with every pass until they total this many levels, then applied to the cached margins.
PENDING_LEVELS = 12
UPDATES_PER_CHECKPOINT = 10
# If the partition histograms hold more values than this in total, merge them on the executors before collecting.
COLLECTED_TOTALS = 16_000_000
# Gains below this threshold are rounding noise.
MIN_GAIN = 1e-20

WeightedTrees = list[tuple[float, Tree]]


class FitSpec(NamedTuple):
    """The inputs for fitting one model. ``counts`` holds row counts indexed by validation flag and outcome."""

    estimator: Ensemble
    rows: DataFrame
    counts: np.ndarray
    bins: Bins

    @classmethod
    def of(
        cls,
        estimator: Ensemble,
        prepared_df: DataFrame,
        ids: DataFrame,
        counts: np.ndarray,
        features: int,
    ):
        """Build a spec from sparse rows with ``outcome`` and ``validates``. ``ids`` lists the training patients."""
        df = prepared_df.select(
            PATIENT, col("outcome").cast("int"), "validates", "positions", "values"
        )
        num_patients = int(counts[0].sum())
        weights = compute_class_weights(counts[0])
        bins = find_bins(
            df,
            ids,
            num_patients,
            weights,
            features,
            estimator.getMaxBins(),
            estimator.getSeed(),
        )
        return cls(estimator, df, counts, bins)


class PatientBlock(NamedTuple):
    """Patients with the same model, validation flag and outcome. ``margins`` holds half their current log-odds."""

    model: int
    validates: bool
    outcome: int
    weight: float
    grid: float
    lots: np.ndarray
    rows: BinnedRows
    margins: np.ndarray


class HistogramRequest(NamedTuple):
    """A request for the histograms of ``nodes`` in tree ``number``, with ``share`` as the subsampling rate."""

    number: int
    tree: Tree
    nodes: np.ndarray
    share: float


def boost(problems: Sequence[FitSpec]) -> list[GBTClassificationModel]:
    """Fit all models together, sharing each pass over the data."""
    spark = problems[0].rows.sparkSession
    trees: list[WeightedTrees] = [[] for _ in problems]
    growers = [
        _grow_trees(spec, model_trees) for spec, model_trees in zip(problems, trees)
    ]
    requests, num_applied = dict(enumerate(map(next, growers))), [0] * len(problems)
    num_partitions, partitions_per_model = layout(problems, MIN_ROWS_PER_TASK)
    blocks = _BlockCache(
        spark, partition_into_blocks(problems, num_partitions, partitions_per_model)
    )
    try:
        while requests:
            pending = {model: trees[model][num_applied[model] :] for model in requests}
            if sum(
                tree.depth or 1
                for model_trees in pending.values()
                for _, tree in model_trees
            ) >= PENDING_LEVELS * len(pending):
                blocks.update(pending)
                pending, num_applied = {model: [] for model in requests}, list(
                    map(len, trees)
                )
            histogram_size = sum(
                3
                * partitions_per_model[i]
                * len(requests[i].nodes)
                * len(problems[i].bins.bounds)
                for i in requests
            )
            totals = blocks.aggregate(
                pending, requests, math.ceil(histogram_size / num_partitions)
            )
            for model in list(requests):
                try:
                    requests[model] = growers[model].send(
                        (totals[model, False], totals.get((model, True)))
                    )
                except StopIteration:
                    del requests[model]
    finally:
        blocks.close()

    def build_model(model: int) -> GBTClassificationModel:
        return to_spark_model(
            spark, problems[model].estimator, problems[model].bins, trees[model]
        )

    return map_concurrently(spark, build_model, range(len(problems)))


class _BlockCache:
    """Executor-side cache of patient blocks. Older versions are unpersisted once a pass materialises the latest."""

    def __init__(self, spark: SparkSession, blocks: RDD):
        self._spark = spark
        self._tasks = blocks.getNumPartitions()
        self._versions: list[RDD] = []
        self._checkpoints: list[RDD] = []
        self._updates = 0
        self._keep(blocks)

    def update(self, pending: Mapping[int, WeightedTrees]) -> None:
        self._keep(
            self._versions[-1].mapPartitions(partial(_apply_pending_trees, pending))
        )

    def aggregate(
        self,
        pending: Mapping[int, WeightedTrees],
        requests: Mapping[int, HistogramRequest],
        values_per_partition: int,
    ) -> dict:
        depth = max(
            1,
            math.ceil(
                math.log(self._tasks, max(2, COLLECTED_TOTALS // values_per_partition))
            ),
        )
        totals = (
            self._versions[-1]
            .mapPartitions(partial(_compute_partition_totals, pending, requests))
            .treeReduce(_merge_totals, depth)
        )
        self._release(keep=1)
        return totals

    def close(self) -> None:
        self._release(keep=0)

    def _keep(self, blocks: RDD) -> None:
        self._versions.append(blocks.persist(StorageLevel.MEMORY_AND_DISK))
        if (
            self._updates % UPDATES_PER_CHECKPOINT == 0
            and blocks.context.getCheckpointDir()
        ):
            blocks.checkpoint()
            self._checkpoints.append(blocks)
        self._updates += 1

    def _release(self, keep: int) -> None:
        while len(self._versions) > keep:
            self._versions.pop(0).unpersist()
        while len(self._checkpoints) > keep:
            if checkpoint_path := self._checkpoints.pop(0).getCheckpointFile():
                Location(self._spark, checkpoint_path).delete()


def compute_class_weights(counts: np.ndarray) -> np.ndarray:
    """Return balanced class weights, giving each of the two outcomes half of the total weight."""
    return counts.sum() / (2 * counts)


def layout(problems: Sequence[FitSpec], min_rows: int) -> tuple[int, list[int]]:
    """Return the total number of partitions and the number that each model uses."""
    sc = problems[0].rows.sparkSession.sparkContext
    row_counts = [int(spec.counts.sum()) for spec in problems]
    parallelism = min(sc.defaultParallelism, math.ceil(sum(row_counts) / min_rows))
    num_partitions = parallelism * math.ceil(
        sum(row_counts) / (parallelism * MAX_ROWS_PER_TASK)
    )
    return num_partitions, [
        min(num_partitions, math.ceil(count / min_rows)) for count in row_counts
    ]


# Executor-side processing


def partition_into_blocks(
    problems: Sequence[FitSpec],
    num_partitions: int,
    partitions_per_model: Sequence[int],
) -> RDD:
    """Hash-partition each model's patients evenly across its assigned partitions and pack them into blocks."""

    def add_partition_keys(model: int, spec: FitSpec) -> DataFrame:
        kind = 4 * model + 2 * col("validates").cast("int") + col("outcome")
        patient_hash = xxhash64(lit(f"lot {spec.estimator.getSeed()}"), PATIENT)
        partition_id = (
            sum(partitions_per_model[:model])
            + pmod(patient_hash, lit(partitions_per_model[model])).cast("int")
        ) % num_partitions
        key_cols = (
            partition_id.alias("task"),
            kind.alias("kind"),
            patient_hash.alias("lot"),
        )
        return spec.rows.select(*key_cols, "positions", "values").coalesce(
            partitions_per_model[model]
        )

    ship_package(problems[0].rows.sparkSession)
    partitioned_df = union_all(
        add_partition_keys(*item) for item in enumerate(problems)
    ).repartitionById(num_partitions, "task")
    pack = partial(_pack_blocks, [(spec.counts, spec.bins) for spec in problems])
    return (
        partitioned_df.sortWithinPartitions("kind")
        .mapInArrow(pack, "block binary")
        .rdd.map(lambda row: pickle.loads(row[0]))
    )


def _pack_blocks(
    models: Sequence[tuple[np.ndarray, Bins]], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for table in _group_batches_by_kind(batches):
        model, flags = divmod(table["kind"][0].as_py(), 4)
        (counts, bins), (is_validation, outcome) = models[model], divmod(flags, 2)
        # Sums are bounded by 4 * row count: the weights sum to the number of patients, and no target exceeds 4.
        weight = compute_class_weights(counts[is_validation])[outcome]
        resolution = 2.0 ** (int(4 * counts.sum()).bit_length() - 51)
        rows = BinnedRows.of(
            bins, table["positions"].combine_chunks(), table["values"].combine_chunks()
        )
        hashes = table["lot"].to_numpy().astype(np.uint32)
        block = PatientBlock(
            model,
            bool(is_validation),
            outcome,
            weight,
            resolution,
            hashes,
            rows,
            np.zeros(rows.size),
        )
        yield pa.record_batch({"block": [pickle.dumps(block)]})


def _group_batches_by_kind(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer: list[pa.RecordBatch] = []
    for batch in (
        source.slice(i, BLOCK_ROWS)
        for source in batches
        for i in range(0, len(source), BLOCK_ROWS)
    ):
        for kind, start, size in zip(
            *np.unique(batch["kind"].to_numpy(), return_index=True, return_counts=True)
        ):
            if buffer and (
                buffer[0]["kind"][0].as_py() != kind
                or sum(map(len, buffer)) + size > BLOCK_ROWS
            ):
                yield pa.Table.from_batches(buffer)
                buffer = []
            buffer.append(batch.slice(start, size))
    if buffer:
        yield pa.Table.from_batches(buffer)


def _compute_margins(
    block: PatientBlock, trees: WeightedTrees, leaves: Iterator[np.ndarray]
) -> np.ndarray:
    margins = block.margins
    for (weight, tree), leaf_ids in zip(trees, leaves):
        margins = margins + (weight * tree.predictions).take(leaf_ids)
    return margins


def _apply_pending_trees(
    pending: Mapping[int, WeightedTrees], blocks: Iterable[PatientBlock]
) -> Iterator[PatientBlock]:
    """Add the pending trees' predictions to each block's margins, dropping the blocks of finished models."""
    for block in blocks:
        if block.model in pending:
            leaves = predict_leaves(
                [tree for _, tree in pending[block.model]], block.rows
            )
            yield block._replace(
                margins=_compute_margins(block, pending[block.model], leaves)
            )


def _compute_partition_totals(
    pending: Mapping[int, WeightedTrees],
    requests: Mapping[int, HistogramRequest],
    blocks: Iterable[PatientBlock],
) -> Iterator[dict]:
    """Aggregate one partition into validation losses and training histograms, keyed by model and validation flag.

    Histograms hold the negative count, positive count and weighted target sum for each node and bin.
    """
    _freeze_gc()
    totals = {}
    for block in blocks:
        request = requests.get(block.model)
        key = (block.model, block.validates)
        if request is None or block.validates and request.tree.depth:
            continue
        leaves = predict_leaves(
            [*(tree for _, tree in pending[block.model]), request.tree], block.rows
        )
        sign = 2 * block.outcome - 1
        scale = block.weight / block.grid
        signed_logits = 2 * sign * _compute_margins(block, pending[block.model], leaves)
        if block.validates:
            losses = np.log1p(np.exp(-np.abs(signed_logits))) - np.minimum(
                signed_logits, 0
            )
            totals[key] = (
                totals.get(key, 0.0) + np.rint(2 * scale * losses).sum() * block.grid
            )
            continue
        with np.errstate(over="ignore"):
            targets = (
                4 / (1 + np.exp(signed_logits))
                if request.number
                else np.ones(block.rows.size)
            )
        node_to_group = np.full(len(request.tree.slots), -1)
        node_to_group[request.nodes] = np.arange(len(request.nodes))
        groups = node_to_group.take(next(leaves))
        if request.share < 1:
            groups = (groups + 1) * (
                rehash_for_tree(block.lots, request.number) < int(request.share * 2**32)
            ) - 1
        counts, sums = block.rows.totals(
            groups, len(request.nodes), np.rint(sign * scale * targets)
        )
        if key not in totals:
            totals[key] = np.zeros((3, *counts.shape))
        totals[key][block.outcome] += counts
        totals[key][2] += sums * block.grid
    yield totals


@cache
def _freeze_gc() -> None:
    """Exclude loaded modules from the worker's GC after each task, as scanning them takes longer than a pass."""
    gc.collect()
    gc.freeze()


def rehash_for_tree(hashes: np.ndarray, tree: int) -> np.ndarray:
    """Derive per-tree pseudorandom values from the patient hashes using the MurmurHash3 finaliser."""
    mixed = hashes + np.uint32(tree * 0x9E3779B9 % 2**32)
    for shift, factor in ((16, 0x85EBCA6B), (13, 0xC2B2AE35)):
        mixed = (mixed ^ mixed >> shift) * np.uint32(factor)
    return mixed


def _merge_totals(totals: dict, more: dict) -> dict:
    return totals | {
        key: totals[key] + value if key in totals else value
        for key, value in more.items()
    }


# Tree construction from histograms


def _grow_trees(
    spec: FitSpec, trees: WeightedTrees
) -> Generator[HistogramRequest, tuple, None]:
    """Append fitted trees to ``trees``, yielding one histogram request per level.

    A tree's validation loss is received with the next tree's root histogram.
    """
    estimator = spec.estimator
    num_validation_rows = spec.counts[1].sum()
    rng = np.random.default_rng(estimator.getSeed() % 2**64)
    best_loss = math.inf
    best_num_trees = 1
    while num_validation_rows or len(trees) < estimator.getMaxIter():
        root_request = HistogramRequest(
            len(trees),
            Tree.leaves(np.zeros((3, 1))),
            np.array([0]),
            estimator.getSubsamplingRate(),
        )
        totals, loss = yield root_request
        if num_validation_rows and trees:
            loss /= num_validation_rows
            stop_early = best_loss - loss < estimator.getValidationTol() * max(
                loss, 0.01
            )
            if not stop_early and loss < best_loss:
                best_loss, best_num_trees = loss, len(trees)
            if stop_early or len(trees) >= estimator.getMaxIter():
                del trees[best_num_trees:]
                return
        tree = yield from _grow_tree(spec, root_request, totals, rng)
        trees.append((estimator.getStepSize() if trees else 1.0, tree))


def _grow_tree(
    spec: FitSpec,
    root_request: HistogramRequest,
    totals: np.ndarray,
    rng: np.random.Generator,
) -> Generator[HistogramRequest, tuple, Tree]:
    estimator = spec.estimator
    bins = spec.bins
    weights = compute_class_weights(spec.counts[0])
    num_features = len(bins.starts) - 1
    min_instances = estimator.getMinInstancesPerNode()
    subset_size = get_feature_subset_size(
        estimator.getFeatureSubsetStrategy(), num_features
    )

    def apply_class_weights(stats: np.ndarray) -> np.ndarray:
        return np.stack(
            [
                stats[0] + stats[1],
                weights[0] * stats[0] + weights[1] * stats[1],
                stats[2],
            ]
        )

    nodes = root_request.nodes
    cum_totals = _compute_cumulative_totals(totals, bins)
    tree = Tree.leaves(apply_class_weights(cum_totals[..., -1]))
    while tree.depth < estimator.getMaxDepth():
        left = apply_class_weights(cum_totals[..., :-1])
        right = apply_class_weights(cum_totals[..., -1:] - cum_totals[..., :-1])
        is_valid = (left[0] >= min_instances) & (right[0] >= min_instances)
        if subset_size < num_features:
            feature_mask = rng.permuted(
                np.tile(np.arange(num_features) < subset_size, (len(nodes), 1)), axis=1
            )
            is_valid &= np.repeat(feature_mask, np.diff(bins.starts), axis=1)
        with np.errstate(divide="ignore", invalid="ignore"):
            variance_reduction = (
                left[1]
                * right[1]
                * ((left[2] / left[1] - right[2] / right[1]) / (left[1] + right[1]))
                ** 2
            )
        gains = np.where(is_valid, variance_reduction, 0.0)
        to_split = np.flatnonzero(gains.max(axis=1) > MIN_GAIN)
        if not len(to_split):
            break
        split_bins = gains.argmax(axis=1)[to_split]
        children = np.stack(
            [left[:, to_split, split_bins], right[:, to_split, split_bins]], axis=2
        )
        tree = tree.split(
            nodes[to_split],
            split_bins,
            gains[to_split, split_bins],
            children.reshape(3, -1),
        )
        is_splittable = children[0].max(axis=1) >= 2 * min_instances
        if tree.depth == estimator.getMaxDepth() or not is_splittable.any():
            break
        # Histogram subtraction: aggregate only the smaller child and derive the larger one from the parent.
        parents = to_split[is_splittable]
        side = children[0].argmin(axis=1)[is_splittable]
        smaller = tree.lefts[nodes[parents]] + side
        larger = tree.lefts[nodes[parents]] + 1 - side
        totals, _ = yield root_request._replace(tree=tree, nodes=smaller)
        smaller_totals = _compute_cumulative_totals(totals, bins)
        nodes = np.append(smaller, larger)
        cum_totals = np.concatenate(
            [smaller_totals, cum_totals[:, parents] - smaller_totals], axis=1
        )
    return tree


def _compute_cumulative_totals(totals: np.ndarray, bins: Bins) -> np.ndarray:
    """Return per-feature cumulative histograms, followed by the node totals. Each feature's last bin is set to 0."""
    bin_totals = totals[..., :-1].copy()
    node_totals = totals[..., -1:]
    bin_totals[..., bins.usual] = node_totals - np.add.reduceat(
        bin_totals, bins.starts[:-1], axis=2
    )
    bin_totals[..., bins.starts[1:] - 1] -= node_totals
    return np.concatenate([bin_totals.cumsum(axis=2), node_totals], axis=2)


def get_feature_subset_size(strategy: str, features: int) -> int:
    """Return the number of candidate features per node under Spark ML's ``featureSubsetStrategy``."""
    subset_sizes = {"all": features, "auto": features, "onethird": features / 3}
    subset_sizes |= {"sqrt": math.sqrt(features), "log2": max(1, math.log2(features))}
    if strategy.lower() in subset_sizes:
        return math.ceil(subset_sizes[strategy.lower()])
    return (
        int(strategy) if strategy.isdigit() else math.ceil(float(strategy) * features)
    )
