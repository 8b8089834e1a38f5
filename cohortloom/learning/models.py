"""Train, score, save and load class-balanced risk models."""

from __future__ import annotations

import json
import logging
import math
import threading
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from functools import cached_property, partial
from typing import NamedTuple

import numpy as np
from pyspark.ml import Estimator, Model, Pipeline, PipelineModel
from pyspark.ml.classification import (
    GBTClassifier,
    LogisticRegression,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from cohortloom.clinical import PATIENT
from cohortloom.concurrency import MAX_THREADS, map_concurrently
from cohortloom.functions import rates
from cohortloom.functions.logic import recode
from cohortloom.learning import boosting, forest
from cohortloom.learning.inputs import VECTOR_COLUMN, FeatureSet
from cohortloom.learning.scoring import TreeScorer
from cohortloom.operators.shuffling import is_sampled
from cohortloom.sources.formats import require_columns
from cohortloom.sources.locations import Location
from cohortloom.sources.scratch import get_shared_folder

log = logging.getLogger(__name__)

# Training scans the same rows many times. Partitions should be large enough to amortize task overhead,
# but small enough to fit in memory.
MIN_VALUES_PER_TASK = 2_000_000
MAX_VALUES_PER_TASK = 25_000_000
# Partitions only grow beyond the minimum size once the task count reaches this limit.
MAX_SMALL_FIT_TASKS = 16
# Approximate per-row processing cost, expressed as a number of feature values.
ROW_OVERHEAD = 40
# Sparse boosting holds the histograms of a whole tree level in memory: nodes * features * bins.
MAX_LEVEL_TOTALS = 32_000_000
# Minimum training set size at which batch scoring outweighs the extra Spark jobs needed to read a model's trees.
BATCH_SCORING_PATIENTS = 50_000


@dataclass(frozen=True)
class Learner:
    """A model type and its hyperparameters.

    ``settings`` holds Spark ML classifier params. For logistic regression, ``c`` is the inverse L2 regularization
    strength: the weight of the total loss relative to half the sum of squared coefficients. For boosted trees,
    ``validationShare`` is the fraction of training patients held out for early stopping: trees are added until the
    validation loss stops decreasing or ``maxIter`` is reached.
    """

    kind: str
    settings: Mapping[str, object] = field(default_factory=dict)

    def using(self, **settings: object) -> Learner:
        return Learner(self.kind, {**self.settings, **settings})

    @property
    def validation_share(self) -> float:
        return self.settings.get("validationShare", 0.0)

    def estimator(self, rows: int, seed: int) -> Estimator:
        settings = dict(
            self.settings,
            featuresCol=VECTOR_COLUMN,
            labelCol="outcome",
            weightCol="weight",
        )
        if settings.pop("validationShare", 0.0):
            settings["validationIndicatorCol"] = "validates"
        if self.kind == "logistic":
            # Spark averages the loss, so divide the penalty by the total sample weight.
            estimator = LogisticRegression(
                regParam=1 / (settings.pop("c") * rows),
                standardization=False,
                **settings,
            )
        else:
            estimator = {"boosted": GBTClassifier, "forest": RandomForestClassifier}[
                self.kind
            ](seed=seed, **settings)
        return estimator.setProbabilityCol("class_probabilities")


BOOSTING_PARAMS = {
    "maxIter": 300,
    "validationShare": 0.2,
    "validationTol": 0.0,
    "maxDepth": 2,
    "stepSize": 0.1,
    "minInstancesPerNode": 10,
    "maxBins": 64,
}
FOREST_PARAMS = {"numTrees": 200, "maxDepth": 8, "minInstancesPerNode": 5}
LEARNERS = {
    "boosted": Learner("boosted", BOOSTING_PARAMS),
    "forest": Learner("forest", FOREST_PARAMS),
    "logistic": Learner("logistic", {"c": 1.0, "maxIter": 600, "tol": 1e-7}),
}


@dataclass(frozen=True)
class RiskModel:
    """A fitted pipeline and its training metadata.

    If the training data has no features or lacks a class, ``pipeline`` is None and the model predicts ``constant``.
    """

    learner: Learner
    inputs: FeatureSet
    n_train: int
    n_train_positive: int
    pipeline: PipelineModel | None
    constant: float = rates.CUTOFF

    @property
    def name(self) -> str:
        return f"{self.learner.kind}_{self.inputs.name}"

    @property
    def classifier(self) -> Model:
        return self.pipeline.stages[-1]

    def prepare(self, df: DataFrame) -> DataFrame:
        """Add the feature vector as ``VECTOR_COLUMN``, raising an error if a feature column is missing."""
        self._require_inputs(df)
        return (
            PipelineModel(self.pipeline.stages[:-1]).transform(df)
            if self.pipeline
            else df
        )

    def score(self, df: DataFrame, name: str = "probability") -> DataFrame:
        """Add the positive-class probability as column ``name``."""
        if self._tree_scorer:
            self._require_inputs(df)
            return df.select(
                "*",
                self._tree_scorer.probability(self.inputs.tree_values()).alias(name),
            )
        prepared_df = self.prepare(df)
        if self.pipeline is None:
            return df.withColumn(name, lit(self.constant))
        probability = vector_to_array(col("class_probabilities"))[1]
        return self.classifier.transform(prepared_df).select(
            *df.columns, probability.alias(name)
        )

    def importances(self) -> list[float]:
        """Return a tree model's built-in feature importances, which sum to 1 unless no tree has a split."""
        if self.pipeline is None:
            return [0.0] * len(self.inputs.features)
        return self.classifier.featureImportances.toArray().tolist()

    def save(self, folder: Location) -> None:
        """Save the pipeline in standard Spark ML format, with JSON metadata listing its features."""
        (self.pipeline or PipelineModel([])).write().overwrite().save(str(folder))
        metadata = {
            "learner": asdict(self.learner),
            "inputs": asdict(self.inputs),
            "n_train": self.n_train,
            "n_train_positive": self.n_train_positive,
            "constant": self.constant,
        }
        (folder / "model.json").create_text(json.dumps(metadata, indent=2))

    @classmethod
    def load(cls, folder: Location) -> RiskModel:
        metadata = json.loads((folder / "model.json").read_text())
        learner = Learner(**metadata.pop("learner"))
        inputs = FeatureSet.from_json(metadata.pop("inputs"))
        pipeline = PipelineModel.load(str(folder))
        return cls(
            learner, inputs, pipeline=pipeline if pipeline.stages else None, **metadata
        )

    def _require_inputs(self, df: DataFrame) -> None:
        require_columns(
            df.columns, self.inputs.columns, f"the input of model {self.name}"
        )

    @cached_property
    def _tree_scorer(self) -> TreeScorer | None:
        """The batch scorer, or None if batch scoring does not apply.

        The choice depends only on the model, so identical features get identical scores in every DataFrame.
        """
        has_trees = self.pipeline is not None and self.learner.kind != "logistic"
        if (
            not has_trees
            or self.inputs.assembled
            or self.n_train < BATCH_SCORING_PATIENTS
        ):
            return None
        return TreeScorer.of(SparkSession.active(), self.classifier)


class TrainingSpec(NamedTuple):
    """The learner, training data, feature set and seed for one model."""

    learner: Learner
    train: DataFrame
    inputs: FeatureSet
    seed: int


def outcome_counts(patients_df: DataFrame) -> dict[int, int]:
    """Return the patient count for each observed outcome."""
    return dict(patients_df.groupBy("outcome").count().collect())


def build_class_weight_column(counts: Mapping[int, int]) -> Column:
    """Build balanced class weights that sum to the patient count, with each class contributing half."""
    weights = {
        outcome: sum(counts.values()) / (2 * count) for outcome, count in counts.items()
    }
    return recode(col("outcome"), weights).cast("double")


def fit(
    learner: Learner, train_df: DataFrame, inputs: FeatureSet, seed: int = 42
) -> RiskModel:
    """Fit a class-balanced model to predict ``outcome``. ``train_df`` must have one row per patient."""
    return fit_all([TrainingSpec(learner, train_df, inputs, seed)])[0]


def fit_all(trainings: Sequence[TrainingSpec], threads: int = 1) -> list[RiskModel]:
    """Fit one model per spec. Boosted models share data passes; up to ``threads`` other fits run concurrently."""
    if not trainings:
        return []
    semaphore = threading.Semaphore(threads)
    results = map_concurrently(
        trainings[0].train.sparkSession,
        lambda spec: _start_fit(*spec, semaphore),
        trainings,
    )
    fit_specs = [
        result.problem for result in results if isinstance(result, _PendingBoostedModel)
    ]
    classifiers = iter(boosting.boost(fit_specs) if fit_specs else ())
    return [
        (
            result.finish(next(classifiers))
            if isinstance(result, _PendingBoostedModel)
            else result
        )
        for result in results
    ]


class _PendingBoostedModel(NamedTuple):
    """A boosted model whose trees have not been trained yet."""

    problem: boosting.FitSpec
    finish: Callable[[Model], RiskModel]


def _start_fit(
    learner: Learner,
    train_df: DataFrame,
    inputs: FeatureSet,
    seed: int,
    semaphore: threading.Semaphore,
) -> RiskModel | _PendingBoostedModel:
    flagged_df = train_df.withColumn(
        "validates", is_sampled(PATIENT, learner.validation_share, "validation", seed)
    )
    counts = {False: Counter(), True: Counter()}
    for is_validation, outcome, n_patients in (
        flagged_df.groupBy("validates", "outcome").count().collect()
    ):
        counts[is_validation][outcome] = n_patients
    class_counts = counts[False] + counts[True]
    n_rows = class_counts.total()
    n_positive = class_counts[1]
    if len(class_counts) < 2 or not inputs.features:
        log.warning(
            "the %s model is constant: its %d train patients lack an outcome or features",
            learner.kind,
            n_rows,
        )
        constant = n_positive / n_rows if len(class_counts) == 1 else rates.CUTOFF
        return RiskModel(learner, inputs, n_rows, n_positive, None, constant)
    if learner.validation_share and min(map(len, counts.values())) < 2:
        log.warning(
            "%d train patients are too few to tell whether a second tree would help",
            n_rows,
        )
        return _start_fit(
            learner.using(validationShare=0.0, maxIter=1),
            train_df,
            inputs,
            seed,
            semaphore,
        )

    # Declare the class count in the label metadata to avoid an extra pass to infer it.
    label = col("outcome").alias(
        "outcome", metadata={"ml_attr": {"type": "nominal", "num_vals": 2}}
    )
    weight = when(col("validates"), build_class_weight_column(counts[True])).otherwise(
        build_class_weight_column(counts[False])
    )
    # Partition and sort deterministically so the estimators' internal sampling is reproducible across clusters.
    partitioned_df = (
        flagged_df.select(
            PATIENT, label, weight.alias("weight"), "validates", *inputs.columns
        )
        .repartition(
            _get_training_task_count(
                _estimate_value_count(n_rows, len(inputs.features))
            ),
            PATIENT,
        )
        .sortWithinPartitions(PATIENT)
    )
    # Long boosting runs checkpoint to truncate lineage, so a local session needs a checkpoint directory first.
    get_shared_folder(train_df.sparkSession)
    feature_stages = inputs.preparation(
        train_df, standardise=learner.kind == "logistic"
    )
    estimator = learner.estimator(n_rows, seed)
    build_model = partial(RiskModel, learner, inputs, n_rows, n_positive)
    use_sparse_forest = _should_use_sparse_forest(
        learner, estimator, n_rows, len(inputs.features)
    )
    if not use_sparse_forest and not _should_use_sparse_boosting(
        learner, estimator, n_rows, len(inputs.features)
    ):
        with semaphore:
            return build_model(
                Pipeline(stages=[*feature_stages, estimator]).fit(partitioned_df)
            )
    train_ids_df = partitioned_df.filter(~col("validates")).select(PATIENT)
    class_sizes = np.array(
        [
            [counts[is_validation][outcome] for outcome in (0, 1)]
            for is_validation in (False, True)
        ]
    )
    if class_sizes.sum() < n_rows:
        raise ValueError("every train patient's outcome must be 0 or 1")
    fit_spec = boosting.FitSpec.of(
        estimator,
        inputs.with_tree_entries(flagged_df),
        train_ids_df,
        class_sizes,
        len(inputs.features),
    )
    if use_sparse_forest:
        with semaphore:
            return build_model(
                PipelineModel([*feature_stages, forest.fit_forest(fit_spec)])
            )
    return _PendingBoostedModel(
        fit_spec,
        lambda classifier: build_model(PipelineModel([*feature_stages, classifier])),
    )


def _should_use_sparse_boosting(
    learner: Learner, estimator: Estimator, rows: int, features: int
) -> bool:
    """Return whether to train with ``boosting`` instead of Spark ML.

    Both produce the same trees, apart from differences in row and feature subsampling. When subsampling is enabled,
    Spark ML is preferred as long as the dataset is small enough.
    """
    if learner.kind != "boosted" or not boosting.SUPPORTED_PARAMS.issuperset(
        learner.settings
    ):
        return False
    uses_subsampling = (
        estimator.getSubsamplingRate() < 1
        or estimator.getFeatureSubsetStrategy() != "all"
    )
    if (
        uses_subsampling
        and _estimate_value_count(rows, features) <= 2 * MIN_VALUES_PER_TASK
    ):
        return False
    return (
        2 ** (estimator.getMaxDepth() - 1) * features * estimator.getMaxBins()
        <= MAX_LEVEL_TOTALS
    )


def _should_use_sparse_forest(
    learner: Learner, estimator: Estimator, rows: int, features: int
) -> bool:
    """Return whether to train with ``forest``. As with boosting, small datasets keep Spark ML's sampling."""
    if (
        learner.kind != "forest"
        or not forest.SETTINGS.issuperset(learner.settings)
        or not estimator.getMaxDepth()
    ):
        return False
    n_candidates = (
        estimator.getNumTrees()
        * 2 ** (estimator.getMaxDepth() - 1)
        * forest.competing(estimator, features)
    )
    # Most features are binary, so the average bin count per candidate feature is far below maxBins.
    fits_in_memory = (
        n_candidates * math.sqrt(estimator.getMaxBins()) <= MAX_LEVEL_TOTALS / 2
    )
    return (
        fits_in_memory
        and _estimate_value_count(rows, features) > 2 * MIN_VALUES_PER_TASK
    )


def get_fit_parallelism(train_df: DataFrame, features: int) -> int:
    """Estimate how many models of this size can be trained concurrently within executor memory.

    Training runs a long sequence of short jobs, so a single fit leaves most of the cluster idle.
    """
    capacity = (
        train_df.sparkSession.sparkContext.defaultParallelism * MAX_VALUES_PER_TASK
    )
    return max(
        1,
        min(
            MAX_THREADS,
            capacity // _estimate_value_count(max(train_df.count(), 1), features),
        ),
    )


def _estimate_value_count(rows: int, features: int) -> int:
    return rows * (features + ROW_OVERHEAD)


def _get_training_task_count(values: int) -> int:
    return max(
        min(MAX_SMALL_FIT_TASKS, values // MIN_VALUES_PER_TASK),
        math.ceil(values / MAX_VALUES_PER_TASK),
    )
