"""Random hyperparameter search that maximizes recall on a validation set held out from the training data."""

from __future__ import annotations

import random
from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame

from cohortloom.concurrency import map_concurrently
from cohortloom.evaluation.confusion import compute_confusion_matrix
from cohortloom.learning.inputs import FeatureSet
from cohortloom.learning.models import (
    Learner,
    TrainingSpec,
    get_fit_parallelism,
    fit_all,
)

# Maps each model type to a function that samples one candidate's hyperparameters.
SEARCH_SPACES: Mapping[str, Callable[[random.Random], dict]] = {
    "logistic": lambda rng: {
        "c": 10 ** rng.uniform(-2, 1),
        "maxIter": rng.randint(100, 600),
    },
    "forest": lambda rng: {
        "numTrees": rng.randint(50, 800),
        "maxDepth": rng.randint(3, 15),
        "minInstancesPerNode": rng.randint(1, 10),
    },
    "boosted": lambda rng: {
        "maxIter": rng.randrange(100, 601, 50),
        "maxDepth": rng.randint(3, 12),
        "stepSize": rng.uniform(0.01, 0.3),
        "subsamplingRate": rng.uniform(0.5, 1),
        "featureSubsetStrategy": f"{rng.uniform(0.5, 1):.1f}",
        "minInstancesPerNode": rng.randint(1, 300),
    },
}


class Trial(NamedTuple):
    """A candidate learner and its confusion matrix on the validation set."""

    number: int
    learner: Learner
    tp: int
    fp: int
    fn: int
    tn: int

    @property
    def recall(self) -> float:
        return self.tp / (self.tp + self.fn) if self.tp else 0.0


def candidates(base_learner: Learner, count: int, seed: int) -> list[Learner]:
    """Sample ``count`` hyperparameter variants of ``base_learner``, deterministically for a given seed."""
    rng = random.Random(seed)
    return [
        base_learner.using(**SEARCH_SPACES[base_learner.kind](rng))
        for _ in range(count)
    ]


def run_trials(
    learners: list[Learner],
    train_df: DataFrame,
    validation_df: DataFrame,
    inputs: FeatureSet,
    seed: int,
) -> list[Trial]:
    """Fit each candidate on ``train_df`` and compute its confusion matrix on ``validation_df``."""
    specs = [TrainingSpec(learner, train_df, inputs, seed) for learner in learners]
    models = fit_all(specs, get_fit_parallelism(train_df, len(inputs.features)))

    def evaluate_candidate(i: int) -> Trial:
        return Trial(
            i + 1,
            learners[i],
            *compute_confusion_matrix(models[i].score(validation_df), []).first(),
        )

    return map_concurrently(
        train_df.sparkSession, evaluate_candidate, range(len(learners))
    )


def select_best_trial(trials: list[Trial]) -> Trial:
    """Return the trial with the highest recall, breaking ties by lowest trial number."""
    return max(trials, key=lambda trial: (trial.recall, -trial.number))
