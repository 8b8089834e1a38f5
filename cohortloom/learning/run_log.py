"""An append-only log with one row per training run, plus the artifacts behind each run's metrics."""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from cohortloom.concurrency import run_concurrently
from cohortloom.evaluation import confusion, groups, ranking
from cohortloom.functions import rates
from cohortloom.learning.saved import FitResult
from cohortloom.learning.search import Trial
from cohortloom.sources.literals import literal_table
from cohortloom.sources.locations import Location

RATES = ("accuracy", "sensitivity", "specificity", "ppv")
AREAS = ("roc_auc", "average_precision")
RACE_GAPS = ("parity_difference", "odds_difference")

SCHEMA = ", ".join(
    [
        "logged_at timestamp, experiment string, learner string, data_set string, feature_set string",
        "settings map<string, string>, switches map<string, string>, n_train long, n_train_positive long",
        *(f"{name} long" for name in rates.CONFUSION_COLUMNS),
        *(f"{name} double" for name in (*RATES, *AREAS)),
        *(f"race_{name} double" for name in RACE_GAPS),
    ]
)
TRIALS_SCHEMA = "trial int, settings map<string, string>, recall double"


class RunLog:
    """Manage the ``run_log`` table and ``runs`` artifact directory under an output location.

    Each run writes to its own subdirectories, so earlier runs are never modified and concurrent runs do not conflict.
    ``runs/<run_id>`` contains the ``model`` and its patient IDs, the ``class_report``, the ``outcome_counts`` per
    split and, for a tuned model, the ``trials``. A run is added to the table only after all its artifacts are written.
    """

    def __init__(self, output: Location):
        self.spark = output.spark
        self._output = output

    def folder_of(self, run_id: str) -> Location:
        return self._output / f"runs/{run_id}"

    def record(
        self,
        experiment: str,
        fit_result: FitResult,
        data_set: str,
        switches: Mapping,
        trials: Sequence[Trial] = (),
    ) -> dict:
        """Evaluate the model, log the run and return its entry. The test set must have a ``race`` column."""
        run_id, model = uuid.uuid4().hex, fit_result.model
        run_dir = self.folder_of(run_id)
        scores_df = fit_result.test_scores()
        metrics = ranking.summarise_all(scores_df).select(
            *rates.CONFUSION_COLUMNS, *rates.rates_or_zero(*RATES), *AREAS
        )
        gaps = groups.fairness_gaps(
            confusion.compute_confusion_matrix(scores_df, ["race"]), []
        )
        gaps = gaps.select(*(col(name).alias(f"race_{name}") for name in RACE_GAPS))
        reports = {
            "class_report": confusion.class_report(scores_df, [], {"all": lit(True)}),
            "outcome_counts": fit_result.patients()
            .groupBy("split", "outcome")
            .agg(count("*").alias("n_patients")),
        }
        if trials:
            trial_rows = [
                (trial.number, _stringify_values(trial.learner.settings), trial.recall)
                for trial in trials
            ]
            reports["trials"] = literal_table(self.spark, trial_rows, TRIALS_SCHEMA)
        write_tasks = [
            partial(report_df.write.parquet, str(run_dir / name))
            for name, report_df in reports.items()
        ]
        write_tasks.append(partial(fit_result.save, run_dir / "model"))
        metrics, gaps, *_ = run_concurrently(
            self.spark, metrics.first, gaps.first, *write_tasks
        )

        entry = {
            "logged_at": datetime.now(timezone.utc),
            "experiment": experiment,
            "learner": model.learner.kind,
            "data_set": data_set,
            "feature_set": model.inputs.name,
            "settings": _stringify_values(model.learner.settings),
            "switches": _stringify_values(switches),
            "n_train": model.n_train,
            "n_train_positive": model.n_train_positive,
            **metrics.asDict(),
            **gaps.asDict(),
        }
        entry_df = literal_table(self.spark, [list(entry.values())], SCHEMA)
        entry_df.write.parquet(str(self._output / f"run_log/run_id={run_id}"))
        return entry | {"run_id": run_id}

    def read(self) -> DataFrame:
        return self.spark.read.schema(f"{SCHEMA}, run_id string").parquet(
            str(self._output / "run_log")
        )


def _stringify_values(values: Mapping[str, object]) -> dict[str, str]:
    return {name: str(value) for name, value in values.items()}
