"""A study's modelling population, its train/test assignments, and model training."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import asdict
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cohortloom.clinical import PATIENT, features, followup, population
from cohortloom.clinical.domains import TRAINING_DOMAINS, Domain
from cohortloom.clinical.features import VARIANTS
from cohortloom.concurrency import Result, map_concurrently, run_concurrently
from cohortloom.functions import rates
from cohortloom.functions.demographics import fill_null_with_unknown
from cohortloom.functions.logic import any_of
from cohortloom.learning import models
from cohortloom.learning.inputs import FeatureSet, assemble_sparse_vectors
from cohortloom.learning.models import LEARNERS, Learner, RiskModel, TrainingSpec
from cohortloom.learning.run_log import RunLog
from cohortloom.learning.saved import FitResult, SavedModel
from cohortloom.learning.search import Trial
from cohortloom.operators import shuffling
from cohortloom.operators.reshape import Feature, list_features
from cohortloom.operators.sets import with_membership_flags
from cohortloom.operators.shuffling import TEST, TRAIN
from cohortloom.plans.study import Study, stored
from cohortloom.sources.locations import Location
from cohortloom.sources.scratch import materialize
from cohortloom.sources.store import Output, Store
from cohortloom.sources.tables import Source

SELECTED_INPUTS = FeatureSet(
    "selected", tuple(map(features.column_name, features.MODEL_FEATURES))
)
# A negative label is uninformative for a patient with no follow-up.
DEFAULT_EXCLUSIONS = ("no_followup",)
FOLDS = 5


def train_rows(df: DataFrame, without: Sequence[str] = ()) -> DataFrame:
    """Return the train split, excluding patients with any of the training flags in ``without``."""
    return df.filter((col("split") == TRAIN) & ~any_of(map(col, without)))


def held_out_rows(df: DataFrame) -> DataFrame:
    """Return the test split. Training exclusions never apply to it."""
    return df.filter(col("split") == TEST)


def write_scores(
    store: Store, model: RiskModel, df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Score ``df`` and write the given columns with the model's probability and prediction."""
    prediction = rates.predicted(col("probability")).alias("predicted")
    return store.write(
        f"scores/{model.name}",
        model.score(df).select(*columns, "probability", prediction),
    )


class ModelStudy(Study):
    """A study that also trains models.

    ``learners`` overrides the default hyperparameters per model type, e.g. ``{"boosted": {"maxIter": 100}}``.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: Source,
        output: Output = None,
        learners: Mapping[str, Mapping[str, object]] | None = None,
        staged: Sequence[Domain] = TRAINING_DOMAINS,
        **settings,
    ):
        super().__init__(spark, source, output, staged, **settings)
        self.seed = self.settings.seed
        self.run_log = RunLog(self.store.folder)
        self._overrides = learners or {}

    @stored
    def modelling_patients(self) -> DataFrame:
        """The model table's patients and their outcomes, excluding patients on diabetes drugs."""
        patients, treated = run_concurrently(
            self.spark, self.table_patients, lambda: self.drug_exclusions
        )
        excluded = treated.filter(any_of(map(col, self.settings.drug_exclusion_flags)))
        return patients.join(excluded, PATIENT, "left_anti").select(PATIENT, "outcome")

    @stored
    def selected_features(self) -> DataFrame:
        """The selected features of the modelling patients in wide format. Missing values are null."""
        cells, patients = run_concurrently(
            self.spark, self.feature_cells, lambda: self.modelling_patients
        )
        non_missing = cells.filter(col("value") != features.MISSING_VALUE)
        return features.build_feature_table(
            non_missing, patients, PATIENT, features.MODEL_FEATURES, missing=None
        )

    @property
    def split(self) -> DataFrame:
        """The stratified train/test split of the modelling patients, partitioned by ``split`` on disk."""

        def build_split() -> DataFrame:
            patients = self.modelling_patients
            test_fraction = self.settings.test_fraction
            return shuffling.stratified_split(
                patients, PATIENT, "outcome", test_fraction, self.seed
            )

        return self.store.keep(
            "patient_sets/split", build_split, partition_by=["split"]
        )

    @stored
    def folds(self) -> DataFrame:
        """Cross-validation fold assignments for all modelling patients."""
        return self.with_folds(self.modelling_patients)

    def with_flags(self, patients: DataFrame, flags: Sequence[str]) -> DataFrame:
        """Add the training ``flags`` missing from ``patients``, computing only the tables those flags depend on."""
        builders = {
            "no_followup": lambda: followup.find_patients_without_followup(
                *self.gather("cohort", "activity")
            ),
            "early_dropout": lambda: followup.find_older_dropouts(self.retention),
            "sparse_record": lambda: population.find_sparse_records(self.completeness),
        }
        missing = [flag for flag in flags if flag not in patients.columns]
        flagged_dfs = run_concurrently(
            self.spark, *(builders[flag] for flag in missing)
        )
        return (
            with_membership_flags(patients, PATIENT, dict(zip(missing, flagged_dfs)))
            if missing
            else patients
        )

    @stored
    def training_flags(self) -> DataFrame:
        """The modelling patients with all training exclusion flags."""
        return self.with_flags(self.modelling_patients, population.TRAINING_FLAGS)

    @property
    def roles(self) -> DataFrame:
        """Each modelling patient's outcome, split, default exclusion flags, and race and gender for fairness checks."""
        split, demographics, _ = self.gather("split", "demographics", "activity")
        group_cols = (
            fill_null_with_unknown(col(f"{name}_cd")).alias(name)
            for name in ("race", "gender")
        )
        return self.with_flags(split, DEFAULT_EXCLUSIONS).join(
            demographics.select(PATIENT, *group_cols), PATIENT
        )

    @stored
    def training_table(self) -> DataFrame:
        """The selected features joined with ``roles``."""
        features_df, roles = self.gather("selected_features", "roles")
        return roles.join(features_df.drop("outcome"), PATIENT)

    def with_folds(self, patients: DataFrame) -> DataFrame:
        return shuffling.stratified_folds(
            patients, PATIENT, "outcome", FOLDS, self.seed
        )

    def table_features(
        self, variant: str = "standard", without: Sequence[Feature] = ()
    ) -> list[Feature]:
        """List a model table's features regardless of frequency, excluding the outcome and those in ``without``."""
        all_features = list_features(self.model_cells(VARIANTS[variant]))
        return [
            feature
            for feature in all_features
            if feature not in (features.OUTCOME, *without)
        ]

    def vector_table(
        self,
        get_patients: Callable[[], DataFrame],
        variant: str = "standard",
        without: Sequence[Feature] = (),
    ) -> tuple[FeatureSet, DataFrame]:
        """Return a model table's feature set and the patients with a sparse feature vector each.

        ``get_patients`` runs concurrently with the feature listing.
        """
        feature_list, patients = run_concurrently(
            self.spark, partial(self.table_features, variant, without), get_patients
        )
        inputs = FeatureSet.of_cells(VARIANTS[variant].label, feature_list, variant)
        return inputs, assemble_sparse_vectors(
            inputs, patients, self.model_cells(VARIANTS[variant])
        )

    def model_input(self, saved_model: SavedModel, split: str) -> DataFrame:
        """Return a saved model's train or test patients with its input features."""
        inputs = saved_model.model.inputs
        patients = saved_model.patients(split)
        if inputs.assembled:
            return assemble_sparse_vectors(
                inputs, patients, self.model_cells(VARIANTS[inputs.variant])
            )
        return patients.join(self.selected_features.drop("outcome"), PATIENT, "left")

    def learner(self, kind: str, **defaults: object) -> Learner:
        return LEARNERS[kind].using(**{**defaults, **self._overrides.get(kind, {})})

    def train(
        self,
        learner: Learner,
        inputs: FeatureSet = SELECTED_INPUTS,
        df: DataFrame | None = None,
        without: Sequence[str] = DEFAULT_EXCLUSIONS,
    ) -> FitResult:
        """Fit a model on the train split of ``df``, which defaults to the training table.

        Patients with any of the flags in ``without`` are excluded from training.
        """
        df = self.training_table if df is None else df
        if not set(without) <= set(df.columns):
            df = materialize(self.with_flags(df, without))
        train_df = train_rows(df, without)
        return FitResult(
            models.fit(learner, train_df, inputs, self.seed),
            train_df,
            held_out_rows(df),
            without,
        )

    def train_all(
        self,
        learner: Learner,
        configs: Sequence[tuple[FeatureSet, DataFrame, Sequence[str]]],
    ) -> list[FitResult]:
        """Fit one model per ``(inputs, df, flags)`` config as in ``train``, sharing passes over the data.

        Each DataFrame must already contain its flag columns.
        """
        specs = [
            TrainingSpec(learner, train_rows(df, flags), inputs, self.seed)
            for inputs, df, flags in configs
        ]
        return [
            FitResult(model, spec.train, held_out_rows(df), flags)
            for model, spec, (_, df, flags) in zip(
                models.fit_all(specs), specs, configs
            )
        ]

    def train_learners(self, learners: Sequence[Learner]) -> list[FitResult]:
        """Fit each learner on the training table as in ``train``. Boosted learners share passes over the data."""
        train_df = train_rows(self.training_table, DEFAULT_EXCLUSIONS)
        test_df = held_out_rows(self.training_table)
        fitted = models.fit_all(
            [
                TrainingSpec(learner, train_df, SELECTED_INPUTS, self.seed)
                for learner in learners
            ]
        )
        return [
            FitResult(model, train_df, test_df, DEFAULT_EXCLUSIONS) for model in fitted
        ]

    def side_by_side(
        self, experiment: Callable[[str], Result], names: Iterable[str]
    ) -> list[Result]:
        """Concurrently run experiments that each fit a model on the training table. Memory limits the parallelism."""
        parallelism = models.get_fit_parallelism(
            self.training_table, len(SELECTED_INPUTS.features)
        )
        return map_concurrently(self.spark, experiment, names, parallelism)

    def save(self, fit_result: FitResult, suffix: str = "") -> Location:
        """Save the model and its patient IDs as the latest version, named after its learner and feature set."""
        folder = self.store.folder / f"models/{fit_result.model.name}{suffix}"
        fit_result.save(folder)
        return folder

    def log_run(
        self, experiment: str, fit_result: FitResult, trials: Sequence[Trial] = ()
    ) -> dict:
        """Evaluate the model on its test split and append the run to the persistent run log."""
        exclusions = {
            f"exclude_{flag}": flag in fit_result.without
            for flag in population.TRAINING_FLAGS
        }
        return self.run_log.record(
            experiment,
            fit_result,
            self.data_set,
            asdict(self.settings) | exclusions,
            trials,
        )
