"""Save and load models together with their train/test patient splits."""

from __future__ import annotations

import os
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from cohortloom.clinical import PATIENT
from cohortloom.learning.models import RiskModel
from cohortloom.operators.shuffling import TEST, TRAIN
from cohortloom.sources.locations import Location

ModelFolder = str | os.PathLike | Location

PATIENTS_SCHEMA = f"{PATIENT} long, outcome int, split string"


class FitResult(NamedTuple):
    """A fitted model, its train and test sets, and the flags used to exclude patients from training."""

    model: RiskModel
    train: DataFrame
    test: DataFrame
    without: Sequence[str] = ()

    def patients(self) -> DataFrame:
        """Return the ID, outcome and ``split`` of every train and test patient."""
        train_df = self.train.select(PATIENT, "outcome", lit(TRAIN).alias("split"))
        return train_df.union(self.test.select(PATIENT, "outcome", lit(TEST)))

    def test_scores(self) -> DataFrame:
        return self.model.score(self.test)

    def save(self, folder: Location) -> None:
        """Save the model and write its patient IDs to the ``patients`` subdirectory."""
        self.model.save(folder)
        self.patients().write.parquet(str(folder / "patients"))


class SavedModel:
    """A model loaded from a directory, with access to its train/test split."""

    def __init__(self, spark: SparkSession, folder: ModelFolder):
        self.folder = Location(spark, folder)
        self.model = RiskModel.load(self.folder)

    def patients(self, split: str) -> DataFrame:
        """Return the patient IDs and outcomes for the train or test split."""
        patients_df = self.folder.spark.read.schema(PATIENTS_SCHEMA).parquet(
            str(self.folder / "patients")
        )
        return patients_df.filter(col("split") == split).drop("split")
