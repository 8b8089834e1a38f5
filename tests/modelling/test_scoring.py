"""Tests for batch scoring of tree models on synthetic patient data."""

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import (
    GBTClassificationModel,
    RandomForestClassificationModel,
)

from cohortloom.learning import models
from cohortloom.learning.inputs import FeatureSet
from cohortloom.learning.models import LEARNERS, RiskModel
from cohortloom.sources.formats import MissingColumnsError
from cohortloom.sources.locations import Location
from cohortloom.sources.scratch import materialize

INPUTS = FeatureSet("made_up", ("signal", "noise", "flag"))


def make_synthetic_patients(spark, n_patients=600):
    rng = np.random.default_rng(3)
    signal = rng.normal(size=n_patients)
    flag = (rng.random(n_patients) < 0.15).astype("int32")
    columns = {
        "patient_num": np.arange(n_patients),
        "outcome": (rng.normal(size=n_patients) < signal + 2 * flag).astype("int32"),
        "signal": np.where(rng.random(n_patients) < 0.3, np.nan, signal),
        "noise": rng.normal(size=n_patients).round(1),
        "flag": flag,
    }
    return materialize(spark.createDataFrame(pd.DataFrame(columns)).coalesce(2))


def predict_probabilities(model, df):
    return (
        model.score(df).toPandas().sort_values("patient_num")["probability"].to_numpy()
    )


@pytest.mark.parametrize(
    "learner",
    [
        LEARNERS["boosted"].using(maxIter=3, maxDepth=3, validationShare=0),
        LEARNERS["forest"].using(numTrees=4, maxDepth=10, minInstancesPerNode=1),
    ],
    ids=lambda learner: learner.kind,
)
def test_batch_scoring_matches_spark_ml(spark, learner, tmp_path, monkeypatch):
    patients_df = make_synthetic_patients(spark)
    model_dir = Location(spark, tmp_path / "model")
    model = models.fit(learner, patients_df, INPUTS)
    expected = predict_probabilities(model, patients_df)
    model.save(model_dir)
    monkeypatch.setattr(models, "BATCH_SCORING_PATIENTS", 0)
    for model_class in (GBTClassificationModel, RandomForestClassificationModel):
        monkeypatch.setattr(
            model_class,
            "_transform",
            lambda *_: pytest.fail("patients were scored one by one"),
        )
    reloaded = RiskModel.load(model_dir)
    np.testing.assert_allclose(
        predict_probabilities(reloaded, patients_df), expected, rtol=0, atol=1e-14
    )
    assert reloaded.score(patients_df.where("patient_num < 0")).collect() == []
    with pytest.raises(MissingColumnsError):
        reloaded.score(patients_df.drop("flag"))
