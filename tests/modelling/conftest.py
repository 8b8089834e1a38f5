"""Fixtures and small model configurations for the study shared by the model job tests."""

import inspect

import pytest

from cohortloom.jobs import JOBS
from cohortloom.learning import models
from cohortloom.learning.models import RiskModel
from cohortloom.learning.run_log import RunLog
from cohortloom.sources.locations import Location

# The study has too few patients for a validation split, so the number of trees is fixed.
SMALL_LEARNERS = {
    "boosted": dict(
        maxIter=20,
        validationShare=0,
        stepSize=0.15,
        featureSubsetStrategy="onethird",
        minInstancesPerNode=30,
    ),
    "forest": dict(numTrees=50),
}


@pytest.fixture
def logged(spark, output):
    return lambda: RunLog(Location(spark, output)).read().toPandas()


@pytest.fixture
def made_models(monkeypatch):
    """Record every model that is fitted or loaded during a test."""
    instances, original_init = [], RiskModel.__init__

    def recording_init(model, *args, **kwargs):
        original_init(model, *args, **kwargs)
        instances.append(model)

    monkeypatch.setattr(RiskModel, "__init__", recording_init)
    return instances


@pytest.fixture
def fitted_at_once(monkeypatch):
    """Record the number of models in each ``fit_all`` call during a test."""
    batch_sizes, original_fit_all = [], models.fit_all
    monkeypatch.setattr(
        models,
        "fit_all",
        lambda batch: batch_sizes.append(len(batch)) or original_fit_all(batch),
    )
    return batch_sizes


@pytest.fixture
def every_feature_is_fitted(made_models):
    yield
    assert made_models and all(
        model.classifier.numFeatures == len(model.inputs.features)
        for model in made_models
    )


@pytest.fixture
def forbid_fitting(monkeypatch):
    """Return a function that, once called, makes any subsequent model fit fail the test."""
    return lambda: monkeypatch.setattr(
        "cohortloom.learning.models.fit", lambda *_: pytest.fail("a model was fitted")
    )
