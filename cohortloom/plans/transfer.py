"""Jobs that apply and validate the study's model at external sites."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from cohortloom.clinical import PATIENT, features
from cohortloom.concurrency import run_concurrently
from cohortloom.connectors import i2b2
from cohortloom.connectors.omop import PERSON, OmopSite
from cohortloom.evaluation import ranking, shift
from cohortloom.functions import rates
from cohortloom.functions.logic import flag, sum_of
from cohortloom.learning.models import RiskModel
from cohortloom.learning.saved import ModelFolder, SavedModel
from cohortloom.operators.shuffling import TRAIN
from cohortloom.plans.model_study import SELECTED_INPUTS, ModelStudy, write_scores
from cohortloom.sources.store import Output, Store
from cohortloom.sources.tables import Source

SITE_MODEL_INPUTS = SELECTED_INPUTS.without(
    "site_features", [features.column_name(features.PREGNANCY_DIABETES)]
)
# Absolute tolerance for comparing two computations of the same feature.
TOLERANCE = 0.000001


def site_feature_shift(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    site: Source | None = None,
    **settings,
) -> DataFrame:
    """Compare each shared model feature's missingness and distribution between the study's patients and an OMOP site.

    ``site`` is the location of the OMOP export and defaults to ``source``.
    """
    study = ModelStudy(spark, source, output, **settings)
    study_df, site_df = run_concurrently(
        spark,
        lambda: study.selected_features,
        _open_omop_site(study, site).build_features,
    )
    return shift.compute_feature_shift(study_df, site_df, SITE_MODEL_INPUTS.features)


def score_omop_site(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    site: Source | None = None,
    **settings,
) -> DataFrame:
    """Train on the warehouse using the features available at sites, and score an OMOP export with the saved model.

    ``site`` is the location of the OMOP export and defaults to ``source``.
    """
    study = ModelStudy(spark, source, output, **settings)
    omop_site = _open_omop_site(study, site)
    model, site_df = run_concurrently(
        spark, partial(_load_or_fit_site_model, study), omop_site.build_features
    )
    return write_scores(omop_site.store, model, site_df, [PERSON, "outcome"])


def score_omop_export(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    *,
    model: ModelFolder,
    **options,
) -> DataFrame:
    """Score an OMOP export with the model saved in the ``model`` folder. No warehouse is required."""
    omop_site = OmopSite(spark, source, output, mode="predict", **options)
    return write_scores(
        omop_site.store,
        SavedModel(spark, model).model,
        omop_site.build_features(),
        [PERSON],
    )


def i2b2_site_validation(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    model: ModelFolder | None = None,
    **settings,
) -> DataFrame:
    """Score the warehouse's labelled i2b2 export and compare its features and scores with the study's.

    This reveals differences introduced by the connector. Evaluation metrics for labelled patients outside the train
    split are written to ``i2b2_site/reports``. ``model`` is a saved model to use instead of fitting one.
    """
    study = ModelStudy(spark, source, output, **settings)
    store = Store(spark, study.store.path("i2b2_site"))
    feature_names = SITE_MODEL_INPUTS.features
    options = i2b2.I2b2Options(labelled=True)
    run_connector = partial(
        i2b2.connect_warehouse,
        study.tables,
        store,
        options,
        lambda: study.cohort,
        study.hot_patients,
    )
    risk_model, site_df = run_concurrently(
        spark, partial(_load_or_fit_site_model, study, model), run_connector
    )

    site_df = site_df.withColumns(
        {
            name: when(col(name) != features.MISSING_VALUE, col(name))
            for name in feature_names
        }
    )
    study_df = risk_model.score(study.training_table, "study_probability")
    study_df = study_df.select(
        PATIENT, "split", "study_probability", struct(*feature_names).alias("own")
    )
    mismatch_count = sum_of(
        flag(_values_differ(col(name), col("own")[name])) for name in feature_names
    )
    comparison_df = (
        risk_model.score(site_df)
        .join(study_df, PATIENT, "left")
        .select(
            *(PATIENT, "outcome", "split", "probability"),
            rates.predicted(col("probability")).alias("predicted"),
            "study_probability",
            when(col("own").isNotNull(), mismatch_count).alias("n_differing"),
        )
    )
    scores = store.write(f"scores/{risk_model.name}", comparison_df)

    held_out_df = scores.filter(
        col("outcome").isNotNull() & ~col("split").eqNullSafe(TRAIN)
    )
    metrics = (
        rates.total().alias("n"),
        "roc_auc",
        *rates.rates_or_null("sensitivity", "specificity"),
    )
    store.write("reports/quality", ranking.summarise_all(held_out_df).select(*metrics))
    return scores


def _open_omop_site(study: ModelStudy, site: Source | None) -> OmopSite:
    return OmopSite(
        study.spark,
        site or study.tables,
        study.store.path("omop_site"),
        shared=study.tables,
    )


def _load_or_fit_site_model(
    study: ModelStudy, folder: ModelFolder | None = None
) -> RiskModel:
    """Load the model saved in ``folder``. If no folder is given, fit, save and reload a new model."""
    return SavedModel(
        study.spark,
        folder or study.save(study.train(study.learner("boosted"), SITE_MODEL_INPUTS)),
    ).model


def _values_differ(left: Column, right: Column) -> Column:
    return (left.isNull() != right.isNull()) | (F.abs(left - right) > TOLERANCE)
