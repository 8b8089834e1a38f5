"""Jobs that combine feature blocks into model tables and profile their contents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from cohortloom.clinical import PATIENT, features
from cohortloom.clinical.domains import CLINICAL_DOMAINS, MODEL_DOMAINS, SCREENING
from cohortloom.clinical.features import VARIANTS, TableVariant
from cohortloom.concurrency import map_concurrently
from cohortloom.operators.sets import union_all
from cohortloom.plans.study import Study
from cohortloom.sources.store import Output
from cohortloom.sources.tables import Source

EXPERIMENTAL_VARIANTS = ("with_z", "icd_category", "all_labs", "core", "screening")


def model_table(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    variant: str = "standard",
    **settings,
) -> DataFrame:
    """Build the model-ready table from the warehouse, write it in wide format and return it in long format.

    Each intermediate feature block is persisted and reused on reruns.
    """
    return _write_table(Study(spark, source, output, **settings), VARIANTS[variant])


def model_table_variants(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    variants: Sequence[str] = EXPERIMENTAL_VARIANTS,
    **settings,
) -> DataFrame:
    """Write each model table variant to a path that encodes its options, and report the feature block sizes."""
    study = Study(spark, source, output, [*MODEL_DOMAINS, SCREENING], **settings)

    def build_variant(name: str) -> DataFrame:
        return _write_table(study, VARIANTS[name]).withColumn("variant", lit(name))

    return features.compute_block_sizes(
        union_all(map_concurrently(spark, build_variant, variants)), ["variant"]
    )


def feature_support(
    spark: SparkSession, source: Source, output: Output = None, **settings
) -> DataFrame:
    """Rank candidate features by patient count and flag those that meet the support threshold."""
    study = Study(spark, source, output, CLINICAL_DOMAINS, **settings)
    candidates = study.clinical_cells(TableVariant(z_codes=True, all_labs=True))
    return features.rank_features_by_support(candidates, study.settings.min_support)


def support_threshold_sweep(
    spark: SparkSession, source: Source, output: Output = None, **settings
) -> DataFrame:
    """Count the features and patients retained at each candidate support threshold."""
    study = Study(spark, source, output, CLINICAL_DOMAINS, **settings)
    return features.sweep_support_thresholds(
        study.clinical_cells(TableVariant(z_codes=True))
    )


def feature_completeness(
    spark: SparkSession, source: Source, output: Output = None, **settings
) -> DataFrame:
    """Write per-patient feature counts with outcome, demographics and vital signs for error analysis."""
    return Study(spark, source, output, **settings).completeness


def _write_table(study: Study, variant: TableVariant) -> DataFrame:
    cells = study.model_cells(variant)
    label_cells = cells.filter(col("block") == features.LABEL)
    patients = study.cohort.join(label_cells, PATIENT, "left_semi").select(
        PATIENT, "first_outcome_date"
    )
    study.write_wide(
        f"model_table/{variant.label}", cells, patients, features.MISSING_VALUE
    )
    return cells
