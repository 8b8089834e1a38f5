"""Feature blocks, feature support and model input columns."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, fields

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    desc,
    lit,
)
from pyspark.sql.types import DoubleType, IntegerType

from cohortloom.clinical import PATIENT
from cohortloom.clinical.vitals import BODY_COLUMNS, PRESSURE_COLUMNS
from cohortloom.functions.demographics import UNINFORMATIVE_CODES, UNKNOWN
from cohortloom.operators.joins import join_lookup
from cohortloom.operators.reshape import (
    Feature,
    FeatureColumn,
    columns_to_cells,
    deduplicate_column_names,
    list_features,
    one_hot_cells,
    pivot_cells,
    to_cells,
)
from cohortloom.operators.running import with_rank
from cohortloom.operators.sets import fill_missing_counts
from cohortloom.sources.literals import literal_table
from cohortloom.sources.scratch import materialize

MED = "med"
DX = "dx"
LAB = "lab"
VITAL = "vital"
COMMUNITY = "community"
DEMO = "demo"
LABEL = "label"
SCREENING = "screening"
TOBACCO = "tobacco"
BLOCK_ORDER = (LABEL, DEMO, VITAL, COMMUNITY, LAB, DX, MED, SCREENING, TOBACCO)
MEASURED_BLOCKS = (LAB, VITAL, COMMUNITY)

# Sentinel for missing measurements in wide tables; lower than any real value.
MISSING_VALUE = -100.0

OUTCOME = Feature(LABEL, "outcome")
AGE_GROUP = Feature(DEMO, "age_group")
HEIGHT = Feature(VITAL, "mode_height")
PREGNANCY_DIABETES = Feature(DX, "phe_649.1")

# Features chosen for the onset model by shadow-feature selection, in model input order.
SELECTED_FEATURES = (
    AGE_GROUP,
    Feature(MED, "azithromycin"),
    Feature(MED, "levothyroxine"),
    Feature(MED, "acyclovir"),
    Feature(MED, "ceftriaxone"),
    Feature(DX, "phe_401.1"),
    Feature(DX, "phe_271.3"),
    Feature(DX, "phe_41.0"),
    Feature(DX, "phe_278.11"),
    PREGNANCY_DIABETES,
    Feature(LAB, "LOINC:2085-9"),
    Feature(LAB, "LOINC:2345-7"),
    Feature(LAB, "LOINC:74774-1"),
    Feature(LAB, "LOINC:27353-2"),
    Feature(LAB, "LOINC:9318-7"),
    Feature(LAB, "LOINC:62238-1"),
    HEIGHT,
    Feature(VITAL, "bmi"),
    Feature(VITAL, "median_diastolic_value"),
    Feature(COMMUNITY, "acs_medhhincome"),
    Feature(COMMUNITY, "acs_pctcollgrad"),
    Feature(DEMO, "race_cd_02"),
    Feature(DEMO, "race_cd_05"),
    Feature(DEMO, "hispanic_cd_Y"),
    Feature(DEMO, "gender_cd_M"),
    Feature(DEMO, "gender_cd_W"),
)
# Models exclude height because BMI incorporates it. Site data omits diabetes in pregnancy but adds two HbA1c tests.
MODEL_FEATURES = tuple(feature for feature in SELECTED_FEATURES if feature != HEIGHT)
SITE_FEATURES = (
    *(feature for feature in SELECTED_FEATURES if feature != PREGNANCY_DIABETES),
    Feature(LAB, "LOINC:4548-4"),
    Feature(LAB, "LOINC:17856-6"),
)

# Support thresholds to compare for each block.
CANDIDATE_THRESHOLDS = {
    MED: (10, 20, 40, 50, 60, 80, 200),
    DX: (10, 20, 40, 50, 60, 80, 200),
    LAB: (20, 40, 50, 60, 80, 100, 120, 140),
}


@dataclass(frozen=True)
class TableVariant:
    """Options that control the contents of a model table.

    Attributes:
        icd_categories: use ICD-10 categories as diagnosis features instead of phecodes.
        z_codes: keep the phecode features derived from Z codes.
        all_labs: use all labs instead of only the clinician-curated list.
        vitals: include weight, height, BMI and blood pressure.
        community: include the community indicators.
        screening: include the screening answers, and keep only the patients who were screened.
    """

    icd_categories: bool = False
    z_codes: bool = False
    all_labs: bool = False
    vitals: bool = True
    community: bool = True
    screening: bool = False

    @property
    def label(self) -> str:
        """Label listing the enabled options, for use in paths."""
        return "-".join(
            [
                "core",
                *(field.name for field in fields(self) if getattr(self, field.name)),
            ]
        )


VARIANTS = {
    "standard": TableVariant(),
    "with_z": TableVariant(z_codes=True),
    "icd_category": TableVariant(icd_categories=True),
    "all_labs": TableVariant(all_labs=True),
    "core": TableVariant(vitals=False, community=False),
    "screening": TableVariant(screening=True),
    "no_community": TableVariant(community=False),
}


def column_name(feature: Feature) -> str:
    """Return a sanitised column name for a feature, e.g. ``LOINC:2085-9`` becomes ``loinc_2085_9``."""
    return re.sub(r"[^a-z0-9]", "_", feature.name.lower())


def build_feature_table(
    cells: DataFrame,
    base_df: DataFrame,
    key: str,
    features: Sequence[Feature],
    missing: float | None,
) -> DataFrame:
    """Pivot ``features`` onto ``base_df`` with sanitised column names, filling absent measurements with ``missing``."""
    columns = [
        _build_feature_column(column_name(feature), feature, missing)
        for feature in features
    ]
    # Spark pushes this filter down below the per-block aggregations, so other features are never shuffled.
    selected_cells = cells.filter(
        col("feature").isin(*(feature.name for feature in features))
    )
    return pivot_cells(selected_cells, base_df, key, columns)


def infer_feature_columns(
    cells: DataFrame, reserved: Sequence[str], missing: float | None
) -> list[FeatureColumn]:
    """Return a column definition for each feature in ``cells``, using the feature's name unless it is ``reserved``."""
    features = sorted(
        list_features(cells), key=lambda feature: BLOCK_ORDER.index(feature.block)
    )
    names = deduplicate_column_names((feature.name for feature in features), reserved)
    return [
        _build_feature_column(name, feature, missing)
        for name, feature in zip(names, features)
    ]


def build_demographic_cells(demographics: DataFrame, key: str) -> DataFrame:
    """Build cells for the age group and one-hot encode the known demographic codes."""
    attributes = [name for name in UNINFORMATIVE_CODES if name in demographics.columns]
    age_cells = columns_to_cells(demographics, key, DEMO, [AGE_GROUP.name])
    return age_cells.unionByName(
        one_hot_cells(demographics, key, DEMO, attributes, without=UNKNOWN)
    )


def build_vital_cells(
    body_measurements: DataFrame, blood_pressures: DataFrame, key: str
) -> DataFrame:
    """Build cells for the available body measurements and blood pressures."""
    body_cells = columns_to_cells(body_measurements, key, VITAL, BODY_COLUMNS)
    return body_cells.unionByName(
        columns_to_cells(blood_pressures, key, VITAL, PRESSURE_COLUMNS)
    )


def build_screening_cells(answers: DataFrame) -> DataFrame:
    """One-hot encode each (question, answer) pair, skipping null answers."""
    answered = answers.filter(col("answer").isNotNull())
    return to_cells(
        answered, PATIENT, SCREENING, concat_ws("_", "concept_cd", col("answer") + 0.0)
    )


def support(cells: DataFrame) -> DataFrame:
    """Count the patients who have each feature."""
    return cells.groupBy("block", "feature").agg(count("*").alias("n_patients"))


def filter_by_support(cells: DataFrame, min_support: int) -> DataFrame:
    """Keep the cells of features present in strictly more than ``min_support`` patients."""
    frequent_features = (
        support(cells)
        .filter(col("n_patients") > min_support)
        .select("block", "feature")
    )
    return join_lookup(
        cells, frequent_features, ["block", "feature"], "left_semi"
    ).select(*cells.columns)


def rank_features_by_support(cells: DataFrame, min_support: int) -> DataFrame:
    """Rank features by support within each block and flag those above ``min_support`` as ``kept``."""
    counts = materialize(support(cells))
    above_threshold = col("n_patients") > min_support
    rank = col("rank").cast("int")
    ranked = with_rank(counts, ["block"], [desc("n_patients"), "feature"])
    return ranked.select(
        *counts.columns, above_threshold.alias("kept"), rank.alias("support_rank")
    )


def sweep_support_thresholds(
    cells: DataFrame, thresholds: Mapping[str, Sequence[int]] = CANDIDATE_THRESHOLDS
) -> DataFrame:
    """Count the features and patients retained per block at each support threshold.

    A patient is retained if their highest-support feature is, so the maximum support per patient is enough to
    evaluate all thresholds at once.
    """
    feature_support = support(cells)
    by_patient = join_lookup(cells, feature_support, ["block", "feature"]).groupBy(
        "block", PATIENT
    )
    combined_support = feature_support.select(
        "block", "n_patients", lit(True).alias("is_feature")
    ).unionByName(
        by_patient.agg(
            F.max("n_patients").alias("n_patients"), lit(False).alias("is_feature")
        ).drop(PATIENT)
    )
    pairs = [
        (block, threshold)
        for block, values in thresholds.items()
        for threshold in values
    ]
    candidates = literal_table(cells.sparkSession, pairs, "block string, threshold int")
    is_feature = col("is_feature")
    above_threshold = col("n_patients") > col("threshold")
    counts = (
        join_lookup(combined_support, candidates, "block")
        .groupBy("block", "threshold")
        .agg(
            count_if(is_feature & above_threshold).alias("n_features"),
            count_if(~is_feature & above_threshold).alias("n_patients_kept"),
            count_if(~is_feature & ~above_threshold).alias("n_patients_lost"),
        )
    )
    return fill_missing_counts(counts, candidates)


def feature_counts(cells: DataFrame) -> DataFrame:
    """Count the lab, medication, diagnosis and total features per patient."""
    block_counts = (
        count_if(col("block") == block).alias(f"{block}_feature_count")
        for block in (LAB, MED, DX)
    )
    return cells.groupBy(PATIENT).agg(
        *block_counts, count("*").alias("total_feature_count")
    )


def compute_block_sizes(cells: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count the patients, features and cells in each block, grouped by ``keys``."""
    # Two distinct counts in one aggregation would triple the input rows, so compute them separately.
    by_block = cells.groupBy(*keys, "block")
    sizes = by_block.agg(
        count_distinct("feature").alias("n_features"), count("*").alias("n_cells")
    )
    return by_block.agg(count_distinct(PATIENT).alias("n_patients")).join(
        sizes, [*keys, "block"]
    )


def _build_feature_column(
    name: str, feature: Feature, missing: float | None
) -> FeatureColumn:
    if feature.block in MEASURED_BLOCKS:
        return FeatureColumn(name, feature, DoubleType(), missing)
    return FeatureColumn(
        name, feature, IntegerType(), None if feature in (OUTCOME, AGE_GROUP) else 0
    )
