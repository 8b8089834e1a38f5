"""Jobs that build features from a single clinical domain."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from cohortloom.clinical import PATIENT, diagnoses, domains, features, labs, medications
from cohortloom.concurrency import run_concurrently
from cohortloom.operators.joins import with_exists_flag
from cohortloom.operators.reshape import to_cells
from cohortloom.plans.study import Study
from cohortloom.sources.store import Output
from cohortloom.sources.tables import Source


def medication_features(
    spark: SparkSession, source: Source, output: Output = None, **settings
) -> DataFrame:
    """Flag each patient's active ingredients. Also stores the mapped prescriptions and a wide 0/1 table."""
    study = Study(spark, source, output, staged=(), **settings)
    drugs = study.terminology.drugs
    mapped_df = study.store.keep(
        "mapped/medications",
        lambda: medications.with_ingredient(study.prescriptions(), drugs),
    )
    flags_df = study.store.keep(
        "medication_flags", partial(medications.ingredient_flags, mapped_df, PATIENT)
    )
    study.write_wide(
        "medications", to_cells(flags_df, PATIENT, features.MED, "ingredient")
    )
    return flags_df


def medication_map_coverage(
    spark: SparkSession, source: Source, output: Output = None, **settings
) -> DataFrame:
    """Count the cohort's prescriptions that map to one ingredient, to several, to none, or are unknown."""
    study = Study(spark, source, output, staged=(), **settings)
    return medications.map_coverage(study.prescriptions(), study.terminology.drugs)


def patient_drug_classes(
    spark: SparkSession, source: Source, output: Output = None, **settings
) -> DataFrame:
    """List the drug classes of each patient's prescriptions."""
    study = Study(spark, source, output, staged=(), **settings)
    return medications.drug_classes(study.prescriptions(), study.terminology.drugs)


def diabetes_drug_exclusions(
    spark: SparkSession, source: Source, output: Output = None, **settings
) -> DataFrame:
    """Find patients with diabetes drugs before the index visit, or after it despite outcome 0, and store both sets."""
    study = Study(spark, source, output, staged=(), **settings)
    exclusions_df = study.drug_exclusions
    patient_sets = {
        f"drugs_{flag}": exclusions_df.filter(flag).select(PATIENT)
        for flag in ("before_index", "after_index")
    }
    study.store.write_all("patient_sets", patient_sets)
    return exclusions_df


def ingredient_probe(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    ingredient: str = "metformin",
    **settings,
) -> DataFrame:
    """Report which products containing ``ingredient`` the cohort received, and the outcomes of those patients."""
    study = Study(spark, source, output, staged=(), **settings)
    prescriptions_df = medications.with_ingredient(
        study.prescriptions(), study.terminology.drugs
    )
    return medications.summarise_ingredient_products(
        prescriptions_df, study.cohort, ingredient
    )


def diagnosis_features(
    spark: SparkSession, source: Source, output: Output = None, **settings
) -> DataFrame:
    """Flag each patient's phecodes. Also stores the mapped rows and a wide 0/1 table, with and without Z codes."""
    study = Study(spark, source, output, staged=(), **settings)
    load_or_compute = study.store.keep
    icd_lookup = study.terminology.icd_lookup
    mapped_df = load_or_compute(
        "mapped/diagnoses_with_z",
        lambda: diagnoses.with_phecode_feature(study.diagnoses(), icd_lookup),
    )
    flags_df = load_or_compute(
        "diagnosis_flags", partial(diagnoses.phecode_flags, mapped_df, PATIENT)
    )
    cells_df = to_cells(flags_df, PATIENT, features.DX, "feature")
    is_not_z_code = ~diagnoses.is_z_feature(col("feature"))
    run_concurrently(
        spark,
        partial(
            load_or_compute,
            "mapped/diagnoses_without_z",
            partial(mapped_df.where, is_not_z_code),
        ),
        partial(study.write_wide, "diagnoses_with_z", cells_df),
        partial(
            study.write_wide, "diagnoses_without_z", cells_df.filter(is_not_z_code)
        ),
    )
    return flags_df


def icd_category_features(
    spark: SparkSession, source: Source, output: Output = None, **settings
) -> DataFrame:
    """Flag each patient's ICD-10 categories. Also stores the standardised diagnoses and a wide 0/1 table."""
    study = Study(spark, source, output, staged=(), **settings)
    icd_lookup = study.terminology.icd_lookup
    category_length = study.settings.category_length
    mapped_df = study.store.keep(
        "mapped/icd_categories",
        lambda: diagnoses.with_category(study.diagnoses(), icd_lookup, category_length),
    )
    flags_df = study.store.keep(
        "category_flags", partial(diagnoses.category_flags, mapped_df, PATIENT)
    )
    study.write_wide(
        "icd_categories", to_cells(flags_df, PATIENT, features.DX, "category")
    )
    return flags_df


def legacy_phecode_features(
    spark: SparkSession, source: Source, output: Output = None, **settings
) -> DataFrame:
    """Count each patient's diagnoses per phecode, using the ICD-10-only mapping of earlier feature sets."""
    study = Study(spark, source, output, staged=(), **settings)
    icd_lookup = study.terminology.icd_lookup
    mapped_df = study.store.keep(
        "mapped/legacy_phecodes",
        lambda: diagnoses.with_legacy_phecode(study.diagnoses(), icd_lookup),
    )
    return mapped_df.groupBy(PATIENT, "feature").agg(count("*").alias("n_rows"))


def diagnosis_map_coverage(
    spark: SparkSession, source: Source, output: Output = None, **settings
) -> DataFrame:
    """Report the phecode mapping coverage of the cohort's diagnoses for each coding system."""
    study = Study(spark, source, output, staged=(), **settings)
    return diagnoses.compute_mapping_coverage(
        study.diagnoses(), study.terminology.icd_lookup
    )


def lab_features(
    spark: SparkSession, source: Source, output: Output = None, **settings
) -> DataFrame:
    """Return each patient's median per lab, excluding results in outlier units.

    Also stores the clinician-curated labs separately, in long and wide format.
    """
    study = Study(spark, source, output, [domains.LABS], **settings)
    lab_values_df = with_exists_flag(
        study.lab_values, study.terminology.expert_labs, "is_expert"
    )
    expert_labs_df = study.store.keep(
        "expert_lab_values", lambda: lab_values_df.filter("is_expert").drop("is_expert")
    )
    study.write_wide(
        "expert_labs",
        to_cells(expert_labs_df, PATIENT, features.LAB, "concept_cd", "value"),
    )
    return lab_values_df.withColumnRenamed(
        "value", f"{study.settings.lab_summary}_value"
    )


def expert_lab_coverage(
    spark: SparkSession, source: Source, output: Output = None, **settings
) -> DataFrame:
    """Count the results and patients for each clinician-curated lab in the cohort's look-back window."""
    study = Study(spark, source, output, staged=(), **settings)
    return labs.compute_lab_list_coverage(
        study.lab_results(), study.terminology.expert_labs
    )


def lab_unit_outliers(
    spark: SparkSession, source: Source, output: Output = None, **settings
) -> DataFrame:
    """Find the units in the cohort's lab results whose values are on a different scale from the lab's main unit."""
    return labs.find_unit_outliers(
        Study(spark, source, output, staged=(), **settings).lab_results()
    )


def body_mass_index(
    spark: SparkSession, source: Source, output: Output = None, **settings
) -> DataFrame:
    """Store each patient's BMI from the median plausible weight and the most frequent plausible height."""
    return Study(
        spark, source, output, [domains.VITALS, domains.HEIGHT], **settings
    ).body_measures


def blood_pressure_means(
    spark: SparkSession, source: Source, output: Output = None, **settings
) -> DataFrame:
    """Store each patient's mean plausible diastolic and systolic pressure in the look-back window."""
    return Study(spark, source, output, staged=(), **settings).blood_pressure


def tobacco_flags(
    spark: SparkSession, source: Source, output: Output = None, **settings
) -> DataFrame:
    """Flag each patient's tobacco and smoking statuses in the look-back window. Also stores a wide 0/1 table."""
    study = Study(spark, source, output, staged=(), **settings)
    study.write_wide(
        "tobacco", to_cells(study.tobacco, PATIENT, features.TOBACCO, "concept_cd")
    )
    return study.tobacco


def screening_answers(
    spark: SparkSession, source: Source, output: Output = None, **settings
) -> DataFrame:
    """Return each patient's highest answer to every social-needs question before the index visit.

    Also stores a wide 0/1 table, in which a screened patient without a valid answer has an all-zero row.
    """
    study = Study(spark, source, output, staged=(), **settings)
    screening_df = study.screening
    study.write_wide(
        "screening",
        features.build_screening_cells(screening_df),
        rows=screening_df.select(PATIENT).distinct(),
    )
    return screening_df.filter(col("answer").isNotNull())


def community_indicators(
    spark: SparkSession, source: Source, output: Output = None, **settings
) -> DataFrame:
    """Store five community indicators for each patient whose ZIP code is a known area; -100 marks a missing value."""
    return Study(spark, source, output, **settings).community


def cohort_demographics(
    spark: SparkSession, source: Source, output: Output = None, **settings
) -> DataFrame:
    """Store each patient's cleaned demographic codes, age band and age group."""
    return Study(spark, source, output, **settings).demographics
