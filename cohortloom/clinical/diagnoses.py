"""Map ICD-9 and ICD-10 codes to phecodes and categories."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    lit,
    replace,
    substring,
    when,
)

from cohortloom.functions.codes import bare_code, code_stem, vocabulary
from cohortloom.operators.joins import join_lookup
from cohortloom.sources.code_files import (
    ICD9_PHECODES_V1,
    ICD9_PHECODES_V2,
    ICD9_TO_ICD10,
    ICD10_PHECODES,
)

ICD9, ICD10 = "ICD9CM", "ICD10CM"
PHECODE_PREFIX = "phe_"
# Z codes record circumstances of care rather than diseases.
Z_PREFIX = "ICD10CM:Z"
# The phecode for "other tests", which is less informative than the ICD code stem.
CATCH_ALL_PHECODE = "1010.0"


def icd_lookup(code_maps: DataFrame, use_crosswalk: bool = True) -> DataFrame:
    """Combine all diagnosis maps into a lookup table with one row per bare code, so mapping needs a single join.

    ICD-9 codes use the newer phecode map, falling back to the older map and then, if ``use_crosswalk`` is set, to
    the phecode of their ICD-10 equivalent.
    """
    files = (ICD10_PHECODES, ICD9_PHECODES_V2, ICD9_PHECODES_V1, ICD9_TO_ICD10)
    target_columns = (
        F.max(when(col("file_name") == name, col("target_code"))).alias(name)
        for name in files
    )
    pivoted = code_maps.groupBy(col("source_code").alias("icd_code")).agg(
        *target_columns
    )
    crosswalk_phecodes = code_maps.filter(col("file_name") == ICD10_PHECODES).select(
        col("source_code").alias(ICD9_TO_ICD10),
        col("target_code").alias("crosswalk_phecode"),
    )
    icd9_sources = [
        ICD9_PHECODES_V2,
        ICD9_PHECODES_V1,
        *(["crosswalk_phecode"] if use_crosswalk else []),
    ]
    return pivoted.join(crosswalk_phecodes, ICD9_TO_ICD10, "left").select(
        "icd_code",
        col(ICD10_PHECODES).alias("phecode_as_icd10"),
        coalesce(*icd9_sources).alias("phecode_as_icd9"),
        col(ICD9_TO_ICD10).alias("icd10_equivalent"),
    )


def with_phecode_feature(df: DataFrame, lookup: DataFrame) -> DataFrame:
    """Add ``feature``: the phecode of ``concept_cd``, falling back to its stem. Non-ICD codes are kept unchanged."""
    code = col("concept_cd")
    is_icd9 = code.startswith(ICD9)
    is_icd10 = code.startswith(ICD10)
    phecode = when(is_icd9, col("phecode_as_icd9")).when(
        ~code.startswith(Z_PREFIX), col("phecode_as_icd10")
    )
    feature = (
        when(~(is_icd9 | is_icd10), code)
        .when(phecode != CATCH_ALL_PHECODE, concat(lit(PHECODE_PREFIX), phecode))
        .otherwise(code_stem(code))
    )
    return _join_icd_lookup(df, bare_code(code), lookup).select(
        *df.columns, feature.alias("feature")
    )


def is_z_feature(feature: Column) -> Column:
    """Check whether a phecode feature is derived from a Z code."""
    return feature.startswith(Z_PREFIX)


def phecode_flags(mapped: DataFrame, key: str) -> DataFrame:
    """Return the distinct features per patient, with ``is_z`` flagging those derived from Z codes."""
    return (
        mapped.select(key, "feature")
        .distinct()
        .withColumn("is_z", is_z_feature(col("feature")))
    )


def with_standard_code(df: DataFrame, lookup: DataFrame) -> DataFrame:
    """Add ``standard_code``: the bare ICD-10 code, if available. Unmapped ICD-9 codes keep their prefix."""
    code = col("concept_cd")
    icd_code = col("icd_code")
    fallback_code = concat(lit(f"{ICD9}:"), replace(icd_code, lit(".")))
    standard_code = (
        when(code.startswith(ICD10), icd_code)
        .when(code.startswith(ICD9), coalesce("icd10_equivalent", fallback_code))
        .otherwise(code)
    )
    return _join_icd_lookup(df, bare_code(code), lookup).select(
        *df.columns, standard_code.alias("standard_code")
    )


def with_category(df: DataFrame, lookup: DataFrame, length: int = 3) -> DataFrame:
    """Add ``standard_code`` and its first ``length`` characters as ``category``; ICD-9 codes are not truncated."""
    standard_code = col("standard_code")
    category = when(standard_code.startswith("ICD9"), standard_code).otherwise(
        substring(standard_code, 1, length)
    )
    return with_standard_code(df, lookup).withColumn("category", category)


def category_flags(categorised: DataFrame, key: str) -> DataFrame:
    """Return the distinct non-empty categories per patient."""
    return categorised.filter(col("category") != "").select(key, "category").distinct()


def with_legacy_phecode(df: DataFrame, lookup: DataFrame) -> DataFrame:
    """Add the legacy ``feature``: the standard code's unprefixed ICD-10 phecode, falling back to ``concept_cd``."""
    standardised = with_standard_code(df, lookup)
    feature = coalesce("phecode_as_icd10", "concept_cd").alias("feature")
    return _join_icd_lookup(standardised, col("standard_code"), lookup).select(
        *standardised.columns, feature
    )


def count_facts_by_mapped_code(diagnoses: DataFrame, lookup: DataFrame) -> DataFrame:
    """Return the feature and fact count per code. Aggregates before the join so each code is mapped only once."""
    counts = diagnoses.groupBy("concept_cd").agg(count("*").alias("n_facts"))
    return with_phecode_feature(counts, lookup).select(
        "concept_cd", "feature", "n_facts"
    )


def compute_mapping_coverage(diagnoses: DataFrame, lookup: DataFrame) -> DataFrame:
    """Report phecode coverage of rows and codes per vocabulary, along with the number of fallback features."""
    is_mapped = col("feature").startswith(PHECODE_PREFIX)
    feature_counts = (
        count_facts_by_mapped_code(diagnoses, lookup)
        .groupBy(vocabulary(col("concept_cd")).alias("vocabulary"), "feature")
        .agg(F.sum("n_facts").alias("facts"), count("*").alias("codes"))
    )
    return feature_counts.groupBy("vocabulary").agg(
        F.sum("facts").alias("n_rows"),
        F.sum(when(is_mapped, col("facts")).otherwise(0)).alias("n_mapped_rows"),
        F.sum("codes").alias("n_codes"),
        F.sum(when(~is_mapped, col("codes")).otherwise(0)).alias("n_unmapped_codes"),
        count_if(is_mapped).alias("n_phecodes"),
        count_if(~is_mapped).alias("n_fallback_features"),
    )


def _join_icd_lookup(df: DataFrame, code: Column, lookup: DataFrame) -> DataFrame:
    return join_lookup(df.withColumn("icd_code", code), lookup, "icd_code", "left")
