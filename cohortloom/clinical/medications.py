"""Map drug codes to active ingredients and drug classes, and identify diabetes drug use."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_size,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_distinct,
    count_if,
    explode_outer,
    lit,
    size,
    sort_array,
    when,
)

from cohortloom.clinical import PATIENT
from cohortloom.clinical.domains import MEDICATIONS
from cohortloom.functions.codes import joined_ingredients, rxcui
from cohortloom.functions.dates import add_years
from cohortloom.operators.joins import join_lookup, with_exists_flag
from cohortloom.operators.sizing import HotKeySource
from cohortloom.sources.code_files import DIABETES_DRUGS, get_source_codes

UNRESOLVED_PREFIX = "rx_cui:"
TOTAL_ROW_LABEL = "ALL"


def build_ingredient_lookup(drugs: DataFrame) -> DataFrame:
    """Return (rxcui, ingredient) for drugs with ingredient names. A combination is treated as one ingredient."""
    return drugs.select(
        "rxcui", joined_ingredients(col("ingredients")).alias("ingredient")
    ).dropna()


def with_ingredient(
    rows: DataFrame, drugs: DataFrame, code: str = "concept_cd"
) -> DataFrame:
    """Add the ``ingredient`` of the drug in column ``code``, falling back to the prefixed RxCUI if unmapped."""
    lookup = build_ingredient_lookup(drugs).withColumnRenamed("rxcui", "drug")
    joined = join_lookup(
        rows.withColumn("drug", rxcui(col(code))), lookup, "drug", "left"
    )
    ingredient = coalesce("ingredient", concat(lit(UNRESOLVED_PREFIX), "drug"))
    return joined.select(*rows.columns, ingredient.alias("ingredient"))


def ingredient_flags(rows: DataFrame, key: str) -> DataFrame:
    """Return the distinct ingredients for each patient."""
    return rows.select(key, "ingredient").distinct()


def map_coverage(prescriptions: DataFrame, drugs: DataFrame) -> DataFrame:
    """Count prescriptions, drug codes and ingredients by terminology mapping status."""
    code_counts = prescriptions.groupBy(rxcui(col("concept_cd")).alias("rxcui")).count()
    n_names = array_size(array_compact("ingredients"))
    status = (
        when(n_names > 1, "combination")
        .when(n_names == 1, "single_ingredient")
        .otherwise("no_ingredient")
    )
    lookup = drugs.select(
        "rxcui",
        status.alias("status"),
        joined_ingredients(col("ingredients")).alias("ingredient"),
    )
    return (
        code_counts.join(lookup, "rxcui", "left")
        .groupBy(coalesce("status", lit("unknown_code")).alias("status"))
        .agg(
            F.sum("count").alias("n_rows"),
            count("*").alias("n_codes"),
            count_distinct("ingredient").alias("n_ingredients"),
        )
    )


def diabetes_ingredients(drugs: DataFrame, code_maps: DataFrame) -> DataFrame:
    """Return the distinct ingredients of the listed diabetes drugs.

    Any product that maps to one of these ingredients is treated as a diabetes drug.
    """
    codes = get_source_codes(code_maps, DIABETES_DRUGS).toDF("rxcui")
    return (
        build_ingredient_lookup(drugs)
        .join(codes, "rxcui", "left_semi")
        .select("ingredient")
        .distinct()
    )


def filter_by_ingredients(rows: DataFrame, ingredients: DataFrame) -> DataFrame:
    """Keep rows that exactly match one of ``ingredients``. Components of a combination are not matched."""
    return join_lookup(rows, ingredients, "ingredient", "left_semi")


def find_prescription_conflicts(
    prescriptions: DataFrame,
    cohort: DataFrame,
    concepts: DataFrame,
    lookback_years: int = 1,
    hot: HotKeySource | None = None,
) -> DataFrame:
    """Find cohort patients with diabetes ``prescriptions`` in the lookback window, or after index with outcome 0.

    As in feature extraction, only known concepts count within the lookback window.
    """
    start_date = col("start_date")
    index_date = col("index_start_date")
    in_lookback = MEDICATIONS.period.holds(
        start_date, add_years(index_date, -lookback_years), index_date
    )
    flagged = with_exists_flag(
        prescriptions, concepts.select("concept_cd").distinct(), "is_known"
    )
    by_patient = join_lookup(
        flagged, cohort.select(PATIENT, index_date, "outcome"), PATIENT, hot=hot
    ).groupBy(PATIENT)
    conflict_flags = by_patient.agg(
        bool_or(in_lookback & col("is_known")).alias("before_index"),
        bool_or((start_date > index_date) & (col("outcome") == 0)).alias("after_index"),
    )
    return conflict_flags.filter(col("before_index") | col("after_index"))


def drug_classes(prescriptions: DataFrame, drugs: DataFrame) -> DataFrame:
    """Collect each patient's distinct drug class names into a sorted array.

    The array size is bounded by the number of classes in the terminology.
    """
    class_lookup = drugs.select(
        "rxcui", array_distinct("drug_classes.class_name").alias("names")
    )
    patient_drugs = prescriptions.select(
        PATIENT, rxcui(col("concept_cd")).alias("rxcui")
    )
    exploded = join_lookup(patient_drugs, class_lookup, "rxcui", "left").select(
        PATIENT, explode_outer("names").alias("name")
    )
    aggregated = exploded.groupBy(PATIENT).agg(
        sort_array(collect_set("name")).alias("class_names")
    )
    return aggregated.withColumn("n_classes", size("class_names"))


def summarise_ingredient_products(
    prescriptions: DataFrame, cohort: DataFrame, ingredient: str
) -> DataFrame:
    """Count prescriptions, and patients by outcome, for each product of ``ingredient`` and append a total row."""
    product_cols = ("concept_cd", "medication_name")
    prescription_counts = (
        prescriptions.filter(col("ingredient") == ingredient)
        .groupBy(PATIENT, *product_cols)
        .count()
    )
    labelled = prescription_counts.join(cohort.select(PATIENT, "outcome"), PATIENT)
    agg_exprs = (
        coalesce(F.sum("count"), lit(0)).alias("n_rows"),
        count_if(col("outcome") == 0).alias("n_negative"),
        count_if(col("outcome") == 1).alias("n_positive"),
    )
    per_patient = labelled.groupBy(PATIENT, "outcome").agg(
        F.sum("count").alias("count")
    )
    totals = per_patient.agg(lit(TOTAL_ROW_LABEL).alias("concept_cd"), *agg_exprs)
    return (
        labelled.groupBy(*product_cols)
        .agg(*agg_exprs)
        .unionByName(totals, allowMissingColumns=True)
    )
