"""Read an OMOP site export and build feature tables from it."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, col, concat, lit, when

from cohortloom.clinical import diagnoses, features, labs, medications, social, vitals
from cohortloom.clinical.terminology import Terminology
from cohortloom.concurrency import run_concurrently
from cohortloom.functions.codes import (
    LOINC_PREFIX,
    ingredient_from_name,
    prefixed_loinc,
    zip5,
)
from cohortloom.functions.demographics import LABEL_CODES, age_group, code_for_label
from cohortloom.functions.logic import any_of, first_matching_label, recode
from cohortloom.functions.measures import is_in_plausible_range, kg_to_pounds
from cohortloom.functions.text import fill_null_with_label
from cohortloom.operators.joins import join_lookup
from cohortloom.operators.reshape import columns_to_cells, to_cells
from cohortloom.operators.sets import union_all, with_membership_flags
from cohortloom.sources.formats import FILE_FORMATS
from cohortloom.sources.schemas import TERMINOLOGY
from cohortloom.sources.store import Output, Store
from cohortloom.sources.tables import Source, open_tables
from cohortloom.sources.wide import write_wide

PERSON = "person_id"
CLINICAL_TABLES = ("omop_measurement", "omop_condition", "omop_drug")
# Source column for each ingredient derivation method.
DRUG_METHODS = {"code": "concept_code", "name": "ancestor_drug_concept_name"}
# Sentinel for missing measurements when a site requests a table without nulls.
MISSING_VALUE = -10.0
# The export has no gender column, so the risk model's features use sex as a proxy.
GENDER_BY_SEX = {"M": "M", "F": "W"}

# LOINC codes and allowed units for each vital sign.
VITAL_CODES = {
    "weight": ("29463-7", "3141-9", "3142-7", "75292-3", "79348-9", "8350-1", "8351-9"),
    "height": ("3137-7", "3138-5", "8302-2", "8306-3", "8308-9"),
    "systolic": ("75997-7", "76215-3", "76534-7", "8479-8", "8480-6", "8508-4"),
    "diastolic": ("75995-1", "76213-8", "76535-4", "8462-4", "8496-2"),
}
PRESSURE_UNITS = ("mm Hg", "mm[Hg]", "mmHg")
VITAL_UNITS = {
    "weight": ("kg", "lb"),
    "height": ("in",),
    "systolic": PRESSURE_UNITS,
    "diastolic": PRESSURE_UNITS,
}
ALL_VITAL_CODES = tuple(code for codes in VITAL_CODES.values() for code in codes)


class DisallowedUnitError(ValueError):
    """Raised when a vital sign is reported in a disallowed unit."""


@dataclass(frozen=True)
class OmopOptions:
    """Options for reading and transforming an OMOP export.

    Attributes:
        input_format: the format of the exported files, parquet or csv.
        output_format: the format of the output tables, parquet or csv.
        mode: ``model`` keeps the site's outcome for training, ``predict`` omits it.
        feature_set: ``fixed`` for the risk model's features, ``all`` for every feature in the data.
        drug_method: derive ingredients from the drug's ``code`` or from its ``name``.
        lab_units: ``fixed`` keeps the model's labs in their required units, ``observed`` keeps all labs and drops
            outlier units whose observed values are on a different scale.
        community: derive the indicators from the ``census`` by ZIP code, or read the site's own ``file``.
        aggregate_labs: compute medians; disable if the site sends one result per person and lab, in which case
            uniqueness is validated.
        strict_units: fail on a vital sign in a disallowed unit instead of quarantining the row.
        write_domains: write each transformed domain before the domains are joined.
        fill_missing: write -10 for missing measurements instead of null.
    """

    input_format: str = "parquet"
    output_format: str = "parquet"
    mode: str = "model"
    feature_set: str = "fixed"
    drug_method: str = "code"
    lab_units: str = "fixed"
    community: str = "census"
    aggregate_labs: bool = True
    strict_units: bool = False
    write_domains: bool = False
    fill_missing: bool = False

    def __post_init__(self) -> None:
        choices = {
            "input_format": FILE_FORMATS,
            "output_format": FILE_FORMATS,
            "mode": ("model", "predict"),
            "feature_set": ("fixed", "all"),
            "drug_method": DRUG_METHODS,
            "lab_units": ("fixed", "observed"),
            "community": ("census", "file"),
        }
        for name, allowed in choices.items():
            if getattr(self, name) not in allowed:
                raise ValueError(
                    f"{name} must be one of {', '.join(allowed)}, not {getattr(self, name)!r}"
                )


class OmopSite:
    """Connector for one site's export. ``shared`` holds the terminology and census tables (default: ``source``)."""

    def __init__(
        self,
        spark: SparkSession,
        source: Source,
        output: Output = None,
        shared: Source | None = None,
        **options,
    ):
        self.options = OmopOptions(**options)
        self.tables = open_tables(spark, source, self.options.input_format)
        self.shared = open_tables(spark, shared or source)
        self.terminology = Terminology(self.shared)
        self.store = Store(spark, output)

    def demographics(self) -> DataFrame:
        """Map each person's demographic labels and age to the model's codes."""
        code_exprs = (
            code_for_label(attribute).alias(attribute) for attribute in LABEL_CODES
        )
        return self.tables["omop_person"].select(
            PERSON, *code_exprs, age_group(col("age_at_index")).alias("age_group")
        )

    def census(self) -> DataFrame:
        """Return each person's cleaned ZIP code and its census-derived community indicators."""
        persons = self.tables["omop_person"].select(
            PERSON, zip5(col("zipcode")).alias("zip5")
        )
        joined = join_lookup(
            persons,
            social.derive_census_indicators(self.shared["zcta_cvs"]),
            "zip5",
            "left",
        )
        return joined.select(PERSON, "zip5", *social.COMMUNITY_COLUMNS)

    def community(self) -> DataFrame:
        """Return each person's community indicators, from the census or from the site's own file."""
        if self.options.community == "census":
            return self.census()
        mean_exprs = (avg(name).alias(name) for name in social.COMMUNITY_COLUMNS)
        return self.tables["omop_cvs"].groupBy(PERSON).agg(*mean_exprs)

    def vital_rows(self) -> DataFrame:
        """Return vital sign measurements with ``vital`` and ``unit`` labels and an ``allowed`` flag for the unit."""
        code_predicates = {
            vital: _has_code(codes) for vital, codes in VITAL_CODES.items()
        }
        derived_cols = {
            "vital": first_matching_label(code_predicates),
            "unit": fill_null_with_label(col("unit_source_value")),
            "allowed": col("unit_source_value").isNotNull()
            & any_of(map(_is_valid_vital, VITAL_CODES)),
        }
        return (
            self.tables["omop_measurement"]
            .filter(_has_code(ALL_VITAL_CODES))
            .withColumns(derived_cols)
        )

    def set_aside_disallowed_units(self) -> None:
        """Quarantine vital signs with disallowed units in a reject table, or fail on them with ``strict_units``."""
        rejected = self.vital_rows().filter(~col("allowed")).drop("unit", "allowed")
        if not self.options.strict_units:
            self.store.write("rejected_vitals", rejected, self.options.output_format)
        elif invalid_vitals := sorted(
            row.vital for row in rejected.select("vital").distinct().collect()
        ):
            raise DisallowedUnitError(
                f"units that are not allowed were reported for: {', '.join(invalid_vitals)}"
            )

    def body_and_pressure(self) -> tuple[DataFrame, DataFrame]:
        """Return body measures for persons with a plausible BMI, and mean blood pressures per person."""
        value = col("value_as_number")
        converted_value = when(
            col("unit_source_value") == "kg", kg_to_pounds(value)
        ).otherwise(value)
        predicates = {vital: _is_valid_vital(vital) for vital in VITAL_CODES}
        readings = vitals.VitalReadings(
            self.tables["omop_measurement"], PERSON, converted_value, predicates
        )
        body_measures = vitals.body_measures(readings, readings).filter(
            is_in_plausible_range(col("bmi"), "bmi")
        )
        return body_measures, vitals.compute_blood_pressure_means(readings)

    def lab_medians(self) -> DataFrame:
        """Return the ``median_value`` per person and lab, after applying the configured unit filter."""
        if self.options.lab_units == "fixed":
            is_model_lab = _has_code(
                [lab.removeprefix(LOINC_PREFIX) for lab in labs.MODEL_LAB_UNITS]
            )
            results = labs.filter_to_model_units(self._results(is_model_lab))
        else:
            results = labs.remove_unit_outliers(
                self._results(~_has_code(ALL_VITAL_CODES))
            )
        return (
            labs.medians(results, PERSON)
            if self.options.aggregate_labs
            else labs.get_preaggregated_results(results, PERSON)
        )

    def ingredients(self, method: str) -> DataFrame:
        """Return each person's distinct ingredients, derived from drug codes or drug names."""
        source_col = DRUG_METHODS[method]
        drugs = self.tables["omop_drug"].filter(col(source_col).isNotNull())
        if method == "code":
            mapped = medications.with_ingredient(
                drugs, self.terminology.drugs, code=source_col
            )
        else:
            mapped = drugs.withColumn(
                "ingredient", ingredient_from_name(col(source_col))
            )
        return medications.ingredient_flags(mapped, PERSON)

    def diagnosis_flags(self) -> DataFrame:
        """Return each person's distinct phecode features."""
        code = concat("vocabulary_id", lit(":"), "concept_code").alias("concept_cd")
        conditions = (
            self.tables["omop_condition"]
            .select(PERSON, code)
            .filter(col("concept_cd").isNotNull())
        )
        mapped = diagnoses.with_phecode_feature(conditions, self.terminology.icd_lookup)
        return mapped.select(PERSON, "feature").distinct()

    def domains(self) -> dict[str, DataFrame]:
        """Transform the export into long-format feature cells, keyed by domain."""
        demographics = self.demographics()
        if self.options.feature_set == "fixed":
            demographics = demographics.withColumn(
                "gender_cd", recode(col("sex_cd"), GENDER_BY_SEX)
            )
        return {
            "medications": to_cells(
                self.ingredients(self.options.drug_method),
                PERSON,
                features.MED,
                "ingredient",
            ),
            "diagnoses": to_cells(
                self.diagnosis_flags(), PERSON, features.DX, "feature"
            ),
            "labs": to_cells(
                self.lab_medians(), PERSON, features.LAB, "concept_cd", "median_value"
            ),
            "vitals": features.build_vital_cells(*self.body_and_pressure(), PERSON),
            "community": columns_to_cells(
                self.community(), PERSON, features.COMMUNITY, social.COMMUNITY_COLUMNS
            ),
            "demographics": features.build_demographic_cells(demographics, PERSON),
        }

    def build_features(self) -> DataFrame:
        """Write the feature table for persons with clinical data and no diabetes drugs.

        The fixed feature set is returned as a wide table. The full feature set has a data-dependent schema, so it is
        returned as long-format cells.
        """
        options = self.options
        self._require_inputs()
        domains = self.domains()
        if options.write_domains:
            domains = self.store.write_all("domains", domains, options.output_format)
        persons = self._eligible_persons(
            domains["medications"].withColumnRenamed("feature", "ingredient")
        )
        write = (
            self._write_fixed_features
            if options.feature_set == "fixed"
            else self._write_all_features
        )
        cells = union_all(domains.values())
        fill_value = MISSING_VALUE if options.fill_missing else None
        if options.strict_units:
            self.set_aside_disallowed_units()
            return write(cells, persons, fill_value)
        result, _ = run_concurrently(
            self.store.spark,
            lambda: write(cells, persons, fill_value),
            self.set_aside_disallowed_units,
        )
        return result

    def _require_inputs(self) -> None:
        use_census = self.options.community == "census"
        self.tables.require(
            ["omop_person", *CLINICAL_TABLES, *([] if use_census else ["omop_cvs"])]
        )
        self.shared.require([*TERMINOLOGY, *(["zcta_cvs"] if use_census else [])])

    def _results(self, predicate: Column) -> DataFrame:
        return (
            self.tables["omop_measurement"]
            .filter(predicate & col("value_as_number").isNotNull())
            .select(
                PERSON,
                prefixed_loinc(col("measurement_source_value")).alias("concept_cd"),
                col("value_as_number").alias("nval_num"),
                col("unit_source_value").alias("units_cd"),
            )
        )

    def _eligible_persons(self, ingredients: DataFrame) -> DataFrame:
        membership_sets = {
            "has_data": union_all(
                self.tables[name].select(PERSON) for name in CLINICAL_TABLES
            ),
            "treated": medications.filter_by_ingredients(
                ingredients, self.terminology.diabetes_ingredients
            ),
        }
        eligible = with_membership_flags(
            self.tables["omop_person"], PERSON, membership_sets
        ).filter("has_data AND NOT treated")
        return (
            eligible.select(PERSON, "outcome")
            if self.options.mode == "model"
            else eligible.select(PERSON)
        )

    def _write_fixed_features(
        self, cells: DataFrame, persons: DataFrame, fill_value: float | None
    ) -> DataFrame:
        feature_table = features.build_feature_table(
            cells, persons, PERSON, features.SITE_FEATURES, fill_value
        )
        return self.store.write(
            "omop_features", feature_table, self.options.output_format
        )

    def _write_all_features(
        self, cells: DataFrame, persons: DataFrame, fill_value: float | None
    ) -> DataFrame:
        persons = self.store.write("omop_persons", persons)
        # A sort-merge join clusters cells by person, which avoids a second cell-level shuffle for the wide table.
        cells = cells.join(persons.select(PERSON).hint("merge"), PERSON)
        if self.options.mode == "model":
            cells = cells.unionByName(
                columns_to_cells(persons, PERSON, features.LABEL, ["outcome"])
            )
        cells = self.store.write("omop_cells", cells)
        columns = features.infer_feature_columns(
            cells.filter(col("block") != features.LABEL), persons.columns, fill_value
        )
        file_format = self.options.output_format
        write_wide(
            self.store,
            "omop_all_features",
            cells,
            persons,
            PERSON,
            columns,
            file_format,
            in_runs=True,
        )
        return cells


def _is_valid_vital(vital: str) -> Column:
    """Return a predicate matching measurements of ``vital`` in an allowed unit."""
    return _has_code(VITAL_CODES[vital]) & col("unit_source_value").isin(
        *VITAL_UNITS[vital]
    )


def _has_code(codes: Sequence[str]) -> Column:
    """Return a predicate matching any of ``codes``. Lists both bare and prefixed forms to allow predicate pushdown."""
    return col("measurement_source_value").isin(
        *codes, *(LOINC_PREFIX + code for code in codes)
    )
