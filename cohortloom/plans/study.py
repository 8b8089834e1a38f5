"""Study tables and their dependencies."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cohortloom.clinical import (
    PATIENT,
    cohort,
    diagnoses,
    domains,
    features,
    followup,
    labs,
    medications,
    social,
    vitals,
)
from cohortloom.clinical.domains import Domain, Records
from cohortloom.clinical.features import TableVariant
from cohortloom.clinical.terminology import Terminology
from cohortloom.concurrency import map_concurrently, run_concurrently
from cohortloom.functions.demographics import UNINFORMATIVE_CODES
from cohortloom.operators.joins import join_lookup
from cohortloom.operators.reshape import columns_to_cells, to_cells
from cohortloom.operators.sets import union_all
from cohortloom.operators.sizing import HotKeys, HotKeySource, hot_keys_from_counts
from cohortloom.settings import StudySettings
from cohortloom.sources.schemas import TERMINOLOGY, WAREHOUSE
from cohortloom.sources.store import Output, Store
from cohortloom.sources.tables import Source, open_tables
from cohortloom.sources.wide import write_wide

COHORT_TABLES = ("observation_fact", "index_visit", "patient_dimension")


def stored(build: Callable[[Study], DataFrame]) -> property:
    """Turn a method into a table property that is persisted under the method's name on first access, then reused."""
    return property(
        lambda study: study.store.keep(build.__name__, partial(build, study)),
        doc=build.__doc__,
    )


class Study:
    """The pipeline from a warehouse to model input, exposed as lazily computed tables.

    Jobs with the same ``output`` folder share these tables: each is reused as long as the source data and settings
    are unchanged. This also lets an interrupted job resume.

    The fact table is by far the largest input, so the cohort's facts in the ``staged`` domains are written to a
    staging table in a single scan, and all downstream steps read from it. The staging table omits dates, encounters
    and doses unless ``detailed`` is set. Other domains are read directly from the source, which suits jobs that read
    a single domain once.

    ``scores`` is the location of the ``risk_score`` table and defaults to ``source``.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: Source,
        output: Output = None,
        staged: Sequence[Domain] = domains.MODEL_DOMAINS,
        detailed: bool = False,
        scores: Source | None = None,
        **settings,
    ):
        self.spark = spark
        self.settings = StudySettings(**settings)
        self.staged = tuple(staged)
        self.detailed = detailed or self.settings.lab_summary == "latest"
        self.tables = open_tables(spark, source)
        self.score_tables = open_tables(spark, scores) if scores else self.tables
        self.terminology = Terminology(self.tables, self.settings.icd9_crosswalk)
        self.store = Store(
            spark, output, f"{self.settings} {self.data_set}" if output else ""
        )

    @cached_property
    def data_set(self) -> str:
        """A fingerprint of the current state of the source tables."""
        return self.tables.state([*WAREHOUSE, *TERMINOLOGY])

    def gather(self, *names: str) -> list[DataFrame]:
        """Compute the named study tables concurrently."""
        return map_concurrently(self.spark, partial(getattr, self), names)

    def write_wide(
        self,
        name: str,
        cells: DataFrame,
        rows: DataFrame | None = None,
        missing_value: float | None = None,
    ) -> None:
        """Write cells in wide format, with one column per feature. ``rows`` defaults to all patients in ``cells``."""
        rows = cells.select(PATIENT).distinct() if rows is None else rows
        columns = features.infer_feature_columns(cells, rows.columns, missing_value)
        write_wide(self.store, f"wide/{name}", cells, rows, PATIENT, columns)

    # The cohort and its records

    @property
    def facts(self) -> DataFrame:
        return self.tables["observation_fact"]

    def screened_patients(self) -> DataFrame:
        """Return all index patients with their exclusion reason, if any."""
        facts, index_visits, patients = self.tables.require(COHORT_TABLES)
        return cohort.screen_patients(
            index_visits, patients, cohort.get_diabetes_evidence(facts), self.settings
        )

    @stored
    def cohort(self) -> DataFrame:
        """The labelled cohort."""
        return cohort.filter_eligible_patients(self.screened_patients())

    @stored
    def activity(self) -> DataFrame:
        """Each patient's fact count and last contact."""
        return followup.activity(self.facts)

    def hot_patients(self) -> HotKeys:
        """Return the hot keys (patients with too many facts for one task) without rescanning the fact table."""
        return hot_keys_from_counts(self.activity, [PATIENT], col("n_facts"))

    def _known_hot_patients(self) -> HotKeySource | None:
        """Return ``hot_patients`` if fact counts are already available, else None, as probing one domain is cheaper."""
        return self.hot_patients if self.store.is_open("activity") else None

    def records(self, domain: Domain) -> DataFrame:
        """Return the cohort's facts in one domain."""
        # If only the listed labs are staged, stage the full lab domain separately, as cleaning reads it repeatedly.
        staged = (
            (domain,)
            if domain == domains.LABS and domains.LISTED_LABS in self.staged
            else self.staged
        )
        if domain not in staged:
            return self._read_records([domain]).of(domain)

        def build_staging_table() -> DataFrame:
            df = self._read_records(staged).frame
            return df if self.detailed else df.drop(*domains.DETAIL_COLUMNS)

        name = "-".join(
            [
                "detailed" if self.detailed else "lean",
                *(staged_domain.name for staged_domain in staged),
            ]
        )
        return Records(
            self.store.keep(
                f"records/{name}", build_staging_table, [domains.DOMAIN_BITMASK_COLUMN]
            ),
            staged,
        ).of(domain)

    def diagnoses(self) -> DataFrame:
        return self.records(domains.DIAGNOSES)

    def prescriptions(self) -> DataFrame:
        concepts = self.tables["concept_dimension"]
        return domains.with_concept_name(
            self.records(domains.MEDICATIONS), concepts, "medication_name"
        )

    def lab_results(self, domain: Domain = domains.LABS) -> DataFrame:
        concepts = self.tables["concept_dimension"]
        return domains.with_concept_name(self.records(domain), concepts, "lab_name")

    def clinical_extracts(self) -> dict[str, DataFrame]:
        """Return the three clinical extracts. A patient must appear in at least one to be modelled."""
        return {
            "diagnoses": self.diagnoses(),
            "medications": self.prescriptions(),
            "labs": self.lab_results(),
        }

    def _read_records(self, requested_domains: Sequence[Domain]) -> Records:
        concepts = (
            self.tables["concept_dimension"]
            if any(domain.path for domain in requested_domains)
            else None
        )
        narrowed = list(map(self._narrowed, requested_domains))
        years = self.settings.lookback_years
        records = domains.extract_patient_records(
            self.facts, self.cohort, narrowed, years, concepts, self.hot_patients
        )
        return Records(records.frame, requested_domains)

    def _narrowed(self, domain: Domain) -> Domain:
        if domain != domains.LISTED_LABS:
            return domain
        return replace(
            domain,
            only_codes=domains.collect_filter_codes(self.terminology.expert_labs),
        )

    # Feature blocks

    @stored
    def medication_flags(self) -> DataFrame:
        """Each patient's distinct ingredients."""
        drugs = self.terminology.drugs
        return medications.ingredient_flags(
            medications.with_ingredient(self.prescriptions(), drugs), PATIENT
        )

    @stored
    def diagnosis_flags(self) -> DataFrame:
        """Each patient's distinct phecode features."""
        lookup = self.terminology.icd_lookup
        return diagnoses.phecode_flags(
            diagnoses.with_phecode_feature(self.diagnoses(), lookup), PATIENT
        )

    @stored
    def category_flags(self) -> DataFrame:
        """Each patient's distinct ICD-10 categories."""
        df = diagnoses.with_category(
            self.diagnoses(), self.terminology.icd_lookup, self.settings.category_length
        )
        return diagnoses.category_flags(df, PATIENT)

    @stored
    def lab_values(self) -> DataFrame:
        """One ``value`` per patient and lab."""
        return labs.compute_feature_values(
            self.lab_results(), self.settings, self._known_hot_patients()
        )

    @stored
    def expert_lab_values(self) -> DataFrame:
        """One ``value`` per patient and clinician-curated lab. Most model tables use only these labs."""
        domain = (
            domains.LISTED_LABS if domains.LISTED_LABS in self.staged else domains.LABS
        )
        results = join_lookup(
            self.lab_results(domain),
            self.terminology.expert_labs,
            "concept_cd",
            "left_semi",
        )
        return labs.compute_feature_values(
            results, self.settings, self._known_hot_patients()
        )

    @stored
    def body_measures(self) -> DataFrame:
        """Height, weight and BMI."""
        heights = vitals.get_warehouse_readings(self.records(domains.HEIGHT), "height")
        weights = vitals.get_warehouse_readings(self.records(domains.VITALS))
        return vitals.body_measures(weights, heights, self._known_hot_patients())

    @stored
    def blood_pressure(self) -> DataFrame:
        """Mean diastolic and systolic pressure."""
        return vitals.compute_blood_pressure_means(
            vitals.get_warehouse_readings(self.records(domains.VITALS))
        )

    @stored
    def community(self) -> DataFrame:
        """Community indicators for patients with a known ZIP area."""
        areas = self.tables["zcta_cvs"]
        return social.community_indicators(self.cohort, areas).fillna(
            features.MISSING_VALUE, list(social.COMMUNITY_COLUMNS)
        )

    @stored
    def demographics(self) -> DataFrame:
        """Cleaned demographic codes and age groups."""
        return social.clean_demographics(
            self.cohort.join(self.tables["patient_dimension"], PATIENT, "left")
        )

    @stored
    def tobacco(self) -> DataFrame:
        """Each patient's distinct tobacco and smoking statuses."""
        return self.records(domains.TOBACCO).select(PATIENT, "concept_cd").distinct()

    @stored
    def screening(self) -> DataFrame:
        """One answer per patient and screening question asked, or null if unanswered."""
        return social.get_max_answers(self.records(domains.SCREENING))

    # Model tables

    def clinical_cells(self, variant: TableVariant = TableVariant()) -> DataFrame:
        """Return a variant's medication, diagnosis and lab cells without applying a support threshold."""
        diagnosis_table = (
            "category_flags" if variant.icd_categories else "diagnosis_flags"
        )
        lab_table = "lab_values" if variant.all_labs else "expert_lab_values"
        drugs, conditions, lab_values = self.gather(
            "medication_flags", diagnosis_table, lab_table
        )
        if variant.icd_categories:
            conditions = conditions.withColumnRenamed("category", "feature")
        elif not variant.z_codes:
            conditions = conditions.filter(~col("is_z"))
        blocks = (
            to_cells(drugs, PATIENT, features.MED, "ingredient"),
            to_cells(conditions, PATIENT, features.DX, "feature"),
            to_cells(lab_values, PATIENT, features.LAB, "concept_cd", "value"),
        )
        return union_all(blocks)

    def kept_cells(self, variant: TableVariant = TableVariant()) -> DataFrame:
        """Return the clinical cells of features that meet the support threshold.

        Variants that differ only in non-clinical blocks share the persisted result.
        """
        clinical_variant = replace(
            variant, vitals=False, community=False, screening=False
        )
        return self.store.keep(
            f"kept_cells/{clinical_variant.label}",
            lambda: features.filter_by_support(
                self.clinical_cells(clinical_variant), self.settings.min_support
            ),
        )

    def context_cells(self, variant: TableVariant = TableVariant()) -> DataFrame:
        """Return the full cohort's cells for the blocks exempt from the support threshold."""
        builders = [
            lambda: features.build_demographic_cells(self.demographics, PATIENT)
        ]
        if variant.vitals:
            builders.append(
                lambda: features.build_vital_cells(
                    *self.gather("body_measures", "blood_pressure"), PATIENT
                )
            )
        if variant.community:
            builders.append(self._community_cells)
        if variant.screening:
            builders.append(lambda: features.build_screening_cells(self.screening))
        return union_all(run_concurrently(self.spark, *builders))

    def feature_cells(self, variant: TableVariant = TableVariant()) -> DataFrame:
        """Union ``kept_cells`` and ``context_cells`` without filtering to the model table's patients."""
        return union_all(
            run_concurrently(
                self.spark,
                partial(self.kept_cells, variant),
                partial(self.context_cells, variant),
            )
        )

    def table_patients(self, variant: TableVariant = TableVariant()) -> DataFrame:
        """Return the cohort rows of a model table's patients: those with a feature that meets the support threshold."""
        patients = self.cohort.join(
            self.kept_cells(variant).select(PATIENT).distinct(), PATIENT, "left_semi"
        )
        return (
            patients.join(self.screening, PATIENT, "left_semi")
            if variant.screening
            else patients
        )

    def model_cells(self, variant: TableVariant = TableVariant()) -> DataFrame:
        """Return a model table in long format, including the label."""

        def build_model_cells() -> DataFrame:
            cells = self.feature_cells(variant)
            labels = columns_to_cells(self.cohort, PATIENT, features.LABEL, ["outcome"])
            # Use an inner join: Spark would push a semi join down into every branch of the union.
            return cells.unionByName(labels).join(
                self.table_patients(variant).select(PATIENT), PATIENT
            )

        return self.store.keep(f"model_cells/{variant.label}", build_model_cells)

    def _community_cells(self) -> DataFrame:
        cells = columns_to_cells(
            self.community, PATIENT, features.COMMUNITY, social.COMMUNITY_COLUMNS
        )
        return cells.filter(col("value") != features.MISSING_VALUE)

    # Data quality

    @stored
    def drug_exclusions(self) -> DataFrame:
        """Patients whose diabetes prescriptions conflict with their label."""
        drugs = medications.with_ingredient(
            self.facts.filter(domains.MEDICATIONS.has_code()), self.terminology.drugs
        )
        diabetes_drugs = medications.filter_by_ingredients(
            drugs, self.terminology.diabetes_ingredients
        )
        concepts = self.tables["concept_dimension"]
        years = self.settings.lookback_years
        return medications.find_prescription_conflicts(
            diabetes_drugs, self.cohort, concepts, years, self.hot_patients
        )

    @stored
    def followup(self) -> DataFrame:
        """Each patient's encounter counts after the index visit."""
        return followup.encounter_counts(self.facts, self.cohort)

    @stored
    def retention(self) -> DataFrame:
        """How long each outcome-free patient stayed in care."""
        return followup.retention(self.facts, self.cohort)

    def feature_counts(self) -> DataFrame:
        """Count features per patient, including Z codes and without applying a support threshold."""
        return features.feature_counts(self.clinical_cells(TableVariant(z_codes=True)))

    @stored
    def completeness(self) -> DataFrame:
        """Per-patient feature counts joined with outcome, demographics and vital signs."""
        load_details = partial(
            self.gather, "demographics", "body_measures", "blood_pressure"
        )
        counts, (demographics, body_measures, blood_pressure) = run_concurrently(
            self.spark, self.feature_counts, load_details
        )
        return (
            counts.join(
                self.cohort.select(PATIENT, "outcome", "age_at_encounter_date"), PATIENT
            )
            .join(demographics.select(PATIENT, *UNINFORMATIVE_CODES), PATIENT)
            .join(body_measures.select(PATIENT, "bmi"), PATIENT, "left")
            .join(blood_pressure, PATIENT, "left")
        )
