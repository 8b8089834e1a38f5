"""Maintain the cohort table incrementally from streaming facts or batch loads."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame

from cohortloom.clinical import PATIENT
from cohortloom.clinical.cohort import (
    EVIDENCE_DATES,
    filter_eligible_patients,
    get_diabetes_evidence,
    deduplicate_index_visits,
    merge_evidence,
    screen_patients,
)
from cohortloom.settings import StudySettings
from cohortloom.sources.keyed import KeyedTable, ReplacingTable
from cohortloom.sources.literals import literal_table
from cohortloom.sources.locations import Location
from cohortloom.sources.schemas import LONG, TIME, columns
from cohortloom.sources.scratch import materialized
from cohortloom.streaming.runs import run_available_now

EVIDENCE_SCHEMA = columns(patient_num=LONG, **dict.fromkeys(EVIDENCE_DATES, TIME))


class LabelTable:
    """A cohort table keyed by patient. Only patients with new evidence are relabelled.

    A new fact can update a patient, remove them, or add one previously excluded by the death rule.
    """

    def __init__(
        self,
        folder: Location,
        index_visits: DataFrame,
        patients: DataFrame,
        settings: StudySettings = StudySettings(),
    ):
        self.folder = folder
        self.index_visits = index_visits
        self.patients = patients
        self.settings = settings
        self._no_evidence = literal_table(folder.spark, [], EVIDENCE_SCHEMA)
        schema = self._label(index_visits, self._no_evidence).schema
        self.table = ReplacingTable(folder / "cohort", schema, [PATIENT])

    def _label_everyone(self, evidence: DataFrame) -> None:
        self.table.replace(self._label(self.index_visits, evidence), version=1)

    def _label_again(self, evidence: DataFrame, version: int | None = None) -> None:
        """Relabel the patients in ``evidence``, which must contain the complete evidence for each of them."""
        visits = deduplicate_index_visits(self.index_visits).join(
            evidence, PATIENT, "left_semi"
        )
        self.table.replace(self._label(visits, evidence), visits, version)

    def _label(self, visits: DataFrame, evidence: DataFrame) -> DataFrame:
        return filter_eligible_patients(
            screen_patients(visits, self.patients, evidence, self.settings)
        )


class StreamedCohort(LabelTable):
    """A cohort updated from a stream of facts."""

    def follow(self, facts: DataFrame) -> None:
        """Process the facts that arrived since the last call.

        Late facts are always accepted, so there is no watermark. Streaming state still stays small: three dates
        per patient with a diabetes-related fact.
        """

        def upsert(evidence: DataFrame, batch_id: int) -> None:
            # Version 1 holds the initial labels, computed without any facts.
            with materialized(evidence) as updates:
                self._label_again(updates, version=batch_id + 2)

        self._label_everyone(self._no_evidence)
        evidence_writer = get_diabetes_evidence(facts).writeStream.outputMode("update")
        run_available_now(
            self.folder, {"evidence": evidence_writer.foreachBatch(upsert)}
        )


class LoadedCohort(LabelTable):
    """A cohort updated from warehouse batch loads. Evidence is persisted to avoid rereading historical facts."""

    def create(self, facts: DataFrame) -> None:
        """Create the cohort table from ``facts`` if it does not already exist."""
        if self.table.version == 0:
            self._evidence.merge(get_diabetes_evidence(facts))
            self._label_everyone(self._evidence.read())

    def add_load(self, facts: DataFrame) -> None:
        """Merge new facts into the cohort table. Idempotent: reloading the same facts writes no rows."""
        with materialized(get_diabetes_evidence(facts)) as incoming:
            existing = self._evidence.read(only=incoming)
            with materialized(
                merge_evidence(existing.unionByName(incoming)).subtract(existing)
            ) as updates:
                # Write the labels first, so a retry after a failure between the writes detects the same changes.
                self._label_again(updates)
                self._evidence.merge(updates)

    @cached_property
    def _evidence(self) -> KeyedTable:
        return KeyedTable(
            self.folder / "evidence", EVIDENCE_SCHEMA, [PATIENT], merge_evidence
        )
