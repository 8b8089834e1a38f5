"""Code maps and drug terminology shared by the warehouse and all sites."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame

from cohortloom.clinical import diagnoses, labs, medications
from cohortloom.sources.code_files import parse_code_maps
from cohortloom.sources.tables import Tables


class Terminology:
    """Lookup tables derived from ``code_file_line`` and ``rx_ingredient``."""

    def __init__(self, tables: Tables, icd9_crosswalk: bool = True):
        self.tables = tables
        self.icd9_crosswalk = icd9_crosswalk

    @property
    def drugs(self) -> DataFrame:
        return self.tables["rx_ingredient"]

    @cached_property
    def code_maps(self) -> DataFrame:
        return parse_code_maps(self.tables["code_file_line"])

    @cached_property
    def icd_lookup(self) -> DataFrame:
        return diagnoses.icd_lookup(self.code_maps, self.icd9_crosswalk)

    @cached_property
    def diabetes_ingredients(self) -> DataFrame:
        return medications.diabetes_ingredients(self.drugs, self.code_maps)

    @cached_property
    def expert_labs(self) -> DataFrame:
        return labs.expert_labs(self.code_maps)
