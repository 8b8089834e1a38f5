"""Study configuration."""

from __future__ import annotations

from dataclasses import dataclass

LAB_SUMMARIES = ("median", "mean", "latest")


@dataclass(frozen=True)
class StudySettings:
    """Settings that every warehouse job takes as keyword arguments. Stored results are reused only if these match.

    Attributes:
        lookback_years: years of history before the index visit used to build features.
        horizon_years: years after the index visit in which an onset is labelled as outcome 1.
        exclude_deaths: drop patients who died without a prior onset.
        icd9_crosswalk: map ICD-9 codes that lack a phecode through their ICD-10 equivalent.
        category_length: length of the ICD-10 code prefix that defines its category.
        clean_lab_units: drop lab results whose unit is on a different scale from the lab's main unit.
        lab_summary: how results are aggregated per patient and lab for the model table: median, mean or latest.
        min_support: a feature is modelled only if its patient count is strictly greater than this.
        exclude_drugs_before: exclude patients with diabetes drugs before the index visit from modelling.
        exclude_drugs_after: exclude outcome-free patients with later diabetes drugs from modelling.
        test_fraction: fraction of patients held out for testing, stratified by outcome.
        seed: random seed for the train/test split, the folds and all other pseudo-random operations.
    """

    lookback_years: int = 1
    horizon_years: int = 5
    exclude_deaths: bool = True
    icd9_crosswalk: bool = True
    category_length: int = 3
    clean_lab_units: bool = True
    lab_summary: str = "median"
    min_support: int = 50
    exclude_drugs_before: bool = True
    exclude_drugs_after: bool = True
    test_fraction: float = 0.2
    seed: int = 42

    def __post_init__(self) -> None:
        if self.lab_summary not in LAB_SUMMARIES:
            raise ValueError(
                f"lab_summary must be one of {', '.join(LAB_SUMMARIES)}, not {self.lab_summary!r}"
            )
        if not 0 <= self.test_fraction < 1:
            raise ValueError(
                f"test_fraction must be at least 0 and below 1, not {self.test_fraction}"
            )

    @property
    def drug_exclusion_flags(self) -> tuple[str, ...]:
        """The diabetes drug use flags that exclude a patient from modelling."""
        exclusions = {
            "before_index": self.exclude_drugs_before,
            "after_index": self.exclude_drugs_after,
        }
        return tuple(flag for flag, enabled in exclusions.items() if enabled)
