"""Registry of all jobs, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from cohortloom.plans import (
    assessment,
    blocks,
    cohort,
    error_analysis,
    experiments,
    explanations,
    extracts,
    model_tables,
    selection,
    sites,
    training,
    transfer,
    tuning,
    updates,
    validation,
    warehouse,
)

# Listed in the order a study runs them. Every public function in these modules is registered as a job.
JOB_MODULES = (
    warehouse,
    cohort,
    extracts,
    blocks,
    model_tables,
    training,
    selection,
    tuning,
    experiments,
    assessment,
    explanations,
    error_analysis,
    sites,
    transfer,
    validation,
    updates,
)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in JOB_MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}
