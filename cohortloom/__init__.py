"""Clinical cohorts, features and risk models on Spark. Jobs are defined in :mod:`cohortloom.plans`."""

__version__ = "0.1.0"
