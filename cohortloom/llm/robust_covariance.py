"""Minimum covariance determinant estimates for any number of groups of any size (Rousseeuw and Van Driessen, 1999).

A concentration step (C-step) refits a group's mean and covariance on the fraction of its rows nearest to the previous
fit, which never increases the determinant. No step sorts or collects a group's rows: tasks aggregate moments into
narrow distance bands, and the next fit is computed from the group's nearest bands. The boundary band gets a fractional
weight.

The initial fit uses each feature's median and interquartile range. Features must be scaled so that a difference of 1 is
negligible: each covariance is regularized by adding the identity, which keeps it invertible when most rows are equal.
"""

from __future__ import annotations

import math
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, floor, lit, log2, percentile_approx

from cohortloom.llm.batches import prepare_workers
from cohortloom.llm.workspace import Workspace
from cohortloom.operators.joins import join_lookup

FIT_SCHEMA = (
    "group long, centre array<double>, precision array<double>, log_determinant double"
)
BANDS_PER_DOUBLING = 16
# Interquartile range of a normal distribution, in standard deviations.
NORMAL_IQR = 1.349


def chi_square_quantile(probability: float, dof: int) -> float:
    """Return the chi-square quantile, using the same Wilson-Hilferty approximation as ``chi_square_cdf``."""
    variance = 2 / (9 * dof)
    return (
        dof
        * (1 - variance + NormalDist().inv_cdf(probability) * math.sqrt(variance)) ** 3
    )


def chi_square_cdf(value: float, dof: int) -> float:
    """Return the approximate chi-square CDF at ``value`` for ``dof`` degrees of freedom."""
    variance = 2 / (9 * dof)
    return NormalDist().cdf(
        ((value / dof) ** (1 / 3) - 1 + variance) / math.sqrt(variance)
    )


def fit_groups(
    df: DataFrame,
    n_features: int,
    support_fraction: float,
    workspace: Workspace,
    tolerance: float = 0.01,
    max_iterations: int = 30,
) -> DataFrame:
    """Fit a robust mean and covariance for each ``group`` in ``df``, whose ``features`` have length ``n_features``.

    Each fit uses ``support_fraction`` of its group's rows. Iteration stops when no group's log-determinant changes by
    more than ``tolerance``, or after ``max_iterations``.
    """
    fits = workspace.store(_initial_fits(df, n_features))
    index_pairs = [
        (i, j) for i in range(n_features + 1) for j in range(i, n_features + 1)
    ]
    terms = [lit(1.0), *(col("features")[i] for i in range(n_features))]
    moments = array(*(F.sum(terms[i] * terms[j]) for i, j in index_pairs)).alias(
        "moments"
    )
    band = floor(log2(1 + col("squared_distance")) * BANDS_PER_DOUBLING).alias("band")
    prepare_workers(df.sparkSession)

    def refit(bands: pa.Table) -> pa.Table:
        return _refit_group(bands, n_features, support_fraction)

    for _ in range(max_iterations):
        bands = (
            with_distances(df, fits, n_features)
            .groupBy("group", "log_determinant", band)
            .agg(moments)
        )
        fits = workspace.store(
            bands.groupBy("group").applyInArrow(refit, f"{FIT_SCHEMA}, change double")
        )
        if fits.filter(col("change") > tolerance).isEmpty():
            break
    return fits.drop("change")


def with_distances(df: DataFrame, fits: DataFrame, n_features: int) -> DataFrame:
    """Add the Mahalanobis ``squared_distance`` of ``features`` from the group's fit, or null if it has no fit."""
    deviations = [f"(features[{i}] - centre[{i}])" for i in range(n_features)]
    weighted_sums = [
        " + ".join(
            f"precision[{i * n_features + j}] * {deviations[j]}"
            for j in range(n_features)
        )
        for i in range(n_features)
    ]
    squared_distance = expr(
        " + ".join(
            f"{deviation} * ({total})"
            for deviation, total in zip(deviations, weighted_sums, strict=True)
        )
    )
    with_fits = join_lookup(df, fits, "group", "left")
    return with_fits.select(
        *df.columns, "log_determinant", squared_distance.alias("squared_distance")
    )


def _initial_fits(df: DataFrame, n_features: int) -> DataFrame:
    quartiles = [
        percentile_approx(col("features")[i], [0.25, 0.5, 0.75], 1000)
        for i in range(n_features)
    ]
    precisions = [1 / (((q[2] - q[0]) / NORMAL_IQR) ** 2 + 1) for q in quartiles]
    precision_matrix = [
        precisions[row] if row == column else lit(0.0)
        for row in range(n_features)
        for column in range(n_features)
    ]
    return df.groupBy("group").agg(
        array(*(q[1] for q in quartiles)).alias("centre"),
        array(*precision_matrix).alias("precision"),
        lit(math.inf).alias("log_determinant"),
    )


def _refit_group(bands: pa.Table, n_features: int, support_fraction: float) -> pa.Table:
    """Compute one group's next fit from its per-band moments. Element 0 of a band's moments is its row count."""
    moments = np.stack(bands.sort_by("band")["moments"].to_numpy())
    counts = moments[:, 0]
    totals = (
        np.clip(
            (support_fraction * counts.sum() - (np.cumsum(counts) - counts)) / counts,
            0,
            1,
        )
        @ moments
    )

    moment_matrix = np.zeros((n_features + 1, n_features + 1))
    rows, columns = np.triu_indices(n_features + 1)
    moment_matrix[rows, columns] = moment_matrix[columns, rows] = totals / totals[0]
    centre = moment_matrix[0, 1:]
    # Consistency correction: using only the nearest rows underestimates a normal covariance by a known factor.
    consistency_factor = support_fraction / chi_square_cdf(
        chi_square_quantile(support_fraction, n_features), n_features + 2
    )
    covariance = consistency_factor * (
        moment_matrix[1:, 1:] - np.outer(centre, centre)
    ) + np.eye(n_features)
    log_determinant = np.linalg.slogdet(covariance)[1]
    fit = {
        "group": bands["group"][0].as_py(),
        "centre": centre,
        "precision": np.linalg.inv(covariance).ravel(),
        "log_determinant": log_determinant,
        "change": abs(bands["log_determinant"][0].as_py() - log_determinant),
    }
    return pa.Table.from_pylist([fit])
