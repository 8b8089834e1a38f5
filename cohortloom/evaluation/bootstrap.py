"""Bootstrap confidence intervals whose cost does not scale with the number of resamples times the number of rows.

Sampling rows with replacement is equivalent to sampling multinomial counts for groups of interchangeable rows. A
single pass splits each model's ranked scores into narrow bins, none of which spans the cutoff, and resampling runs
on the bin counts. This is exact for sensitivity, specificity and PPV. For ROC AUC, pairs within the same bin are
weighted by that bin's fraction of concordant pairs. This approximation preserves the mean and affects only about
one pair in ``BINS_PER_OUTCOME``.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    least,
    lit,
    percentile,
    sequence,
    sort_array,
    sqrt,
    stddev_samp,
    struct,
    try_divide,
    when,
)

from cohortloom.evaluation import MODEL, ranking
from cohortloom.functions import rates
from cohortloom.operators.joins import join_lookup
from cohortloom.operators.sets import stack_values

BINS_PER_OUTCOME = 512
RESAMPLES_PER_TASK = 125
# A stratified resample contains 1 / STRATIFIED_DIVISOR of the rows of each outcome class.
STRATIFIED_DIVISOR = 10
# Quantiles and z-score for a 95% confidence interval.
CI_QUANTILES = (0.025, 0.975)
NORMAL_QUANTILE = 1.96

BOOTSTRAP_RATES = ("sensitivity", "specificity", "ppv")
RESAMPLE_SCHEMA = f"{MODEL} string, cutoff double, observed boolean, tp long, fp long, fn long, tn long, won double"


def compute_percentile_intervals(
    scored_df: DataFrame, draws: int = 1000, seed: int = 42
) -> DataFrame:
    """Compute each model's metrics at the default cutoff, with 95% intervals from 10% stratified resamples."""
    points_df = ranking.compute_curve_points(scored_df, [MODEL]).withColumn(
        "cutoff", lit(rates.CUTOFF)
    )
    has_enough_rows = (
        least(rates.total(["tp", "fn"]), rates.total(["fp", "tn"]))
        >= STRATIFIED_DIVISOR
    )
    bins_df = _build_score_bins(
        points_df.where(has_enough_rows), col("threshold") > col("cutoff")
    )
    metrics_df = _compute_metrics(
        _run_bootstrap(bins_df, draws, seed, stratified=True)
    ).fillna(0.0, ["value"])
    bounds = percentile(when(~col("observed"), col("value")), list(CI_QUANTILES))
    return metrics_df.groupBy(MODEL, "metric").agg(
        F.max(when(col("observed"), col("value"))).alias("estimate"),
        bounds[0].alias("lower_bound"),
        bounds[1].alias("upper_bound"),
    )


def compute_mean_intervals(
    scored_df: DataFrame, draws: int = 1000, seed: int = 42
) -> DataFrame:
    """Compute each model's mean metrics over full-size resamples at its optimal cutoff.

    The interval is for the bootstrap mean: it narrows with more resamples and does not bound the metric itself.
    """
    points_df = ranking.compute_curve_points(scored_df, [MODEL])
    cutoffs_df = ranking.find_best_cutoffs(points_df, [MODEL]).select(
        MODEL, col("threshold").alias("cutoff")
    )
    bins_df = _build_score_bins(
        join_lookup(points_df, cutoffs_df, MODEL), col("threshold") >= col("cutoff")
    )
    metrics_df = _compute_metrics(
        _run_bootstrap(bins_df, draws, seed, stratified=False).where(~col("observed"))
    )
    stats_df = metrics_df.groupBy(
        MODEL, "metric", col("cutoff").alias("threshold")
    ).agg(
        count("value").cast("int").alias("n_draws"),
        avg("value").alias("mean_value"),
        stddev_samp("value").alias("std_value"),
    )
    mean = col("mean_value")
    margin = NORMAL_QUANTILE * try_divide("std_value", sqrt("n_draws"))
    return stats_df.withColumns(
        {"lower_bound": mean - margin, "upper_bound": mean + margin}
    )


def _build_score_bins(points_df: DataFrame, is_predicted_positive: Column) -> DataFrame:
    """Return one row per model with its bins in descending score order, at most ``2 * BINS_PER_OUTCOME`` of them."""

    def quantile_index(count_col: str, above_col: str, below_col: str) -> Column:
        return floor(
            (col(above_col) - col(count_col))
            / rates.total([above_col, below_col])
            * BINS_PER_OUTCOME
        )

    bin_index = (
        quantile_index("positives", "tp", "fn")
        + quantile_index("negatives", "fp", "tn")
    ).alias("band")
    positives = F.sum("positives")
    negatives = F.sum("negatives")
    concordant_in_bin = ranking.count_concordant_pairs() - positives.cast(
        "double"
    ) * F.min("tn")
    concordance = coalesce(
        try_divide(concordant_in_bin, positives.cast("double") * negatives), lit(0.0)
    )
    counts_df = points_df.groupBy(
        MODEL, "cutoff", bin_index, (~is_predicted_positive).alias("below_cutoff")
    ).agg(
        positives.alias("positives"),
        negatives.alias("negatives"),
        concordance.alias("share_won"),
    )
    bin_struct = struct("band", "below_cutoff", "positives", "negatives", "share_won")
    return counts_df.groupBy(MODEL, "cutoff").agg(
        sort_array(collect_list(bin_struct)).alias("bands")
    )


def _run_bootstrap(
    bins_df: DataFrame, draws: int, seed: int, stratified: bool
) -> DataFrame:
    """Return a confusion matrix and concordant pair count (``won``) per resample and for the ``observed`` data."""
    first_draws = explode(
        sequence(lit(0), lit(draws - 1), lit(RESAMPLES_PER_TASK))
    ).alias("first_draw")
    array_cols = (
        f"bands.{name}"
        for name in ("below_cutoff", "positives", "negatives", "share_won")
    )
    tasks_df = bins_df.select(MODEL, "cutoff", *array_cols, first_draws)
    partitioned_df = tasks_df.repartition(
        bins_df.sparkSession.sparkContext.defaultParallelism, MODEL, "first_draw"
    )
    return partitioned_df.mapInPandas(
        _make_resampling_task(draws, seed, stratified), RESAMPLE_SCHEMA
    )


def _make_resampling_task(draws: int, seed: int, stratified: bool) -> Callable:
    """Build a self-contained ``mapInPandas`` function. Seeds depend on model and resample index, not partitioning."""

    def sample_counts(task) -> list[np.ndarray]:
        rng = np.random.default_rng(
            [seed, zlib.crc32(task.model_name.encode()), task.first_draw]
        )
        size = min(RESAMPLES_PER_TASK, draws - task.first_draw)
        if stratified:
            strata = (task.positives, task.negatives)
            return [
                rng.multinomial(
                    counts.sum() // STRATIFIED_DIVISOR, counts / counts.sum(), size
                )
                for counts in strata
            ]
        counts = np.concatenate([task.positives, task.negatives])
        return np.hsplit(rng.multinomial(counts.sum(), counts / counts.sum(), size), 2)

    def build_matrices(
        task, positives: np.ndarray, negatives: np.ndarray, observed: bool
    ) -> pd.DataFrame:
        below_cutoff = task.below_cutoff.astype(bool)
        negatives_below = negatives.sum(axis=1, keepdims=True) - negatives.cumsum(
            axis=1
        )
        return pd.DataFrame(
            {
                MODEL: task.model_name,
                "cutoff": task.cutoff,
                "observed": observed,
                "tp": positives[:, ~below_cutoff].sum(axis=1),
                "fp": negatives[:, ~below_cutoff].sum(axis=1),
                "fn": positives[:, below_cutoff].sum(axis=1),
                "tn": negatives[:, below_cutoff].sum(axis=1),
                "won": (positives * (negatives_below + negatives * task.share_won)).sum(
                    axis=1
                ),
            }
        )

    def resample_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for task in batch.itertuples():
                yield build_matrices(task, *sample_counts(task), observed=False)
                if task.first_draw == 0:
                    yield build_matrices(
                        task,
                        task.positives[np.newaxis],
                        task.negatives[np.newaxis],
                        observed=True,
                    )

    return resample_partition


def _compute_metrics(confusion_df: DataFrame) -> DataFrame:
    n_pairs = rates.total(["tp", "fn"]).cast("double") * rates.total(["fp", "tn"])
    metrics = {
        "roc_auc": try_divide("won", n_pairs),
        **{name: rates.rate(name) for name in BOOTSTRAP_RATES},
    }
    return confusion_df.select(
        MODEL, "cutoff", "observed", stack_values(metrics, "metric", "value")
    )
