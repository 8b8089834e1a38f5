"""Feature distribution shift between a site and the study data a model was developed on."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    inline,
    lit,
    sqrt,
    stddev_samp,
    struct,
    try_divide,
    when,
)


def compute_feature_shift(
    study_df: DataFrame, site_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Compute each feature's null counts and summary statistics in both datasets, and its standardised difference."""
    stats_df = _describe_features(study_df, features, "study").join(
        _describe_features(site_df, features, "site"), "feature"
    )
    pooled_std = sqrt((col("study_std") ** 2 + col("site_std") ** 2) / 2)
    return stats_df.withColumn(
        "standardised_difference",
        try_divide(col("site_mean") - col("study_mean"), pooled_std),
    )


def _describe_features(
    df: DataFrame, features: Sequence[str], prefix: str
) -> DataFrame:
    """Return one row of statistics per feature from a single aggregation, even if the input is empty."""
    feature_structs = []
    for name in features:
        value = col(name).cast("double")
        # Detect constant features by min == max, since summing equal values accumulates floating-point error.
        is_constant = (count(value) > 1) & (F.min(value) == F.max(value))
        stats = {
            "n_values": count(value),
            "n_null": count_if(value.isNull()),
            "null_share": try_divide(count_if(value.isNull()), count("*")),
            "mean": avg(value),
            "std": when(is_constant, 0.0).otherwise(stddev_samp(value)),
        }
        stat_cols = (column.alias(f"{prefix}_{stat}") for stat, column in stats.items())
        feature_structs.append(struct(lit(name).alias("feature"), *stat_cols))
    return df.agg(array(*feature_structs).alias("lines")).select(inline("lines"))
