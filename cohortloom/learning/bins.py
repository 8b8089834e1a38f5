"""Feature binning for tree learners: candidate split thresholds and a sparse index of patients by bin."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrays_zip, broadcast, col, inline

from cohortloom.shipping import ship_package

# Approximate sample size for quantile thresholds, as in Spark ML. The trees are still fitted on all patients.
QUANTILE_SAMPLE_SIZE = 10_000
FEATURE_GROUPS = 8
GATHER_CHUNK_SIZE = 16_000


class Bins(NamedTuple):
    """The bins (slots) of all features, flattened: each feature's first bin index and each bin's upper bound."""

    starts: np.ndarray
    bounds: np.ndarray
    # Each feature's default bin, which holds its most frequent value (typically an unset flag or a missing value).
    usual: np.ndarray

    def slots(self, features: np.ndarray, values: np.ndarray | float) -> np.ndarray:
        """Return the bin index of each value, using binary search over its feature's bins."""
        low = self.starts[features]
        high = self.starts[features + 1] - 1
        while (low < high).any():
            middle = (low + high) >> 1
            above = values > self.bounds[middle]
            low = np.where(above, middle + 1, low)
            high = np.where(above, high, middle)
        return low

    def features(self, bin_ids: Sequence[int]) -> np.ndarray:
        return np.searchsorted(self.starts, bin_ids, side="right") - 1


class BinnedRows(NamedTuple):
    """A sparse index of ``size`` patients by bin. Default bins are implicit, so their rows need no storage."""

    bins: Bins
    size: int
    offsets: np.ndarray
    members: np.ndarray

    @classmethod
    def of(
        cls, bins: Bins, positions: pa.ListArray, values: pa.ListArray
    ) -> BinnedRows:
        features = positions.flatten().to_numpy()
        flat_values = values.flatten().to_numpy()
        if not np.isfinite(flat_values).all():
            raise ValueError("features must not be NaN or infinite")
        rows = np.arange(len(values), dtype=np.min_scalar_type(len(values)))
        nonzero = np.flatnonzero(flat_values)
        row_ids = np.repeat(rows, values.value_lengths().to_numpy())[nonzero]
        features = features[nonzero]
        bin_ids = bins.slots(features, flat_values[nonzero]).astype(
            np.min_scalar_type(len(bins.bounds))
        )
        is_stored = bin_ids != bins.usual[features]
        parts = [(row_ids[is_stored], bin_ids[is_stored])]
        zero_bins = bins.slots(np.arange(len(bins.usual)), 0.0)
        # Sparse rows omit zeros, so add them explicitly for features whose default bin does not contain zero.
        for feature in np.flatnonzero(zero_bins != bins.usual):
            zero_rows = np.delete(rows, row_ids[features == feature])
            parts.append(
                (zero_rows, np.full(len(zero_rows), zero_bins[feature], bin_ids.dtype))
            )
        members, bin_ids = map(np.concatenate, zip(*parts))
        offsets = np.append(
            0, np.bincount(bin_ids, minlength=len(bins.bounds)).cumsum()
        )
        return cls(
            bins, len(values), offsets, members[np.argsort(bin_ids, kind="stable")]
        )

    def above(self, feature: int, bin_id: int) -> np.ndarray:
        """Return a 0/1 mask of rows above ``bin_id`` for a feature, scanning only the side without the default bin."""
        default_above = self.bins.usual[feature] > bin_id
        start, end = (
            (self.bins.starts[feature], bin_id + 1)
            if default_above
            else (bin_id + 1, self.bins.starts[feature + 1])
        )
        mask = np.full(self.size, default_above, np.uint8)
        mask[self.members[self.offsets[start] : self.offsets[end]].astype(np.intp)] = (
            not default_above
        )
        return mask

    def columns(self, features: np.ndarray) -> np.ndarray:
        """Return a dense matrix of bin indices with shape (features, patients)."""
        columns = np.empty(
            (len(features), self.size), np.min_scalar_type(len(self.bins.bounds))
        )
        for column, feature in zip(columns, features):
            start, end = self.bins.starts[feature : feature + 2]
            offsets = self.offsets[start : end + 1]
            row_ids = self.members[offsets[0] : offsets[-1]].astype(np.intp)
            column[:] = self.bins.usual[feature]
            column[row_ids] = np.repeat(
                np.arange(start, end, dtype=column.dtype), np.diff(offsets)
            )
        return columns

    def totals(
        self, groups: np.ndarray, num_groups: int, values: np.ndarray
    ) -> np.ndarray:
        """Return row counts and sums of ``values`` per group and stored bin, followed by each group's overall totals.

        Rows in group -1 are excluded.
        """
        width, included = len(self.offsets), groups >= 0
        members, offsets = self.members, self.offsets
        if not included.all():
            indices = np.flatnonzero(gather_in_chunks(included, members))
            members = members.take(indices)
            offsets = np.searchsorted(indices, offsets)
        members = np.concatenate(
            [members, np.flatnonzero(included).astype(members.dtype)]
        )
        counts, values = np.diff(offsets, append=len(members)), gather_in_chunks(
            values, members
        )
        if num_groups == 1:
            sums = np.zeros(width)
            sums[counts > 0] = np.add.reduceat(values, offsets[counts > 0])
        else:
            flat_indices = gather_in_chunks(groups * width, members)
            flat_indices += np.repeat(
                np.arange(width, dtype=np.min_scalar_type(width)), counts
            )
            counts, sums = (
                np.bincount(flat_indices, weights, num_groups * width)
                for weights in (None, values)
            )
        return np.stack([counts, sums]).reshape(2, num_groups, width)


def gather_in_chunks(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return ``values[indices]``. NumPy upcasts the indices first, and chunking keeps that copy in the CPU cache."""
    result = np.empty(len(indices), values.dtype)
    for i in range(0, len(indices), GATHER_CHUNK_SIZE):
        values.take(
            indices[i : i + GATHER_CHUNK_SIZE],
            out=result[i : i + GATHER_CHUNK_SIZE],
            mode="clip",
        )
    return result


def find_bins(
    df: DataFrame,
    ids: DataFrame,
    num_patients: int,
    weights: Sequence[float],
    features: int,
    max_bins: int,
    seed: int,
) -> Bins:
    """Compute weighted quantile bins from the rows of ``df`` that match the ``num_patients`` patients in ``ids``.

    ``df`` needs an ``outcome`` column that indexes ``weights``, and sparse features in ``positions`` and ``values``.
    """
    ship_package(df.sparkSession)
    max_bins = min(max_bins, num_patients)
    fraction = min(1.0, max(max_bins**2, QUANTILE_SAMPLE_SIZE) / num_patients)
    sample_df = df.join(
        broadcast(_sample_patients(ids, fraction, seed) if fraction < 1 else ids),
        ids.columns,
        "left_semi",
    )
    cells = sample_df.select(
        "outcome", inline(arrays_zip("positions", "values"))
    ).filter(col("values") != 0)
    threshold_fn = partial(
        _compute_thresholds, np.array(weights), fraction * num_patients, max_bins
    )
    groups = cells.withColumn("group", col("positions") % FEATURE_GROUPS).groupBy(
        "group"
    )
    splits = groups.applyInArrow(
        lambda table: threshold_fn(table),
        "feature long, threshold double, usual double",
    ).toArrow()
    splits = splits.sort_by([("feature", "ascending"), ("threshold", "ascending")])
    feature_ids = splits["feature"].to_numpy()
    thresholds = splits["threshold"].to_numpy()
    ends = np.bincount(feature_ids, minlength=features).cumsum()
    starts = np.append(0, ends) + np.arange(features + 1)
    default_bins = starts[:-1] + np.bincount(
        feature_ids[thresholds < splits["usual"].to_numpy()], minlength=features
    )
    return Bins(
        starts.astype(np.int32), np.insert(thresholds, ends, np.inf), default_bins
    )


def _sample_patients(ids: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Reproduce Spark ML's quantile sample, so the same seed yields the same trees in both implementations."""
    spark = ids.sparkSession
    sample_seed = spark._jvm.org.apache.spark.util.random.XORShiftRandom(seed).nextInt()
    sample_rdd = ids._jdf.javaRDD().sample(False, fraction, sample_seed)
    return DataFrame(
        spark._jsparkSession.createDataFrame(sample_rdd, ids._jdf.schema()), spark
    )


def _compute_thresholds(
    weights: np.ndarray, total: float, max_bins: int, cells: pa.Table
) -> pa.Table:
    cells = cells.sort_by(
        [(name, "ascending") for name in ("positions", "values", "outcome")]
    )
    features, starts = np.unique(cells["positions"].to_numpy(), return_index=True)
    columns = cells["values"].to_numpy(), weights[cells["outcome"].to_numpy()]
    by_feature = list(zip(*(np.split(column, starts[1:]) for column in columns)))
    thresholds = [
        _find_split_points(*feature, total, max_bins) for feature in by_feature
    ]
    sizes = [len(splits) for splits in thresholds]
    modes = [_compute_mode(values, total) for values, _ in by_feature]
    feature_ids = np.repeat(features.astype(np.int64), sizes)
    return pa.table(
        {
            "feature": feature_ids,
            "threshold": np.concatenate(thresholds),
            "usual": np.repeat(modes, sizes),
        }
    )


def _compute_mode(values: np.ndarray, total: float) -> float:
    """Return the mode over roughly ``total`` patients, treating those with no entry in ``values`` as 0."""
    distinct, counts = np.unique(values, return_counts=True)
    return distinct[counts.argmax()] if counts.max() > total - len(values) else 0.0


def _find_split_points(
    values: np.ndarray, weights: np.ndarray, total: float, max_bins: int
) -> np.ndarray:
    """Return the midpoints of adjacent values closest to the quantiles. Implicit zeros get the remaining weight."""
    if total - weights.sum() > 100 * np.finfo(float).eps * len(values):
        values = np.append(values, 0.0)
        weights = np.append(weights, total - weights.sum())
    distinct, inverse = np.unique(values, return_inverse=True)
    midpoints = (distinct[:-1] + distinct[1:]) / 2
    if len(distinct) <= max_bins:
        return midpoints
    cum_weights = np.bincount(inverse, weights).cumsum()
    stride = total / max_bins
    steps = np.arange(int(cum_weights[-1] / stride))
    nearest = np.searchsorted(
        (cum_weights[:-1] + cum_weights[1:]) / 2, (steps + 1) * stride, side="right"
    )
    split_indices = np.maximum.accumulate(nearest - steps) + steps
    return midpoints[split_indices[split_indices < len(midpoints)]]
