"""Feature scaling, imputation and vector assembly for model inputs."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.ml import Transformer
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, coalesce, col, lit, stddev_pop, when

from cohortloom.clinical import PATIENT
from cohortloom.clinical.features import MEASURED_BLOCKS, MISSING_VALUE
from cohortloom.operators.joins import join_lookup
from cohortloom.operators.reshape import Feature, sparse_vectors, with_vector_entries
from cohortloom.sources.literals import literal_table
from cohortloom.sources.scratch import materialize

# The classifier's input column, and the source column that holds pre-assembled feature vectors.
VECTOR_COLUMN = "features"
ALL_FEATURES = "all_features"


class ScalingStats(NamedTuple):
    """The mean and population standard deviation of a column. ``mean`` is None if the column has no values."""

    mean: float | None
    deviation: float

    def standardised(self, column: str) -> str:
        """Return the SQL expression for the column's z-score."""
        return (
            "CAST(NULL AS DOUBLE)"
            if self.mean is None
            else f"({column} - ({self.mean!r}D)) / {self.deviation!r}D"
        )


def compute_scaling_stats(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, ScalingStats]:
    """Compute scaling stats for the double-typed ``columns``, ignoring nulls. A standard deviation of 0 becomes 1."""
    double_cols = [
        name for name, data_type in df.select(*columns).dtypes if data_type == "double"
    ]
    if not double_cols:
        return {}
    return {
        name: ScalingStats(*stats)
        for name, stats in zip(
            double_cols, df.agg(*map(_build_scaling_aggregate, double_cols)).first()
        )
    }


def _build_scaling_aggregate(column: str) -> Column:
    """Build the ``ScalingStats`` aggregate. Constant columns are detected by min/max, as sums have rounding error."""
    has_variance = (F.min(column) < F.max(column)) & (stddev_pop(column) > 0)
    return when(has_variance, array(avg(column), stddev_pop(column))).otherwise(
        array(F.min(column), lit(1.0))
    )


@dataclass(frozen=True)
class FeatureSet:
    """A named set of features, stored as separate columns or, if ``assembled``, in the ``ALL_FEATURES`` vector.

    Assembled features are built from the cells of the model table ``variant``. For linear models, ``scales`` holds
    their scaling stats.
    """

    name: str
    features: tuple[str, ...]
    assembled: bool = False
    variant: str = "standard"
    scales: tuple[ScalingStats, ...] = ()

    @classmethod
    def of_cells(
        cls, name: str, features: Sequence[Feature], variant: str = "standard"
    ) -> FeatureSet:
        """Create an assembled feature set, which supports any number of features."""
        return cls(
            name,
            tuple(f"{feature.block}:{feature.name}" for feature in features),
            True,
            variant,
        )

    @classmethod
    def from_json(cls, fields: dict) -> FeatureSet:
        inputs = cls(**fields)
        return replace(
            inputs,
            features=tuple(inputs.features),
            scales=tuple(ScalingStats(*stats) for stats in inputs.scales),
        )

    @property
    def entries(self) -> list[Feature]:
        """The assembled features, parsed into block and name."""
        return [Feature(*name.split(":", 1)) for name in self.features]

    @property
    def columns(self) -> tuple[str, ...]:
        return (ALL_FEATURES,) if self.assembled else self.features

    def without(self, name: str, excluded: Sequence[str]) -> FeatureSet:
        """Return a new feature set without the ``excluded`` columns."""
        return FeatureSet(
            name, tuple(feature for feature in self.features if feature not in excluded)
        )

    def standardised_on(self, cells: DataFrame) -> FeatureSet:
        """Return a copy with scaling stats fitted on the measurements in ``cells``. Flags are left unscaled."""
        measurements_df = cells.filter(
            col("block").isin(*MEASURED_BLOCKS) & (col("value") != MISSING_VALUE)
        )
        stats_df = measurements_df.groupBy("block", "feature").agg(
            _build_scaling_aggregate("value")
        )
        fitted_stats = {
            Feature(block, name): ScalingStats(*stats)
            for block, name, stats in stats_df.collect()
        }
        defaults = {
            feature: ScalingStats(
                None if feature.block in MEASURED_BLOCKS else 0.0, 1.0
            )
            for feature in self.entries
        }
        return replace(
            self,
            scales=tuple(
                fitted_stats.get(feature, default)
                for feature, default in defaults.items()
            ),
        )

    def tree_values(self) -> list[Column]:
        """Return the feature columns for tree models, with nulls replaced by ``MISSING_VALUE``."""
        return [coalesce(name, lit(MISSING_VALUE)) for name in self.features]

    def with_tree_entries(self, df: DataFrame) -> DataFrame:
        """Add the ``positions`` and ``values`` of the vector that ``preparation`` builds for tree models.

        The entries are read directly from the columns because ``VectorAssembler`` blocks predicate pushdown.
        """
        if not self.assembled:
            values = array(*self.tree_values())
            return df.withColumns(
                {"positions": lit(list(range(len(self.features)))), "values": values}
            )
        if {"positions", "values"} <= set(df.columns):
            return df
        return with_vector_entries(df, len(self.features), ALL_FEATURES)

    def preparation(self, train_df: DataFrame, standardise: bool) -> list[Transformer]:
        """Return the pipeline stages that build the classifier's input vector, with one entry per feature.

        Linear models get z-scores, with missing values imputed as 0. Tree models get unscaled values, with missing
        values set to a sentinel below all real values so that they can split on missingness.
        """
        if self.assembled:
            return [
                SQLTransformer(
                    statement=f"SELECT *, {ALL_FEATURES} AS {VECTOR_COLUMN} FROM __THIS__"
                )
            ]
        stats = compute_scaling_stats(train_df, self.features) if standardise else {}
        fill_value = 0.0 if standardise else MISSING_VALUE
        exprs = {
            name: stats[name].standardised(name) if name in stats else name
            for name in self.features
        }
        imputed_sql = ", ".join(
            f"coalesce({expr}, {fill_value}D) AS input_{name}"
            for name, expr in exprs.items()
        )
        return [
            SQLTransformer(statement=f"SELECT *, {imputed_sql} FROM __THIS__"),
            VectorAssembler(
                inputCols=[f"input_{name}" for name in self.features],
                outputCol=VECTOR_COLUMN,
            ),
        ]


def assemble_sparse_vectors(
    inputs: FeatureSet, patients: DataFrame, cells: DataFrame
) -> DataFrame:
    """Assemble ``inputs`` into one sparse vector per patient and materialise the result. Missing values become 0."""
    if inputs.scales:
        rows = [
            (*feature, *stats)
            for feature, stats in zip(inputs.entries, inputs.scales)
            if stats.mean is not None
        ]
        stats_df = literal_table(
            cells.sparkSession,
            rows,
            "block string, feature string, mean double, deviation double",
        )
        observed_df = join_lookup(
            cells.filter(col("value") != MISSING_VALUE), stats_df, ["block", "feature"]
        )
        cells = observed_df.withColumn(
            "value", (col("value") - col("mean")) / col("deviation")
        )
    else:
        cells = shift_values_for_trees(cells)
    return materialize(
        sparse_vectors(cells, patients, PATIENT, inputs.entries, ALL_FEATURES)
    )


def shift_values_for_trees(cells: DataFrame) -> DataFrame:
    """Shift values so that the missing-value sentinel maps to 0. Tree splits depend only on value order."""
    return cells.withColumn("value", col("value") - MISSING_VALUE)
