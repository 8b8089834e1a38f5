"""Quality filtering with two fixed rules and robust multivariate outlier detection per language and source.

A document fails the base rules if it is too short or too repetitive. Each remaining document gets a feature vector of
transformed text statistics. A minimum covariance determinant (MCD) estimate, which is robust to low-quality documents,
is fitted on all vectors of each language and source. A document is rejected if its Mahalanobis distance from that fit
exceeds the outlier threshold.

A source with too few documents in a language falls back to the language-level fit, and a rare language falls back to
the corpus-level fit. If the corpus is also too small, only the base rules apply. Null is treated as a regular language
or source. Null or empty text has no words and fails. Duplicate rows get the same result.
"""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    lit,
    max_by,
    posexplode,
    sqrt,
    xxhash64,
)

from cohortloom.llm.batches import Columns, map_slices
from cohortloom.llm.corpus import (
    field,
    join_by_key,
    to_keyed_rows,
    null_to_empty,
    repartition_if_small,
)
from cohortloom.llm.robust_covariance import (
    chi_square_quantile,
    fit_groups,
    with_distances,
)
from cohortloom.llm.text_statistics import COUNT_COLUMNS, compute_text_stats
from cohortloom.llm.workspace import Workspace, keep
from cohortloom.operators.joins import join_lookup

# (SQL expression, scale) pairs. Each feature is a transformed ratio, scaled by its typical variation in ordinary prose.
FEATURES = (
    ("ln(word_chars / n_words)", 0.1),
    ("sqrt(n_symbols / word_chars)", 0.025),
    ("sqrt(n_upper / word_chars)", 0.06),
    ("sqrt(n_digits / word_chars)", 0.09),
    ("sqrt(n_punctuation / word_chars)", 0.04),
    ("sqrt(n_lines / n_words)", 0.08),
    ("n_dup_lines / n_lines", 0.1),
    ("n_repeat_words / n_words", 0.12),
)


@dataclass(frozen=True)
class QualityRules:
    """Base rule thresholds and outlier detection settings.

    ``support`` is the fraction of a group used for its fit, and a group needs at least ``min_group`` documents.
    ``false_alarms`` is the false positive rate for normally distributed features. ``group_columns`` are ordered from
    coarsest to finest.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    support: float = 0.6
    false_alarms: float = 1e-7
    min_group: int = 40
    group_columns: tuple[str, ...] = ("lang", "source")


def evaluate_quality(
    documents: DataFrame,
    rules: QualityRules = QualityRules(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each document's id, ``COUNT_COLUMNS``, ``base_failed``, ``kept`` and ``distance`` (null if not scored)."""
    results = _apply_quality_rules(
        to_keyed_rows(documents, id_column), rules, id_column, text_column
    )
    return results.select(
        col("id").alias(id_column), *COUNT_COLUMNS, "base_failed", "kept", "distance"
    )


def drop_low_quality(
    documents: DataFrame,
    rules: QualityRules = QualityRules(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the documents that pass the quality rules, preserving all columns."""
    corpus = to_keyed_rows(documents, id_column)
    rejected = _apply_quality_rules(corpus, rules, id_column, text_column).filter(
        ~col("kept")
    )
    return join_by_key(corpus, rejected, "left_anti").select("row.*")


def _apply_quality_rules(
    corpus: DataFrame, rules: QualityRules, id_column: str, text_column: str
) -> DataFrame:
    texts = corpus.select(
        "key",
        field(id_column).alias("id"),
        _nested_groups(rules).alias("groups"),
        null_to_empty(field(text_column)).alias("text"),
    )
    schema = ", ".join(
        [texts.drop("text").schema.toDDL(), *(f"{name} long" for name in COUNT_COLUMNS)]
    )
    too_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * col(
        "n_words"
    )
    base_failed = (col("n_words") < max(rules.min_words, 1)) | too_repetitive
    features = array(*(expr(expression) / scale for expression, scale in FEATURES))
    with Workspace(corpus.sparkSession) as workspace:
        text_stats = workspace.store(
            map_slices(
                repartition_if_small(texts), _compute_batch_stats, schema
            ).withColumn("base_failed", base_failed)
        )
        vectors = text_stats.filter(~col("base_failed")).withColumn(
            "features", features
        )
        reference_groups = workspace.store(
            _select_reference_groups(vectors, rules.min_group)
        )
        vectors = workspace.store(
            join_lookup(vectors, reference_groups, "groups", "left")
        )

        memberships = vectors.select(explode("groups").alias("group"), "features")
        groups_to_fit = reference_groups.select("group").distinct()
        training_vectors = workspace.store(
            join_lookup(memberships, groups_to_fit, "group", "left_semi")
        )
        fits = fit_groups(training_vectors, len(FEATURES), rules.support, workspace)

        scored = with_distances(vectors, fits, len(FEATURES))
        is_outlier = col("squared_distance") > chi_square_quantile(
            1 - rules.false_alarms, len(FEATURES)
        )
        passes_rules = ~col("base_failed") & ~coalesce(is_outlier, lit(False))
        all_documents = scored.unionByName(
            text_stats.filter("base_failed"), allowMissingColumns=True
        )
        distance = sqrt("squared_distance").alias("distance")
        return keep(
            all_documents.select(
                "key",
                "id",
                *COUNT_COLUMNS,
                "base_failed",
                passes_rules.alias("kept"),
                distance,
            )
        )


def _nested_groups(rules: QualityRules) -> Column:
    """Build an array of hashed group keys for a document, from the corpus level down to the finest level."""
    hash_inputs = [
        part
        for name in rules.group_columns
        for part in (field(name).isNull(), field(name))
    ]
    depths = range(len(rules.group_columns) + 1)
    return array(*(xxhash64(lit(depth), *hash_inputs[: 2 * depth]) for depth in depths))


def _select_reference_groups(vectors: DataFrame, min_group_size: int) -> DataFrame:
    """For each ``groups`` hierarchy, select the finest ``group`` with at least ``min_group_size`` documents."""
    hierarchies = (
        vectors.groupBy("groups")
        .count()
        .select("*", posexplode("groups").alias("depth", "group"))
    )
    eligible_groups = (
        hierarchies.groupBy("group")
        .agg(F.sum("count").alias("size"))
        .filter(col("size") >= min_group_size)
    )
    return (
        join_lookup(hierarchies, eligible_groups, "group")
        .groupBy("groups")
        .agg(max_by("group", "depth").alias("group"))
    )


def _compute_batch_stats(batch: pa.RecordBatch) -> Columns:
    return {
        **{name: batch[name] for name in ("key", "id", "groups")},
        **compute_text_stats(batch["text"]),
    }
