"""The corpus representation used by operators: a unique ``key`` and the unmodified input ``row``."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, md5, struct, to_json
from pyspark.sql.types import IntegralType

from cohortloom.llm.workspace import keep
from cohortloom.operators.running import with_rank
from cohortloom.operators.sizing import input_bytes, is_small

# Minimum input size that justifies the overhead of a separate task.
MIN_TASK_BYTES = 1024 * 1024
KEY_IS_ID = "is_id"


def field(name: str) -> Column:
    """Return an input column from the ``row`` struct."""
    return col("row").getField(name)


def null_to_empty(text: Column | str) -> Column:
    """Replace null text with an empty string."""
    return coalesce(text, lit(""))


def repartition_if_small(documents_df: DataFrame) -> DataFrame:
    """Repartition a small table with few files to use more cores. Larger tables are already read in parallel."""
    if not is_small(documents_df):
        return documents_df
    num_partitions = min(
        documents_df.sparkSession.sparkContext.defaultParallelism,
        input_bytes(documents_df) // MIN_TASK_BYTES,
    )
    return (
        documents_df.repartition(num_partitions)
        if num_partitions > max(len(documents_df.inputFiles()), 1)
        else documents_df
    )


def to_keyed_rows(documents_df: DataFrame, id_column: str) -> DataFrame:
    """Return ``key``, a unique long that preserves id order, and ``row``, a struct of all input columns.

    Unique integer ids are used as keys directly. The table is only sorted to assign surrogate keys if it has null,
    duplicate or non-integer ids.
    """
    rows_df = documents_df.select(struct("*").alias("row"))
    id_field = field(id_column)
    ids_df = rows_df.select(id_field.alias("id"))
    if isinstance(ids_df.schema["id"].dataType, IntegralType):
        if (
            not ids_df.groupBy("id")
            .count()
            .filter(col("id").isNull() | (col("count") > 1))
            .count()
        ):
            return rows_df.select(
                id_field.cast("long").alias("key", metadata={KEY_IS_ID: True}), "row"
            )
    ranked_df = with_rank(rows_df, [], [id_field.asc_nulls_last(), md5(to_json("row"))])
    return keep(ranked_df.select(col("rank").alias("key"), "row"))


def with_ids(
    df: DataFrame, columns: Mapping[str, str], corpus_df: DataFrame, id_column: str
) -> DataFrame:
    """Add the original ids for keys from ``corpus_df``. ``columns`` maps each output column name to a key column."""
    ids_df = corpus_df.select("key", field(id_column).alias("id"))
    if corpus_df.schema["key"].metadata.get(KEY_IS_ID):
        return df.withColumns(
            {
                name: col(key_column).cast(ids_df.schema["id"].dataType)
                for name, key_column in columns.items()
            }
        )
    for name, key_column in columns.items():
        df = df.join(ids_df.toDF(key_column, name), key_column)
    return df


def file_count(spark: SparkSession, total_bytes: int, max_file_bytes: int) -> int:
    """Return the output file count: enough to stay within ``max_file_bytes``, and up to one per core for small data."""
    parallelism = min(
        spark.sparkContext.defaultParallelism, total_bytes // MIN_TASK_BYTES
    )
    return max(math.ceil(total_bytes / max_file_bytes), parallelism, 1)


def join_by_key(
    corpus_df: DataFrame, results_df: DataFrame, how: str = "inner"
) -> DataFrame:
    """Sort-merge join documents with their results. The results grow with the corpus, so they are never broadcast."""
    return corpus_df.join(results_df.hint("merge"), "key", how)
