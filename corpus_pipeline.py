"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the source table directory. Every stage except the
last preserves the ``documents`` schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from cohortloom.llm.chunk_dedup import drop_duplicate_passages
from cohortloom.llm.mixing import cyclic_weights, mix_documents
from cohortloom.llm.near_duplicates import drop_near_duplicates
from cohortloom.llm.packing import tokenize_and_split, assign_to_sequences
from cohortloom.llm.quality import drop_low_quality
from cohortloom.llm.queries import (
    SEQUENCE_TOKENS,
    SOURCE_WEIGHT_CYCLE,
    packing_encoding,
    read_table,
)
from cohortloom.llm.workspace import keep


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base quality rules or are outliers for their language and source."""
    return drop_low_quality(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate cluster (five-word shingle similarity of at least 0.8)."""
    return drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate passages across the corpus, keeping the first occurrence."""
    return _with_char_count(drop_duplicate_passages(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample by source weight, preserving the total word count. Return one row per sampled document and epoch."""
    return _with_char_count(
        mix_documents(docs, cyclic_weights(docs, SOURCE_WEIGHT_CYCLE))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document segment, with its token IDs, assigned sequence and offset in that sequence."""
    return assign_to_sequences(
        tokenize_and_split(docs, packing_encoding(), SEQUENCE_TOKENS), SEQUENCE_TOKENS
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("near_dedup", remove_near_duplicates),
    ("substring_dedup", remove_repeated_passages),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = keep(stage(spark, docs, sf_dir))
    return docs


def _with_char_count(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", length("text").cast("long"))
