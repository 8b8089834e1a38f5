"""Queries that run each corpus operator with production settings on a folder's ``documents`` or ``pages`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, sha2, size

from cohortloom.llm import packing, token_files, warc
from cohortloom.llm.chunk_dedup import find_duplicate_passages
from cohortloom.llm.html_extraction import with_main_text
from cohortloom.llm.mixing import cyclic_weights, plan_mix
from cohortloom.llm.near_duplicates import cluster_near_duplicates
from cohortloom.llm.quality import evaluate_quality
from cohortloom.llm.shingles import SimilarityConfig
from cohortloom.llm.suffix_dedup import find_duplicate_substrings
from cohortloom.llm.tokenizing import Encoding
from cohortloom.sources.scratch import new_scratch_location

SOURCE_WEIGHT_CYCLE = (5, 2, 1)
SEQUENCE_TOKENS = 1024


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def packing_encoding(tokenizer_folder: str | None = None) -> Encoding:
    """Load the byte-level BPE tokenizer used for sequence packing. Id 0 is the end-of-document token."""
    return Encoding.from_file("byte_bpe_50k.json", 0, tokenizer_folder)


def near_duplicate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate cluster, using two-word shingles."""
    return cluster_near_duplicates(
        read_table(spark, folder, "documents"), SimilarityConfig(shingle_words=2)
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words sampled per document in a corpus-sized mix, with round-robin source weights 5, 2, 1."""
    documents = read_table(spark, folder, "documents")
    return plan_mix(documents, cyclic_weights(documents, SOURCE_WEIGHT_CYCLE))


def stored_token_ids(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    tokenizer_folder: str | None = None,
) -> DataFrame:
    """Write the corpus as token shards, read them back, and return each document's offset, length and checksum."""
    output = output or str(new_scratch_location(spark))
    encoding = Encoding.from_file("word_bpe_49k.json", 2, tokenizer_folder)
    token_files.write_token_files(
        read_table(spark, folder, "documents"), output, encoding
    )
    stored_tokens = token_files.read_token_files(spark, output)
    return stored_tokens.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each page."""
    extracted = with_main_text(read_table(spark, folder, "pages"))
    return extracted.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def archived_pages(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the pages as deduplicated WARC files, read them back, and return each record's metadata."""
    output = output or str(new_scratch_location(spark))
    warc.write_archives(
        warc.pages_to_captures(read_table(spark, folder, "pages")), output
    )
    headers = warc.read_archives(spark, output).select(
        "page_id", "payload_bytes", "payload_digest", "record_type"
    )
    return warc.resolve_revisits(headers)


def repeated_string_report(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 100-byte substrings seen earlier in the corpus and return removal counts and a checksum per document."""
    return find_duplicate_substrings(
        read_table(spark, folder, "documents"), match_bytes=100
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def packed_pieces(
    spark: SparkSession, folder: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Return each document piece's position in the packed sequences, with a checksum of its token ids."""
    documents = read_table(spark, folder, "documents")
    pieces = packing.tokenize_and_split(
        documents, packing_encoding(tokenizer_folder), SEQUENCE_TOKENS
    )
    with_checksums = pieces.select(
        "doc_id", "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return packing.assign_to_sequences(with_checksums, SEQUENCE_TOKENS)


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's basic counts and whether it passes the base rules and the outlier test."""
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    results = evaluate_quality(read_table(spark, folder, "documents"))
    return results.select("doc_id", *count_columns, "base_failed", "kept", "distance")


def repeated_passage_report(spark: SparkSession, folder: str) -> DataFrame:
    """Remove passages seen earlier in the corpus and return each document's remaining text and removal counts."""
    return find_duplicate_passages(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        size("spans").cast("long").alias("n_spans"),
        col("kept_text").alias("text"),
    )
