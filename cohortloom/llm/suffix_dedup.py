"""Exact substring deduplication using suffix arrays built by prefix-free parsing.

A byte is removed if it is part of a substring of ``match_bytes`` that also starts earlier in the corpus: in a document
with a smaller id, or earlier in the same one. Matches never cross documents and are evaluated on the original input.

Identical substrings have the same first trigger at the same offset, so the suffix array is sharded by trigger:

1. Separate out exact duplicates of earlier documents.
2. Count the triggers. A unique trigger cannot be part of a duplicate, which filters out most of a corpus.
3. Shuffle the remaining phrases to their trigger's shard and combine the suffix arrays of the dictionary and the parse.
4. Salt very frequent triggers across several shards, then deduplicate each shard's first occurrences by digest.

A null or empty text has no bytes and no spans. A repeated row is treated as a duplicate document.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    length,
    lit,
    pmod,
    sha2,
    struct,
    unhex,
    xxhash64,
)

from cohortloom.llm.arrays import (
    hash_values,
    extract_byte_ranges,
    flatten_bytes,
    is_duplicate,
)
from cohortloom.llm.batches import SLICE_BYTES, Columns, map_groups, map_slices
from cohortloom.llm.corpus import field, join_by_key, to_keyed_rows
from cohortloom.llm.prefix_free import (
    ParsingConfig,
    group_suffixes_by_prefix,
    find_triggers,
)
from cohortloom.llm.spans import (
    OCCURRENCE_SCHEMA,
    remove_spans,
    sort_partitions_by_key,
    merge_spans,
    digest_window,
    text_bytes,
)
from cohortloom.llm.workspace import Workspace, keep
from cohortloom.operators.joins import join_lookup

PHRASE_SCHEMA = (
    "shard long, is_split boolean, key long, start int, head binary, tail binary"
)
# A null digest marks a span to remove. Other rows are a substring's first occurrence in one shard of a salted trigger.
MATCH_SCHEMA = "key long, start int, end int, digest binary"
SHARD_ROWS = 2000


def find_duplicate_substrings(
    documents: DataFrame,
    match_bytes: int = 100,
    id_column: str = "doc_id",
    text_column: str = "text",
    shard_rows: int = SHARD_ROWS,
) -> DataFrame:
    """Find and remove substrings that already occur earlier in the corpus.

    Returns each document's id, ``n_bytes``, ``n_removed``, the merged removed byte ranges as ``spans``, and ``kept``.
    ``kept`` is binary, because a span may start or end inside a multi-byte character. ``shard_rows`` is the target
    number of occurrences of one trigger per task; it does not affect the result.
    """
    parsing = ParsingConfig(match_bytes)
    corpus = to_keyed_rows(documents, id_column)
    texts = text_bytes(corpus, text_column).filter(length("text") >= match_bytes)
    with Workspace(documents.sparkSession) as workspace:
        duplicate_docs = _duplicate_document_spans(texts, workspace)
        unique_docs = sort_partitions_by_key(
            join_by_key(texts, duplicate_docs, "left_anti")
        )
        parsed = map_slices(
            unique_docs,
            partial(_parse_batch, parsing=parsing),
            f"{OCCURRENCE_SCHEMA}, has_rival boolean",
        )
        flagged = parsed.withColumn(
            "is_repeated", col("has_rival") | (count("*").over(digest_window()) > 1)
        )
        repeated = workspace.store(
            flagged.filter("is_repeated").select("digest", "key", "start", "length")
        )

        phrases = _shard_phrases(
            texts,
            repeated.filter(col("digest").isNotNull()),
            parsing,
            shard_rows,
            workspace,
        )
        match_shard = partial(_find_matches, parsing=parsing)
        matches = workspace.store(
            map_groups(phrases, "shard", match_shard, MATCH_SCHEMA, 4 * SLICE_BYTES)
        )
        candidates = matches.filter(col("digest").isNotNull())
        first_occurrences = (
            candidates.groupBy("digest")
            .agg(F.min(struct("key", "start")).alias("place"))
            .select("place.*")
        )
        span_dfs = [
            repeated.filter(col("digest").isNull()).withColumn(
                "end", col("start") + col("length")
            ),
            matches.filter(col("digest").isNull()),
            candidates.join(first_occurrences, ["key", "start"], "left_anti"),
        ]
        spans = duplicate_docs
        for span_df in span_dfs:
            spans = spans.union(span_df.select(*duplicate_docs.columns))
        spans = keep(spans)
    deduplicated = remove_spans(corpus, spans, text_column)
    return deduplicated.select(
        field(id_column).alias(id_column), "n_bytes", "n_removed", "spans", "kept"
    )


def _duplicate_document_spans(texts: DataFrame, workspace: Workspace) -> DataFrame:
    """Return a full-text span for each exact duplicate of an earlier document."""
    digest = unhex(sha2("text", 256)).alias("digest")
    hashed = workspace.store(texts.select("key", length("text").alias("end"), digest))
    groups = hashed.groupBy("digest").agg(
        F.min("key").alias("first"), count("*").alias("size")
    )
    members = join_lookup(
        hashed, workspace.store(groups.filter(col("size") > 1)), "digest"
    )
    return workspace.store(
        members.filter(col("key") > col("first")).select(
            "key", lit(0).alias("start"), "end"
        )
    )


def _shard_phrases(
    texts: DataFrame,
    occurrences: DataFrame,
    parsing: ParsingConfig,
    shard_rows: int,
    workspace: Workspace,
) -> DataFrame:
    hot_triggers = (
        occurrences.groupBy("digest").count().filter(col("count") > shard_rows)
    )
    shard_counts = workspace.store(
        hot_triggers.select("digest", ceil(col("count") / shard_rows).alias("shards"))
    )
    shard = xxhash64("digest", pmod(xxhash64("key", "start"), col("shards")))
    phrase = struct(
        "start",
        "length",
        shard.alias("shard"),
        col("shards").isNotNull().alias("is_split"),
    )
    with_shard_counts = join_lookup(occurrences, shard_counts, "digest", "left")
    phrases_by_key = with_shard_counts.groupBy("key").agg(
        collect_list(phrase).alias("wanted")
    )
    return map_slices(
        join_by_key(texts, phrases_by_key),
        partial(_extract_phrases, parsing=parsing),
        PHRASE_SCHEMA,
    )


def _parse_batch(batch: pa.RecordBatch, parsing: ParsingConfig) -> Columns:
    """Return each trigger in a slice with its phrase's head length and whether it is duplicated within the slice.

    If the same head and tail occurred earlier in the slice, every substring starting in the phrase is a duplicate. Such
    phrases are merged into spans map-side and emitted with a null digest, so periodic text does not inflate the shuffle.
    """
    data, offsets = flatten_bytes(batch["text"])
    text_idx, position, head_length = find_triggers(data, offsets, parsing)
    in_bounds = position - head_length + parsing.match_bytes <= offsets[text_idx + 1]
    text_idx = text_idx[in_bounds]
    position = position[in_bounds]
    head_length = head_length[in_bounds]
    digest = hash_values(
        extract_byte_ranges(data, position, position + parsing.trigger_bytes)
    )
    is_dup_trigger = is_duplicate(digest)
    has_duplicate = np.isin(digest, digest[is_dup_trigger])

    start = position - head_length
    end = np.minimum(position + parsing.match_bytes, offsets[text_idx + 1])
    contexts = pa.array(
        extract_byte_ranges(data, start[has_duplicate], end[has_duplicate]),
        pa.large_binary(),
    ).dictionary_encode()
    is_dup_phrase = np.zeros(len(digest), bool)
    is_dup_phrase[has_duplicate] = is_duplicate(contexts.indices.to_numpy())
    base = offsets[text_idx]
    span_text_idx, low, high = merge_spans(
        text_idx[is_dup_phrase],
        (start - base)[is_dup_phrase],
        (end - base)[is_dup_phrase],
    )
    return {
        "digest": pa.concat_arrays(
            [pa.array(digest[~is_dup_phrase]), pa.nulls(len(span_text_idx), pa.int64())]
        ),
        "key": batch["key"].take(np.append(text_idx[~is_dup_phrase], span_text_idx)),
        "start": np.append((position - base)[~is_dup_phrase], low),
        "length": np.append(head_length[~is_dup_phrase], high - low),
        "later": np.append(
            is_dup_trigger[~is_dup_phrase], np.ones(len(span_text_idx), bool)
        ),
        "has_rival": np.append(
            has_duplicate[~is_dup_phrase], np.ones(len(span_text_idx), bool)
        ),
    }


def _extract_phrases(batch: pa.RecordBatch, parsing: ParsingConfig) -> Columns:
    data, offsets = flatten_bytes(batch["text"])
    phrases = batch["wanted"].flatten()
    text_idx = np.repeat(
        np.arange(batch.num_rows), batch["wanted"].value_lengths().to_numpy()
    )
    position = offsets[text_idx] + phrases.field("start").to_numpy()
    return {
        **{name: phrases.field(name) for name in ("shard", "is_split", "start")},
        "key": batch["key"].take(text_idx),
        "head": extract_byte_ranges(
            data, position - phrases.field("length").to_numpy(), position
        ),
        "tail": extract_byte_ranges(
            data,
            position,
            np.minimum(position + parsing.match_bytes, offsets[text_idx + 1]),
        ),
    }


def _find_matches(batch: pa.RecordBatch, parsing: ParsingConfig) -> Columns:
    """Mark all but the earliest occurrence in each suffix array run of identical substrings as duplicates."""
    batch = batch.sort_by([("key", "ascending"), ("start", "ascending")])
    is_dup = np.zeros((parsing.max_gap, batch.num_rows), bool)
    is_first = np.zeros_like(is_dup)
    for lookback, rows, is_run_start in group_suffixes_by_prefix(
        batch["head"], batch["tail"], parsing
    ):
        first_rows = np.minimum.reduceat(rows, np.flatnonzero(is_run_start))
        is_dup[lookback, rows] = True
        is_dup[lookback, first_rows], is_first[lookback, first_rows] = False, True

    # All substrings of a phrase contain its trigger, so their union is a single span.
    dup_rows = np.flatnonzero(is_dup.any(axis=0))
    min_lookback = is_dup[:, dup_rows].argmax(axis=0)
    max_lookback = parsing.max_gap - 1 - is_dup[::-1, dup_rows].argmax(axis=0)
    lookback, candidate_rows = np.nonzero(
        is_first & batch["is_split"].to_numpy(zero_copy_only=False)
    )
    rows = np.append(dup_rows, candidate_rows)
    position = batch["start"].to_numpy()
    return {
        "key": batch["key"].take(rows),
        "start": position[rows] - np.append(max_lookback, lookback),
        "end": position[rows] - np.append(min_lookback, lookback) + parsing.match_bytes,
        "digest": [None] * len(dup_rows)
        + _string_digests(batch, candidate_rows, lookback, parsing),
    }


def _string_digests(
    batch: pa.RecordBatch,
    rows: np.ndarray,
    lookback: np.ndarray,
    parsing: ParsingConfig,
) -> list[bytes]:
    """Return 128-bit digests of the substrings that start ``lookback`` bytes before the triggers of ``rows``."""
    heads, tails = (batch[name].cast(pa.binary()) for name in ("head", "tail"))
    data, offsets = flatten_bytes(pc.binary_join_element_wise(heads, tails, b""))
    start = offsets[rows] + pc.binary_length(heads).to_numpy()[rows] - lookback
    return [
        xxhash.xxh3_128_digest(substring)
        for substring in extract_byte_ranges(data, start, start + parsing.match_bytes)
    ]
