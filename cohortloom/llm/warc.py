"""Deduplicated web archives (WARC 1.1): each payload is stored once and duplicate captures become revisit records.

A capture is a row of ``page_id``, ``url``, ``date``, ``http_header`` and ``payload``. Only headers are shuffled by
payload digest, and they are aggregated to one per digest before the join, so frequently captured pages cause no skew.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    format_string,
    length,
    lit,
    sha2,
    struct,
    unhex,
    when,
)

from cohortloom.llm import warc_records
from cohortloom.llm.batches import SLICE_BYTES, Columns, map_partitions, map_slices
from cohortloom.llm.binary_files import read_files, rename_files, write_records
from cohortloom.llm.corpus import (
    field,
    file_count,
    join_by_key,
    to_keyed_rows,
    null_to_empty,
)
from cohortloom.llm.workspace import Workspace, keep
from cohortloom.operators.joins import join_lookup
from cohortloom.sources.locations import Location

CAPTURE_COLUMNS = ("page_id", "url", "date", "http_header", "payload")
RECORD_SCHEMA = (
    "record_type string, record_id string, page_id long, url string, date string, payload_digest string,"
    " refers_to_record string, payload_bytes long, http_header binary, payload binary"
)
UNKNOWN_DATE = "1970-01-01T00:00:00Z"
HTML_HEADER = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
ARCHIVE_PAYLOAD_BYTES = 32 * 1024 * 1024


def pages_to_captures(pages: DataFrame, date: Column | None = None) -> DataFrame:
    """Convert rows of ``page_id``, ``url`` and ``html`` to captures taken at ``date``, an ISO 8601 string in UTC.

    The payload is the UTF-8 encoded HTML, or empty if the HTML is null.
    """
    payload = null_to_empty("html").cast("binary")
    return pages.select(
        "page_id",
        "url",
        (lit(UNKNOWN_DATE) if date is None else date).alias("date"),
        format_string(HTML_HEADER, length(payload)).cast("binary").alias("http_header"),
        payload.alias("payload"),
    )


def write_archives(
    captures: DataFrame,
    path: str,
    min_payload_bytes: int = 0,
    archive_bytes: int = ARCHIVE_PAYLOAD_BYTES,
) -> None:
    """Write one record per capture, with new WARC headers, to ``.warc.gz`` files in the new directory ``path``.

    Among captures with identical payloads of at least ``min_payload_bytes``, the one with the largest page id (null
    counts as largest) becomes the response and the rest, including duplicate rows, become revisits. Smaller payloads
    are always responses. Null payloads and headers default to empty, dates to the Unix epoch, URLs to ``about:blank``.
    """
    spark = captures.sparkSession
    defaults = {"date": lit(UNKNOWN_DATE), "http_header": lit(b""), "payload": lit(b"")}
    filled = captures.withColumns(
        {name: coalesce(name, default) for name, default in defaults.items()}
    )
    corpus = to_keyed_rows(filled.select(*CAPTURE_COLUMNS), "page_id")
    with Workspace(spark) as workspace:
        header = struct("key", field("url").alias("url"), field("date").alias("date"))
        # WARC records store SHA-1, but its collisions can be forged, so deduplicate on SHA-256.
        digest = unhex(sha2(field("payload"), 256))
        size = length(field("payload"))
        headers = workspace.store(
            corpus.select(
                header.alias("header"), digest.alias("digest"), size.alias("size")
            )
        )
        by_digest = headers.filter(col("size") >= min_payload_bytes).groupBy("digest")
        originals = by_digest.agg(
            F.max("header").alias("original"), count("*").alias("captures")
        )
        resolved = join_lookup(
            headers,
            workspace.store(originals.filter(col("captures") > 1)),
            "digest",
            "left",
        )
        revisit_target = when(col("header.key") != col("original.key"), col("original"))
        revisit_lookup = resolved.select("header.key", revisit_target.alias("original"))

        total_bytes = (
            headers.agg(F.sum(col("size") + warc_records.HEADER_BYTES)).first()[0] or 0
        )
        num_files = file_count(spark, total_bytes, archive_bytes)
        joined = join_by_key(
            corpus.repartition(num_files, "key"),
            revisit_lookup.repartition(num_files, "key"),
            "left",
        )
        records = map_slices(
            joined.select("key", "row.*", "original"),
            _compress_records,
            "record binary",
        )
        part_files = write_records(records, path, warc_records.MEMBER_END)
    rename_files(
        Location(spark, path),
        {part: f"archive-{index:07d}.warc.gz" for index, part in enumerate(part_files)},
    )


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``.warc`` and ``.warc.gz`` files in ``path`` as one row per record, using ``RECORD_SCHEMA``.

    ``payload_digest`` is a base32 SHA-1. A truncated or malformed archive fails the job to prevent silent data loss.
    """
    return map_partitions(
        read_files(spark, path, "*.{warc,warc.gz}"), _parse_archives, RECORD_SCHEMA
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return the response and revisit records, with each revisit populated from its matching response.

    A revisit gets the response's ``payload_bytes``, its page id as ``refers_to``, and its ``payload`` if that column
    is present; drop it beforehand to shuffle headers only. If several responses share the digest, the one with the
    largest page id is used. If none matches, all three columns are null.
    """
    captures = keep(
        records.drop("refers_to").filter(col("record_type").isin("response", "revisit"))
    )
    payload_cols = [
        name for name in ("payload_bytes", "payload") if name in captures.columns
    ]
    responses = captures.filter(col("record_type") == "response")
    revisits = captures.filter(col("record_type") == "revisit").select(
        "payload_digest", struct("*").alias("row")
    )
    referenced = join_lookup(
        responses,
        revisits.select("payload_digest").distinct(),
        "payload_digest",
        "left_semi",
    )
    originals = referenced.groupBy("payload_digest").agg(
        F.max(struct("page_id", *payload_cols)).alias("original")
    )
    resolved = join_lookup(revisits, originals, "payload_digest", "left").select(
        *(
            (col("original")[name] if name in payload_cols else field(name)).alias(name)
            for name in captures.columns
        ),
        col("original.page_id").alias("refers_to"),
    )
    return responses.unionByName(resolved, allowMissingColumns=True)


def deduplicate_archives(
    spark: SparkSession, source: str, target: str, min_payload_bytes: int = 0
) -> None:
    """Rewrite the archives in ``source``, such as several crawls, to ``target`` with payloads deduplicated."""
    captures = resolve_revisits(read_archives(spark, source))
    if unresolved_count := captures.filter(col("payload_bytes").isNull()).count():
        raise ValueError(
            f"{unresolved_count} revisit records refer to responses that are not in {source}"
        )
    write_archives(captures, target, min_payload_bytes)


def _compress_records(batch: pa.RecordBatch) -> Columns:
    return {
        "record": [
            warc_records.compress_record(warc_records.format_record(**row))
            for row in batch.to_pylist()
        ]
    }


def _parse_archives(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
    buffer, buffered_bytes = [], 0
    for batch in batches:
        for content in batch["content"]:
            for record in warc_records.parse_records(content.as_py()):
                buffer.append(record)
                buffered_bytes += len(record.payload or b"") + warc_records.HEADER_BYTES
                if buffered_bytes >= SLICE_BYTES:
                    yield _records_to_columns(buffer)
                    buffer, buffered_bytes = [], 0
    if buffer:
        yield _records_to_columns(buffer)


def _records_to_columns(records: list[warc_records.Record]) -> Columns:
    return dict(
        zip(warc_records.Record._fields, zip(*records, strict=True), strict=True)
    )
