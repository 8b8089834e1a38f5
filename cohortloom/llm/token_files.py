"""Read and write token ids in compressed, seekable shard files.

The ids of a shard form one stream that is split into fixed-size chunks. Each chunk is transposed into byte or bit
planes, so the nearly constant high-order bits are contiguous, and each plane is stored as a zstandard frame. A chunk
index gives readers random access to any range of ids.

All numbers are little-endian. A file is named after the global offset of its first id and contains:

- per chunk: its planes, least significant first, and a line feed;
- the chunk index, an Arrow stream of ``offset`` and ``plane_bytes`` per chunk;
- the document index, an Arrow stream of ``id`` and ``n_tokens`` per document;
- the trailer (see ``TRAILER``), which ends with ``MAGIC``.
"""

from __future__ import annotations

import io
import struct
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length, xxhash64

from cohortloom.concurrency import map_concurrently
from cohortloom.llm.arrays import to_binary_array, lengths_to_offsets, run_starts
from cohortloom.llm.batches import Columns, map_partitions, slice_batches
from cohortloom.llm.binary_files import (
    FILE_THREADS,
    read_files,
    rename_files,
    write_records,
)
from cohortloom.llm.corpus import file_count, null_to_empty
from cohortloom.llm.tokenizing import ENCODING_SLICE_BYTES, ID_TYPE, Encoding
from cohortloom.sources.locations import Location

SUFFIX = ".planes"
TERMINATOR = b"\n"
MAGIC = b"PLANES1" + TERMINATOR
# Fields: token count, ids per chunk, bits per plane, chunk index bytes, document index bytes, magic.
TRAILER = struct.Struct("<QIIQQ8s")
IDS_PER_READ = 1 << 20


@dataclass(frozen=True)
class ShardLayout:
    """Shard file settings: ids per chunk, bits per plane (1 or 8), zstd level and target input text bytes per shard."""

    chunk_ids: int = 1 << 16
    plane_bits: int = 8
    level: int = 1
    text_bytes: int = 32 * 1024 * 1024

    def __post_init__(self) -> None:
        if self.plane_bits not in (1, 8) or self.chunk_ids < 1:
            raise ValueError(
                "planes have 1 or 8 bits, and a chunk holds at least one id"
            )


def write_token_files(
    documents: DataFrame,
    path: str,
    encoding: Encoding,
    layout: ShardLayout = ShardLayout(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> None:
    """Tokenize all documents and write them to the new directory ``path``, ordered by integer document id.

    A null or empty text is stored as just the end-of-text token. Null ids sort last, and duplicate rows are preserved.
    """
    spark = documents.sparkSession
    texts = documents.select(
        col(id_column).cast("long").alias("id"),
        null_to_empty(text_column).alias("text"),
    )
    total_bytes = texts.agg(F.sum(octet_length("text") + 1)).first()[0] or 0
    n_shards = file_count(spark, total_bytes, layout.text_bytes)
    sort_keys = [col("id").asc_nulls_last(), xxhash64("text")]
    sorted_texts = texts.repartitionByRange(n_shards, *sort_keys).sortWithinPartitions(
        *sort_keys
    )
    records = map_partitions(
        sorted_texts,
        partial(_encode_shard_records, encoding=encoding, layout=layout),
        "record binary",
    )
    part_files = write_records(records, path, TERMINATOR)
    trailers = map_concurrently(
        spark, lambda part: part.read_tail(TRAILER.size), part_files, FILE_THREADS
    )
    token_counts = {
        part: TRAILER.unpack(trailer)[0]
        for part, trailer in zip(part_files, trailers, strict=True)
        if trailer
    }
    starts = lengths_to_offsets(np.fromiter(token_counts.values(), np.int64))
    rename_files(
        Location(spark, path),
        {part: f"{start:020d}{SUFFIX}" for part, start in zip(token_counts, starts)},
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per document: ``doc_id``, global ``start`` offset, ``n_tokens`` and ``ids`` as packed 32-bit integers."""
    schema = "doc_id long, start long, n_tokens long, ids binary"
    return map_partitions(
        read_files(spark, path, f"*{SUFFIX}"), _read_shard_documents, schema
    )


class Shard:
    """Random-access reader for the token ids in an open shard file, for use in training loops."""

    def __init__(self, file: BinaryIO):
        self._file = file
        file.seek(-TRAILER.size, io.SEEK_END)
        (
            self.size,
            self._chunk_ids,
            self._plane_bits,
            chunk_index_bytes,
            doc_index_bytes,
            magic,
        ) = TRAILER.unpack(file.read())
        if magic != MAGIC:
            raise ValueError("not a complete token shard")
        file.seek(-(TRAILER.size + doc_index_bytes + chunk_index_bytes), io.SEEK_END)
        self.chunks = pa.ipc.open_stream(file.read(chunk_index_bytes)).read_next_batch()
        self.documents = pa.ipc.open_stream(
            file.read(doc_index_bytes)
        ).read_next_batch()

    def read(self, start: int, end: int) -> np.ndarray:
        """Return the token ids in ``[start, end)``, relative to the start of the shard."""
        if not 0 <= start < end <= self.size:
            raise IndexError(f"no ids from {start} to {end} among {self.size}")
        first_chunk = start // self._chunk_ids
        ids = np.concatenate(
            [
                self._chunk(chunk_idx)
                for chunk_idx in range(first_chunk, (end - 1) // self._chunk_ids + 1)
            ]
        )
        return ids[
            start - first_chunk * self._chunk_ids : end - first_chunk * self._chunk_ids
        ]

    def _chunk(self, chunk_idx: int) -> np.ndarray:
        self._file.seek(self.chunks["offset"][chunk_idx].as_py())
        frames = [
            self._file.read(size)
            for size in self.chunks["plane_bytes"][chunk_idx].as_py()
        ]
        planes = [
            np.frombuffer(zstandard.decompress(frame), np.uint8) for frame in frames
        ]
        return _from_planes(
            planes,
            min(self._chunk_ids, self.size - chunk_idx * self._chunk_ids),
            self._plane_bits,
        )


def _to_planes(ids: np.ndarray, plane_bits: int) -> np.ndarray:
    planes = ids.view(np.uint8).reshape(-1, ID_TYPE.itemsize).T
    if plane_bits == 1:
        planes = np.packbits(
            np.unpackbits(planes, axis=0, bitorder="little"), axis=1, bitorder="little"
        )
    return np.ascontiguousarray(planes)


def _from_planes(planes: list[np.ndarray], count: int, plane_bits: int) -> np.ndarray:
    ids = np.zeros(count, ID_TYPE)
    for plane in reversed(planes):
        ids <<= plane_bits
        ids |= (
            plane
            if plane_bits == 8
            else np.unpackbits(plane, count=count, bitorder="little")
        )
    return ids


def _encode_shard_records(
    batches: Iterable[pa.RecordBatch], encoding: Encoding, layout: ShardLayout
) -> Iterator[Columns]:
    """Yield a shard's compressed chunks, then its indexes and trailer. An empty partition yields nothing."""
    doc_index = []
    chunk_index = []
    offset = 0
    n_tokens = 0

    def iter_chunks() -> Iterator[np.ndarray]:
        remainder = np.empty(0, ID_TYPE)
        for batch in slice_batches(batches, ENCODING_SLICE_BYTES):
            ids, token_offsets = encoding.encode(batch["text"])
            # Copy the document ids, because referencing the column would keep the batch's texts in memory.
            doc_index.append(
                pa.record_batch(
                    {
                        "id": pa.concat_arrays([batch["id"]]),
                        "n_tokens": np.diff(token_offsets),
                    }
                )
            )
            ids = np.concatenate([remainder, ids])
            aligned_length = len(ids) - len(ids) % layout.chunk_ids
            yield from ids[:aligned_length].reshape(-1, layout.chunk_ids)
            remainder = ids[aligned_length:].copy()
        if len(remainder):
            yield remainder

    compressor = zstandard.ZstdCompressor(layout.level, write_checksum=True)
    for chunk in iter_chunks():
        frames = [
            compressor.compress(plane) for plane in _to_planes(chunk, layout.plane_bits)
        ]
        chunk_index.append(
            {"offset": offset, "plane_bytes": [len(frame) for frame in frames]}
        )
        offset += sum(map(len, frames)) + len(TERMINATOR)
        n_tokens += len(chunk)
        yield {"record": [b"".join(frames)]}
    if chunk_index:
        indexes = [
            _to_arrow_stream(pa.RecordBatch.from_pylist(chunk_index)),
            _to_arrow_stream(pa.concat_batches(doc_index)),
        ]
        trailer = TRAILER.pack(
            n_tokens, layout.chunk_ids, layout.plane_bits, *map(len, indexes), MAGIC
        )
        yield {"record": [b"".join([*indexes, trailer.removesuffix(TERMINATOR)])]}


def _to_arrow_stream(batch: pa.RecordBatch) -> bytes:
    buffer = io.BytesIO()
    with pa.ipc.new_stream(buffer, batch.schema) as stream:
        stream.write_batch(batch)
    return buffer.getvalue()


def _read_shard_documents(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in batches:
        for name, content in zip(
            batch["name"].to_pylist(), batch["content"], strict=True
        ):
            shard = Shard(pa.BufferReader(content.as_buffer()))
            offsets = lengths_to_offsets(shard.documents["n_tokens"].to_numpy())
            slice_starts = np.flatnonzero(run_starts(offsets[:-1] // IDS_PER_READ))
            for start, end in pairwise([*slice_starts, len(offsets) - 1]):
                slice_offsets = offsets[start : end + 1]
                yield {
                    "doc_id": shard.documents["id"][start:end],
                    "start": int(name.removesuffix(SUFFIX)) + slice_offsets[:-1],
                    "n_tokens": np.diff(slice_offsets),
                    "ids": to_binary_array(
                        shard.read(slice_offsets[0], slice_offsets[-1]),
                        slice_offsets - slice_offsets[0],
                    ),
                }
