"""Text encoding with a ``tokenizers`` file, tokenizing each distinct word only once.

Most tokenizers never merge across the start of whitespace or a letter-to-punctuation boundary. Texts are split at
those points and the token ids of each segment are cached, which is several times faster than encoding every text.
If splitting changes the token ids of a probe text, the encoder falls back to tokenizing whole texts.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from tokenizers import Tokenizer

from cohortloom.llm.arrays import to_binary_array, lengths_to_offsets, flatten_bytes

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
ID_TYPE = np.dtype("<u4")
# Each lookup scans the whole segment cache, so use large batches to amortize the cost.
ENCODING_SLICE_BYTES = 4 * 1024 * 1024
MEMORY_BYTES = 48 * 1024 * 1024
MAX_CACHE_CHUNKS = 256
SEGMENTS_PER_CALL = 2048

PUNCTUATION = b".,;:!?"
# Non-ASCII whitespace, which a tokenizer may merge with the ASCII whitespace that follows.
UNICODE_SPACES = (
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
PROBE_TEXT = "It's one  of the cases, e.g. No. 12,345.\n\nIn the end: (Größe)\xa0  été!\r\n\t中文 a.com?! x;y ...\n"


@dataclass(frozen=True)
class Encoding:
    """A tokenizer definition and end-of-document token id, serialized with tasks so executors need no local file.

    Special tokens are never added. One that appears in a text is encoded as such unless ``specials_as_text`` is set.
    """

    definition: bytes = field(repr=False)
    end_id: int
    specials_as_text: bool = False

    @classmethod
    def from_file(
        cls,
        name: str,
        end_id: int,
        folder: str | None = None,
        specials_as_text: bool = False,
    ) -> Encoding:
        """Load the tokenizer ``name`` from ``folder``, which defaults to the TOKENIZER_DIR environment variable."""
        folder = folder or os.environ.get(TOKENIZER_DIR_ENV_VAR)
        if not folder:
            raise ValueError(
                f"pass the folder of {name}, or set {TOKENIZER_DIR_ENV_VAR}"
            )
        return cls(
            zstandard.compress(Path(folder, name).read_bytes()),
            end_id,
            specials_as_text,
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null texts, appending ``end_id`` to each. Return the flat token ids and per-text offsets."""
        return _get_encoder(self).encode(texts)


@lru_cache(maxsize=1)
def _get_encoder(encoding: Encoding) -> _Encoder:
    return _Encoder(encoding)


class _Encoder:
    """A tokenizer with a bounded segment cache, reused across tasks on the same worker."""

    def __init__(self, encoding: Encoding):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_buffer(
            zstandard.decompress(encoding.definition)
        )
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = encoding.specials_as_text
        self._end = pa.array([[encoding.end_id]], pa.large_list(pa.uint32()))
        # Cache segments and their token ids in chunks, so appending never copies existing entries.
        self._segments, self._ids = [pa.array([], pa.binary())], [self._end[:0]]
        probe = pa.array([PROBE_TEXT])
        data, offsets = flatten_bytes(probe)
        self._may_cut = (
            self._ask(to_binary_array(data, _find_segment_bounds(data, offsets))).values
            == self._ask(probe).values
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = flatten_bytes(texts)
        segment_offsets = (
            _find_segment_bounds(data, offsets) if self._may_cut else np.unique(offsets)
        )
        segments = to_binary_array(data, segment_offsets).dictionary_encode()
        id_lookup = pa.concat_arrays([self._recall(segments.dictionary), self._end])
        text_ends = np.searchsorted(segment_offsets, offsets[1:])
        encoded = id_lookup.take(
            np.insert(segments.indices.to_numpy(), text_ends, len(id_lookup) - 1)
        )
        id_ends = encoded.offsets.to_numpy()[text_ends + np.arange(1, len(offsets))]
        pa.default_memory_pool().release_unused()
        return encoded.values.to_numpy().astype(ID_TYPE, copy=False), np.append(
            0, id_ends
        )

    def _recall(self, segments: pa.Array) -> pa.Array:
        """Return the token ids of distinct segments, tokenizing and caching any cache misses."""
        match_indices = pc.index_in(pa.chunked_array(self._segments), segments)
        hits = match_indices.drop_null().to_numpy()
        cached_ids = pa.chunked_array(self._ids).filter(match_indices.is_valid())
        positions = np.full(len(segments), -1)
        positions[hits] = np.arange(len(hits))
        misses = np.flatnonzero(positions < 0)
        positions[misses] = len(hits) + np.arange(len(misses))
        self._segments.append(segments.take(misses))
        self._ids.append(self._ask(self._segments[-1]))
        ids = pa.concat_arrays([*cached_ids.chunks, self._ids[-1]]).take(positions)
        if (
            len(self._ids) > MAX_CACHE_CHUNKS
            or sum(chunk.nbytes for chunk in self._segments + self._ids) > MEMORY_BYTES
        ):
            # Frequent segments tend to be cached first, so evict the newer half.
            half = len(self._ids) // 2
            self._segments, self._ids = self._segments[:half], self._ids[:half]
        return ids

    def _ask(self, segments: pa.Array) -> pa.Array:
        id_chunks = [self._end[:0]]
        for start in range(0, len(segments), SEGMENTS_PER_CALL):
            raw = (
                segments.slice(start, SEGMENTS_PER_CALL)
                .cast(pa.binary())
                .to_numpy(zero_copy_only=False)
            )
            texts = [segment.decode(errors="replace") for segment in raw]
            ids = [
                encoded.ids
                for encoded in self._tokenizer.encode_batch_fast(
                    texts, add_special_tokens=False
                )
            ]
            offsets = lengths_to_offsets(np.fromiter(map(len, ids), np.int64, len(ids)))
            id_chunks.append(
                pa.LargeListArray.from_arrays(
                    offsets, np.fromiter(chain.from_iterable(ids), np.uint32)
                )
            )
        return pa.concat_arrays(id_chunks)


def _find_segment_bounds(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return split offsets: text boundaries, starts of space or newline runs, and punctuation after a letter."""
    prev_bytes, next_bytes = data[:-1], data[1:]
    follows_letter = ((prev_bytes | np.uint8(0x20)) - np.uint8(ord("a"))) < 26
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = ((next_bytes == ord(" ")) | (next_bytes == ord("\n"))) & (
        prev_bytes > ord(" ")
    )
    for mark in PUNCTUATION:
        is_boundary[1:-1] |= (next_bytes == mark) & follows_letter
    multibyte_positions = np.flatnonzero(is_boundary[2:] & (next_bytes >= 0x80))
    suffixes = (
        data[multibyte_positions].astype(np.uint16) << 8 | data[multibyte_positions + 1]
    )
    is_space = np.isin(
        suffixes,
        [int.from_bytes(chr(space).encode()[-2:], "big") for space in UNICODE_SPACES],
    )
    is_boundary[multibyte_positions[is_space] + 2] = False
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)
