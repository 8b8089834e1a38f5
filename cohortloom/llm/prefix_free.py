"""Suffix sorting based on prefix-free parsing (Boucher et al., 2019).

A trigger is a window whose minimum rolling hash is at its first or last position. This depends only on the window's
bytes, and the gap between consecutive triggers is bounded. A phrase runs from just after the start of one trigger to
the end of the next, so every text position starts a phrase suffix that ends with a trigger, and these suffixes are
prefix-free. Text suffixes can therefore be sorted by their phrase suffix, ranked once in the dictionary of distinct
phrases, and then by the parse suffix that starts at the trigger. Both sorts only need to compare up to the match length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from cohortloom.llm.arrays import (
    byte_hashes,
    flatten_bytes,
    segment_indices,
    run_starts,
    sliding_extreme,
)

HASH_BYTES = 8
HASH_FACTOR = 0x01000193


@dataclass(frozen=True)
class ParsingConfig:
    """Parsing settings, using the longest trigger length that guarantees a full trigger in any ``match_bytes`` bytes."""

    match_bytes: int

    def __post_init__(self) -> None:
        if self.match_bytes <= HASH_BYTES:
            raise ValueError(f"a match must be longer than {HASH_BYTES} bytes")

    @property
    def trigger_bytes(self) -> int:
        return (self.match_bytes + HASH_BYTES + 1) // 2

    @property
    def max_gap(self) -> int:
        """Maximum distance between consecutive triggers.

        Any run of this many windows contains a trigger: the window that starts or ends with the run's minimum hash.
        """
        return self.trigger_bytes - HASH_BYTES


def find_triggers(
    data: np.ndarray, bounds: np.ndarray, parsing: ParsingConfig
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find the triggers in the texts delimited by ``bounds``.

    Returns each trigger's text index, its position, and the number of phrase bytes that precede it.
    """
    hashes, hash_width = byte_hashes(data), 1
    while hash_width < HASH_BYTES:
        hashes = (
            hashes[:-hash_width] * np.uint32(pow(HASH_FACTOR, hash_width, 2**32))
            + hashes[hash_width:]
        )
        hash_width *= 2
    window_min = sliding_extreme(np.minimum, hashes, parsing.max_gap + 1)
    positions = np.flatnonzero(
        (hashes[: len(window_min)] == window_min)
        | (hashes[parsing.max_gap :] == window_min)
    )
    text_indices = segment_indices(bounds, positions)
    in_bounds = positions + parsing.trigger_bytes <= bounds[text_indices + 1]
    text_indices = text_indices[in_bounds]
    positions = positions[in_bounds]
    return (
        text_indices,
        positions,
        np.minimum(
            np.diff(positions, prepend=-1) - 1, positions - bounds[text_indices]
        ),
    )


def group_suffixes_by_prefix(
    heads: pa.Array, tails: pa.Array, parsing: ParsingConfig
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Group the text suffixes that start in the given phrase occurrences by their first ``match_bytes`` bytes.

    ``heads`` holds each phrase's bytes before its trigger, and ``tails`` holds the parsed text from the trigger onward,
    up to the match length. For each head suffix length, yields that length, the indices of the occurrences with such a
    suffix in suffix-array order, and a mask marking the start of each group.
    """
    parse_order, lcp, tail_lengths = _parse_suffix_array(tails, parsing.match_bytes)
    encoded_heads = heads.dictionary_encode()
    head_ids = encoded_heads.indices.to_numpy()[parse_order]
    for head_bytes, ranks in enumerate(
        _dictionary_suffix_ranks(encoded_heads.dictionary)
    ):
        tail_bytes = parsing.match_bytes - head_bytes
        indices = np.flatnonzero((ranks[head_ids] >= 0) & (tail_lengths >= tail_bytes))
        indices = indices[np.argsort(ranks[head_ids[indices]], kind="stable")]
        yield head_bytes, parse_order[indices], run_starts(
            ranks[head_ids[indices]], np.cumsum(lcp < tail_bytes)[indices]
        )


def _parse_suffix_array(
    tails: pa.Array, depth: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the tails' sort order and, in that order, their longest common prefix (LCP) array and lengths."""
    data, bounds = flatten_bytes(tails)
    lengths = np.diff(bounds)
    padded = sliding_window_view(np.append(data, np.zeros(depth, np.uint8)), depth)[
        bounds[:-1]
    ]
    padded *= np.arange(depth) < lengths[:, None]
    order = np.argsort(padded.view(f"S{depth}").ravel(), kind="stable")
    padded = padded[order]
    mismatches = np.ones((len(order), depth + 1), bool)
    mismatches[1:, :depth] = padded[1:] != padded[:-1]
    return order, mismatches.argmax(axis=1), lengths[order]


def _dictionary_suffix_ranks(heads: pa.Array) -> Iterator[np.ndarray]:
    """For suffix lengths 0, 1, 2, ..., yield the rank of each entry's suffix, or -1 if the entry is too short.

    A suffix is one byte followed by an already ranked suffix, so each length's ranks are induced from the previous one.
    """
    data, bounds = flatten_bytes(heads)
    lengths = np.diff(bounds)
    ranks = np.zeros(len(heads), np.int64)
    yield ranks
    for length in range(1, lengths.max(initial=0) + 1):
        entries = np.flatnonzero(lengths >= length)
        sort_keys = (
            data[bounds[entries + 1] - length].astype(np.int64) * len(heads)
            + ranks[entries]
        )
        ranks = np.full(len(heads), -1)
        ranks[entries] = np.unique(sort_keys, return_inverse=True)[1]
        yield ranks
