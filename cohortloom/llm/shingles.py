"""Per-batch operations on word shingles: sketching, Jaccard estimation and exact similarity checks."""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from cohortloom.llm import setsketch
from cohortloom.llm.arrays import (
    to_binary_array,
    hash_values,
    flatten_bytes,
    run_starts,
    splitmix64,
)
from cohortloom.llm.batches import Columns
from cohortloom.llm.words import Words, factorize_rows


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for near-duplicate detection.

    Texts are near duplicates if the Jaccard index of their ``shingle_words``-word shingles is at least ``threshold``.
    ASCII letters are lowercased first, and a text with fewer words is treated as a single shingle.

    Candidate pairs match on all ``band_registers`` in one of the LSH ``bands``, and their estimate is at most
    ``margin`` standard errors below the threshold. With the defaults, the false negative rate is 6 in a million exactly
    at the threshold and 6 in a billion at 0.85. A lower threshold needs shorter or more bands.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 40
    band_registers: int = 6
    margin: float = 5.5

    @property
    def registers(self) -> int:
        return self.bands * self.band_registers

    @property
    def lowest_estimate(self) -> float:
        variance = max(self.threshold * (1 - self.threshold), 0.01) / self.registers
        return self.threshold - self.margin * math.sqrt(variance)


def sketch_texts(texts: pa.Array, similarity: SimilarityConfig) -> Columns:
    """Return ``n_shingles``, a 128-bit ``digest`` and the sketch ``registers`` for each text's shingle set."""
    words = Words.of(pc.ascii_lower(texts))
    vocab_bytes = words.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    word_hashes = hash_values([*vocab_bytes, b""]).view(np.uint64)
    text_idx, _, window_codes = words.windows(similarity.shingle_words, pad_short=True)
    hashes = np.zeros(len(text_idx), np.uint64)
    for codes in window_codes:
        hashes = splitmix64(hashes + word_hashes[codes])
    sets = _distinct_by_text(hashes, text_idx, len(texts))
    sizes = np.array([len(shingles) for shingles in sets])
    set_ids = np.repeat(np.arange(len(sets)), sizes)
    registers = setsketch.compute_sketches(
        np.concatenate(sets), set_ids, len(sets), similarity.registers
    )
    return {
        "n_shingles": sizes,
        "digest": [xxhash.xxh3_128_digest(shingles) for shingles in sets],
        "registers": to_binary_array(
            registers.ravel(), np.arange(len(sets) + 1) * similarity.registers
        ),
    }


class Sketches:
    """Sketches for a batch of documents. Methods take document pairs as two parallel index arrays."""

    def __init__(
        self, registers: pa.Array, n_shingles: pa.Array, similarity: SimilarityConfig
    ):
        self._similarity = similarity
        self._sizes = n_shingles.to_numpy()
        self._registers = (
            flatten_bytes(registers)[0]
            .view(setsketch.REGISTER_TYPE)
            .reshape(-1, similarity.registers)
        )

    def plausible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Flag pairs whose size ratio meets the threshold and whose Jaccard estimate is at least ``lowest_estimate``."""
        sizes, registers = self._sizes, self._registers
        min_size = np.minimum(sizes[left], sizes[right])
        max_size = np.maximum(sizes[left], sizes[right])
        is_candidate = _meets_threshold(min_size, max_size, self._similarity)
        left = left[is_candidate]
        right = right[is_candidate]
        estimate = setsketch.estimate_jaccard(
            registers[left], registers[right], sizes[left], sizes[right]
        )
        is_candidate[is_candidate] = estimate >= self._similarity.lowest_estimate
        return is_candidate

    def first_shared_band(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the index of the first matching LSH band for each pair."""
        equal = self._registers[left] == self._registers[right]
        return (
            equal.reshape(-1, self._similarity.bands, self._similarity.band_registers)
            .all(axis=2)
            .argmax(axis=1)
        )


class ShingleSets:
    """Exact shingle sets for a batch of texts. Shingle ids are factorized from words, avoiding hash collisions."""

    def __init__(self, texts: pa.Array, similarity: SimilarityConfig):
        encoded = texts.dictionary_encode()
        words = Words.of(pc.ascii_lower(encoded.dictionary))
        text_idx, _, window_codes = words.windows(
            similarity.shingle_words, pad_short=True
        )
        shingle_ids = factorize_rows(window_codes)
        sets = _distinct_by_text(shingle_ids, text_idx, len(encoded.dictionary))
        self._sets = [sets[idx] for idx in encoded.indices.to_pylist()]
        self._marks = np.zeros(shingle_ids.max(initial=0) + 1, bool)
        self._similarity = similarity

    def similar(self, left: int, right: int) -> bool:
        """Return whether the exact Jaccard index of the texts at the given indices meets the threshold."""
        left_set = self._sets[left]
        right_set = self._sets[right]
        self._marks[left_set] = True
        overlap = np.count_nonzero(self._marks[right_set])
        self._marks[left_set] = False
        return bool(
            overlap
            and _meets_threshold(
                overlap, len(left_set) + len(right_set) - overlap, self._similarity
            )
        )


def _meets_threshold(
    numerator: np.ndarray | int,
    denominator: np.ndarray | int,
    similarity: SimilarityConfig,
) -> np.ndarray | bool:
    """Compare a ratio to the threshold using integer arithmetic, so a pair exactly at the threshold passes."""
    threshold = Fraction(similarity.threshold).limit_denominator(1_000_000)
    return numerator * threshold.denominator >= denominator * threshold.numerator


def _distinct_by_text(
    values: np.ndarray, text_idx: np.ndarray, n_texts: int
) -> list[np.ndarray]:
    sorted_groups = [
        np.sort(values[start:end])
        for start, end in pairwise(np.searchsorted(text_idx, np.arange(n_texts + 1)))
    ]
    return [group[run_starts(group)] for group in sorted_groups]
