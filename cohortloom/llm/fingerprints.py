"""Lempel-Ziv phrase fingerprints, whose similarity behaves like a compression distance (Raff and Nicholas, 2017).

A text is parsed into an LZ78 dictionary, where each phrase is the shortest string at the current position that is not
yet in the dictionary. The fingerprint is the smallest phrase hashes, stored as ascending big-endian 32-bit integers.
Texts that compress well together share many phrases, and their fingerprints alone are enough to estimate the overlap.

Identical texts have identical fingerprints. Null or empty text has an empty fingerprint, whose similarity is 1 to
itself and 0 to any other.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from cohortloom.llm.batches import prepare_workers

HASH_TYPE = np.dtype(">u4")
SIGNATURE_SIZE = 256


def lz78_phrases(text: str) -> set[str]:
    """Build the LZ78 dictionary of a text from its code points."""
    dictionary: set[str] = set()
    phrase = ""
    for character in text:
        phrase += character
        if phrase not in dictionary:
            dictionary.add(phrase)
            phrase = ""
    return dictionary


def fingerprint(text: str | None, size: int = SIGNATURE_SIZE) -> bytes:
    """Return the ``size`` smallest distinct hashes of the text's phrases."""
    hashes = np.fromiter(
        map(xxhash.xxh32_intdigest, map(str.encode, lz78_phrases(text or ""))),
        np.uint32,
    )
    hashes.sort()
    return (
        np.append(hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]])[:size]
        .astype(HASH_TYPE)
        .tobytes()
    )


def estimate_similarity(
    left: bytes | None, right: bytes | None, size: int = SIGNATURE_SIZE
) -> float:
    """Estimate the phrase sets' Jaccard index as the fraction of the union's ``size`` smallest hashes found in both."""
    hashes = np.sort(
        np.frombuffer((left or b"") + (right or b""), HASH_TYPE).astype(np.uint32)
    )
    if not len(hashes):
        return 1.0
    shared_indices = np.flatnonzero(hashes[1:] == hashes[:-1])
    rank_in_union = shared_indices - np.arange(len(shared_indices))
    return np.count_nonzero(rank_in_union < size) / min(
        size, len(hashes) - len(shared_indices)
    )


def with_fingerprints(
    df: DataFrame, columns: Mapping[str, str], size: int = SIGNATURE_SIZE
) -> DataFrame:
    """Add or replace binary fingerprint columns. ``columns`` maps each output column name to a text column.

    Each distinct text is parsed only once per batch, across all input columns.
    """
    prepare_workers(df.sparkSession)

    @arrow_udf("array<binary>")
    def compute_fingerprints(*texts: pa.Array) -> pa.Array:
        encoded = pa.concat_arrays(texts).dictionary_encode(null_encoding="encode")
        signatures = pa.array(
            [fingerprint(text.as_py(), size) for text in encoded.dictionary],
            pa.binary(),
        )
        row_major_indices = encoded.indices.to_numpy().reshape(len(texts), -1).T.ravel()
        return pa.ListArray.from_arrays(
            np.arange(0, len(row_major_indices) + 1, len(texts)),
            signatures.take(row_major_indices),
        )

    fingerprints = compute_fingerprints(*columns.values())
    return df.withColumns(
        {name: fingerprints[index] for index, name in enumerate(columns)}
    )


def with_similarity(
    df: DataFrame, columns: Mapping[str, tuple[str, str]], size: int = SIGNATURE_SIZE
) -> DataFrame:
    """Add or replace similarity columns (0 to 1). ``columns`` maps each output name to two fingerprint columns."""
    prepare_workers(df.sparkSession)

    @arrow_udf("double")
    def compute_similarity(left: pa.Array, right: pa.Array) -> pa.Array:
        pairs = zip(left.to_pylist(), right.to_pylist(), strict=True)
        return pa.array(
            [estimate_similarity(a, b, size) for a, b in pairs], pa.float64()
        )

    return df.withColumns(
        {name: compute_similarity(*pair) for name, pair in columns.items()}
    )
