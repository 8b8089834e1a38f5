"""Word splitting on ASCII whitespace, and sliding windows of consecutive words (n-grams)."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    format_string,
    lit,
    regexp_count,
    regexp_substr,
)

from cohortloom.llm.arrays import lengths_to_offsets, concat_ranges

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Count the words in ``text``, returning 0 for null."""
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("long")


def first_words(text: Column, count: Column) -> Column:
    """Truncate ``text`` after its first ``count`` words. The text must have at least that many."""
    # Possessive quantifiers are matched iteratively; backtracking ones would overflow the stack on long texts.
    return regexp_substr(
        text,
        format_string(rf"\A(?:{WHITESPACE_PATTERN}*+{WORD_PATTERN}+){{%d}}+", count),
    )


class Words(NamedTuple):
    """Dictionary-encoded words of a batch of texts: ``codes`` index ``vocabulary``, ``bounds`` are per-text offsets."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        word_lists = pc.ascii_split_whitespace(texts)
        flat_words = word_lists.flatten()
        is_nonempty = pc.binary_length(flat_words).to_numpy() > 0
        encoded = flat_words.dictionary_encode()
        offsets = lengths_to_offsets(is_nonempty)[
            lengths_to_offsets(pc.list_value_length(word_lists).to_numpy())
        ]
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy()[is_nonempty].astype(np.int64),
            offsets,
        )

    def windows(
        self, width: int, pad_short: bool = False
    ) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
        """Return the text index, start offset and codes (one array per position) of every ``width``-word window.

        With ``pad_short``, a text with 1 to ``width - 1`` words yields one window, padded with ``len(vocabulary)``.
        """
        lengths = np.diff(self.bounds)
        window_counts = np.maximum(lengths - width + 1, (lengths > 0) & pad_short)
        text_indices = np.repeat(np.arange(len(lengths)), window_counts)
        starts = concat_ranges(self.bounds[:-1], window_counts)
        code_columns = [
            self.codes.take(starts + position, mode="clip") for position in range(width)
        ]
        window_offsets = lengths_to_offsets(window_counts)[:-1]
        for position, codes in enumerate(code_columns):
            codes[window_offsets[(window_counts > 0) & (lengths <= position)]] = len(
                self.vocabulary
            )
        return text_indices, starts, code_columns


def factorize_rows(columns: list[np.ndarray]) -> np.ndarray:
    """Encode the rows of non-negative columns as small integers that are equal if and only if the rows are."""
    codes = columns[0]
    for column in columns[1:]:
        codes = pd.factorize(codes * (column.max(initial=0) + 1) + column)[0]
    return codes
