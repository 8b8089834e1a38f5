"""Text statistics for assessing document quality, computed on batches of complete texts."""

from __future__ import annotations

import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cohortloom.llm.arrays import (
    lengths_to_offsets,
    flatten_bytes,
    is_duplicate,
    segment_sums,
)
from cohortloom.llm.words import Words, factorize_rows

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 3
COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_upper",
    "n_digits",
    "n_punctuation",
)


def compute_text_stats(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute ``COUNT_COLUMNS`` for each text. The input must not contain nulls.

    ``word_chars`` counts the code points in words. Lines are split on line feeds and blank lines are ignored; a
    duplicate line equals an earlier one. ``n_repeat_words`` counts the words covered by trigrams that occur more than
    once in the text.
    """
    words = Words.of(texts)
    return {
        "n_words": np.diff(words.bounds),
        "word_chars": segment_sums(
            pc.utf8_length(words.vocabulary).to_numpy()[words.codes], words.bounds
        ),
        "n_repeat_words": _count_repeated_words(words),
        **_character_counts(words),
        **_line_counts(texts),
    }


def _count_repeated_words(words: Words) -> np.ndarray:
    text_idx, starts, window_codes = words.windows(REPEAT_WINDOW)
    ngram_ids = factorize_rows([text_idx, *window_codes])
    repeated_starts = starts[np.bincount(ngram_ids)[ngram_ids] > 1]
    is_covered = np.zeros(len(words.codes), bool)
    for offset in range(REPEAT_WINDOW):
        is_covered[repeated_starts + offset] = True
    return segment_sums(is_covered, words.bounds)


def _classify_character(character: str) -> str:
    category = unicodedata.category(character)
    if character in SYMBOLS:
        return "n_symbols"
    return {"Lu": "n_upper", "Nd": "n_digits"}.get(
        category, "n_punctuation" if category[0] in "PSC" else ""
    )


def _character_counts(words: Words) -> dict[str, np.ndarray]:
    """Count characters by class for each text, processing each distinct word only once."""
    vocab_text = flatten_bytes(words.vocabulary)[0].tobytes().decode()
    code_points = np.frombuffer(vocab_text.encode("utf-32-le"), "<u4")
    word_offsets = lengths_to_offsets(pc.utf8_length(words.vocabulary).to_numpy())
    encoded_chars = pa.array(code_points).dictionary_encode()
    char_classes = np.array(
        [
            _classify_character(chr(code_point))
            for code_point in encoded_chars.dictionary.to_pylist()
        ],
        str,
    )
    counts = {}
    for name in ("n_symbols", "n_upper", "n_digits", "n_punctuation"):
        per_word = segment_sums(
            (char_classes == name)[encoded_chars.indices.to_numpy()], word_offsets
        )
        counts[name] = segment_sums(per_word[words.codes], words.bounds)
    return counts


def _line_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    lines_by_text = pc.split_pattern(texts, "\n")
    lines = lines_by_text.flatten()
    has_word = pc.binary_length(pc.ascii_ltrim_whitespace(lines)).to_numpy() > 0
    text_idx = np.repeat(
        np.arange(len(texts)), lines_by_text.value_lengths().to_numpy()
    )[has_word]
    line_ids = factorize_rows(
        [text_idx, lines.dictionary_encode().indices.to_numpy()[has_word]]
    )
    return {
        "n_lines": np.bincount(text_idx, minlength=len(texts)),
        "n_dup_lines": np.bincount(
            text_idx[is_duplicate(line_ids)], minlength=len(texts)
        ),
    }
