"""Small test corpora. All texts are synthetic, and some are deliberate edge cases."""

from __future__ import annotations

import os
import random
import re
from collections.abc import Iterable
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from cohortloom.sources.literals import literal_table

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"
SYLLABLES = "ba che di fo gu ha ji ko lu mé na or pi qua re sü ti ul vo wen".split()
# Names that collide with the operators' internal columns.
CLASHING_COLUMNS = "key row id count size rank digest kept group found before draw origin taken weight a.b".split()


def generate_text(num_words: int, seed: object) -> str:
    """Generate multiline text from random pseudowords. Texts with different seeds share only short phrases."""
    rng, parts = random.Random(str(seed)), []
    for i in range(num_words):
        word = "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4)))
        separator = (
            "."
            if i == num_words - 1
            else rng.choices([" ", ", ", ". ", ".\n"], [84, 6, 8, 2])[0]
        )
        parts.append(
            (word.capitalize() if not parts or "." in parts[-1] else word) + separator
        )
    return "".join(parts)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "one",
    "ONE",
    "two words",
    "\0" * 300,
    "a" * 5000,
    "ab " * 700,
    "no\xa0break here \x1c\x85 \U0001f600\U0001f600 é ΣΊΣΥΦΟΣ, İ <|endoftext|> it's\r\n\r\n  x .",
    "漢字仮名交じり文。" * 60,
    generate_text(40_000, "very long"),
]


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a multi-partition documents DataFrame with IDs 0, 1, 2, ... and a single language and source."""
    rows = [(doc_id, text, "en", "web") for doc_id, text in enumerate(texts)]
    return literal_table(spark, rows, DOCUMENT_SCHEMA).repartition(3)


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Build documents with a duplicate row, a duplicate ID, nulls in each base column and colliding column names."""
    first, second, third = (generate_text(120, f"unruly {i}") for i in range(3))
    rows = [
        (7, first, "en", "web"),
        (7, first, "en", "web"),
        (7, second, None, None),
        (None, third, "en", None),
    ]
    df = literal_table(spark, [*rows, (None, None, None, None)], DOCUMENT_SCHEMA)
    return df.select("*", *(lit(name).alias(name) for name in CLASHING_COLUMNS))


def stored_rows(folder: Path, table: str) -> list[dict]:
    """Read a Parquet table's rows, sorted by the first column."""
    arrow_table = pq.read_table(folder / f"{table}.parquet")
    return arrow_table.sort_by(arrow_table.column_names[0]).to_pylist()


@cache
def tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], name)))


def reference_token_ids(name: str, text: str | None, eos_token_id: int) -> list[int]:
    """Tokenize the whole text in one call and append the EOS token ID."""
    return [
        *tokenizer(name).encode(text or "", add_special_tokens=False).ids,
        eos_token_id,
    ]


def token_ids_to_bytes(ids: Iterable[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()
