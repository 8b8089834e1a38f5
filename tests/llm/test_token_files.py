"""Tests for segmented tokenization and for writing and reading token shards."""

import random
import zlib
from itertools import accumulate, pairwise

import pyarrow as pa
import pytest
from tokenizers import Tokenizer, normalizers

from cohortloom.llm import queries, tokenizing
from cohortloom.llm.token_files import (
    Shard,
    ShardLayout,
    read_token_files,
    write_token_files,
)
from cohortloom.llm.tokenizing import Encoding
from tests.comparing import assert_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    token_ids_to_bytes,
    reference_token_ids,
    generate_text,
    stored_rows,
    tokenizer,
    make_edge_case_documents,
)

BYTES = "byte_bpe_50k.json"
WORDS = "word_bpe_49k.json"
# Fragments that are randomly combined into fuzz inputs.
FRAGMENTS = [
    *" \n\t\r.,!?'\"a1ZéΣ\xa0 　\x85\x1f́",
    "  ",
    "'s",
    "'ll",
    "word",
    "<|endoftext|>",
    "😀",
]


def encode_to_id_lists(encoding, texts):
    ids, offsets = encoding.encode(pa.array([text or "" for text in texts]))
    return [ids[start:end].tolist() for start, end in pairwise(offsets)]


def expected_rows(tokenizer_name, texts, eos_id):
    id_lists = [reference_token_ids(tokenizer_name, text, eos_id) for text in texts]
    starts = accumulate(map(len, id_lists), initial=0)
    return [
        (doc_id, start, len(ids), token_ids_to_bytes(ids))
        for doc_id, (ids, start) in enumerate(zip(id_lists, starts))
    ]


@pytest.mark.parametrize("name", [BYTES, WORDS])
def test_segmented_encoding_matches_reference_when_cache_overflows(name, monkeypatch):
    monkeypatch.setattr(tokenizing, "MEMORY_BYTES", 10_000)
    rng = random.Random(0)
    encoding = Encoding.from_file(name, 9)
    for _ in range(3):
        texts = [
            "".join(rng.choices(FRAGMENTS, k=rng.randint(0, 30))) for _ in range(1500)
        ] + EDGE_CASE_TEXTS
        assert encode_to_id_lists(encoding, texts) == [
            reference_token_ids(name, text, 9) for text in texts
        ]


def test_skips_segmentation_when_it_would_change_token_ids(tmp_path):
    prefix_tokenizer = Tokenizer.from_str(tokenizer(BYTES).to_str())
    prefix_tokenizer.normalizer = normalizers.Prepend("_")
    prefix_tokenizer.save(str(tmp_path / "prefixing.json"))
    id_lists = encode_to_id_lists(
        Encoding.from_file("prefixing.json", 0, str(tmp_path)), ["one two, three", ""]
    )
    assert id_lists == [[*prefix_tokenizer.encode("one two, three").ids, 0], [0]]


def test_special_tokens_can_be_encoded_as_plain_text():
    assert encode_to_id_lists(Encoding.from_file(BYTES, 0), ["<|endoftext|>"]) == [
        [50256, 0]
    ]
    assert (
        50256
        not in encode_to_id_lists(
            Encoding.from_file(BYTES, 0, specials_as_text=True), ["<|endoftext|>"]
        )[0]
    )


@pytest.mark.parametrize("plane_bits", [1, 8])
def test_token_files_round_trip_and_support_range_reads(spark, tmp_path, plane_bits):
    texts = [*EDGE_CASE_TEXTS, *(generate_text(300, seed) for seed in range(40))]
    eos_id = 2**32 - 1
    layout = ShardLayout(chunk_ids=1001, plane_bits=plane_bits, text_bytes=60_000)
    write_token_files(
        documents(spark, texts),
        str(tmp_path / "ids"),
        Encoding.from_file(BYTES, eos_id),
        layout,
    )
    expected = expected_rows(BYTES, texts, eos_id)
    assert_rows(read_token_files(spark, str(tmp_path / "ids")), expected)

    stream = b"".join(row[-1] for row in expected)
    files = sorted((tmp_path / "ids").glob("*.planes"))
    assert len(files) > 3 and sum(file.stat().st_size for file in files) < 0.7 * len(
        stream
    )
    with files[-1].open("rb") as file:
        shard_offset = int(files[-1].stem)
        assert (
            Shard(file).read(995, 2010).tobytes()
            == stream[4 * (shard_offset + 995) : 4 * (shard_offset + 2010)]
        )
    with pytest.raises(ValueError, match="not a complete"):
        Shard(pa.BufferReader(files[0].read_bytes()[:-1]))


def test_preserves_duplicate_rows_and_sorts_null_ids_last(spark, tmp_path):
    df = make_edge_case_documents(spark)
    write_token_files(df, str(tmp_path / "ids"), Encoding.from_file(WORDS, 2))
    tokens_df = read_token_files(spark, str(tmp_path / "ids"))
    assert [row.doc_id for row in tokens_df.orderBy("start").collect()] == [
        7,
        7,
        7,
        None,
        None,
    ]
    expected = [
        (row.doc_id, token_ids_to_bytes(reference_token_ids(WORDS, row.text, 2)))
        for row in df.collect()
    ]
    assert_rows(tokens_df.select("doc_id", "ids"), expected)


def test_empty_corpus_round_trips_and_existing_path_is_not_overwritten(spark, tmp_path):
    write_token_files(
        documents(spark, []), str(tmp_path / "ids"), Encoding.from_file(WORDS, 2)
    )
    assert read_token_files(spark, str(tmp_path / "ids")).isEmpty()
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        write_token_files(
            documents(spark, ["more"]),
            str(tmp_path / "ids"),
            Encoding.from_file(WORDS, 2),
        )


def test_stored_token_checksums_match_reference_encoding(spark, small_data):
    expected = expected_rows(
        WORDS, [row["text"] for row in stored_rows(small_data, "documents")], 2
    )
    assert_rows(
        queries.stored_token_ids(spark, small_data),
        [(*row[:-1], zlib.crc32(row[-1])) for row in expected],
    )
