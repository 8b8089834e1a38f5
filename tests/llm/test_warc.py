"""Round-trip tests for WARC archives. All pages and URLs are synthetic."""

import base64
import gzip
import hashlib
import re
import zlib

import pytest
from pyspark.sql.functions import col

from cohortloom.llm import queries, warc, warc_records
from cohortloom.sources.literals import literal_table
from tests.comparing import assert_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, make_edge_case_documents

PAGE_SCHEMA = "page_id long, url string, html string"
EMBEDDED_WARC_HEADER = "x\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n"


def digest(html):
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def round_trip_archives(spark, output_dir, rows, **options):
    warc.write_archives(
        warc.pages_to_captures(literal_table(spark, rows, PAGE_SCHEMA)),
        str(output_dir),
        **options,
    )
    return warc.read_archives(spark, str(output_dir))


def test_last_duplicate_payload_is_stored_as_response(spark, tmp_path, either_plan):
    pages = [
        *EDGE_CASE_TEXTS,
        EMBEDDED_WARC_HEADER,
        *EDGE_CASE_TEXTS[3:],
        *["<p>a much copied page"] * 100,
    ]
    urls = [None, "https://example.org/é \r\nWARC-Type: x"]
    rows = [(page_id, urls[page_id % 2], html) for page_id, html in enumerate(pages)]
    literal_table(spark, rows, PAGE_SCHEMA).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    last_id_by_html = {html or "": page_id for page_id, html in enumerate(pages)}
    expected = [
        (page_id, len((html or "").encode()), digest(html))
        + (
            ("response", None)
            if last_id_by_html[html or ""] == page_id
            else ("revisit", last_id_by_html[html or ""])
        )
        for page_id, html in enumerate(pages)
    ]
    assert_rows(queries.archived_pages(spark, tmp_path), expected)


def test_revisits_reference_response_and_resolve_to_its_payload(spark, tmp_path):
    rows = [
        (page_id, f"https://example.org/{page_id}", html)
        for page_id, html in enumerate(["long one", "tiny"] * 2)
    ]
    records_df = round_trip_archives(
        spark, tmp_path / "crawl", rows, min_payload_bytes=8, archive_bytes=700
    )
    records_by_page = {row.page_id: row for row in records_df.collect()}
    assert (
        records_by_page[0].refers_to_record == records_by_page[2].record_id
        and records_by_page[0].payload is None
    )
    assert len({row.record_id for row in records_by_page.values()}) == 4
    resolved_df = warc.resolve_revisits(records_df).select(
        "page_id", "url", col("payload").cast("string"), "refers_to"
    )
    assert_rows(resolved_df, [(*row, 2 if row[0] == 0 else None) for row in rows])


def test_each_record_is_a_separate_well_formed_gzip_member(spark, tmp_path):
    round_trip_archives(
        spark,
        tmp_path / "crawl",
        [(page_id, "https://example.org/", f"é{page_id % 2}") for page_id in range(3)],
    )
    remaining = b"".join(
        file.read_bytes() for file in (tmp_path / "crawl").glob("*.warc.gz")
    )
    record_types = []
    while remaining:
        decompressor = zlib.decompressobj(31)
        header, _, block = decompressor.decompress(remaining).partition(b"\r\n\r\n")
        assert header.startswith(b"WARC/1.1\r\n") and block.endswith(b"\r\n\r\n")
        assert int(re.search(rb"Content-Length: (\d+)", header)[1]) == len(block) - 4
        record_types.append(re.search(rb"WARC-Type: (\w+)", header)[1])
        remaining = decompressor.unused_data
    assert sorted(record_types) == [b"response", b"response", b"revisit"]


def test_large_record_decompresses_with_member_end_appended():
    record = b"x" * (17 << 20)
    assert (
        gzip.decompress(warc_records.compress_record(record) + warc_records.MEMBER_END)
        == record
    )


def test_deduplicates_payloads_across_archives(spark, tmp_path):
    def make_record(key, payload, original=None):
        return warc_records.format_record(
            key, key, "https://example.org/", "2020-01-01", b"", payload, original
        )

    first_capture = {"key": 1, "url": "https://example.org/", "date": "2020-01-01"}
    (tmp_path / "crawls").mkdir()
    (tmp_path / "crawls/a.warc").write_bytes(
        make_record(1, b"same") + make_record(2, b"same", first_capture)
    )
    (tmp_path / "crawls/b.warc.gz").write_bytes(
        gzip.compress(make_record(3, b"same") + make_record(4, b"\xff\x00"))
    )
    warc.deduplicate_archives(spark, str(tmp_path / "crawls"), str(tmp_path / "merged"))
    merged_df = warc.read_archives(spark, str(tmp_path / "merged"))
    assert_rows(
        merged_df.select("page_id", "payload"),
        [(1, None), (2, None), (3, b"same"), (4, b"\xff\x00")],
    )

    (tmp_path / "crawls/c.warc").write_bytes(
        make_record(5, b"stored elsewhere", first_capture)
    )
    with pytest.raises(ValueError, match="1 revisit"):
        warc.deduplicate_archives(
            spark, str(tmp_path / "crawls"), str(tmp_path / "again")
        )


def test_rejects_truncated_archive():
    record = warc_records.format_record(1, 1, None, "2020-01-01", b"", b"payload", None)
    with pytest.raises(ValueError, match="incomplete"):
        list(warc_records.parse_records(record[:-6]))


def test_handles_duplicate_rows_null_ids_and_empty_input(spark, tmp_path):
    pages_df = make_edge_case_documents(spark).withColumnsRenamed(
        {"doc_id": "page_id", "source": "url", "text": "html"}
    )
    warc.write_archives(warc.pages_to_captures(pages_df), str(tmp_path / "unruly"))
    records_df = warc.resolve_revisits(
        warc.read_archives(spark, str(tmp_path / "unruly"))
    )
    expected = [
        (7, "revisit", 7),
        *[(7, "response", None), (None, "response", None)] * 2,
    ]
    assert_rows(records_df.select("page_id", "record_type", "refers_to"), expected)
    assert warc.resolve_revisits(
        round_trip_archives(spark, tmp_path / "empty", [])
    ).isEmpty()
