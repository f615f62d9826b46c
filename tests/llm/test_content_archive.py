"""Tests for byte-exact round trips through WARC files and the content-addressed archive."""

import base64
import gzip
import hashlib
import zlib

import pytest
from pyspark.sql.functions import isnotnull, lit, substring_index, xxhash64

from askloom.llm.content_archive import (
    Archive,
    archive_pages,
    archive_records,
    list_captures,
)
from askloom.llm.crosschecks import PAGE_CAPTURES_SQL
from askloom.llm.jobs import page_captures
from askloom.llm.warc import read_warc, write_warc
from tests.llm.support import EDGE_CASE_TEXTS, run_duckdb_query, write_corpus
from tests.support import assert_same_rows, frame

HTTP_HEADERS = b"HTTP/1.0 200 Fine\r\nX-Odd:  caf\xe9 \r\n\r\n"


def record(record_type, block, content_type=b"application/http"):
    """Build a synthetic WARC record with deliberately unusual header casing and spacing."""
    header = (
        b"WARC/1.0\r\nwarc-type:%s\r\ncontent-type:  %s\r\ncontent-length: %d \r\n\r\n"
    )
    return header % (record_type, content_type, len(block)) + block + b"\r\n\r\n"


RECORDS = [
    record(b"warcinfo", b"software: none\r\n\r\n", b"application/warc-fields"),
    *[record(b"response", HTTP_HEADERS + bytes(range(256)))] * 2,
    record(b"resource", bytes(range(256)), b"image/png"),
    record(b"response", HTTP_HEADERS + record(b"response", b"nested")),
    record(b"response", HTTP_HEADERS),
    record(b"request", b"GET / cut off"),
]


def test_external_records_round_trip_exactly_and_payloads_are_deduplicated(
    spark, tmp_path
):
    (tmp_path / "in").mkdir()
    (tmp_path / "in/plain.warc").write_bytes(b"".join(RECORDS))
    (tmp_path / "in/by record.warc.gz").write_bytes(
        b"".join(map(gzip.compress, RECORDS))
    )
    archive_records(read_warc(spark, f"{tmp_path}/in")).store(f"{tmp_path}/archive")
    archive = Archive.open(spark, f"{tmp_path}/archive")
    write_warc(
        archive.records().orderBy("file", "record_no"),
        f"{tmp_path}/out",
        records_per_file=4,
    )
    written = [
        gzip.decompress(file.read_bytes())
        for file in sorted(tmp_path.glob("out/part-*"))
    ]
    assert b"".join(written) == b"".join(RECORDS) * 2 and len(written) > 1
    assert archive.payloads.count() == 4


def test_by_record_writes_one_gzip_member_per_record(spark, tmp_path):
    records = [
        *RECORDS[:3],
        record(b"resource", b"over 16 MiB " * 1_500_000, b"text/plain"),
        *RECORDS[3:],
    ]
    (tmp_path / "in.warc").write_bytes(b"".join(records))
    input_df = read_warc(spark, f"{tmp_path}/in.warc").drop("file")
    write_warc(input_df, f"{tmp_path}/out", by_record=True)
    (file,) = tmp_path.glob("out/part-*")
    remaining, members = file.read_bytes(), []
    while remaining:
        decompressor = zlib.decompressobj(wbits=31)
        members.append(decompressor.decompress(remaining))
        assert decompressor.eof
        remaining = decompressor.unused_data
    assert [member for member in members if member] == records
    round_trip_df = read_warc(spark, f"{tmp_path}/out").drop("file")
    assert (
        round_trip_df.select(xxhash64("*")).collect()
        == input_df.select(xxhash64("*")).collect()
    )


def test_corrupt_files_yield_valid_records_and_an_error_row(spark, tmp_path):
    # Deliberately corrupted.
    files = {
        "cut": RECORDS[0] + RECORDS[1][:-9],
        "text": b"hello",
        "headless": b"WARC/1.1\r\n",
        "gzip": gzip.compress(RECORDS[0])[:30],
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    actual = read_warc(spark, str(tmp_path)).select(
        substring_index("file", "/", -1), "record_no", isnotnull("fault")
    )
    assert_same_rows(
        actual,
        [
            ("cut", 0, False),
            ("cut", 1, True),
            ("text", 0, True),
            ("headless", 0, True),
            ("gzip", 0, True),
        ],
    )


def test_rejects_altered_missing_and_colliding_payloads(spark, tmp_path):
    valid_archive = archive_records(
        frame(spark, [(b"head", b"payload")], "head binary, payload binary")
    )
    altered_df = valid_archive.payloads.withColumn("payload", lit(b"other"))
    for payloads in (altered_df, valid_archive.payloads.limit(0)):
        with pytest.raises(Exception, match="lost or altered"):
            Archive(valid_archive.headers, payloads).records().collect()
    with pytest.raises(ValueError, match="share an address"):
        Archive(valid_archive.headers, valid_archive.payloads.union(altered_df)).store(
            str(tmp_path)
        )


def test_captures_match_sql_reference(spark, sample_dir, tmp_path):
    urls = [
        None,
        "",
        "http://example.org/é",
        "http://example.org/\r\nWARC-Type: forged",
    ]
    bodies = [*EDGE_CASE_TEXTS, "\r\n\r\nWARC/1.1\r\n\r\n", "long " * 600_000] * 2
    pages = [(10 - i, urls[i % 4], html) for i, html in enumerate(bodies)]
    for data_dir in (sample_dir, write_corpus(tmp_path, pages=pages)):
        assert_same_rows(
            page_captures(spark, data_dir),
            run_duckdb_query(data_dir, PAGE_CAPTURES_SQL),
        )


def test_sizes_and_digests_match_payload_bytes(spark, tmp_path):
    bodies = [(html or "").encode() for html in EDGE_CASE_TEXTS * 2]
    data_dir = write_corpus(
        tmp_path,
        pages=[
            (page_id, "u", html) for page_id, html in enumerate(EDGE_CASE_TEXTS * 2)
        ],
    )
    digests = [
        base64.b32encode(hashlib.sha1(body).digest()).decode() for body in bodies
    ]
    actual = page_captures(spark, data_dir)
    expected = zip(range(len(bodies)), map(len, bodies), digests)
    assert_same_rows(
        actual.select("page_id", "payload_bytes", "payload_digest"), expected
    )


def test_handles_small_payloads_null_and_duplicate_keys_and_column_collisions(spark):
    rows = [(1, "ab"), (2, "ab"), (None, "abc"), (4, "abc"), (4, "abc"), (5, "abc")]
    pages = frame(
        spark,
        [(key, "u", html, "clash") for key, html in rows],
        "page_id int, url string, html string, address string",
    )
    captures = list_captures(archive_pages(pages, min_revisit_bytes=3).records())
    expected = [
        ("1", "response", None),
        ("2", "response", None),
        ("4", "response", None),
        (None, "revisit", "4"),
        ("5", "revisit", "4"),
    ]
    assert_same_rows(captures.select("page_id", "record_type", "refers_to"), expected)
