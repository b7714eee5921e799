"""Tests for WARC I/O: lossless round trips, third-party files, and corrupt records."""

import base64
import gzip
import hashlib
import io
import random
from collections import Counter

import pytest
from pyspark.errors import PythonException

from tests.llm.support import table
from tests.support import assert_same_rows, collect_records, run_sql
from tillwatch.llm import jobs, warc
from tillwatch.llm.__main__ import main
from tillwatch.llm.warc_records import pack_record, read_records

PAGE_SCHEMA = "page_id long, url string, html string"


def read_payloads_or_errors(*members):
    return [
        record.problem or record.payload
        for record in read_records(io.BytesIO(b"".join(members)))
    ]


def make_gzip_member(block, length=None, headers=b""):
    length = str(len(block) if length is None else length).encode()
    return gzip.compress(
        b"WARC/1.0\r\n%scontent-length: %s\r\n\r\n%s\r\n\r\n" % (headers, length, block)
    )


def test_round_trip_preserves_pages_and_stores_duplicates_as_revisits(spark, tmp_path):
    duplicate_html, short_html = "é" * 50, "x" * 99
    cases = [
        (5, "http://a/5", duplicate_html, -2),
        (5, "http://a/5", duplicate_html, -2),
        (-2, "http://a/\r\nWARC-Type: forged", duplicate_html, None),
        (None, "http://a/none", duplicate_html, None),
        (6, None, short_html, None),
        (7, "", short_html, None),
        (8, "http://a/8", None, None),
        (9, "http://a/9", "", None),
        (
            10,
            "http://a/10",
            "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\x00\x1f\x8b",
            None,
        ),
        (11, "http://a/11", random.Random(1).randbytes(5_000_000).hex(), None),
    ]
    archive_dir = str(tmp_path / "web archives")
    manifest = warc.write_warc(
        table(spark, [case[:3] for case in cases], PAGE_SCHEMA), archive_dir
    )
    assert sum(row["records"] for row in manifest.collect()) == len(cases)

    expected = Counter()
    for page_id, _, html, original_id in cases:
        payload = (html or "").encode()
        record_type, stored_payload = (
            ("response", payload) if original_id is None else ("revisit", None)
        )
        digest = hashlib.sha256(payload).hexdigest()
        expected[
            page_id, record_type, original_id, stored_payload, len(payload), digest
        ] += 1
    columns = [
        "page_id",
        "record_type",
        "refers_to",
        "payload",
        "payload_bytes",
        "payload_digest",
    ]
    records = collect_records(warc.read_warc(spark, archive_dir))
    assert Counter(tuple(row[name] for name in columns) for row in records) == expected

    headers = {row["page_id"]: dict(row["headers"]) for row in records}
    assert headers[5]["warc-refers-to"] == headers[-2]["warc-record-id"]
    for row in records:
        with open(row["file"].removeprefix("file:"), "rb") as archive:
            archive.seek(row["offset"])
            assert gzip.open(archive).readline() == b"WARC/1.1\r\n"
    with pytest.raises(FileExistsError):
        warc.write_warc(table(spark, [], PAGE_SCHEMA), archive_dir)


def test_empty_input_produces_empty_archive(spark, tmp_path):
    warc.write_warc(table(spark, [], PAGE_SCHEMA), str(tmp_path))
    assert warc.read_warc(spark, str(tmp_path)).collect() == []


def test_reader_supports_base32_digests_and_folded_headers():
    digest = base64.b32encode(hashlib.sha1(b"body").digest())
    headers = (
        b"Content-Type:\r\n application/http\r\nWARC-Payload-Digest: sha1:%s\r\n"
        % digest
    )
    valid_block, corrupt_block = (
        b"HTTP/1.0 200 OK\r\n\r\n" + body for body in (b"body", b"bodY")
    )
    actual = read_payloads_or_errors(
        make_gzip_member(valid_block, headers=headers),
        make_gzip_member(corrupt_block, headers=headers),
    )
    assert actual == [b"body", "warc-payload-digest does not match"]


def test_reader_recovers_after_corrupt_records():
    valid_record = pack_record({}, b"good")
    # Deliberately corrupt records, keyed by a substring of the expected error.
    corrupt_records = {
        "does not end where": make_gzip_member(b"body", length=3),
        "not end where": make_gzip_member(b"body", length=10**15),
        "not a number": make_gzip_member(b"body", length="many"),
        "WARC version": gzip.compress(b"plain text"),
        "incorrect data check": valid_record[:-5]
        + bytes([valid_record[-5] ^ 1])
        + valid_record[-4:],
        "incorrect header check": b"junk",
        "block-digest": make_gzip_member(
            b"body", headers=b"WARC-Block-Digest: sha256:00\r\n"
        ),
    }
    for expected_error, record in corrupt_records.items():
        before, error, after = read_payloads_or_errors(
            valid_record, record, valid_record
        )
        assert before == after == b"good"
        assert expected_error in error
    assert read_payloads_or_errors(valid_record, valid_record[:-10]) == [
        b"good",
        "the file ends inside a record",
    ]


def test_corrupt_record_raises_in_strict_mode_and_is_reported_otherwise(
    spark, tmp_path
):
    (tmp_path / "cut.warc.gz").write_bytes(
        pack_record({}, b"good") + pack_record({}, b"cut short")[:-10]
    )
    with pytest.raises(PythonException, match="ends inside a record"):
        warc.read_warc(spark, str(tmp_path)).collect()
    result_df = warc.read_warc(spark, str(tmp_path), strict=False).orderBy("offset")
    assert result_df.select("payload", "problem").collect() == [
        (b"good", None),
        (None, "the file ends inside a record"),
    ]


def test_archive_cli_matches_reference_sql_with_duplicate_pages(
    spark, sample_dir, tmp_path
):
    pages = jobs.read_input(spark, sample_dir, "pages")
    duplicates = pages.filter("page_id % 3 = 0").withColumn(
        "page_id", -1 - pages["page_id"]
    )
    pages.union(duplicates).write.parquet(str(tmp_path / "pages.parquet"))
    main(["archive_pages", str(tmp_path), str(tmp_path / "out")])
    result_df = spark.read.parquet(str(tmp_path / "out" / "archive_pages"))
    assert_same_rows(result_df, run_sql(tmp_path, jobs.ARCHIVED_PAGES_SQL))
    assert list(tmp_path.glob("out/archives/*.warc.gz"))
