"""Tests for lossless WARC round trips and corruption detection, using synthetic data."""

from __future__ import annotations

import gzip
import hashlib
import io
import random
from base64 import b32encode

import pytest
from pyspark.errors import PythonException

from revloom.llm import queries, sql, warc
from revloom.sources.storage import pin
from tests.comparison import assert_rows_equal
from tests.llm.corpora import write_data_folder, run_reference_sql, make_pages

FRAMING = "é\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n" * 5
ROWS = [
    (1, None, None),
    (2, "", ""),
    *[
        (page_id, "http://a/b c\r\nX: y", FRAMING)
        for page_id in (9, 3, 3, None, *range(20, 40))
    ],
    *[(page_id, "u", "x" * 99) for page_id in (4, 5)],
    *[(page_id, "u", "é" * 50) for page_id in (6, 7)],
    (8, "u", random.Random(0).randbytes(1_500_000).hex()),
]


def make_warc_record(
    block: bytes = b"hello", length: int = 5, digest_input: bytes = b"hello"
) -> bytes:
    """Build a gzipped record in the format other tools write: WARC 1.0 with a Base32 SHA-1 digest."""
    digest = b32encode(hashlib.sha1(digest_input).digest())
    header = b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Payload-Digest: sha1:" + digest
    return gzip.compress(
        header + b"\r\nContent-Length:\r\n %d\r\n\r\n%b\r\n\r\n" % (length, block)
    )


@pytest.mark.parametrize("session", ["spark", "crowded"])
def test_edge_case_pages_match_reference_sql(request, session, tmp_path):
    spark = request.getfixturevalue(session)
    pages = make_pages(spark, ROWS)
    result = queries.archived_pages(spark, write_data_folder(tmp_path, pages=pages))
    assert_rows_equal(result, run_reference_sql(sql.ARCHIVED_PAGES, pages=pages))


def test_sample_pages_match_reference_sql(spark, sample_data):
    expected = run_reference_sql(
        sql.ARCHIVED_PAGES, pages=queries.read_table(spark, sample_data, "pages")
    )
    assert_rows_equal(queries.archived_pages(spark, sample_data), expected)


def test_payloads_round_trip_and_orphan_files_are_ignored(spark, tmp_path):
    archive_dir = tmp_path / "with space"
    warc.write_archives(make_pages(spark, ROWS), str(archive_dir), archive_bytes=800)
    files = list(archive_dir.glob("*.warc.gz"))
    assert len(files) > 8 and gzip.decompress(files[0].read_bytes()).startswith(
        b"WARC/1.1\r\n"
    )
    (archive_dir / "lost-attempt.warc.gz").write_bytes(files[0].read_bytes())
    records = pin(warc.read_archives(warc.list_archives(spark, str(archive_dir))))
    assert records.filter("payload IS NULL").count() == 23
    urls = {row.url for row in records.collect()}
    assert urls == {"about:blank", "u", "http://a/b%20c%0D%0AX:%20y"}
    restored = warc.resolve_revisits(records).selectExpr("page_id", "string(payload)")
    assert_rows_equal(restored, [(page_id, html or "") for page_id, _, html in ROWS])


def test_empty_input_returns_no_records(spark, tmp_path):
    assert queries.archived_pages(
        spark, write_data_folder(tmp_path, pages=make_pages(spark, []))
    ).isEmpty()


@pytest.mark.parametrize("read_bytes", [1, 7, len(make_warc_record()), 2**16])
def test_reads_gzip_members_regardless_of_buffer_size(monkeypatch, read_bytes):
    monkeypatch.setattr(warc, "_READ_BYTES", read_bytes)
    result = [
        (r["offset"], r["payload"])
        for r in warc.read_records(io.BytesIO(make_warc_record() * 3))
    ]
    assert result == [(i * len(make_warc_record()), b"hello") for i in range(3)]


@pytest.mark.parametrize("read_bytes", [1, 7, 2**16])
@pytest.mark.parametrize(
    ("damaged", "problem"),
    [
        (make_warc_record(block=b"jello"), "digest does not match"),
        (make_warc_record(length=4), "content-length"),
        (make_warc_record(length=50), "content-length"),
        (gzip.compress(b"plain text"), "not a WARC record"),
        (make_warc_record()[:-9], "damaged or cut off"),
        (
            make_warc_record()[:20] + bytes(9) + make_warc_record()[29:],
            "damaged or cut off",
        ),
        (b"junk\x1f\x8b\x08\x00junk\x1f\x8b\x08\x1f", "damaged or cut off"),
    ],
    ids=range(7),
)
def test_reports_corrupt_record_without_losing_adjacent_records(
    monkeypatch, read_bytes, damaged, problem
):
    monkeypatch.setattr(warc, "_READ_BYTES", read_bytes)
    before, corrupt, after = warc.read_records(
        io.BytesIO(make_warc_record() + damaged + make_warc_record())
    )
    assert (
        problem in corrupt["problem"]
        and before["payload"] == after["payload"] == b"hello"
    )
    assert (corrupt["offset"], after["offset"]) == (
        len(make_warc_record()),
        len(make_warc_record() + damaged),
    )


def test_manifest_check_detects_truncation_at_record_boundary(spark, tmp_path):
    manifest = warc.write_archives(
        make_pages(spark, [(1, "u", "a"), (1, "u", "b")]), str(tmp_path)
    )
    (file,) = tmp_path.glob("*.warc.gz")
    _, second_record = warc.read_records(io.BytesIO(contents := file.read_bytes()))
    file.write_bytes(contents[: second_record["offset"]])
    result = warc.read_archives(manifest, strict=False).select("offset", "problem")
    assert_rows_equal(
        result, [(0, None), (second_record["offset"], "found 1 of 2 listed records")]
    )


def test_truncated_archive_fails_strict_read(spark, tmp_path):
    (tmp_path / "foreign.warc.gz").write_bytes(
        make_warc_record() + make_warc_record()[:30]
    )
    archives = warc.list_archives(spark, str(tmp_path))
    lenient_result = warc.read_archives(archives, strict=False).selectExpr(
        "payload", "isnull(problem)"
    )
    assert_rows_equal(lenient_result, [(b"hello", True), (None, False)])
    with pytest.raises(PythonException, match="cut off"):
        warc.read_archives(archives).collect()
