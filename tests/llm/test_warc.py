"""Tests for WARC archives: exact round trips, revisit records and third-party files. All pages are synthetic."""

import gzip
import hashlib
import re
from collections import Counter
from datetime import UTC, datetime

import pytest

from stockflow.llm.warc import read_archives, resolve_revisits, write_archives
from tests.llm.texts import with_conflicting_columns
from tests.support import make_df, collect_sorted

CAPTURED_AT = datetime(2025, 8, 1, 12, tzinfo=UTC)
RECORD_LIKE_PAYLOAD = (
    "x\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\ny\r\r\n\r\n\r\n" * 30
)
PAYLOADS = [None, "", "\r\n", "\r\n\r\n\r", "\ufeff😀\x00", "long " * 400_000]
PAYLOADS += ["é" * 500, "a" * 999, RECORD_LIKE_PAYLOAD] * 3 + ["hot " * 300] * 100
PAGES = [
    (page_id, f"http://a.test/{page_id}", html) for page_id, html in enumerate(PAYLOADS)
]
PAGES += [
    (None, None, "é" * 500),
    (-5, "http://a.test/x y\r\nWARC-Type: forged", "hot " * 300),
    PAGES[6],
    PAGES[-1],
]


def write_test_archive(spark, rows: list[tuple], base_dir) -> str:
    pages = with_conflicting_columns(
        make_df(spark, "page_id long, url string, html string", rows)
    )
    write_archives(pages.repartition(3), str(base_dir / "out"), CAPTURED_AT)
    return str(base_dir / "out")


def test_round_trip_restores_deduplicated_payloads(spark, tmp_path):
    records = read_archives(spark, write_test_archive(spark, PAGES, tmp_path))
    resolved = resolve_revisits(records, ["page_id", "payload"])

    expected = Counter()
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        duplicate_ids = [
            other_id
            for other_id, _, text in PAGES
            if text == html and other_id is not None
        ]
        original_id = max(duplicate_ids) if len(payload) >= 1000 else page_id
        expected[
            page_id,
            "response" if original_id == page_id else "revisit",
            original_id,
            payload,
        ] += 1
    actual = resolved.selectExpr(
        "page_id", "record_type", "original.page_id AS original_id", "original.payload"
    )
    assert Counter(collect_sorted(actual)) == expected
    assert collect_sorted(
        records.filter("record_type = 'revisit'")
        .select("payload", "captured_at")
        .distinct()
    ) == [(b"", CAPTURED_AT)]


def test_output_conforms_to_warc_spec(spark, tmp_path):
    write_test_archive(
        spark,
        [(1, "http://a.test/1", "é" * 500), (2, "http://a.test/ 2", "é" * 500)],
        tmp_path,
    )
    content = b"".join(
        gzip.decompress(file.read_bytes()) for file in tmp_path.glob("out/*.warc.gz")
    )
    records = {}
    while content:
        header, _, content = content.partition(b"\r\n\r\n")
        version, *lines = header.decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        size = int(fields["Content-Length"])
        assert (version, content[:15], content[size : size + 4]) == (
            "WARC/1.1",
            b"HTTP/1.1 200 OK",
            b"\r\n\r\n",
        )
        records[fields["WARC-Type"]], content = fields, content[size + 4 :]

    response = records["response"]
    revisit = records["revisit"]
    assert re.fullmatch(
        r"<urn:uuid:\w{8}(-\w{4}){3}-\w{12}>", revisit["WARC-Record-ID"]
    )
    assert (
        revisit["WARC-Refers-To"]
        == response["WARC-Record-ID"]
        != revisit["WARC-Record-ID"]
    )
    assert (
        revisit["WARC-Refers-To-Target-URI"]
        == response["WARC-Target-URI"]
        == "http://a.test/%202"
    )
    assert (
        revisit["WARC-Payload-Digest"]
        == f"sha1:{hashlib.sha1(('é' * 500).encode()).hexdigest()}"
    )


def test_resolves_revisits_by_digest_in_per_record_gzip_archives(spark, tmp_path):
    def make_gzip_member(record_type: str, digest: str, block: bytes) -> bytes:
        header = f"WARC/1.0\r\nwarc-type: {record_type}\r\nWARC-Record-ID: <{record_type}>\r\nWARC-Payload-Digest: {digest}"
        return gzip.compress(
            f"{header}\r\nContent-Length: {len(block)}\r\n\r\n".encode()
            + block
            + b"\r\n\r\n"
        )

    members = [
        make_gzip_member("response", "a", b"\xff\xfe"),
        make_gzip_member("revisit", "a", b""),
        make_gzip_member("revisit", "b", b""),
    ]
    (tmp_path / "other.warc.gz").write_bytes(
        b"".join([make_gzip_member("warcinfo", "", b"tool: x"), *members])
    )
    resolved = resolve_revisits(read_archives(spark, str(tmp_path)), ["payload"])
    assert collect_sorted(resolved, "record_type", "original.payload") == [
        ("response", b"\xff\xfe"),
        ("revisit", None),
        ("revisit", b"\xff\xfe"),
        ("warcinfo", None),
    ]


def test_truncated_archive_raises(spark, tmp_path):
    # Deliberately truncated: the body is shorter than its Content-Length.
    (tmp_path / "cut.warc.gz").write_bytes(
        gzip.compress(b"WARC/1.1\r\nContent-Length: 99\r\n\r\nshort")
    )
    with pytest.raises(Exception, match="ends within a record"):
        read_archives(spark, str(tmp_path)).collect()


def test_empty_input_returns_no_records(spark, tmp_path):
    assert (
        resolve_revisits(
            read_archives(spark, write_test_archive(spark, [], tmp_path)), ["page_id"]
        ).count()
        == 0
    )
