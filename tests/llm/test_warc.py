import base64
import gzip
import hashlib
import zlib
from collections import Counter
from datetime import UTC, datetime

import pytest

from tests.llm.corpora import records
from tests.support import create_df, collect_sorted_rows
from tillrank.llm.warc import read_archives, write_archives
from tillrank.llm.warc_records import format_record, parse_records

CAPTURES_SCHEMA = "page_id long, url string, payload binary"
# Synthetic page that mimics the boundary between two WARC records.
EDGE_CASE_PAYLOAD = "<p>é\0</p>\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n".encode()


def test_round_trip_preserves_captures_and_payloads(spark, tmp_path):
    rows = [
        (n, f"http://example.com/{n}", EDGE_CASE_PAYLOAD) for n in range(300, 2, -1)
    ]
    rows += [
        (1, "http://example.com/a b\r\nWARC-Type: revisit", None),
        (2, None, b""),
        (None, "http://example.com/", EDGE_CASE_PAYLOAD),
        (3, "http://example.com/3", EDGE_CASE_PAYLOAD),
        (4, "http://example.com/4", EDGE_CASE_PAYLOAD),
        (500, "http://example.com/long", bytes(range(256)) * 8000),
    ]
    path = str(tmp_path / "archives")
    write_archives(
        create_df(spark, rows, CAPTURES_SCHEMA).selectExpr(
            "*", "1 digest", "2 original"
        ),
        path,
    )

    def build_expected_row(page_id, _, payload):
        payload = payload or b""
        original_id = min(
            other_id
            for other_id, _, other_payload in rows
            if (other_payload or b"") == payload and other_id is not None
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        type_and_reference = (
            ("response", None) if page_id == original_id else ("revisit", original_id)
        )
        return page_id, len(payload), digest, *type_and_reference, payload

    actual = records(read_archives(spark, path))
    columns = (
        "page_id payload_bytes payload_digest record_type refers_to payload".split()
    )
    expected = Counter(build_expected_row(*row) for row in rows)
    assert Counter(tuple(map(row.get, columns)) for row in actual) == expected
    page_id_by_record_id = {row["record_id"]: row["page_id"] for row in actual}
    assert all(
        page_id_by_record_id.get(row["refers_to_record"]) == row["refers_to"]
        for row in actual
    )

    files = tmp_path.glob("*/[!.]*.warc.gz")
    archive_bytes = b"".join(gzip.decompress(file.read_bytes()) for file in files)
    assert archive_bytes.count(EDGE_CASE_PAYLOAD) == 2


def test_rewriting_archives_regenerates_headers(spark, tmp_path):
    rows = [
        (n, f"http://example.com/{n}", b"tiny" if n < 2 else b"larger")
        for n in range(4)
    ]
    original_path = str(tmp_path / "old")
    rewritten_path = str(tmp_path / "new")
    date = datetime(2020, 1, 2, tzinfo=UTC)
    write_archives(
        create_df(spark, rows, CAPTURES_SCHEMA),
        original_path,
        min_payload_bytes=5,
        date=date,
    )
    original_df = read_archives(spark, original_path)
    write_archives(original_df, rewritten_path)
    rewritten_df = read_archives(spark, rewritten_path, payloads=False)
    assert collect_sorted_rows(original_df, "page_id", "refers_to") == [
        (0, None),
        (1, None),
        (2, None),
        (3, 2),
    ]
    assert collect_sorted_rows(rewritten_df, "page_id", "refers_to") == [
        (0, None),
        (1, 0),
        (2, None),
        (3, 2),
    ]
    assert not set(collect_sorted_rows(original_df, "record_id")) & set(
        collect_sorted_rows(rewritten_df, "record_id")
    )


def test_record_is_single_gzip_member_in_standard_layout():
    decompressor = zlib.decompressobj(31)
    record = decompressor.decompress(
        format_record({"WARC-Type": "resource", "Unset": None}, b"", 1)
    )
    assert decompressor.eof and not decompressor.unused_data
    assert record == (
        b"WARC/1.1\r\nWARC-Type: resource\r\n"
        b"WARC-Block-Digest: sha1:3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ\r\n"
        b"Content-Length: 0\r\n\r\n\r\n\r\n"
    )


def test_large_record_ends_with_zero_byte():
    block = b"x" * (1 << 24)
    record = format_record({}, block, 1)
    assert record[-1] == 0
    assert [parsed_block for _, parsed_block in parse_records(record * 2)] == [
        block,
        block,
    ]


def test_corrupt_records_raise_value_error():
    record = gzip.decompress(format_record({}, b"content", 1))
    for corrupt_record in (
        record[:-6],
        record.replace(b"content", b"CONTENT"),
        b"junk\r\n" + record,
    ):
        with pytest.raises(ValueError):
            list(parse_records(corrupt_record))
