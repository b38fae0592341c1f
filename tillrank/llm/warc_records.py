"""Serialize and parse WARC 1.1 records (ISO 28500), each compressed as a separate gzip member."""

import base64
import gzip
import hashlib
import io
import zlib
from collections.abc import Iterator, Mapping

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_BLANK_LINE = b"\r\n\r\n"
_GZIP_WBITS = 31


def digest(content: bytes) -> str:
    """Return the SHA-1 digest in uppercase base32, as used in WARC headers."""
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def build_http_header(payload_bytes: int) -> bytes:
    return (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % payload_bytes
    )


def extract_payload(block: bytes) -> bytes:
    """Return the body of an HTTP message."""
    return block.partition(_BLANK_LINE)[2]


def format_record(
    headers: Mapping[str, object], block: bytes, gzip_level: int
) -> bytes:
    """Serialize and gzip a record, omitting headers set to None. The last byte is always zero."""
    fields = {
        **headers,
        "WARC-Block-Digest": f"sha1:{digest(block)}",
        "Content-Length": len(block),
    }
    lines = [
        "WARC/1.1",
        *(f"{key}: {value}" for key, value in fields.items() if value is not None),
    ]
    record = _BLANK_LINE.join(["\r\n".join(lines).encode(), block, b""])
    member = zlib.compress(record, gzip_level, _GZIP_WBITS)
    # A gzip member ends with the high byte of its uncompressed size, which can be nonzero at 16 MiB
    # or more. In that case, append an empty member to supply the trailing zero.
    return (
        member + zlib.compress(b"", gzip_level, _GZIP_WBITS) if member[-1] else member
    )


def parse_records(archive: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield the headers (with lowercase names) and block of each record in a plain or gzipped file.

    Raises:
        ValueError: If a record is malformed, is truncated or does not match its block digest.
    """
    stream = io.BytesIO(archive)
    if archive.startswith(b"\x1f\x8b"):
        stream = io.BufferedReader(gzip.GzipFile(fileobj=stream))
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"expected a WARC record, found {line[:40]!r}")
        headers = {}
        while line := stream.readline().strip():
            name, _, value = line.decode(errors="replace").partition(":")
            headers[name.lower()] = value.strip()
        length = int(headers.get("content-length", -1))
        block = stream.read(length)
        header_digest = headers.get("warc-block-digest", "").removeprefix("sha1:")
        if (
            len(block) != length
            or len(header_digest) == 32
            and header_digest != digest(block)
        ):
            raise ValueError(f"the record {headers.get('warc-record-id')} is damaged")
        yield headers, block
