"""Reader for legacy ARC web archives, versions 1 and 2 (Burner and Kahle 1996)."""

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime
from typing import BinaryIO

from pyspark.sql import DataFrame, SparkSession

from tallywise.llm.archive_files import read_archives

CAPTURE_SCHEMA = """file string, position long, problem string, version int, record_id string, record_type string,
    url string, ip string, date string, content_type string, http_head binary, payload_bytes long,
    payload_digest string"""

# Header line patterns by ARC version. Version 2 adds the result code, checksum, redirect, offset and file name.
# Old crawlers left spaces in URLs and content types, so the other fields anchor the match.
_HEADER_PREFIX = (
    rb"(?P<url>.+?) (?P<ip>\S+) (?P<date>\d{8}(?:\d\d){0,3}) (?P<content_type>.*?)"
)
HEADER_PATTERNS = {
    1: re.compile(_HEADER_PREFIX + rb" (?P<length>\d{1,10})\r?\n"),
    2: re.compile(
        _HEADER_PREFIX + rb" (?:\d+|-) \S+ \S+ (?:\d+|-) \S+ (?P<length>\d{1,10})\r?\n"
    ),
}
VERSION_BLOCK_PREFIX = b"filedesc://"
HTTP_RESPONSE_CONTENT_TYPE = "application/http;msgtype=response"
_MISSING_VALUE_MARKERS = ("", "-", "0", "0.0.0.0", "no-type")
_BLANK_LINE = re.compile(rb"\r?\n\r?\n")


def read_arc(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Read the ARC files under `path` into one row per record, mapped to WARC fields.

    - `record_id` is a deterministic UUID derived from the file and the record's offset, so it is stable across reruns.
    - `date` is the ARC date in ISO 8601 format. Missing minutes or seconds default to zero.
    - `record_type` is `warcinfo` for a version block, `response` for an HTTP response, otherwise `resource`.
    - `payload` is the content after `http_head`, and `payload_digest` is its Base32-encoded SHA-1.

    A malformed header line, a content length mismatch or a truncated file produces a row with `problem` set and a
    null record type. After a malformed line, parsing resumes at the next valid header.
    """
    return read_archives(
        spark, path, parse_arc, CAPTURE_SCHEMA + ", payload binary" * payloads
    )


def parse_arc(file: str, stream: BinaryIO) -> Iterator[dict]:
    """Yield the `read_arc` rows for one decompressed file. Each version block sets the format of later headers."""
    version, resyncing, position = 1, False, 0
    try:
        while line := stream.readline():
            position = stream.tell() - len(line)
            if line.startswith(VERSION_BLOCK_PREFIX):
                version = 2 if HEADER_PATTERNS[2].fullmatch(line) else 1
            if header := HEADER_PATTERNS[version].fullmatch(line):
                resyncing = False
                yield {
                    "file": file,
                    "position": position,
                    "version": version,
                } | _parse_record(file, position, header, stream)
            elif line.strip() and not resyncing:
                resyncing = True
                yield {
                    "file": file,
                    "position": position,
                    "problem": "unreadable header line",
                }
    except (EOFError, OSError, zlib.error) as error:
        yield {
            "file": file,
            "position": position,
            "problem": f"damaged compression: {error}",
        }


def digest(*parts: bytes) -> str:
    """Return the Base32-encoded SHA-1 of the concatenated parts, the digest format used by web archives."""
    return base64.b32encode(hashlib.sha1(b"".join(parts)).digest()).decode()


def record_id(name: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, name)}>"


def split_http_response(block: bytes) -> tuple[bytes, bytes]:
    """Split an HTTP response into its head (status line, headers and trailing blank line) and its body."""
    separator = _BLANK_LINE.search(block)
    body_start = separator.end() if separator else len(block)
    return block[:body_start], block[body_start:]


def _parse_record(file: str, position: int, header: re.Match, stream: BinaryIO) -> dict:
    block = stream.read(length := int(header["length"]))
    is_version_block = header["url"].startswith(VERSION_BLOCK_PREFIX)
    if len(block) < length or not (is_version_block or stream.peek(1)[:1] in b"\r\n"):
        return {"problem": "the content does not have the declared length"}
    url, ip, date, content_type, _ = (
        field.decode(errors="replace") for field in header.groups()
    )
    try:
        timestamp = datetime.fromisoformat(f"{date[:8]}T{date[8:]:0<6}")
    except ValueError:
        return {"problem": "impossible date"}
    is_http = block.startswith(b"HTTP/")
    http_head, payload = split_http_response(block) if is_http else (b"", block)
    if content_type in _MISSING_VALUE_MARKERS:
        content_type = "application/octet-stream"
    return {
        "record_id": record_id(f"{file}#{position}"),
        "record_type": (
            "warcinfo" if is_version_block else "response" if is_http else "resource"
        ),
        "url": url,
        "ip": None if ip in _MISSING_VALUE_MARKERS else ip,
        "date": f"{timestamp.isoformat()}Z",
        "content_type": HTTP_RESPONSE_CONTENT_TYPE if is_http else content_type,
        "http_head": http_head,
        "payload": payload,
        "payload_bytes": len(payload),
        "payload_digest": digest(payload),
    }
