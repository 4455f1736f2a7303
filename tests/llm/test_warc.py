"""Round-trip tests for ARC to WARC conversion. The archives, corrupt records and addresses are synthetic."""

import base64
import gzip
import hashlib
import io
import random
import zlib

import pytest
from pyspark.sql.functions import substring_index

from tallywise.errors import DataCheckError
from tallywise.llm.arc import parse_arc
from tallywise.llm.queries import archive_report
from tallywise.llm.warc import convert_arc, parse_warc, read_warc
from tallywise.plans import skew
from tallywise.plans.staging import setting
from tests.llm.support import get_shuffle_write_bytes

HTTP_HEADER = b"HTTP/1.0 200 OK\r\nServer: test\r\n\r\n"
EDGE_CASE_PAYLOAD = (
    bytes(range(256))
    + b"\nhttp://example.org/ 192.0.2.1 20010101000000 text/html 5\n\r\n\r\nWARC/1.1\r\n"
)


def record(version, url, content, date="19961104142103", length=None):
    v2_fields = " 200 - - 77 old.arc" if version == 2 else ""
    return (
        f"{url} 192.0.2.7 {date} text/html{v2_fields} {length or len(content)}\n".encode()
        + content
        + b"\n"
    )


def opening(version):
    return record(
        version, "filedesc://old.arc", f"{version} 0 test\nfield names\n".encode()
    )


def parse_arc_bytes(data):
    return list(parse_arc("old.arc", io.BufferedReader(io.BytesIO(data))))


@pytest.mark.parametrize("version", [1, 2])
def test_parses_header_lines_and_declared_lengths(version):
    data = opening(version) + record(
        version,
        "http://example.org/a b",
        HTTP_HEADER + EDGE_CASE_PAYLOAD,
        "199611041421",
    )
    warcinfo, response, resource = parse_arc_bytes(
        data + record(version, "ftp://example.org/note", b"")
    )
    assert [row["record_type"] for row in (warcinfo, response, resource)] == [
        "warcinfo",
        "response",
        "resource",
    ]
    assert (response["version"], response["url"], response["date"]) == (
        version,
        "http://example.org/a b",
        "1996-11-04T14:21:00Z",
    )
    assert (
        response["payload"] == EDGE_CASE_PAYLOAD
        and base64.b32decode(response["payload_digest"])
        == hashlib.sha1(EDGE_CASE_PAYLOAD).digest()
    )
    assert (
        response["record_id"]
        == parse_arc_bytes(data)[1]["record_id"]
        != resource["record_id"]
    )


def test_reports_corrupt_records_and_continues_parsing():
    valid = record(1, "http://example.org/", HTTP_HEADER)
    corrupt = [
        b"junk\nmore\n",
        record(1, "http://x/", b"abcdef", length=3),
        record(1, "http://x/", b"", "19961399"),
    ]
    rows = parse_arc_bytes(valid.join(corrupt) + valid + valid[:-9])
    assert [row.get("record_type") for row in rows if "problem" not in row] == [
        "response"
    ] * 3
    errors = [row["problem"].split()[-1] for row in rows if "problem" in row]
    assert errors == ["line", "length", "line", "date", "length"]


@pytest.mark.parametrize("revisit_bytes", [0, 1])
def test_deduplicates_payloads(spark, tmp_path, revisit_bytes):
    source = tmp_path / "arc"
    target = tmp_path / "warc"
    source.mkdir()
    payloads = [EDGE_CASE_PAYLOAD] * 40 + [b"", b"", "é😀".encode(), b"x" * (17 << 20)]
    captures = [
        (f"http://example.org/{n}", HTTP_HEADER + payload, f"{1990 + n}0101")
        for n, payload in enumerate(payloads)
    ]
    (source / "one.arc").write_bytes(
        b"".join(
            [opening(1), *(record(1, *capture) for capture in captures[::2]), b"junk\n"]
        )
    )
    members = [opening(2), *(record(2, *capture) for capture in captures[1::2])]
    (source / "two.arc.gz").write_bytes(b"".join(map(gzip.compress, members)))
    errors_df = convert_arc(
        spark, str(source), str(target), revisit_bytes=revisit_bytes
    )
    assert [row.problem for row in errors_df.collect()] == ["unreadable header line"]

    rows = (
        read_warc(spark, str(target))
        .filter("record_type != 'warcinfo'")
        .orderBy("date")
        .collect()
    )
    assert [row.url for row in rows] == [url for url, _, _ in captures]
    for row, payload in zip(rows, payloads):
        original = (
            rows[payloads.index(payload)] if len(payload) >= revisit_bytes else row
        )
        expected = (
            ("response", None, payload)
            if original is row
            else ("revisit", original.record_id, b"")
        )
        assert (row.record_type, row.refers_to, row.payload) == expected
        assert (
            row.http_head == HTTP_HEADER
            and base64.b32decode(row.payload_digest) == hashlib.sha1(payload).digest()
        )
    report = archive_report(
        spark, str(target), substring_index("url", "/", -1).cast("long")
    ).orderBy("page_id")
    original_ids = [
        payloads.index(payload) if row.refers_to else None
        for row, payload in zip(rows, payloads)
    ]
    assert [(row.payload_bytes, row.refers_to) for row in report.collect()] == list(
        zip(map(len, payloads), original_ids)
    )
    file_contents = [path.read_bytes() for path in target.glob("*.warc.gz")]
    assert file_contents
    for data in file_contents:
        while data:
            decompressor = zlib.decompressobj(31)
            assert (
                len(list(parse_warc("", io.BytesIO(decompressor.decompress(data)))))
                <= 1
            )
            data = decompressor.unused_data


def test_does_not_shuffle_payloads_when_broadcast_is_disabled(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 0)
    (tmp_path / "arc").mkdir()
    payloads = [random.Random(n % 7).randbytes(200_000) for n in range(60)]
    captures = [
        record(1, f"http://example.org/{n}", HTTP_HEADER + payload, f"{1900 + n}0101")
        for n, payload in enumerate(payloads)
    ]
    for file_index in range(31):
        (tmp_path / "arc" / f"a {file_index}.arc").write_bytes(
            b"".join(captures[2 * file_index : 2 * file_index + 2])
            * (1 + file_index % 2)
        )
    shuffle_bytes_before = get_shuffle_write_bytes(spark)
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        assert convert_arc(spark, f"{tmp_path}/arc", f"{tmp_path}/warc").isEmpty()
    assert 0 < get_shuffle_write_bytes(spark) - shuffle_bytes_before < len(payloads[0])
    report = archive_report(
        spark, f"{tmp_path}/warc", substring_index("url", "/", -1).cast("long")
    ).collect()
    expected = [
        (n, None if n < 7 and not copy_index else n % 7)
        for n in range(60)
        for copy_index in range(1 + n // 2 % 2)
    ]
    assert sorted(((row.page_id, row.refers_to) for row in report), key=str) == sorted(
        expected, key=str
    )


def test_handles_empty_input_and_rejects_corrupt_warc_records(spark, tmp_path):
    (tmp_path / "arc").mkdir()
    assert convert_arc(spark, f"{tmp_path}/arc", f"{tmp_path}/warc").isEmpty()
    assert read_warc(spark, f"{tmp_path}/warc").isEmpty()
    header = (
        b"WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <a>\r\nWARC-Date: 2001\r\n"
    )
    for fields in (
        b"WARC-Block-Digest: sha1:A\r\nContent-Length: 1\r\n",
        b"Content-Length: 2\r\n",
        b"",
    ):
        with pytest.raises(DataCheckError):
            list(parse_warc("", io.BytesIO(header + fields + b"\r\nx\r\n\r\n")))
