"""Convert legacy ARC archives to WARC 1.1 with payload deduplication, and read WARC files."""

import re
from collections.abc import Iterator
from typing import BinaryIO

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, struct

from tallywise.errors import DataCheckError
from tallywise.llm.arc import (
    digest,
    parse_arc,
    read_arc,
    record_id,
    split_http_response,
)
from tallywise.llm.archive_files import read_archives, rewrite_archives
from tallywise.plans.skew import lookup_join
from tallywise.plans.staging import materialise

RECORD_SCHEMA = """file string, record_id string, record_type string, url string, ip string, date string,
    content_type string, refers_to string, http_head binary, payload_bytes long, payload_digest string"""
# The profile that the WARC standard defines for a revisit of an identical payload.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
FILE_DESCRIPTION = b"software: tallywise\r\nformat: WARC File Format 1.1\r\ndescription: converted from ARC\r\n"
_MANDATORY_FIELDS = ("warc-record-id", "warc-type", "warc-date")
_UNSAFE_IN_URI = re.compile(r"[\x00-\x20\x7f]")


def convert_arc(
    spark: SparkSession,
    source: str,
    target: str,
    precedence: Column | None = None,
    revisit_bytes: int = 0,
) -> DataFrame:
    """Convert the ARC files under `source` to `.warc.gz` files in the new directory `target`; return parse errors.

    HTTP responses with identical payloads of at least `revisit_bytes` are deduplicated: the first stays a response
    and the rest become revisit records referring to it. Records are ordered by ascending `precedence`, an expression
    over the `read_arc` columns that defaults to the date, with nulls last and ties broken by record id. Duplicates
    are detected by digest alone and the results are sent to the tasks that read each file, so payloads are never
    shuffled at any input size. The result has the `file`, `position` and `problem` of each record that could not be
    converted. A directory with no archives produces no records.
    """
    rank = col("date") if precedence is None else precedence
    capture = struct(
        rank.isNull(), rank.alias("rank"), "record_id", "url", "date"
    ).alias("capture")
    is_dedup_candidate = (col("record_type") == "response") & (
        col("payload_bytes") >= revisit_bytes
    )
    parse_error = expr(
        "if(problem IS NULL, NULL, struct(file, position, problem)) AS fault"
    )
    metadata = materialise(
        read_arc(spark, source, payloads=False)
        .filter(is_dedup_candidate | col("problem").isNotNull())
        .select(parse_error, capture, "file", "position", "payload_digest")
    )
    responses = metadata.filter("fault IS NULL")
    originals = (
        responses.groupBy("payload_digest")
        .agg(F.min("capture").alias("first"), count("*").alias("copies"))
        .filter("copies > 1")
        .select("payload_digest", "first.record_id", "first.url", "first.date")
        .toDF("payload_digest", "refers_to", "first_url", "first_date")
    )
    locations = responses.select(
        "file", "position", "capture.record_id", "payload_digest"
    )
    revisits = lookup_join(locations, originals, ["payload_digest"]).filter(
        "record_id != refers_to"
    )
    rewrite_archives(
        source,
        revisits.drop("payload_digest", "record_id"),
        target,
        ".warc.gz",
        _render_file,
    )
    return metadata.filter("fault IS NOT NULL").select("fault.*")


def read_warc(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Read the WARC files under `path`, one row per record.

    Corrupt records fail the job: a missing mandatory field, an incorrect length or a SHA-1 block digest mismatch.
    A revisit record has an empty `payload`, the original's `payload_digest`, and the original's id in `refers_to`.
    """
    return read_archives(
        spark, path, parse_warc, RECORD_SCHEMA + ", payload binary" * payloads
    )


def parse_warc(file: str, stream: BinaryIO) -> Iterator[dict]:
    """Parse one decompressed WARC file into `read_warc` rows."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            raise DataCheckError(
                f"{file} has no record at byte {stream.tell() - len(line)}."
            )
        fields = {}
        while line := stream.readline().rstrip(b"\r\n"):
            name, _, value = line.decode(errors="replace").partition(":")
            fields[name.lower()] = value.strip(" \t")
        if not (
            fields.get("content-length", "").isdecimal()
            and all(name in fields for name in _MANDATORY_FIELDS)
        ):
            raise DataCheckError(
                f"The header before byte {stream.tell()} of {file} lacks a mandatory field."
            )
        block = stream.read(int(fields["content-length"]))
        block_digest = fields.get("warc-block-digest", "")
        if stream.read(4) != b"\r\n\r\n" or (
            block_digest.startswith("sha1:") and block_digest != f"sha1:{digest(block)}"
        ):
            raise DataCheckError(
                f"Record {fields.get('warc-record-id')} of {file} is damaged."
            )
        is_http = fields.get("content-type", "").startswith("application/http")
        http_head, payload = split_http_response(block) if is_http else (b"", block)
        declared_payload_digest = fields.get("warc-payload-digest", "").partition(":")[
            2
        ]
        yield {
            "file": file,
            "record_id": fields["warc-record-id"],
            "record_type": fields["warc-type"],
            "url": fields.get("warc-target-uri"),
            "ip": fields.get("warc-ip-address"),
            "date": fields["warc-date"],
            "content_type": fields.get("content-type"),
            "refers_to": fields.get("warc-refers-to"),
            "http_head": http_head,
            "payload": payload,
            "payload_bytes": len(payload),
            "payload_digest": (
                declared_payload_digest
                if fields["warc-type"] == "revisit"
                else digest(payload)
            ),
        }


def _iter_records_with_originals(
    archives: Iterator[tuple[str, BinaryIO, list[Row]]],
) -> Iterator[dict]:
    """Yield the valid ARC records, adding a reference to the original record for each duplicate."""
    for file, stream, revisits in archives:
        revisits_by_position = {
            revisit.position: revisit.asDict() for revisit in revisits
        }
        for row in parse_arc(file, stream):
            if "problem" not in row:
                yield row | revisits_by_position.get(
                    row["position"], {"refers_to": None}
                )


def _render_file(
    archives: Iterator[tuple[str, BinaryIO, list[Row]]],
) -> Iterator[bytes]:
    """Yield a `warcinfo` record describing the output file, followed by the converted records."""
    for index, row in enumerate(_iter_records_with_originals(archives)):
        if not index:
            fields = {
                "WARC-Type": "warcinfo",
                "WARC-Record-ID": record_id(row["record_id"]),
                "WARC-Date": row["date"],
            }
            yield _render_record(
                fields | {"Content-Type": "application/warc-fields"}, FILE_DESCRIPTION
            )
        yield _render_capture(row)


def _render_capture(row: dict) -> bytes:
    fields = {
        "WARC-Type": "revisit" if row["refers_to"] else row["record_type"],
        "WARC-Record-ID": row["record_id"],
        "WARC-Date": row["date"],
        "Content-Type": row["content_type"],
    }
    if row["record_type"] != "warcinfo":
        fields["WARC-Target-URI"] = _escape_uri(row["url"])
        fields["WARC-IP-Address"] = row["ip"]
        fields["WARC-Payload-Digest"] = f"sha1:{row['payload_digest']}"
    if not row["refers_to"]:
        return _render_record(fields, row["http_head"] + row["payload"])
    fields["WARC-Profile"] = IDENTICAL_PAYLOAD_PROFILE
    fields["WARC-Refers-To"] = row["refers_to"]
    fields["WARC-Refers-To-Target-URI"] = _escape_uri(row["first_url"])
    fields["WARC-Refers-To-Date"] = row["first_date"]
    fields["WARC-Truncated"] = "length"
    return _render_record(fields, row["http_head"])


def _render_record(fields: dict[str, str | None], block: bytes) -> bytes:
    fields = fields | {
        "WARC-Block-Digest": f"sha1:{digest(block)}",
        "Content-Length": len(block),
    }
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return b"".join((f"WARC/1.1\r\n{header}\r\n".encode(), block, b"\r\n\r\n"))


def _escape_uri(url: str) -> str:
    return _UNSAFE_IN_URI.sub(lambda match: f"%{ord(match[0]):02X}", url)
