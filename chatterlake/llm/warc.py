"""Read and write WARC 1.1 web archives (ISO 28500), deduplicating payloads with revisit records."""

import re
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatterlake.llm.archive_files import (
    digest,
    parse_archives,
    read_up_to,
    split_http,
    write_archives,
)
from chatterlake.llm.documents import join_lookup
from chatterlake.sources.scratch import materialize, materialize_from

FILE_GLOB = "*.{warc,warc.gz}"
HTTP_RESPONSE = "application/http;msgtype=response"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# Maps each record column to its WARC header field.
HEADER_FIELDS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "ip_address": "WARC-IP-Address",
    "warcinfo_id": "WARC-Warcinfo-ID",
    "profile": "WARC-Profile",
    "refers_to": "WARC-Refers-To",
    "refers_to_uri": "WARC-Refers-To-Target-URI",
    "refers_to_date": "WARC-Refers-To-Date",
    "truncated": "WARC-Truncated",
    "payload_digest": "WARC-Payload-Digest",
    "content_type": "Content-Type",
}

RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        **dict.fromkeys(HEADER_FIELDS, pa.string()),
        "intact": pa.bool_(),
        "http_headers": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload": pa.binary(),
    }
)

_SHA1_PREFIX = "sha1:"
_CONTROL = re.compile(r"[\x00-\x1f]")
_CONTROL_OR_SPACE = re.compile(r"[\x00-\x20]")


def find_revisits(
    records: DataFrame, precedence: Column | None = None, min_bytes: int = 0
) -> DataFrame:
    """Return the ``record_id`` of each duplicate response, with the ID, URI and date of its ``original``.

    Among non-truncated responses with identical payloads of at least ``min_bytes``, the original is the one with the
    highest ``precedence`` (by default, the earliest). Nulls rank last, and ties go to the greatest record ID.
    """
    rank = (
        -F.unix_seconds(F.try_to_timestamp("date"))
        if precedence is None
        else precedence
    )
    eligible_df = records.filter(
        f"record_type = 'response' AND truncated IS NULL AND payload_bytes >= {min_bytes}"
    )
    candidate = F.struct(rank.alias("rank"), "record_id", "target_uri", "date").alias(
        "claim"
    )

    def build_revisits() -> DataFrame:
        candidates_df = materialize(eligible_df.select("payload_digest", candidate))
        originals_df = candidates_df.groupBy("payload_digest").agg(
            F.expr("max(claim) AS original"), F.expr("count(*) AS size")
        )
        # Materialize the originals so that Spark can split partitions skewed by a hot payload digest in the join.
        duplicates_df = candidates_df.join(
            materialize(originals_df.filter("size > 1")), "payload_digest"
        )
        return duplicates_df.filter("claim.record_id <> original.record_id").select(
            "claim.record_id", "original"
        )

    return materialize_from(build_revisits)


def convert_to_revisits(records: DataFrame, revisits: DataFrame) -> DataFrame:
    """Convert records found by :func:`find_revisits` to revisits, keeping headers and digest but not the payload."""
    joined_df, revisit_col = join_lookup(records, F.col("record_id"), revisits)
    column_exprs = {
        "record_type": f"IF({revisit_col} IS NULL, record_type, 'revisit')",
        "payload": f"IF({revisit_col} IS NULL, payload, NULL)",
        "profile": f"IF({revisit_col} IS NULL, NULL, '{REVISIT_PROFILE}')",
        "refers_to": f"{revisit_col}.original.record_id",
        "refers_to_uri": f"{revisit_col}.original.target_uri",
        "refers_to_date": f"{revisit_col}.original.date",
    }
    return joined_df.withColumns(
        {name: F.expr(expr) for name, expr in column_exprs.items()}
    ).drop(revisit_col)


def write_warc(records: DataFrame, output_dir: str) -> None:
    """Write each partition as size-limited ``.warc.gz`` files in a new directory.

    A record's content block is ``http_headers`` followed by ``payload``, with nulls treated as empty. Its header holds
    the non-null :data:`HEADER_FIELDS`. Control characters are percent-encoded, as are spaces in URIs. Other columns
    are ignored.
    """
    header_cols = [name for name in HEADER_FIELDS if name in records.columns]
    block = F.expr(
        "concat(coalesce(http_headers, X''), coalesce(payload, X'')) AS block"
    )
    write_archives(
        records.select(*header_cols, block),
        lambda rows: map(_serialize, rows),
        output_dir,
        ".warc.gz",
    )


def read_warc(archives: DataFrame, include_payloads: bool = True) -> DataFrame:
    """Parse plain or gzipped WARC files, given as ``(path, content)``, into one :data:`RECORD_SCHEMA` row per record.

    A record is ``intact`` if it matches its declared length and SHA-1 digests. An unparseable section produces a row
    with only its location and ``intact`` set to false. The 'sha1:' prefix is stripped from ``payload_digest``.
    """
    return parse_archives(
        archives,
        _parse,
        (
            RECORD_SCHEMA
            if include_payloads
            else RECORD_SCHEMA.remove(RECORD_SCHEMA.get_field_index("payload"))
        ),
    )


def with_originals(records: DataFrame) -> DataFrame:
    """Add an ``original`` struct with the full row that each revisit refers to; null if missing or not a revisit."""
    responses_df = records.filter("record_type = 'response'").selectExpr(
        "record_id", "struct(*) AS row"
    )
    # Give each non-revisit record a unique join key that cannot match, to avoid skew from null keys.
    joined_df, lookup_col = join_lookup(
        records, F.expr("coalesce(refers_to, concat('not ', record_id))"), responses_df
    )
    return joined_df.withColumn("original", F.col(lookup_col)["row"]).drop(lookup_col)


def _serialize(record: dict) -> bytes:
    block = record.pop("block")
    lines = ["WARC/1.1"]
    for name, value in record.items():
        if value is not None:
            escape_pattern = _CONTROL_OR_SPACE if name.endswith("_uri") else _CONTROL
            prefix = (
                _SHA1_PREFIX if name == "payload_digest" and ":" not in value else ""
            )
            lines.append(
                f"{HEADER_FIELDS[name]}: {prefix}{escape_pattern.sub(lambda match: quote(match[0]), value)}"
            )
    lines += [
        f"WARC-Block-Digest: {_SHA1_PREFIX}{digest(block)}",
        f"Content-Length: {len(block)}",
    ]
    return b"\r\n\r\n".join(["\r\n".join(lines).encode(), block, b""])


def _parse(stream: BinaryIO) -> Iterator[dict]:
    in_sync = True
    while line := stream.readline():
        offset = stream.tell() - len(line)
        if line.startswith(b"WARC/"):
            in_sync = True
            yield {"offset": offset, **_read_record(stream)}
        elif in_sync and line.strip():
            in_sync = False
            yield {"offset": offset, "intact": False}


def _read_record(stream: BinaryIO) -> dict:
    header, name = {}, ""
    while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if line[0] in " \t" and name:
            header[name] += f" {line.strip()}"
        else:
            name, _, value = line.partition(":")
            header[name := name.lower()] = value.strip(" \t")
    record = {
        column: header.get(field.lower()) for column, field in HEADER_FIELDS.items()
    }

    declared_length = header.get("content-length", "")
    length = int(declared_length) if declared_length.isdecimal() else None
    block = read_up_to(stream, length or 0)
    is_http = header.get("content-type", "").startswith("application/http")
    http_headers, payload = split_http(block) if is_http else (b"", block)
    expected_digest = record["payload_digest"] or ""
    is_intact = (
        len(block) == length
        and _digest_matches(header.get("warc-block-digest", ""), block)
        and (
            record["record_type"] == "revisit"
            or _digest_matches(expected_digest, payload)
        )
    )
    content = {
        "http_headers": http_headers,
        "payload": payload,
        "payload_bytes": len(payload),
    }
    return {
        **record,
        **content,
        "payload_digest": expected_digest.removeprefix(_SHA1_PREFIX) or None,
        "intact": is_intact,
    }


def _digest_matches(expected_digest: str, content: bytes) -> bool:
    return not expected_digest.startswith(
        _SHA1_PREFIX
    ) or expected_digest == _SHA1_PREFIX + digest(content)
