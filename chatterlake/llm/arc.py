"""Read legacy ARC web archives, versions 1 and 2 (Burner and Kahle, 1996), and convert them to WARC.

An ARC record is a header line ending in a length, followed by that many bytes. Each file starts with a description
record that declares the format version, which determines the fields in every header line.
"""

import re
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatterlake.llm import warc
from chatterlake.llm.archive_files import digest, parse_archives, read_up_to, split_http
from chatterlake.llm.texts import BATCH_BYTES
from chatterlake.operators.joins import union_all
from chatterlake.sources.scratch import materialize, scratch_scope

FILE_GLOB = "*.{arc,arc.gz}"
UNKNOWN_DATE = "1970-01-01T00:00:00Z"

RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "record_no": pa.int64(),
        "offset": pa.int64(),
        "described_at": pa.int64(),
        "kind": pa.string(),
        "version": pa.int32(),
        **dict.fromkeys(
            ["url", "ip", "date", "media_type", "status", "checksum", "location"],
            pa.string(),
        ),
        "truncated": pa.bool_(),
        "http_headers": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)

_COMMON_FIELDS = r"(?P<url>\S.*?) (?P<ip>[0-9A-Fa-f.:]+|-) (?P<date>[0-9]{8,18}) (?P<media_type>.{0,255}?)"
_VERSION_2_FIELDS = (
    r" (?P<status>[0-9]+|-) (?P<checksum>\S+) (?P<location>\S+) (?:[0-9]+|-) \S+"
)
_LENGTH_FIELD = r" (?P<length>[0-9]{1,18})\r?\n"
_HEADER_PATTERNS = {
    1: re.compile(_COMMON_FIELDS + _LENGTH_FIELD),
    2: re.compile(_COMMON_FIELDS + _VERSION_2_FIELDS + _LENGTH_FIELD),
}
_MAX_LINE_BYTES = 1 << 22
_PASSTHROUGH_COLUMNS = (
    "archive",
    "record_no",
    "http_headers",
    "payload_bytes",
    "payload_digest",
    "payload",
)


def read_arc(
    archives: DataFrame, payloads: bool = True, without: DataFrame | None = None
) -> DataFrame:
    """Parse plain or gzipped ARC files, given as ``(path, content)``, into rows matching :data:`RECORD_SCHEMA`.

    ``kind`` is 'description', 'capture' or 'damaged' (unparseable bytes up to the next valid header line). A record
    shorter than its declared length is flagged as ``truncated``. ``offset`` is measured in decompressed bytes, and
    ``described_at`` is the offset of the most recent description record. Fields set to '-' become null. Records
    listed in ``without`` by ``archive`` and ``record_no`` are excluded.
    """
    schema = (
        RECORD_SCHEMA
        if payloads
        else RECORD_SCHEMA.remove(RECORD_SCHEMA.get_field_index("payload"))
    )
    return parse_archives(archives, _parse, schema, without)


def to_warc_records(records: DataFrame) -> DataFrame:
    """Map each ARC record to its WARC equivalent.

    Descriptions become 'warcinfo', captures with HTTP headers 'response', other captures 'resource', and damaged
    bytes 'metadata'. Record ids are derived from path and offset, so they are stable across runs. Dates are UTC;
    short dates are zero-padded, and missing or invalid dates become :data:`UNKNOWN_DATE`.
    """
    date = "regexp_replace(rpad(date, 14, '0'), '(....)(..)(..)(..)(..)(..)', '$1-$2-$3T$4:$5:$6Z')"
    is_http = "length(http_headers) > 0"
    return records.selectExpr(
        f"{_record_id('offset')} AS record_id",
        f"""CASE WHEN kind = 'description' THEN 'warcinfo' WHEN kind = 'damaged' THEN 'metadata'
            WHEN {is_http} THEN 'response' ELSE 'resource' END AS record_type""",
        f"IF(try_cast({date} AS timestamp) IS NULL, '{UNKNOWN_DATE}', {date}) AS date",
        "IF(kind = 'capture', url, NULL) AS target_uri",
        "IF(kind = 'capture', nullif(ip, '0.0.0.0'), NULL) AS ip_address",
        f"IF(described_at < offset, {_record_id('described_at')}, NULL) AS warcinfo_id",
        "IF(truncated, 'unspecified', NULL) AS truncated",
        f"IF({is_http}, '{warc.HTTP_RESPONSE}', coalesce(nullif(media_type, 'no-type'), 'application/octet-stream'))"
        " AS content_type",
        *(name for name in _PASSTHROUGH_COLUMNS if name in records.columns),
    )


def convert_to_warc(
    archives: DataFrame,
    output_dir: str,
    precedence: Column | None = None,
    min_bytes: int = 0,
) -> None:
    """Convert ARC files to gzipped WARC files in a new ``output_dir``, deduplicating payloads.

    Paths must be unique. Files are parsed twice. The first pass reads record metadata without payloads, which is
    enough to identify revisit records and write them to separate files. The second pass streams all other records
    to the output, so payloads are never shuffled. See :func:`warc.find_revisits` for ``precedence`` and
    ``min_bytes``.
    """
    with scratch_scope():
        metadata = to_warc_records(
            materialize(read_arc(archives, payloads=False))
        ).withColumn("payload", F.expr("binary(NULL)"))
        with_revisits = warc.convert_to_revisits(
            metadata, warc.find_revisits(metadata, precedence, min_bytes)
        )
        revisits = materialize(with_revisits.filter("refers_to IS NOT NULL"))
        warc.write_warc(
            union_all(
                [to_warc_records(read_arc(archives, without=revisits)), revisits]
            ),
            output_dir,
        )


def _record_id(offset_col: str) -> str:
    """Build a SQL expression for a name-based (version 3) UUID from the archive path and offset."""
    name = f"concat_ws('#', archive, {offset_col})"
    return f"regexp_replace(md5({name}), '(.{{8}})(....).(...).(...)(.+)', '<urn:uuid:$1-$2-3$3-8$4-$5>')"


def _parse(stream: BinaryIO) -> Iterator[dict]:
    context = {"version": 1, "described_at": None}
    corrupt_bytes = bytearray()
    while True:
        offset = stream.tell()
        line = stream.readline(_MAX_LINE_BYTES)
        text = line.decode(errors="replace")
        is_description = text.startswith("filedesc:")
        # The version 1 pattern extracts the length from any header, which is enough to read the actual version.
        header = _HEADER_PATTERNS[
            1 if is_description else context["version"]
        ].fullmatch(text)
        if corrupt_bytes and (header or not line or len(corrupt_bytes) > BATCH_BYTES):
            yield {
                **context,
                **_build_content_fields(b"", bytes(corrupt_bytes)),
                "kind": "damaged",
                "offset": offset - len(corrupt_bytes),
            }
            corrupt_bytes.clear()
        if not line:
            return
        if not header:
            corrupt_bytes += line if corrupt_bytes or line.strip() else b""
            continue

        block = read_up_to(stream, int(header["length"]))
        if is_description:
            context = {
                "version": 2 if block.startswith(b"2 ") else 1,
                "described_at": offset,
            }
            header = _HEADER_PATTERNS[context["version"]].fullmatch(text) or header
        yield {
            **context,
            **{
                name: value
                for name, value in header.groupdict().items()
                if value not in ("-", "")
            },
            **_build_content_fields(
                *(split_http(block) if block.startswith(b"HTTP/") else (b"", block))
            ),
            "kind": "description" if is_description else "capture",
            "offset": offset,
            "truncated": len(block) < int(header["length"]),
        }


def _build_content_fields(http_headers: bytes, payload: bytes) -> dict:
    metadata = {
        "payload_bytes": len(payload),
        "payload_digest": digest(payload),
        "truncated": False,
    }
    return {"http_headers": http_headers, "payload": payload, **metadata}
