import base64
import gzip
import hashlib
import random
import re
import uuid

import pytest

from chatterlake.llm import arc, warc
from chatterlake.llm.archive_files import read_archives
from tests.support import task_bytes, collect_tuples

# All archives here are synthetic, and some are deliberately corrupted.
HEADERS = b"HTTP/1.0 200 OK\r\nContent-Type: text/html\r\n\r\n"
PAGE = "<p>é</p>".encode()
ADVERSARIAL_PAYLOAD = (
    bytes(range(256))
    + b"\nhttp://example.org/fake 192.0.2.9 20010101000000 text/html 3\nabc\r\n\r\nWARC/1.1\r\n"
)


def make_arc_record(header_fields, block):
    return b"%s %d\n%s\n" % (header_fields, len(block), block)


ARC_V1_RECORDS = [
    make_arc_record(
        b"filedesc://one.arc 0.0.0.0 19970101000000 text/plain",
        b"1 0 Example\nURL IP-address ...\n",
    ),
    make_arc_record(
        b"http://example.org/a page 192.0.2.1 19970102030405 text/html", HEADERS + PAGE
    ),
    make_arc_record(
        b"http://example.org/tricky 192.0.2.1 199701020304 text/html; charset=x",
        HEADERS + ADVERSARIAL_PAYLOAD,
    ),
    make_arc_record(
        b"news:1@example.org 192.0.2.2 19979999999999 no-type",
        b"Subject: hello\n\nbody",
    ),
]
ARC_V2_RECORDS = [
    make_arc_record(
        b"filedesc://two.arc 0.0.0.0 19980101000000 text/plain 200 - - 0 two.arc",
        b"2 0 Example\nURL ...\n",
    ),
    make_arc_record(
        b"http://example.org/copy 192.0.2.3 19980102030405 text/html 302 abc /there 90 two.arc",
        HEADERS + PAGE,
    ),
    make_arc_record(
        b"http://example.org/empty - 19980102030406 text/html 200 - - 200 two.arc",
        HEADERS,
    ),
    make_arc_record(
        b"http://example.org/void - 19980102030407 text/html 200 - - 300 two.arc",
        HEADERS,
    ),
]


def create_archives_df(spark, *contents):
    rows = [(f"file-{i}", content, "mine") for i, content in enumerate(contents)]
    return spark.createDataFrame(rows, "path string, content binary, offset string")


def convert_and_read_warc(spark, output_dir, *contents, **options):
    arc.convert_to_warc(
        create_archives_df(spark, *contents), str(output_dir), **options
    )
    return warc.with_originals(
        warc.read_warc(read_archives(spark, str(output_dir), warc.FILE_GLOB))
    ).collect()


def sha1_base32(content):
    return base64.b32encode(hashlib.sha1(content).digest())


def test_read_arc_parses_version_specific_fields(spark):
    records = (
        arc.read_arc(
            create_archives_df(spark, b"".join(ARC_V1_RECORDS + ARC_V2_RECORDS))
        )
        .orderBy("offset")
        .collect()
    )
    assert [row.version for row in records] == [1] * 4 + [2] * 4
    assert [row.kind for row in records] == [
        "description",
        "capture",
        "capture",
        "capture",
    ] * 2
    assert (records[1].url, records[1].payload) == ("http://example.org/a page", PAGE)
    assert records[1].offset == len(ARC_V1_RECORDS[0])
    assert (records[2].media_type, records[2].payload) == (
        "text/html; charset=x",
        ADVERSARIAL_PAYLOAD,
    )
    assert (
        records[5].status,
        records[5].checksum,
        records[5].location,
        records[6].location,
    ) == ("302", "abc", "/there", None)
    assert records[4].media_type == "text/plain"


def test_conversion_preserves_records_and_deduplicates_payloads(
    spark, many_tasks, tmp_path
):
    records = convert_and_read_warc(
        spark,
        tmp_path / "warc",
        b"".join(ARC_V1_RECORDS),
        b"".join(map(gzip.compress, ARC_V2_RECORDS)),
    )
    records_by_name = {
        row.target_uri.rpartition("/")[2]: row for row in records if row.target_uri
    }
    assert {
        name: (row.record_type, row.date, row.payload)
        for name, row in records_by_name.items()
    } == {
        "a%20page": ("response", "1997-01-02T03:04:05Z", PAGE),
        "tricky": ("response", "1997-01-02T03:04:00Z", ADVERSARIAL_PAYLOAD),
        "news:1@example.org": ("resource", arc.UNKNOWN_DATE, b"Subject: hello\n\nbody"),
        "copy": ("revisit", "1998-01-02T03:04:05Z", b""),
        "empty": ("response", "1998-01-02T03:04:06Z", b""),
        "void": ("revisit", "1998-01-02T03:04:07Z", b""),
    }
    revisit = records_by_name["copy"]
    assert (revisit.original.payload, revisit.http_headers, revisit.payload_digest) == (
        PAGE,
        HEADERS,
        sha1_base32(PAGE).decode(),
    )
    assert (revisit.refers_to_uri, revisit.profile) == (
        "http://example.org/a%20page",
        warc.REVISIT_PROFILE,
    )
    assert {row.warcinfo_id for row in records_by_name.values()} == {
        row.record_id for row in records if not row.target_uri
    }
    assert len({row.record_id for row in records}) == 8
    assert all(
        row.intact and uuid.UUID(row.record_id.strip("<>")).version == 3
        for row in records
    )


def test_output_is_standard_gzip_with_valid_lengths_and_digests(spark, tmp_path):
    large_record = make_arc_record(
        b"http://example.org/huge 192.0.2.1 19970102030405 text/html",
        HEADERS + b"0123456789" * 2_000_000,
    )
    arc.convert_to_warc(
        create_archives_df(spark, b"".join([*ARC_V1_RECORDS, large_record])),
        str(tmp_path / "warc"),
    )
    remaining = b"".join(
        gzip.decompress(path.read_bytes()) for path in tmp_path.glob("warc/*.warc.gz")
    )
    record_count = 0
    while remaining:
        header, _, remaining = remaining.partition(b"\r\n\r\n")
        length = int(re.search(rb"Content-Length: (\d+)", header)[1])
        assert (
            header.startswith(b"WARC/1.1\r\n")
            and b"WARC-Block-Digest: sha1:" + sha1_base32(remaining[:length]) in header
        )
        assert remaining[length : length + 4] == b"\r\n\r\n"
        remaining = remaining[length + 4 :]
        record_count = record_count + 1
    assert record_count == 5


def test_deduplication_skips_small_payloads_and_keeps_one_response_for_duplicates(
    spark, tmp_path
):
    records = convert_and_read_warc(
        spark,
        tmp_path / "warc",
        b"".join(ARC_V2_RECORDS + ARC_V2_RECORDS[1:2] * 50),
        min_bytes=1,
    )
    assert sorted(row.record_type for row in records) == ["response"] * 3 + [
        "revisit"
    ] * 50 + ["warcinfo"]


def test_preserves_corrupt_data_and_reads_subsequent_records(spark, tmp_path):
    corrupt_member = b"\x1f\x8b\x08" + b"\xff" * 20
    uncompressed = (
        ARC_V1_RECORDS[0]
        + b"stray\nbytes\n"
        + ARC_V1_RECORDS[2]
        + ARC_V1_RECORDS[1][:-4]
    )
    compressed = (
        gzip.compress(ARC_V2_RECORDS[0])
        + corrupt_member
        + gzip.compress(ARC_V2_RECORDS[1])
    )
    records = convert_and_read_warc(
        spark, tmp_path / "warc", uncompressed, compressed, None, b""
    )
    assert {
        (row.record_type, row.truncated, row.payload)
        for row in records
        if row.record_type != "warcinfo"
    } == {
        ("metadata", None, b"stray\nbytes\n"),
        ("response", None, ADVERSARIAL_PAYLOAD),
        ("response", "unspecified", PAGE[:-3]),
        ("metadata", None, corrupt_member + b"\n"),
        ("response", None, PAGE),
    }


def test_read_warc_flags_digest_and_length_mismatches(spark):
    header = (
        b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Block-Digest: sha1:%s\r\nContent-Length: 2\r\n\r\n"
        % sha1_base32(b"ok")
    )
    content = (
        header
        + b"ok\r\n\r\n"
        + header
        + b"no\r\n\r\nnoise\nmore noise\n"
        + header
        + b"o"
    )
    records_df = (
        warc.read_warc(create_archives_df(spark, content))
        .orderBy("offset")
        .select("record_type", "intact")
    )
    assert collect_tuples(records_df) == [
        ("resource", True),
        ("resource", False),
        (None, False),
        ("resource", False),
    ]


def test_empty_input_yields_no_records_and_existing_output_is_not_overwritten(
    spark, tmp_path
):
    assert convert_and_read_warc(spark, tmp_path / "warc") == []
    with pytest.raises(Exception, match="already exists"):
        convert_and_read_warc(spark, tmp_path / "warc")


def make_arc_file(payloads):
    header_template = b"http://example.org/%d 192.0.2.1 19970102030405 text/html"
    return ARC_V1_RECORDS[0] + b"".join(
        make_arc_record(header_template % i, HEADERS + payload)
        for i, payload in enumerate(payloads)
    )


def test_large_partition_is_split_into_multiple_files(spark, tmp_path):
    payloads = [random.Random(seed).randbytes(1_000_000) for seed in range(20)]
    records = convert_and_read_warc(spark, tmp_path / "warc", make_arc_file(payloads))
    assert (
        max(path.stat().st_size for path in tmp_path.glob("warc/*.warc.gz"))
        < 18_000_000
    )
    assert sorted(
        row.payload for row in records if row.target_uri and row.intact
    ) == sorted(payloads)


def test_payloads_are_not_shuffled_when_revisits_exceed_broadcast_threshold(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "4k")
    payloads = [random.Random(i // 3).randbytes(20_000) for i in range(600)]
    with task_bytes(spark, tmp_path) as byte_counts:
        arc.convert_to_warc(
            create_archives_df(session, make_arc_file(payloads)), f"{tmp_path}/warc"
        )
    assert byte_counts["shuffled"] < sum(map(len, payloads)) / 10
    records_df = warc.with_originals(
        warc.read_warc(read_archives(spark, f"{tmp_path}/warc", warc.FILE_GLOB))
    )
    rows = records_df.filter("record_type <> 'warcinfo'").collect()
    assert (
        sorted(row.record_type for row in rows)
        == ["response"] * 200 + ["revisit"] * 400
    )
    restored_payloads = {
        int(row.target_uri.rpartition("/")[2]): (row.original or row).payload
        for row in rows
    }
    assert restored_payloads == dict(enumerate(payloads))
