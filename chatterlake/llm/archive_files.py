"""Shared ARC and WARC utilities for gzip members, HTTP messages and payload digests.

All file I/O goes through Spark, so any supported storage works and failed tasks leave no partial output. Each task
holds one raw file in memory, which Spark limits to 2 GB, and decompresses it one member at a time. Output files are
therefore split by size, regardless of partition size.
"""

import base64
import hashlib
import io
import re
import zlib
from collections.abc import Callable, Iterable, Iterator
from itertools import chain, islice
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from chatterlake.llm.texts import BATCH_BYTES
from chatterlake.operators.joins import null_safe_join
from chatterlake.sources import files
from chatterlake.sources.scratch import materialize

TARGET_FILE_BYTES = 1 << 24
"""The writer rolls over to a new file after the first record that brings the current file to at least this size."""

_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WBITS = 31
_INFLATE_CHUNK_BYTES = 1 << 13
_BLANK_LINE = re.compile(rb"\r?\n\r?\n")


def read_archives(spark: SparkSession, input_dir: str, name_pattern: str) -> DataFrame:
    """Recursively read the ``path`` and ``content`` of files in a directory whose names match a glob pattern."""
    reader = spark.read.format("binaryFile").options(
        recursiveFileLookup=True, pathGlobFilter=name_pattern
    )
    return reader.load(files.escape_glob(input_dir)).select("path", "content")


def parse_archives(
    archives: DataFrame,
    parse: Callable[[BinaryIO], Iterable[dict]],
    schema: pa.Schema,
    without: DataFrame | None = None,
) -> DataFrame:
    """Extract records from each file with ``parse``, adding the path as ``archive`` and a zero-based ``record_no``.

    Null content yields no records. Records listed in ``without`` by these two columns are skipped while reading.
    """

    def parse_file(
        path: str, content: bytes, exclusion_bitmap: dict[int, int]
    ) -> Iterator[pa.RecordBatch]:
        stream = io.BufferedReader(_DecompressedStream(content))
        records = []
        last_flush_offset = 0
        for record_no, record in enumerate(parse(stream)):
            if exclusion_bitmap.get(record_no // 64, 0) >> record_no % 64 & 1:
                continue
            records.append(record | {"archive": path, "record_no": record_no})
            if stream.tell() - last_flush_offset > BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(records, schema)
                records, last_flush_offset = [], stream.tell()
        yield pa.RecordBatch.from_pylist(records, schema)

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content, exclusion_bitmap in zip(*batch.columns):
                yield from parse_file(
                    path.as_py(),
                    content.as_py() or b"",
                    dict(exclusion_bitmap.as_py() or ()),
                )

    return _with_exclusion_bitmap(
        archives.select("path", "content"), without
    ).mapInArrow(parse_partition, from_arrow_schema(schema))


def _with_exclusion_bitmap(
    archives: DataFrame, excluded: DataFrame | None
) -> DataFrame:
    """Add a bitmap of excluded records to each file. At one bit per record, Spark can usually avoid shuffling files."""
    if excluded is None:
        return archives.selectExpr("*", "CAST(NULL AS map<bigint, bigint>) AS unwanted")
    by_word = excluded.groupBy(
        F.expr("archive AS path"), F.expr("record_no div 64 AS word")
    )
    bitmap_words = by_word.agg(
        F.expr("bit_or(shiftleft(1L, int(record_no % 64))) AS bits")
    )
    bitmaps = bitmap_words.groupBy("path").agg(
        F.expr("map_from_entries(collect_list(struct(word, bits))) AS unwanted")
    )
    return null_safe_join(archives, materialize(bitmaps), ["path"], "left")


def write_archives(
    df: DataFrame,
    serialize: Callable[[Iterator[dict]], Iterable[bytes]],
    output_dir: str,
    suffix: str,
    level: int = 1,
) -> None:
    """Write each partition to a new directory as files of roughly :data:`TARGET_FILE_BYTES`.

    ``serialize`` is called once per file with an iterator of rows. Each record it yields becomes a gzip member.
    """

    def compress_file(pending_rows: Iterator[dict]) -> bytearray:
        members = bytearray()

        def iter_rows_until_full() -> Iterator[dict]:
            for row in pending_rows:
                yield row
                if len(members) >= TARGET_FILE_BYTES:
                    return

        for record in serialize(iter_rows_until_full()):
            members += _compress_gzip_member(record, level)
        return members

    def compress_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending_rows = (row for batch in batches for row in batch.to_pylist())
        while first := list(islice(pending_rows, 1)):
            if members := compress_file(chain(first, pending_rows)):
                del members[-1]
                yield pa.record_batch({"members": pa.array([members], pa.binary())})

    # Spark's text sink writes bytes unchanged but appends a line separator, which restores the zero byte removed above.
    contents = df.mapInArrow(compress_partition, "members binary").select(
        F.col("members").cast("string")
    )
    contents.write.option("maxRecordsPerFile", 1).text(
        output_dir, compression="none", lineSep="\0"
    )
    for path in files.glob(
        df.sparkSession, f"{files.escape_glob(output_dir)}/part-*.txt"
    ):
        files.rename(df.sparkSession, path, path.removesuffix(".txt") + suffix)


def read_up_to(stream: BinaryIO, length: int) -> bytes:
    """Read up to ``length`` bytes in chunks, so a corrupt length cannot cause an oversized allocation."""
    chunks = []
    while length and (chunk := stream.read(min(length, BATCH_BYTES))):
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks)


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """Split an HTTP message into its headers, including the terminating blank line, and its raw body."""
    separator = _BLANK_LINE.search(block)
    return (
        (block[: separator.end()], block[separator.end() :])
        if separator
        else (block, b"")
    )


def digest(content: bytes) -> str:
    """Return the SHA-1 digest in uppercase base32, the encoding used by web archives."""
    return base64.b32encode(
        hashlib.sha1(content, usedforsecurity=False).digest()
    ).decode()


def _compress_gzip_member(record: bytes, level: int) -> bytes:
    """Gzip a record so the output ends in a zero byte.

    That byte is the high byte of the uncompressed size, so records of 16 MiB or more end in a separate one-byte member.
    """
    parts = [record] if len(record) < 1 << 24 else [record[:-1], record[-1:]]
    return b"".join(zlib.compress(part, level, _GZIP_WBITS) for part in parts)


def _iter_gzip_members(content: bytes) -> Iterator[bytes]:
    """Yield each decompressed gzip member. Corrupt data is passed through as raw bytes, up to the next member."""
    start = 0
    while start < len(content):
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        chunks = []
        offset = start
        try:
            while not decompressor.eof and offset < len(content):
                chunks.append(
                    decompressor.decompress(
                        content[offset : offset + _INFLATE_CHUNK_BYTES]
                    )
                )
                offset = min(offset + _INFLATE_CHUNK_BYTES, len(content))
            end = offset - len(decompressor.unused_data)
        except zlib.error:
            end = (
                next_start
                if (next_start := content.find(_GZIP_MAGIC, start + 1)) > 0
                else len(content)
            )
            chunks = [content[start:end], b"\n"]
        yield b"".join(chunks)
        start = end


class _DecompressedStream(io.RawIOBase):
    """A readable stream over the uncompressed content of a plain or gzipped file."""

    def __init__(self, content: bytes):
        self._pieces = filter(
            None,
            (
                _iter_gzip_members(content)
                if content.startswith(_GZIP_MAGIC)
                else [content]
            ),
        )
        self._rest = memoryview(b"")
        self._position = 0

    def readable(self) -> bool:
        return True

    def tell(self) -> int:
        return self._position

    def readinto(self, buffer: memoryview) -> int:
        self._rest = self._rest or memoryview(next(self._pieces, b""))
        size = min(len(buffer), len(self._rest))
        buffer[:size], self._rest = self._rest[:size], self._rest[size:]
        self._position += size
        return size
