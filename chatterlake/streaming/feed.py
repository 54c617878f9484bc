"""Streaming record sources and helpers for replaying a captured feed through a job."""

from collections.abc import Iterator
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from chatterlake import schemas
from chatterlake.sources import files

PUBLISH_BIT_SHIFT = 45
_FILE_BIT_SHIFT = 27


def read_records(
    spark: SparkSession, folder: str, file_format: str = "parquet", **options
) -> DataFrame:
    """Read the records of both streams from the broker connector's output folder."""
    files.make_folder(spark, folder)
    reader = spark.readStream.schema(schemas.to_ddl(schemas.STREAM_RECORD)).options(
        **options
    )
    return reader.format(file_format).load(files.escape_glob(folder))


def with_arrival_metadata(messages: DataFrame) -> DataFrame:
    """Convert plain JSON messages in Spark's Kafka source format ``(topic, key, value, offset)`` to stream records.

    Each micro-batch is one delivery, whose arrival time is the time at which Spark plans it. A retried micro-batch
    keeps that timestamp. Offsets order the records within a key, as the live metrics require.
    """
    return messages.selectExpr(
        "offset AS seq",
        "topic AS stream_name",
        "coalesce(string(key), '0') AS partition_key",
        "unix_millis(current_timestamp()) AS batch_id",
        "current_timestamp() AS arrived_at",
        r"coalesce(replace(base64(binary(value)), '\r\n'), '') AS payload",
    )


def read_message_stream(
    spark: SparkSession, folder: str, stream_name: str
) -> DataFrame:
    """Read each message exactly once from a sink written by ``jobs.feeds.publish_keyed``.

    The offset packs the publish number, file number and row index into 18, 18 and 27 bits.
    """
    sink_path = f"{folder}/stream_name={stream_name}"
    files.make_folder(spark, sink_path)
    # Raise maxFileAge: by default Spark skips files that are a week older than the newest one.
    reader = spark.readStream.schema("key string, value string").options(
        recursiveFileLookup=True, maxFileAge="36500d"
    )
    publish_no, file_no = (
        rf"bigint(regexp_extract(_metadata.file_path, r'publish_no=([0-9]+)/part-([0-9]+)[^/]*\z', {group}))"
        for group in (1, 2)
    )
    offset = f"shiftleft({publish_no}, {PUBLISH_BIT_SHIFT}) + shiftleft({file_no}, {_FILE_BIT_SHIFT}) + _metadata.row_index AS offset"
    return reader.parquet(files.escape_glob(sink_path)).selectExpr(
        f"'{stream_name}' AS topic", "key", "value", offset
    )


def read_published_records(
    spark: SparkSession, folder: str, stream_name: str
) -> DataFrame:
    """Read published messages as stream records, using the read time as the arrival time."""
    return with_arrival_metadata(read_message_stream(spark, folder, stream_name))


def split_by_range(df: DataFrame, order_expr: str, parts: int) -> list[DataFrame]:
    """Split a DataFrame into similarly sized ranges of an integer expression. Rows with equal values stay together."""
    percentiles = ", ".join(f"{part / parts}D" for part in range(1, parts + 1))
    (upper_bounds,) = df.selectExpr(
        f"percentile_approx({order_expr}, array({percentiles}), 100)"
    ).first()
    predicates = [
        "false",
        *(
            f"{order_expr} <= {bound}"
            for bound in sorted(set((upper_bounds or [])[:-1]))
        ),
        "true",
    ]
    return [
        df.filter(f"NOT ({lower}) AND {upper}") for lower, upper in pairwise(predicates)
    ]


def replay(
    records: DataFrame, folder: str, instalments: int = 2
) -> Iterator[DataFrame]:
    """Write captured records to a feed folder in chunks, for a backfill or a test run.

    Yields the streaming DataFrame after each chunk, so that the caller can run a job until it has caught up.
    """
    stream = read_records(records.sparkSession, folder)
    for chunk in split_by_range(records, "seq", instalments):
        chunk.hint("rebalance", "seq").write.mode("append").parquet(folder)
        yield stream
