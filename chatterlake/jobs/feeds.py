"""Export stored chat and heartbeats as ordered feeds for downstream consumers."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatterlake import schemas
from chatterlake.operators.ranking import (
    number_rows_by_file_order,
    number_rows,
    skew_safe_sort,
)
from chatterlake.plans.parsing import (
    CHAT_FIELDS,
    parse_valid_rows,
    to_keyed_records,
    record_key,
)
from chatterlake.session import run_concurrently
from chatterlake.sources import files
from chatterlake.sources.drop_folder import CHAT_FILES, VIEWER_FILES, read_lines
from chatterlake.sources.stored import store

STREAM_NAMES = ("chat", "viewers")
FEED_GAP_SECONDS = 12.0
FEED_SCHEMA = {"row_no": "bigint", **schemas.HEARTBEAT}


def read_drop_folder(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Read the valid chat and heartbeat rows from a drop folder, keyed by stream name."""
    return {
        "chat": parse_valid_rows(read_lines(spark, folder, CHAT_FILES), CHAT_FIELDS),
        "viewers": parse_valid_rows(
            read_lines(spark, folder, VIEWER_FILES), schemas.HEARTBEAT
        ),
    }


def publish_keyed(
    streams: Mapping[str, DataFrame], folder: str, publish_no: int | None = None
) -> int:
    """Append each stream to its own sink as ``(key, value)`` records, keyed by room and ordered by timestamp.

    Each batch is committed atomically to an immutable subfolder, and its number is returned. Sort order follows
    file names, so a hot key can span many files written in parallel. ``publish_no`` defaults to the last committed
    number plus one, so a rerun completes an interrupted batch. Repeating a committed ``publish_no`` is a no-op.
    """
    spark = next(iter(streams.values())).sparkSession
    last_committed = int(files.read_text(spark, f"{folder}/_last_publish") or 0)
    publish_no = last_committed + 1 if publish_no is None else publish_no
    if not 1 <= publish_no <= last_committed + 1:
        raise ValueError(
            f"the next publish to {folder} is number {last_committed + 1}, not {publish_no}"
        )

    def publish_stream(name: str) -> None:
        staging_path = f"{folder}/_draft_{name}"
        target_path = f"{folder}/stream_name={name}/publish_no={publish_no}"
        if not files.exists(spark, target_path):
            # Serialize after sorting, because the sort reads its input twice.
            sorted_df = skew_safe_sort(
                streams[name], [record_key(streams[name]), F.asc_nulls_last("ts")]
            )
            store(to_keyed_records(sorted_df), staging_path)
            files.make_folder(spark, target_path.rpartition("/")[0])
            files.rename(spark, staging_path, target_path)

    if publish_no > last_committed:
        run_concurrently(spark, [partial(publish_stream, name) for name in streams])
        files.write_text(spark, f"{folder}/_last_publish", str(publish_no))
    return publish_no


def read_published(spark: SparkSession, folder: str, publish_no: int) -> DataFrame:
    """Read one published batch from all sinks, adding ``send_no`` as the sequence number within each key."""
    schema = "key string, value string, stream_name string, publish_no int"
    batch_df = (
        spark.read.schema(schema)
        .parquet(files.escape_glob(folder))
        .filter(f"publish_no = {publish_no}")
    )
    return describe_records(
        number_rows_by_file_order(batch_df, ["key"], "send_no")
    ).drop("publish_no")


def describe_records(records_df: DataFrame) -> DataFrame:
    """Project numbered keyed records to descriptive columns and extract ``ts`` from the payload."""
    ts_expr = "double(get_json_object(value, '$.ts')) AS ts"
    return records_df.selectExpr(
        "stream_name",
        "key AS partition_key",
        "send_no",
        "publish_no",
        ts_expr,
        "value AS payload",
    )


def interleave_heartbeats(
    heartbeats_df: DataFrame,
    channels: Sequence[str] | DataFrame,
    start: float,
    gap: float = FEED_GAP_SECONDS,
) -> DataFrame:
    """Interleave the channels' heartbeats round-robin, oldest first, with new timestamps ``gap`` seconds apart.

    ``channels`` is either a list in round-robin order, or a DataFrame with a ``channel`` column, which is ordered
    by name. Channels with no rows left are skipped.
    """
    if isinstance(channels, DataFrame):
        order_df = channels.selectExpr("channel", "channel AS seat").distinct()
    else:
        order_df = heartbeats_df.sparkSession.createDataFrame(
            enumerate(dict.fromkeys(channels)), "seat int, channel string"
        )
    selected_df = heartbeats_df.select(*schemas.HEARTBEAT).join(order_df, "channel")
    oldest_first = [
        F.expr("coalesce(ts, 0)"),
        *map(F.asc_nulls_last, ("viewer_count", "game", "title", "started_at")),
    ]
    ranked_df = number_rows(selected_df, ["channel"], oldest_first, "turn")
    feed_df = number_rows(ranked_df, [], ["turn", "seat"], "row_no").withColumn(
        "row_no", F.expr("row_no - 1")
    )
    return feed_df.withColumn(
        "ts", F.expr(f"round({float(start)}D + {float(gap)}D * row_no, 3)")
    ).select(*FEED_SCHEMA)


def write_json_lines(df: DataFrame, folder: str, order_by: Sequence[str]) -> None:
    """Write sorted UTF-8 JSON Lines, keeping null fields. Sort order across files follows the file names."""
    skew_safe_sort(df, order_by).write.json(
        folder, mode="overwrite", ignoreNullFields=False
    )


def write_viewer_feed(
    heartbeats_df: DataFrame,
    channels: Sequence[str] | DataFrame,
    folder: str,
    start: float,
    gap: float = FEED_GAP_SECONDS,
) -> DataFrame:
    """Write the output of :func:`interleave_heartbeats` as JSON Lines and read it back. Raise if it is empty."""
    feed_df = interleave_heartbeats(heartbeats_df, channels, start, gap)
    if feed_df.isEmpty():
        raise ValueError("none of the listed channels has a heartbeat")
    write_json_lines(feed_df, folder, ["row_no"])
    return feed_df.sparkSession.read.schema(schemas.to_ddl(FEED_SCHEMA)).json(
        files.escape_glob(folder)
    )
