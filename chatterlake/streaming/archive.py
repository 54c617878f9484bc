"""Permanently archive stream records in files that the daily batch job can read."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatterlake import schemas
from chatterlake.functions.clock import HOUR, time_bucket
from chatterlake.operators.joins import union_all
from chatterlake.operators.ranking import number_rows
from chatterlake.plans.parsing import (
    CHAT_FIELDS,
    UNKNOWN_CHANNEL,
    decode_records,
    parse_lines,
)
from chatterlake.sources import files
from chatterlake.sources.drop_folder import CHAT_FILES, VIEWER_FILES, read_lines
from chatterlake.streaming.job import BatchLog, StreamJob, cached

_STAGED_FILE = re.compile(r"feed=(\w+)/hour_s=(-?\d+)/part-([^/]+)\.txt\Z")


class ArchiveRecords(StreamJob):
    """Write chat and heartbeat records to JSON Lines files, split by arrival hour.

    ``archive`` can be used directly as a drop folder. Rejected records are written to a separate dead-letter table.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.archive = f"{folder}/archive"
        schema = {"seq": "bigint", "payload": "string", "hour_s": "bigint"}
        self.rejected = BatchLog(spark, f"{folder}/rejected", schema, "hour_s")
        files.make_folder(spark, f"{self.archive}/data")

    def prepare(self, *streams: DataFrame) -> DataFrame:
        hour = time_bucket("unix_seconds(arrived_at)", HOUR).alias("hour_s")
        decoded_df = decode_records(
            union_all(streams).select(
                "seq", hour, "payload", F.col("payload").alias("kept")
            )
        )
        return decoded_df.selectExpr("seq", "hour_s", "kind", "kept AS payload")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        # Files are staged once per micro-batch and then moved. A retried micro-batch only moves the remaining files.
        staging_path = f"{self.folder}/staged"
        marker_path = f"{self.folder}/staged.number"
        if files.read_text(self.spark, marker_path) != str(batch_id):
            with cached(batch_df):
                self.rejected.append(batch_df.filter("kind = 'rejected'"), batch_id)
                lines_df = batch_df.filter("kind <> 'rejected'").selectExpr(
                    "IF(kind = 'chat', 'chat', 'viewers') AS feed",
                    "hour_s",
                    r"regexp_replace(string(unbase64(payload)), r'[\r\n]', ' ') AS line",
                )
                writer = lines_df.write.mode("overwrite").option(
                    "partitionOverwriteMode", "static"
                )
                writer.partitionBy("feed", "hour_s").text(
                    staging_path, compression="none"
                )
            files.write_text(self.spark, marker_path, str(batch_id))
        for path in files.glob(
            self.spark, f"{files.escape_glob(staging_path)}/feed=*/hour_s=*/part-*"
        ):
            files.rename(
                self.spark,
                path,
                f"{self.archive}/data/{'_'.join(_STAGED_FILE.search(path).groups())}.jsonl",
            )

    def result(self) -> DataFrame:
        """Count the stored records, and those that the batch loaders accept, per kind, hour and channel."""
        feeds = {
            "chat": (CHAT_FILES, CHAT_FIELDS),
            "heartbeat": (VIEWER_FILES, schemas.HEARTBEAT),
        }
        archived_dfs = (
            parse_lines(
                read_lines(self.spark, self.archive, file_set), fields
            ).selectExpr(
                f"'{kind}' AS kind",
                "bigint(split_part(file_path, '_', 2)) AS hour_s",
                f"coalesce(nullif(channel, ''), '{UNKNOWN_CHANNEL}') AS channel",
                "status = 'good' AS is_good",
                "ts",
            )
            for kind, (file_set, fields) in feeds.items()
        )
        rejected_df = self.rejected.read().selectExpr("'rejected' AS kind", "hour_s")
        return (
            union_all([*archived_dfs, rejected_df])
            .groupBy("kind", "hour_s", "channel")
            .agg(
                F.expr("count(*) AS records"),
                F.expr("count_if(is_good) AS good_lines"),
                F.expr("min(ts) FILTER (WHERE is_good) AS first_ts"),
                F.expr("max(ts) FILTER (WHERE is_good) AS last_ts"),
            )
        )


class ReceiveMessages(StreamJob):
    """Consume ``(topic, key, value, offset)`` messages and store every message received."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = {
            "topic": "string",
            "key": "string",
            "value": "string",
            "offset": "bigint",
            "turn": "bigint",
        }
        self._received = BatchLog(spark, f"{folder}/received", schema)

    def prepare(self, *streams: DataFrame) -> DataFrame:
        return union_all(streams)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self._received.append(
            batch_df.selectExpr("*", f"{batch_id}L AS turn"), batch_id
        )

    def result(self) -> DataFrame:
        """Return the messages with ``send_no``, a 1-based row number per topic and key, in the order received."""
        received_df = self._received.read()
        has_files = not self._received.is_new()
        return number_rows(
            received_df,
            ["topic", "key"],
            ["turn", "offset"],
            "send_no",
            is_log=has_files,
        ).drop("turn")
