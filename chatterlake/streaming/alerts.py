"""Streaming jobs that evaluate each record against its channel's earlier records. Input must arrive in ``seq`` order.

A per-key stateful operator would send all of a hot channel's records to one task. To avoid that skew, each micro-batch
is scanned in parallel blocks, and only one state row per channel is carried over to the next micro-batch.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatterlake.functions.clock import HOUR, time_bucket
from chatterlake.functions.identity import pseudonymize
from chatterlake.functions.strict_json import json_uint
from chatterlake.operators.joins import null_safe_join
from chatterlake.operators.ranking import top_n_per_group
from chatterlake.operators.timeline import with_preceding_max
from chatterlake.plans.parsing import chat_records, decode_records
from chatterlake.sources.stored import collect_partition_names
from chatterlake.streaming.job import BatchLog, SnapshotTable, StreamJob, cached


class _ChannelProgress:
    """The high-water mark (maximum ``progress``) of each channel, persisted across restarts."""

    def __init__(self, spark: SparkSession, path: str, data_type: str):
        self._editions = SnapshotTable(
            spark, path, {"channel": "string", "progress": data_type}
        )

    def with_earlier(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Add an ``earlier`` column with the channel's high-water mark just before each record."""
        state_df = self._editions.before(batch_id).toDF("channel", "carried")
        df = with_preceding_max(batch_df, "channel", "seq", "progress", "earlier").join(
            state_df, "channel", "left"
        )
        return df.withColumn("earlier", F.expr("greatest(earlier, carried)"))

    def advance(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the high-water marks from a micro-batch and publish a new snapshot."""
        combined_df = self._editions.before(batch_id).unionByName(
            batch_df.select("channel", "progress")
        )
        self._editions.publish(
            combined_df.groupBy("channel").agg(F.expr("max(progress) AS progress")),
            batch_id,
        )


class LateRecords(StreamJob):
    """Write chat records more than ``allowed_lateness`` seconds behind their channel's max ``ts`` to a side table."""

    def __init__(self, spark: SparkSession, folder: str, allowed_lateness: int = 30):
        super().__init__(spark, folder)
        self._patience = allowed_lateness
        self._progress = _ChannelProgress(spark, f"{folder}/progress", "double")
        schema = {
            "seq": "bigint",
            "channel": "string",
            "ts": "double",
            "high_ts": "double",
        }
        self._late = BatchLog(spark, f"{folder}/late_records", schema)

    def prepare(self, records_df: DataFrame) -> DataFrame:
        return (
            chat_records(records_df)
            .filter("ts IS NOT NULL")
            .selectExpr("seq", "channel", "ts AS progress")
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            df = self._progress.with_earlier(batch_df, batch_id).selectExpr(
                "*", "progress AS ts", "earlier AS high_ts"
            )
            self._late.append(df.filter(f"high_ts - ts > {self._patience}"), batch_id)
            self._progress.advance(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self._late.read()


class RaidAlerts(StreamJob):
    """Emit one deduplicated alert per raid, with the raid size and the channel's last reported viewer count."""

    _RAID = ("channel", "ts", "user_key")

    def __init__(self, spark: SparkSession, folder: str, salt: str):
        super().__init__(spark, folder)
        self._salt = salt
        self._audience = _ChannelProgress(
            spark, f"{folder}/audience", "struct<seq: bigint, viewer_count: int>"
        )
        raid_schema = {
            "seq": "bigint",
            "channel": "string",
            "ts": "double",
            "user_key": "string",
            "hour_s": "bigint",
        }
        viewers_schema = {"incoming_viewers": "int", "current_viewers": "int"}
        self._alerts = BatchLog(
            spark, f"{folder}/alerts", {**raid_schema, **viewers_schema}, "hour_s"
        )

    def prepare(self, records_df: DataFrame) -> DataFrame:
        derived_columns = {
            "user_key": pseudonymize("user_id", self._salt),
            "hour_s": time_bucket("ts", HOUR),
            "incoming_viewers": json_uint("event_info", "viewerCount"),
            "progress": F.expr(
                "IF(kind = 'heartbeat', struct(seq, viewer_count), NULL)"
            ),
        }
        filtered_df = decode_records(records_df).filter(
            "kind = 'heartbeat' OR msg_type = 'raid'"
        )
        return filtered_df.withColumns(derived_columns).select(
            "seq", "kind", "channel", "ts", *derived_columns
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            if hours := collect_partition_names(
                batch_df.filter("kind = 'chat'"), "hour_s"
            ):
                raids_df = self._audience.with_earlier(batch_df, batch_id).filter(
                    "kind = 'chat'"
                )
                existing_df = self._alerts.read(hours, before=batch_id).select(
                    *self._RAID
                )
                new_df = null_safe_join(
                    top_n_per_group(raids_df, self._RAID, ["seq"], 1),
                    existing_df,
                    self._RAID,
                    "left_anti",
                )
                self._alerts.append(
                    new_df.selectExpr("*", "earlier.viewer_count AS current_viewers"),
                    batch_id,
                )
            self._audience.advance(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self._alerts.read().drop("user_key", "hour_s")
