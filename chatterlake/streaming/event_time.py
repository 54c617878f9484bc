"""Event-time streaming jobs. Late records are never dropped; they update the result."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatterlake.functions.clock import MINUTE, time_bucket
from chatterlake.functions.exact import mean_from_total, score_total
from chatterlake.functions.identity import pseudonymize
from chatterlake.operators import sessions, timeline
from chatterlake.operators.joins import union_all
from chatterlake.plans.parsing import chat_records
from chatterlake.plans.scoring import ChatScorer
from chatterlake.sources.scratch import materialize
from chatterlake.sources.stored import NULL_PARTITION, collect_partition_names
from chatterlake.streaming.job import DeltaLog, PartialAggregates, StreamJob, cached

SLOT_SECONDS = 900


class EventTimeMetrics(PartialAggregates):
    """Compute message count, sentiment and top emote per channel and event-time second. Replays are deterministic."""

    def __init__(self, spark: SparkSession, folder: str, scorer: ChatScorer):
        schema = {
            "channel": "string",
            "window_s": "bigint",
            "emote": "string",
            "uses": "bigint",
            "mood": "bigint",
        }
        super().__init__(spark, folder, schema)
        self._scorer = scorer

    def prepare(self, records: DataFrame) -> DataFrame:
        chat = chat_records(records).filter("ts IS NOT NULL")
        return chat.selectExpr("channel", "floor(ts) AS window_s", "text", "emotes")

    def condense(self, batch: DataFrame) -> DataFrame:
        return (
            self._scorer.score_in_detail(batch)
            # Add one row per record with an empty emote name, used for the message-level totals.
            .selectExpr(
                "*",
                "explode(array_prepend(array_remove(emote_names, ''), '')) AS emote",
            )
            .groupBy("channel", "window_s", "emote")
            .agg(
                F.expr("count(*) AS uses"), score_total("sentiment_score").alias("mood")
            )
            .withColumn("slot", time_bucket("window_s", SLOT_SECONDS))
        )

    def merge(self, partials: DataFrame) -> DataFrame:
        by_emote = partials.groupBy("slot", "channel", "window_s", "emote")
        return by_emote.agg(F.expr("sum(uses) AS uses"), F.expr("sum(mood) AS mood"))

    def result(self) -> DataFrame:
        return (
            self.parts.current()
            .groupBy("channel", "window_s")
            .agg(
                F.expr("sum(uses) FILTER (WHERE emote = '') AS msg_count"),
                F.expr("sum(mood) FILTER (WHERE emote = '') AS mood"),
                F.expr("min_by(emote, struct(emote = '', -uses, emote)) AS top_emote"),
            )
            .withColumns(
                {
                    "sent_sum": F.expr("mood / 1e6"),
                    "avg_sentiment": mean_from_total("mood", "msg_count"),
                }
            )
            .select(
                "channel",
                "window_s",
                "msg_count",
                "sent_sum",
                "avg_sentiment",
                "top_emote",
            )
        )


class ChatPerHeartbeat(StreamJob):
    """Join the decoded chat and heartbeat streams to count chat records in the minute ending at each heartbeat.

    Each micro-batch joins new heartbeats with all chat, and new chat with earlier heartbeats. Stored records are
    pruned to the micro-batch's channels and the minutes around its timestamps.
    """

    _ROW = {
        "seq": "bigint",
        "channel": "string",
        "ts": "double",
        "viewer_count": "int",
        "messages": "bigint",
    }

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._records = DeltaLog(spark, f"{folder}/records", self._ROW, self._add_up)
        self._matches = DeltaLog(spark, f"{folder}/matches", self._ROW, self._add_up)

    def prepare(self, chat: DataFrame, heartbeats: DataFrame) -> DataFrame:
        df = union_all(
            [
                chat.select("channel", "ts"),
                heartbeats.select("seq", "channel", "ts", "viewer_count"),
            ]
        )
        return df.filter("ts IS NOT NULL").withColumns(
            {"slot": time_bucket("ts", SLOT_SECONDS), "messages": F.lit(1)}
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        with cached(self._add_up(batch)) as incoming:
            if slots := collect_partition_names(incoming, "slot"):
                matches = materialize(
                    self._new_matches(incoming, self._stored_near(incoming, batch_id))
                )
                self._matches.change(
                    matches, collect_partition_names(matches, "slot"), batch_id
                )
                self._records.change(incoming, slots, batch_id)

    def result(self) -> DataFrame:
        ratio_expr = "try_divide(100 * messages, viewer_count) AS messages_per_100"
        return self._matches.current().selectExpr(*self._ROW, ratio_expr)

    def _stored_near(self, incoming: DataFrame, batch_id: int) -> DataFrame:
        lookup_times = incoming.selectExpr(
            "channel", f"explode(array(ts - {MINUTE}, ts, ts + {MINUTE})) AS ts"
        )
        slot = time_bucket("ts", SLOT_SECONDS).alias("slot")
        bucket = sessions.cell_of(MINUTE)
        join_keys = materialize(lookup_times.select("channel", slot, bucket).distinct())
        stored = self._records.read(
            collect_partition_names(join_keys, "slot"), before=batch_id
        ).select("*", bucket)
        # Each slot has a fixed number of minutes. Filtering on them keeps the rest of the slot out of the join.
        minutes = [
            minute for (minute,) in join_keys.select("cell").distinct().collect()
        ]
        return (
            stored.filter(F.col("cell").isin(minutes))
            .join(join_keys, ["channel", "cell"], "left_semi")
            .drop("cell")
        )

    @staticmethod
    def _new_matches(incoming: DataFrame, stored: DataFrame) -> DataFrame:
        # Add a flag to the join key so that stored heartbeats match only incoming chat.
        keyed = union_all(
            [
                incoming.selectExpr(
                    "*",
                    "explode(IF(seq IS NULL, array(true, false), array(true))) AS for_fresh",
                ),
                stored.selectExpr("*", "seq IS NULL AS for_fresh"),
            ]
        ).selectExpr("* EXCEPT (for_fresh)", "struct(for_fresh, channel) AS lane")
        heartbeats = keyed.filter("seq IS NOT NULL").drop("messages")
        chat = keyed.filter("seq IS NULL")
        joined = timeline.sum_in_ranges(
            heartbeats,
            chat,
            "lane",
            "messages",
            f"ts - {MINUTE}",
            "ts",
            include_end=True,
        )
        return joined.filter("lane.for_fresh OR messages > 0")

    @staticmethod
    def _add_up(df: DataFrame) -> DataFrame:
        return df.groupBy("slot", "seq", "channel", "ts", "viewer_count").agg(
            F.expr("sum(messages) AS messages")
        )


class LiveSessions(StreamJob):
    """Maintain a table of chatter sessions. A late record can extend a session or merge two sessions.

    Each micro-batch looks up the sessions of its chatters, retracts those that change with a ``sign`` of -1, and
    appends their replacements. Sessions are partitioned by the time slot in which they end. A new record can only
    affect sessions that end no more than ``gap`` seconds before it.
    """

    _KEY = ("channel", "user_key")
    _SESSION = {
        **dict.fromkeys(_KEY, "string"),
        "first_ts": "double",
        "last_ts": "double",
        "records": "bigint",
    }

    def __init__(self, spark: SparkSession, folder: str, salt: str, gap: int = 300):
        super().__init__(spark, folder)
        self._salt = salt
        self._gap = gap
        self._sessions = DeltaLog(
            spark,
            f"{folder}/sessions",
            {**self._SESSION, "sign": "bigint"},
            self._cancel_out,
        )

    def prepare(self, records: DataFrame) -> DataFrame:
        chat = chat_records(records).filter("ts IS NOT NULL AND user_id IS NOT NULL")
        keyed = chat.withColumn("user_key", pseudonymize("user_id", self._salt))
        return keyed.selectExpr(*self._KEY, "ts", "1 AS records")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        slot = time_bucket("last_ts", SLOT_SECONDS)
        spans = materialize(
            sessions.aggregate_time_buckets(
                batch, self._KEY, self._gap, ["records"]
            ).withColumn("slot", slot)
        )
        stored = self._sessions.read(
            self._reachable(collect_partition_names(spans, "slot")), before=batch_id
        )
        previous = self._cancel_out(stored.join(spans, list(self._KEY), "left_semi"))
        merged = sessions.merge_spans(
            union_all([previous, spans]), self._KEY, self._gap, ["records"]
        )
        deltas = union_all(
            [
                previous.withColumn("sign", F.lit(-1)),
                merged.withColumns({"slot": slot, "sign": F.lit(1)}),
            ]
        )
        changes = materialize(self._cancel_out(deltas))
        self._sessions.change(
            changes, collect_partition_names(changes, "slot"), batch_id
        )

    def result(self) -> DataFrame:
        return self._sessions.current().select(*self._SESSION)

    def _reachable(self, slots: set[str]) -> set[str]:
        """Return the slots whose sessions could merge with spans that end in ``slots`` and last at most one gap."""
        starts = [int(slot) for slot in slots - {NULL_PARTITION}]
        return (
            slots
            | self._sessions.slots_from(min(starts) - 2 * self._gap - SLOT_SECONDS)
            if starts
            else slots
        )

    def _cancel_out(self, df: DataFrame) -> DataFrame:
        return (
            df.groupBy("slot", *self._SESSION)
            .agg(F.expr("sum(sign) AS sign"))
            .filter("sign <> 0")
        )
