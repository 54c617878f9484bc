"""Aggregate stream records per delivery and upsert the results into the live metrics store's items.

A delivery is the set of records that reached the consumer together, under one ``batch_id``. Records are first
reduced to mergeable partial aggregates, so processing a delivery incrementally gives the same result.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatterlake.functions.exact import mean_from_total, score_total
from chatterlake.operators.joins import union_all
from chatterlake.plans.parsing import decode_records
from chatterlake.plans.scoring import ChatScorer
from chatterlake.schemas import Schema

VIEWER_PREFIX = "#viewers#"
RETENTION_SECONDS = 1800

ITEM_KEY_EXPR = (
    f"IF(kind = 'heartbeat', concat('{VIEWER_PREFIX}', channel), channel) AS channel"
)
"""SQL expression that maps an aggregate row to its item key in the metrics store."""

DELIVERY_AGGREGATE_SCHEMA: Schema = {
    "batch_id": "bigint",
    "window_s": "bigint",
    "channel": "string",
    "kind": "string",
    "emote": "string",
    "uses": "bigint",
    "mood": "bigint",
    "first_seen": "struct<seq: bigint, span_no: int>",
    "newest": "struct<ts: double, seq: bigint, viewers: int, game: string>",
}
"""Per delivery, channel and record kind: one row of record totals with a null ``emote``, plus one row per emote."""

_HEARTBEAT_STRUCT = "struct(coalesce(ts, 0) AS ts, seq, viewer_count AS viewers, coalesce(game, '') AS game)"
_CHAT_METRIC_COLUMNS = ("msg_count", "sent_sum", "avg_sentiment", "top_emote")


def aggregate_records(decoded: DataFrame, scorer: ChatScorer) -> DataFrame:
    """Score decoded records and reduce them to partial aggregates in one pass."""
    exploded = scorer.score_in_detail(decoded).selectExpr(
        "*",
        f"IF(kind = 'heartbeat', {_HEARTBEAT_STRUCT}, NULL) AS heartbeat",
        "posexplode(array_prepend(emote_names, NULL)) AS (span_no, emote)",
    )
    return exploded.groupBy("batch_id", "channel", "kind", "emote").agg(
        F.expr("count(*) AS uses"),
        score_total("sentiment_score").alias("mood"),
        F.expr("min(struct(seq, span_no)) AS first_seen"),
        F.expr("max(heartbeat) AS newest"),
    )


def aggregate_deliveries(records: DataFrame, scorer: ChatScorer) -> DataFrame:
    """Decode and aggregate raw records, setting ``window_s`` to the arrival second of each delivery's last record."""
    windows = records.groupBy("batch_id").agg(
        F.expr("unix_seconds(max(arrived_at)) AS window_s")
    )
    # Force a sort-merge join: Spark greatly underestimates the decoded side and would broadcast all aggregates.
    return aggregate_records(decode_records(records), scorer).join(
        windows.hint("merge"), "batch_id"
    )


def merge_aggregates(partial_aggregates: DataFrame) -> DataFrame:
    """Merge partial aggregates for the same delivery and window, dropping fully retracted rows."""
    totals = partial_aggregates.groupBy(
        "batch_id", "window_s", "channel", "kind", "emote"
    ).agg(
        F.expr("sum(uses) AS uses"),
        F.expr("sum(mood) AS mood"),
        F.expr("min(first_seen) AS first_seen"),
        F.expr("max(newest) AS newest"),
    )
    return totals.filter("uses <> 0")


def compute_delivery_deltas(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Compute the deltas to add to ``existing`` aggregates for ``incoming`` ones, which may share deliveries.

    A delivery is assigned to the one-second window of its last record. If that window advances, the delivery's
    existing aggregates are retracted from the old window and added to the new one.
    """
    combined = union_all([existing.withColumn("begun_s", F.col("window_s")), incoming])
    windows = combined.groupBy("batch_id").agg(
        F.expr("max(begun_s) AS begun_s"), F.expr("max(window_s) AS final_s")
    )
    # Join on window because Spark broadcasts the keys: elapsed time bounds the number of windows, but not deliveries.
    old_windows = (
        windows.filter("begun_s < final_s").selectExpr("begun_s AS window_s").distinct()
    )
    candidates = merge_aggregates(existing.join(old_windows, "window_s", "left_semi"))
    # Force sort-merge joins: Spark's size estimates would broadcast the aggregates, which are unbounded per delivery.
    windows = windows.hint("merge")
    moved = candidates.join(windows, "batch_id").filter("window_s < final_s")
    retractions = moved.withColumns({"uses": -F.col("uses"), "mood": -F.col("mood")})
    additions = union_all([moved, incoming.join(windows, "batch_id")]).withColumn(
        "window_s", F.col("final_s")
    )
    return union_all([retractions, additions]).select(*DELIVERY_AGGREGATE_SCHEMA)


def chat_metrics(aggregates: DataFrame) -> DataFrame:
    """Compute record count, sentiment and top emote per delivery and channel. Ties go to the emote seen first."""
    return _aggregate_chat_metrics(
        aggregates.filter("kind = 'chat'"), "batch_id", "channel"
    ).drop("newest")


def _aggregate_chat_metrics(aggregates: DataFrame, *keys: str) -> DataFrame:
    return (
        aggregates.selectExpr(
            "*",
            "IF(emote IS NULL, uses, 0) AS records",
            "IF(emote IS NULL, mood, 0) AS total",
        )
        .groupBy(*keys)
        .agg(
            F.expr("sum(records) AS msg_count"),
            F.expr("sum(total) / 1e6 AS sent_sum"),
            mean_from_total("sum(total)", "sum(records)").alias("avg_sentiment"),
            F.expr(
                "coalesce(min_by(emote, struct(emote IS NULL, -uses, first_seen)), '') AS top_emote"
            ),
            F.expr("max(newest) AS newest"),
        )
    )


def latest_viewers(heartbeats: DataFrame) -> DataFrame:
    """Return the latest heartbeat per delivery and channel, breaking timestamp ties by latest arrival."""
    latest = heartbeats.groupBy("batch_id", "channel").agg(
        F.expr(f"max({_HEARTBEAT_STRUCT}) AS newest")
    )
    return latest.select(
        "batch_id", "channel", "newest.seq", "newest.viewers", "newest.game"
    )


def delivery_summary(decoded: DataFrame) -> DataFrame:
    """Return each delivery's chat record count and its lists of channels with chat and with heartbeats."""
    by_channel = decoded.groupBy("batch_id", "kind", "channel").count()
    return by_channel.groupBy("batch_id").agg(
        F.expr("sum(IF(kind = 'chat', count, 0)) AS chat_records"),
        F.expr(
            "sort_array(collect_list(channel) FILTER (WHERE kind = 'chat')) AS chat_channels"
        ),
        F.expr(
            "sort_array(collect_list(channel) FILTER (WHERE kind = 'heartbeat')) AS viewer_channels"
        ),
    )


def apply_deliveries(items: DataFrame, aggregates: DataFrame) -> DataFrame:
    """Return the store's items after upserting windowed delivery aggregates in ``batch_id`` order.

    Chat increments the count and sentiment sum of the item for its channel and second, and overwrites the mean and
    top emote. A heartbeat replaces its entire item, which is keyed by ``VIEWER_PREFIX`` plus the channel name.
    """
    # Existing items have a null batch_id, so they sort before all updates.
    versions = union_all([items, _build_item_updates(aggregates)]).selectExpr(
        "*", "struct(batch_id, replaces) AS turn"
    )
    last_replacement = (
        "max(IF(replaces, turn, NULL)) OVER (PARTITION BY channel, window_s)"
    )
    sentiment_sum = F.when(F.expr("count(*) = 1"), F.max("sent_sum")).otherwise(
        score_total("sent_sum") / 1e6
    )
    return (
        versions.selectExpr("*", f"{last_replacement} AS replaced")
        .filter("replaced IS NULL OR turn >= replaced")
        .groupBy("channel", "window_s")
        .agg(
            F.expr("sum(msg_count) AS msg_count"),
            sentiment_sum.alias("sent_sum"),
            *(
                F.expr(f"max_by({name}, turn) AS {name}")
                for name in ("avg_sentiment", "top_emote")
            ),
            *(
                F.expr(f"min_by({name}, turn) AS {name}")
                for name in ("channel_name", "viewers", "game")
            ),
            F.expr("max_by(expire_at, turn) AS expire_at"),
        )
    )


def _build_item_updates(aggregates: DataFrame) -> DataFrame:
    """Build one update per delivery and item, with ``replaces`` flagging a full overwrite."""
    metrics = _aggregate_chat_metrics(
        aggregates.filter("kind <> 'rejected'"),
        "batch_id",
        "window_s",
        "channel",
        "kind",
    )
    return metrics.selectExpr("*", "kind = 'heartbeat' AS replaces").selectExpr(
        "batch_id",
        "replaces",
        ITEM_KEY_EXPR,
        "window_s",
        *(f"IF(replaces, NULL, {name}) AS {name}" for name in _CHAT_METRIC_COLUMNS),
        "IF(replaces, channel, NULL) AS channel_name",
        "newest.viewers",
        "newest.game",
        f"window_s + {RETENTION_SECONDS} AS expire_at",
    )


def recompute_avg_sentiment(items: DataFrame) -> DataFrame:
    """Recompute each item's mean sentiment over all its records. The stored mean covers only the last delivery."""
    return items.withColumn(
        "avg_sentiment", mean_from_total("bigint(rint(sent_sum * 1e6))", "msg_count")
    )
