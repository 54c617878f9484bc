"""Batch versions of the live pipeline: consumer steps over captured records and dashboard queries over stored metrics."""

from pyspark.sql import DataFrame, SparkSession

from chatterlake.jobs import metrics_store
from chatterlake.plans import board, deliveries, parsing
from chatterlake.queries.inputs import Inputs


def decode_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each stream record's main fields and classify it as chat, heartbeat or rejected."""
    fields = (
        "ts",
        "channel",
        "room_id",
        "msg_type",
        "user_id",
        "text",
        "emotes",
        "viewer_count",
        "game",
    )
    return parsing.decode_records(Inputs(spark, data_dir).records()).select(
        "seq", "kind", *fields
    )


def batch_chat_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the chat count, sentiment and top emote per delivery batch and channel."""
    inputs = Inputs(spark, data_dir)
    chat = parsing.chat_records(inputs.records())
    return deliveries.chat_metrics(deliveries.aggregate_records(chat, inputs.scorer))


def batch_latest_viewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest heartbeat per delivery batch and channel."""
    return deliveries.latest_viewers(
        parsing.heartbeat_records(Inputs(spark, data_dir).records())
    )


def batch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the chat record count and channels for each delivery batch."""
    return deliveries.delivery_summary(
        parsing.decode_records(Inputs(spark, data_dir).records())
    )


def backfill_live_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the metrics store from captured records in one batch, averaging over all records in each second."""
    inputs = Inputs(spark, data_dir)
    store = metrics_store.open_store(spark, inputs.folder("store"))
    metrics_store.backfill_store(store, inputs.records(), inputs.scorer)
    return store.read().drop("slot")


def _load_metrics_and_latest_second(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, int]:
    metrics = Inputs(spark, data_dir).table("metrics_store")
    return metrics, board.latest_second(metrics)


def live_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard's KPI tiles as of the latest stored second, overall and per channel."""
    return board.live_board(*_load_metrics_and_latest_second(spark, data_dir))


def recent_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last five minutes of per-second chat metrics, oldest first."""
    return board.recent_metrics(
        *_load_metrics_and_latest_second(spark, data_dir)
    ).orderBy("window_s", "channel")


def channel_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages in the last 15 seconds, overall and per channel, for the dashboard's tab bar."""
    metrics, now = _load_metrics_and_latest_second(spark, data_dir)
    return (
        board.channel_activity(board.recent_metrics(metrics, now), now)
        .select("tab", "messages")
        .orderBy("tab")
    )


def feed_staleness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest second with chat activity and whether the feed is stale."""
    metrics, now = _load_metrics_and_latest_second(spark, data_dir)
    return board.feed_staleness(board.recent_metrics(metrics, now), now)


def viewer_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank live channels by their latest viewer count."""
    return board.viewer_ranking(
        board.current_viewers(*_load_metrics_and_latest_second(spark, data_dir))
    )


def emote_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top seven emotes of the last five minutes, overall and per channel."""
    return board.emote_leaderboard(
        board.recent_metrics(*_load_metrics_and_latest_second(spark, data_dir))
    )


def rate_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard's message count time series in 15-second buckets."""
    return board.rate_series(
        board.recent_metrics(*_load_metrics_and_latest_second(spark, data_dir))
    )


def sentiment_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard's mean sentiment time series in 15-second buckets."""
    return board.sentiment_series(
        board.recent_metrics(*_load_metrics_and_latest_second(spark, data_dir))
    )


def feed_stale_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all periods in which the dashboard would have marked a channel or the whole feed as stale."""
    return board.stale_periods(*_load_metrics_and_latest_second(spark, data_dir))


def expire_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete expired items from a copy of the metrics store; return the remaining items."""
    metrics, now = _load_metrics_and_latest_second(spark, data_dir)
    store = metrics_store.open_store(spark, Inputs(spark, data_dir).folder("store"))
    metrics_store.overwrite_store(store, metrics)
    metrics_store.expire_items(store, now)
    return store.read().drop("slot")
