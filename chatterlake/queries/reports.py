"""Reports for the offline dashboard."""

from pyspark.sql import DataFrame, SparkSession

from chatterlake.jobs import snapshot
from chatterlake.plans import board, reports
from chatterlake.queries.inputs import Inputs
from chatterlake.sources.scratch import materialize


def export_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the six reports as one JSON document; return its fields as read back from the file."""
    inputs = Inputs(spark, data_dir)
    tables = {
        **inputs.star("bits", "is_sub", "sentiment_score"),
        "fact_event": inputs.events("channel_key", "event_type", "raid_viewers"),
        "fact_viewer": inputs.viewers(),
    }
    snapshot.export_snapshot(tables, inputs.folder("snapshot.json"))
    return snapshot.read_snapshot(spark, inputs.folder("snapshot.json"))


def kpi_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total messages, users, channels, days, raids and cheered bits."""
    return reports.kpi_totals(Inputs(spark, data_dir).star("bits"))


def channel_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute message count, distinct chatters, subscriber share and mean sentiment per channel."""
    columns = ("channel_key", "user_key", "is_sub", "sentiment_score")
    return reports.channel_summary(
        *Inputs(spark, data_dir).messages_and_channels(*columns)
    )


def daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute message count and mean sentiment per day and channel."""
    columns = ("channel_key", "date_key", "sentiment_score")
    return reports.daily_trend(*Inputs(spark, data_dir).messages_and_channels(*columns))


def daily_trend_to_now(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extend the daily trend with live metrics for the seconds not yet processed by the batch layer."""
    inputs = Inputs(spark, data_dir)
    daily_totals = reports.daily_channel_totals(
        *inputs.messages_and_channels(
            "ts", "channel_key", "date_key", "sentiment_score"
        )
    )
    return board.extend_daily_trend(
        materialize(daily_totals), inputs.table("metrics_store")
    )


def daily_channel_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages for every combination of observed day and channel, including zero counts."""
    return reports.daily_channel_grid(
        *Inputs(spark, data_dir).messages_and_channels("channel_key", "date_key")
    )


def revenue_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, renewed and gifted subscriptions per channel."""
    inputs = Inputs(spark, data_dir)
    return reports.revenue_events(
        inputs.events("channel_key", "event_type"), inputs.channels()
    )


def raid_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all raids by incoming viewer count."""
    inputs = Inputs(spark, data_dir)
    return reports.raid_attribution(
        inputs.events("channel_key", "event_type", "raid_viewers"), inputs.channels()
    )


def peak_viewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each channel's peak viewer count and the game being streamed at that time."""
    return reports.peak_viewers(Inputs(spark, data_dir).viewers())


def viewer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of heartbeats and the range of viewer counts per channel."""
    return reports.viewer_profile(Inputs(spark, data_dir).table("viewers_raw"))


def engagement_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate messages, chatters, bits and sentiment for every combination of room, weekday and hour."""
    columns = ("ts", "channel_key", "user_key", "date_key", "bits", "sentiment_score")
    return reports.engagement_cube(Inputs(spark, data_dir).messages(*columns))
