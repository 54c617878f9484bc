"""SCD Type 2 histories for channel names and subscriptions, and repair of missing channel keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatterlake.operators.history import build_scd2_history


def channel_name_history(silver_chat: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of channel names. A point-in-time join avoids fan-out for renamed channels."""
    names = (
        silver_chat.filter("room_id > 0 AND ts IS NOT NULL AND channel <> ''")
        .groupBy(F.expr("room_id AS channel_key"), "ts")
        .agg(F.expr("min(channel) AS channel_name"))
    )
    return build_scd2_history(names, ["channel_key"], "channel_name").selectExpr(
        "*", "valid_to IS NULL AS is_current"
    )


def subscriber_history(silver_chat: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of subscription status per channel and user."""
    statuses = (
        silver_chat.filter(
            "room_id > 0 AND user_key IS NOT NULL AND ts IS NOT NULL AND is_sub IS NOT NULL"
        )
        .groupBy(F.expr("room_id AS channel_key"), "user_key", "ts")
        .agg(F.expr("bool_or(is_sub) AS is_sub"))
    )
    return build_scd2_history(statuses, ["channel_key", "user_key"], "is_sub")


def match_orphans(silver_chat: DataFrame, channels: DataFrame) -> DataFrame:
    """Return rows without a valid room id, adding a match ``outcome`` and, if repaired, a ``channel_key``.

    The outcome is 'repaired' if exactly one channel matches by name, 'unknown' if none do, and 'ambiguous' otherwise.
    """
    channel_lookup = (
        channels.filter("channel_name <> ''")
        .groupBy(F.expr("channel_name AS channel"))
        .agg(F.expr("count(*) AS rooms"), F.expr("min(channel_key) AS room"))
    )
    return (
        silver_chat.filter("room_id IS NULL OR room_id <= 0")
        .join(channel_lookup, "channel", "left")
        .selectExpr(
            *silver_chat.columns,
            "IF(rooms = 1, room, NULL) AS channel_key",
            "CASE WHEN rooms = 1 THEN 'repaired' WHEN rooms > 1 THEN 'ambiguous' ELSE 'unknown' END AS outcome",
        )
    )
