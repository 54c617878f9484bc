"""Silver layer: cleaned chat and heartbeats, with a date column added and user ids pseudonymized."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatterlake import schemas
from chatterlake.functions.clock import epoch_to_date
from chatterlake.functions.identity import pseudonymize

MESSAGE_KEY = ("ts", "user_id", "text", "msg_type")
"""Deduplication key. It excludes the channel, so duplicates across channels are also removed."""

SILVER_KEY = ("ts", "user_key", "text", "msg_type")

DEDUP_ORDER = ("channel", "room_id", "emotes", "is_sub", "is_mod", "bits", "event_info")
"""Tie-break columns for deduplication. The first row in ascending order, nulls last, is kept."""

IS_MESSAGE = "msg_type IN ('chat', 'cheer')"
"""Predicate that selects messages. Every other type is an event; rows with a null type are neither."""

HOT_KEY_THRESHOLD = 0.001
"""Minimum fraction of all rows at which a message key has too many duplicates for a single task."""


def dedup_messages(
    chat: DataFrame,
    preference: Sequence[str] = DEDUP_ORDER,
    key: Sequence[str] = MESSAGE_KEY,
) -> DataFrame:
    """Keep the first row per ``key``, ordered by ``preference``. Each task deduplicates locally before the shuffle."""
    if not preference:
        return chat.dropDuplicates(list(key))
    order_by = ", ".join(f"{name} NULLS LAST" for name in preference)
    row_number = (
        f"row_number() OVER (PARTITION BY {', '.join(key)} ORDER BY {order_by})"
    )
    return (
        chat.selectExpr("*", f"{row_number} AS _copy").filter("_copy = 1").drop("_copy")
    )


def dedup_in_time_order(
    chat: DataFrame, preference: Sequence[str] = DEDUP_ORDER
) -> DataFrame:
    """Deduplicate like :func:`dedup_messages`, range-partitioning by time for a date-partitioned write.

    A single range shuffle serves both purposes, but it moves every duplicate. Hot keys are therefore detected first
    and deduplicated separately. Which keys are detected does not affect the result.
    """
    key_hash = f"xxhash64({', '.join(MESSAGE_KEY)})"
    if hot_keys := _find_hot_keys(chat, key_hash):
        is_hot_key = (
            f"{key_hash} IN ({', '.join(f'{hot_key}L' for hot_key in hot_keys)})"
        )
        chat = chat.filter(f"NOT {is_hot_key}").unionByName(
            dedup_messages(chat.filter(is_hot_key), preference)
        )
    # Spark would shuffle again after range-partitioning on a double, so use two integers that duplicates also share.
    range_cols = {"_second": F.floor("ts"), "_message": F.hash(*MESSAGE_KEY)}
    partitioned = chat.withColumns(range_cols).repartitionByRange(*range_cols)
    return dedup_messages(partitioned, preference, [*range_cols, *MESSAGE_KEY]).drop(
        *range_cols
    )


def _find_hot_keys(chat: DataFrame, key_expr: str) -> list[int]:
    """Return duplicated keys that reach :data:`HOT_KEY_THRESHOLD`. A false positive would cost an extra scan."""
    top_k = round(1 / HOT_KEY_THRESHOLD)
    # With four counters per possible hot key, the sketch's error stays below half of a hot key's row count.
    total_rows, top_keys = chat.selectExpr(
        "count(*)", f"approx_top_k({key_expr}, {top_k}, {4 * top_k})"
    ).first()
    return [
        value
        for value, count in top_keys
        if count >= max(2, HOT_KEY_THRESHOLD * total_rows)
    ]


def anonymize(chat: DataFrame, salt: str) -> DataFrame:
    """Replace the user id and display name with a pseudonymous ``user_key``, and add the date column ``dt``."""
    derived_cols = {
        "user_key": pseudonymize("user_id", salt),
        "dt": epoch_to_date("ts"),
    }
    return chat.withColumns(derived_cols).drop("user_id", "display_name")


def silver_chat(
    chat: DataFrame,
    salt: str,
    columns: Sequence[str] = tuple(schemas.SILVER_CHAT),
    by_day: bool = False,
) -> DataFrame:
    """Drop rows with null text, deduplicate messages and pseudonymize users.

    Request only the ``columns`` you need. Tie-break columns after the last requested one cannot affect the result, so
    they are neither read nor shuffled. ``chat`` must be scored only if ``sentiment_score`` is requested.
    With ``by_day``, ``chat`` is scanned several times, and the result can be written by date without another shuffle.
    """
    required_cols = (
        {*columns, "emotes"} if "sentiment_score" in columns else set(columns)
    )
    num_order_cols = max(
        (pos for pos, name in enumerate(DEDUP_ORDER, start=1) if name in required_cols),
        default=0,
    )
    dedup_fn = dedup_in_time_order if by_day else dedup_messages
    deduped = dedup_fn(chat.filter("text IS NOT NULL"), DEDUP_ORDER[:num_order_cols])
    return anonymize(deduped, salt).selectExpr(*columns)


def appearances(chat: DataFrame, salt: str) -> DataFrame:
    """Return silver's ``(user_key, dt)`` pairs, skipping deduplication because duplicates share both values."""
    return anonymize(chat.filter("text IS NOT NULL"), salt).select("user_key", "dt")


def silver_viewers(heartbeats: DataFrame) -> DataFrame:
    """Drop heartbeats with a null viewer count and add ``dt``. Zero counts and duplicates are kept."""
    valid_heartbeats = heartbeats.filter("viewer_count IS NOT NULL").selectExpr(
        *schemas.HEARTBEAT
    )
    return valid_heartbeats.withColumn("dt", epoch_to_date("ts"))
