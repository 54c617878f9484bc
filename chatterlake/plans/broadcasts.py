"""Chat and viewership metrics for broadcasts, games, missed polls and raids.

Unless noted otherwise, ``chat`` and ``heartbeats`` are Silver tables.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatterlake.functions.clock import DAY, HOUR, MINUTE, epoch_to_date, time_bucket
from chatterlake.functions.exact import mean_score
from chatterlake.operators import timeline
from chatterlake.operators.joins import union_all
from chatterlake.operators.sessions import find_gaps
from chatterlake.plans.silver import IS_MESSAGE
from chatterlake.sources.scratch import materialize

POLL_SECONDS = 60
MISSED_POLL_SECONDS = 120
HEARTBEAT_TTL_SECONDS = 300
RAID_WINDOW_SECONDS = 300

_HAS_CHANNEL_AND_TS = "channel IS NOT NULL AND ts IS NOT NULL"
_IN_BROADCAST = f"{_HAS_CHANNEL_AND_TS} AND started_at <> ''"


def _deduplicate_heartbeats(heartbeats: DataFrame) -> DataFrame:
    """Keep the heartbeat with the highest viewer count per channel and timestamp, breaking ties by game."""
    return (
        heartbeats.filter(_HAS_CHANNEL_AND_TS)
        .groupBy("channel", "ts")
        .agg(F.expr("max(struct(viewer_count, game)) AS best"))
        .selectExpr(
            "channel", "ts", "best.viewer_count", "nullif(best.game, '') AS game_name"
        )
    )


def viewers_per_minute(heartbeats: DataFrame) -> DataFrame:
    """Return the peak viewer count per channel and minute as ``viewers``."""
    by_minute = heartbeats.filter(_HAS_CHANNEL_AND_TS).groupBy(
        "channel", time_bucket("ts", MINUTE).alias("minute_s")
    )
    return by_minute.agg(F.expr("max(viewer_count) AS viewers"))


def broadcast_summary(chat: DataFrame, heartbeats: DataFrame) -> DataFrame:
    """Summarize viewers and chat per broadcast, from its first heartbeat to one poll interval after its last."""
    keys = ["channel", "started_at"]
    broadcasts = materialize(
        heartbeats.filter(_IN_BROADCAST)
        .groupBy(*keys, "ts")
        .agg(F.expr("max(viewer_count) AS viewers"))
        .groupBy(*keys)
        .agg(
            F.expr("min(ts) AS first_ts"),
            F.expr("max(ts) AS last_ts"),
            F.expr("count(*) AS samples"),
            F.expr("max(viewers) AS peak_viewers"),
            F.expr("sum(viewers) / count(*) AS avg_viewers"),
        )
    )
    intervals = broadcasts.selectExpr(
        *keys, "first_ts", f"last_ts + {POLL_SECONDS} AS end_ts"
    )
    chat_totals = (
        timeline.join_intervals(
            chat.filter(IS_MESSAGE), intervals, "channel", "first_ts", "end_ts"
        )
        .groupBy(*keys)
        .agg(
            F.expr("count(*) AS messages"),
            F.expr("count(DISTINCT user_key) AS chatters"),
            F.expr("sum(bits) AS cheer_bits"),
        )
    )
    return broadcasts.join(chat_totals, keys, "left").fillna(
        0, ["messages", "chatters", "cheer_bits"]
    )


def game_chat_sentiment(chat: DataFrame, heartbeats: DataFrame) -> DataFrame:
    """Aggregate messages, chatters and sentiment by the game being streamed. ``game_name`` is null if unknown."""
    games = _deduplicate_heartbeats(heartbeats)
    with_game = timeline.asof_join(
        chat.filter(IS_MESSAGE), games, "channel", "game_name", HEARTBEAT_TTL_SECONDS
    )
    return with_game.groupBy("game_name").agg(
        F.expr("count(*) AS messages"),
        F.expr("count(DISTINCT user_key) AS chatters"),
        mean_score("sentiment_score").alias("avg_sentiment"),
    )


def chat_per_viewer(chat: DataFrame, heartbeats: DataFrame) -> DataFrame:
    """Compute messages per 100 viewers for each channel and minute that has chat or a heartbeat."""
    return (
        chat.filter(f"{IS_MESSAGE} AND {_HAS_CHANNEL_AND_TS}")
        .groupBy("channel", time_bucket("ts", MINUTE).alias("minute_s"))
        .agg(
            F.expr("count(*) AS messages"),
            F.expr("count(DISTINCT user_key) AS chatters"),
        )
        .join(viewers_per_minute(heartbeats), ["channel", "minute_s"], "full")
        .fillna(0, ["messages", "chatters"])
        .selectExpr("*", "try_divide(100 * messages, viewers) AS messages_per_100")
    )


def game_watch_hours(heartbeats: DataFrame) -> DataFrame:
    """Compute hours streamed and watched per day and game.

    Each heartbeat lasts until the next one, or for one poll interval if none follows within the TTL.
    """
    samples = timeline.with_next_time(
        _deduplicate_heartbeats(heartbeats), "channel", HEARTBEAT_TTL_SECONDS
    )
    return (
        samples.selectExpr("*", f"coalesce(next_ts - ts, {POLL_SECONDS}) AS seconds")
        .groupBy(epoch_to_date("ts").alias("dt"), "game_name")
        .agg(
            F.expr("count(DISTINCT channel) AS channels"),
            F.expr(f"sum(seconds) / {HOUR} AS stream_hours"),
            F.expr(f"sum(seconds * viewer_count) / {HOUR} AS watch_hours"),
        )
    )


def heartbeat_gaps(chat: DataFrame, heartbeats: DataFrame) -> DataFrame:
    """Find missed polls within broadcasts. Chat during a gap indicates that the poller failed, not the broadcast."""
    gaps = find_gaps(
        heartbeats.filter(_IN_BROADCAST), ["channel", "started_at"], MISSED_POLL_SECONDS
    )
    closed_gaps = gaps.filter("gap_to IS NOT NULL")
    counts = chat.filter(_HAS_CHANNEL_AND_TS).selectExpr(
        "channel", "ts", "1 AS chat_rows"
    )
    return timeline.sum_in_ranges(
        closed_gaps,
        counts,
        "channel",
        "chat_rows",
        "gap_from",
        "gap_to",
        include_end=False,
    )


def raid_impact(
    messages: DataFrame, events: DataFrame, channels: DataFrame, viewers: DataFrame
) -> DataFrame:
    """Compare chat and viewer counts in the five minutes before and after each raid, using the Gold tables.

    ``newcomers`` counts users whose first message in the channel falls in the post-raid window; ``returned`` counts
    the newcomers who chatted there again at least a day after the raid.
    """
    raids = events.filter("event_type = 'raid' AND channel_key > 0 AND ts IS NOT NULL")
    bounds = (
        materialize(raids.selectExpr("channel_key", "ts AS raid_ts").distinct())
        .selectExpr("*", "explode(array(-1, 0, 1)) AS mark")
        .selectExpr(
            "*", f"raid_ts + mark * {RAID_WINDOW_SECONDS} AS ts", "false AS inclusive"
        )
    )
    viewership = (
        viewers.filter("ts IS NOT NULL")
        .groupBy("channel_name", "ts")
        .agg(F.expr("max(viewer_count) AS viewers"))
        .join(channels, "channel_name")
    )
    peaks = timeline.max_in_spans(
        bounds.filter("mark < 1"),
        viewership,
        "channel_key",
        "viewers",
        RAID_WINDOW_SECONDS,
    )
    measures = ["messages", "newcomers", "returns_opened", "returns_closed"]
    running_totals = timeline.cumulative_sums_asof(
        bounds, _build_raid_metric_points(messages), "channel_key", measures
    )

    def value_at(offset: int, measure: str) -> str:
        return f"max({measure}) FILTER (WHERE mark = {offset})"

    return (
        union_all([running_totals, peaks])
        .groupBy("channel_key", "raid_ts")
        .agg(
            F.expr(
                f"{value_at(0, 'messages')} - {value_at(-1, 'messages')} AS messages_before"
            ),
            F.expr(
                f"{value_at(1, 'messages')} - {value_at(0, 'messages')} AS messages_after"
            ),
            F.expr(
                f"{value_at(1, 'newcomers')} - {value_at(0, 'newcomers')} AS newcomers"
            ),
            F.expr(
                f"{value_at(1, 'returns_opened')} - {value_at(0, 'returns_closed')} AS returned"
            ),
            F.expr(f"{value_at(-1, 'viewers')} AS viewers_before"),
            F.expr(f"{value_at(0, 'viewers')} AS viewers_after"),
        )
    )


def _build_raid_metric_points(messages: DataFrame) -> DataFrame:
    """Build the timestamped increments for the cumulative raid metrics.

    A user counts as returned for any raid from ``RAID_WINDOW_SECONDS`` before their first message up to that message
    or a day before their last, whichever is earlier. One point opens that interval and another closes it.
    """
    valid_messages = messages.filter("channel_key > 0 AND ts IS NOT NULL")
    endpoints_expr = "stack(2, first_ts, 1, comes_back, 0, last_raid, 0, 0, comes_back)"
    user_points = (
        valid_messages.filter("user_key IS NOT NULL")
        .groupBy("channel_key", "user_key")
        .agg(
            F.expr("min(ts) AS first_ts"),
            F.expr(f"least(min(ts), max(ts) - {DAY}) AS last_raid"),
        )
        .selectExpr(
            "*", f"int(first_ts < last_raid + {RAID_WINDOW_SECONDS}) AS comes_back"
        )
        .selectExpr(
            "channel_key",
            f"{endpoints_expr} AS (ts, newcomers, returns_opened, returns_closed)",
        )
        .filter("newcomers + returns_closed > 0")
    )
    return union_all(
        [valid_messages.selectExpr("channel_key", "ts", "1 AS messages"), user_points]
    )
