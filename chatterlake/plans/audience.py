"""Audience activity, retention and monetization metrics. Inputs are Gold fact tables unless noted otherwise."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatterlake.operators.overlap import find_overlapping_groups
from chatterlake.operators.ranking import exact_median, top_n_with_share
from chatterlake.operators.sessions import sessionize
from chatterlake.sources.scratch import materialize

WEEK_DAYS = 7


def filter_attributed(facts: DataFrame) -> DataFrame:
    """Keep rows with a valid channel key and a non-null user key."""
    return facts.filter("channel_key > 0 AND user_key IS NOT NULL")


def daily_visits(messages: DataFrame) -> DataFrame:
    """Count ``messages`` per channel, user and active day."""
    dated_messages = filter_attributed(messages).filter("date_key IS NOT NULL")
    return dated_messages.groupBy("channel_key", "user_key", "date_key").agg(
        F.expr("count(*) AS messages")
    )


def active_chatters(messages: DataFrame) -> DataFrame:
    """Compute exact daily, trailing-week and first-time chatter counts per channel and day.

    A visit contributes to the weekly count for seven days or until the user's next visit, whichever comes first.
    Each user is therefore counted once per day, which avoids a distinct count over a sliding window.
    """
    user_window = "OVER (PARTITION BY channel_key, user_key ORDER BY date_key)"
    visits = daily_visits(messages).selectExpr(
        "channel_key",
        "date_key",
        f"lag(date_key) {user_window} IS NULL AS is_first",
        f"least(datediff(lead(date_key) {user_window}, date_key), {WEEK_DAYS}) AS days",
    )
    return (
        visits.groupBy(*visits.columns)
        .count()
        .selectExpr("*", "explode(sequence(0, days - 1)) AS later")
        .groupBy("channel_key", F.expr("date_add(date_key, later) AS date_key"))
        .agg(
            F.expr("sum(IF(later = 0, count, 0)) AS daily_chatters"),
            F.expr("sum(count) AS weekly_chatters"),
            F.expr("sum(IF(later = 0 AND is_first, count, 0)) AS new_chatters"),
        )
        .filter("daily_chatters > 0")
    )


def multi_room_chatters(messages: DataFrame, min_rooms: int = 5) -> DataFrame:
    """Find users who chatted in at least ``min_rooms`` channels on any one day. Doing so daily suggests a bot."""
    return (
        daily_visits(messages)
        .groupBy("user_key", "date_key")
        .agg(F.expr("count(*) AS rooms"), F.expr("sum(messages) AS written"))
        .groupBy("user_key")
        .agg(
            F.expr("sum(written) AS messages"),
            F.expr("count(*) AS active_days"),
            F.expr(f"count_if(rooms >= {min_rooms}) AS roaming_days"),
            F.expr("max(rooms) AS peak_rooms"),
        )
        .filter("roaming_days > 0")
    )


def retention_cohorts(silver_chat: DataFrame) -> DataFrame:
    """Compute day-N retention from Silver chat, with cohorts defined by each user's first active date."""
    user_days = (
        silver_chat.filter("user_key IS NOT NULL AND dt IS NOT NULL")
        .select("user_key", "dt")
        .distinct()
    )
    return (
        user_days.selectExpr(
            "dt", "min(dt) OVER (PARTITION BY user_key) AS cohort_date"
        )
        .groupBy("cohort_date", F.expr("datediff(dt, cohort_date) AS day_offset"))
        .agg(F.expr("count(*) AS active_users"))
        .selectExpr(
            "*", "max(active_users) OVER (PARTITION BY cohort_date) AS cohort_size"
        )
        .selectExpr("*", "active_users / cohort_size AS retention")
        .select("cohort_date", "day_offset", "cohort_size", "active_users", "retention")
    )


def chat_sessions(messages: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Sessionize messages per channel and user. Inactivity longer than ``gap_seconds`` ends a session."""
    keys = ["channel_key", "user_key"]
    valid_messages = filter_attributed(messages).filter("ts IS NOT NULL")
    activity = valid_messages.selectExpr(
        *keys, "ts", "1 AS messages", "coalesce(bits, 0) AS cheer_bits"
    )
    return sessionize(activity, keys, gap_seconds, ["messages", "cheer_bits"])


def audience_overlap(messages: DataFrame, min_shared: int = 3) -> DataFrame:
    """Return channel pairs with at least ``min_shared`` chatters in common, and their Jaccard similarity."""
    audiences = filter_attributed(messages).selectExpr(
        "channel_key AS grp", "user_key AS member"
    )
    return find_overlapping_groups(audiences, min_shared).selectExpr(
        "a AS channel_a",
        "b AS channel_b",
        "shared AS shared_chatters",
        "size_a AS chatters_a",
        "size_b AS chatters_b",
        "shared / (size_a + size_b - shared) AS jaccard",
    )


def top_supporters(messages: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each channel's top users by bits cheered, with their share of the channel total."""
    cheer_totals = (
        filter_attributed(messages)
        .filter("bits > 0")
        .groupBy("channel_key", "user_key")
        .agg(F.expr("sum(bits) AS cheer_bits"), F.expr("count(*) AS cheers"))
    )
    top_users = top_n_with_share(
        cheer_totals, "channel_key", "cheer_bits", "user_key", top_n, "bits_share"
    )
    return top_users.select(
        "channel_key", "place", "user_key", "cheer_bits", "cheers", "bits_share"
    )


def subscriber_conversion(messages: DataFrame, events: DataFrame) -> DataFrame:
    """Compute each channel's chatter-to-subscriber conversion rate and median time to convert."""
    keys = ["channel_key", "user_key"]
    prospects = materialize(
        filter_attributed(messages)
        .filter("NOT is_sub AND ts IS NOT NULL")
        .groupBy(*keys)
        .agg(F.expr("min(ts) AS since"))
    )
    conversion_times = (
        events.filter("event_type = 'sub'")
        .join(prospects, keys)
        .filter("ts > since")
        .groupBy(*keys)
        .agg(F.expr("min(ts - since) AS wait"))
    )
    return (
        prospects.groupBy("channel_key")
        .count()
        .join(
            exact_median(conversion_times, "channel_key", "wait"), "channel_key", "left"
        )
        .selectExpr(
            "channel_key",
            "count AS prospects",
            "coalesce(size, 0) AS converted",
            "coalesce(size, 0) / count AS conversion_rate",
            "median AS median_wait_s",
        )
    )
