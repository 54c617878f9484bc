"""Chat activity analytics: message spikes, copy-paste waves, emote usage and moderator coverage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatterlake.functions.clock import MINUTE, epoch_to_date, time_bucket
from chatterlake.functions.exact import mean_score
from chatterlake.functions.text import extract_emotes, normalize_phrase
from chatterlake.operators import sessions
from chatterlake.operators.ranking import top_n_per_group, top_n_with_share
from chatterlake.plans.silver import IS_MESSAGE
from chatterlake.sources.scratch import materialize


def detect_chat_spikes(
    messages: DataFrame,
    bucket_seconds: int = 15,
    lookback: int = 20,
    min_messages: int = 10,
    factor: int = 3,
) -> DataFrame:
    """Return time buckets with at least ``factor`` times the mean message count of the previous ``lookback`` buckets.

    The window runs over one row per room and bucket, so its size depends on the time range, not on message volume.
    """
    window_spec = f"PARTITION BY channel_key ORDER BY bucket_s RANGE BETWEEN {bucket_seconds * lookback} PRECEDING AND 1 PRECEDING"
    return (
        messages.filter("channel_key > 0 AND ts IS NOT NULL")
        .groupBy("channel_key", time_bucket("ts", bucket_seconds).alias("bucket_s"))
        .agg(
            F.expr("count(*) AS messages"),
            F.expr("count(DISTINCT user_key) AS chatters"),
            mean_score("sentiment_score").alias("avg_sentiment"),
        )
        .selectExpr("*", f"coalesce(sum(messages) OVER ({window_spec}), 0) AS earlier")
        .filter(
            f"messages >= {min_messages} AND messages * {lookback} >= {factor} * earlier"
        )
        .withColumn("baseline", F.expr(f"earlier / {lookback}"))
        .select(
            "channel_key",
            "bucket_s",
            "messages",
            "baseline",
            "chatters",
            "avg_sentiment",
        )
    )


def copy_paste_waves(
    silver_chat: DataFrame, gap: int = 30, min_chatters: int = 3
) -> DataFrame:
    """Find sessions in which several users post the same phrase in a room, at most ``gap`` seconds apart."""
    keys = ["channel_key", "phrase"]
    messages = materialize(
        silver_chat.filter(
            f"{IS_MESSAGE} AND room_id > 0 AND ts IS NOT NULL AND user_key IS NOT NULL"
        )
        .withColumn("phrase", normalize_phrase())
        .selectExpr(
            "room_id AS channel_key", "phrase", "ts", "user_key", "1 AS messages"
        )
    ).filter("phrase <> ''")

    over_session = "OVER (PARTITION BY channel_key, phrase, session_no)"
    buckets = sessions.number_sessions(
        sessions.aggregate_time_buckets(messages, keys, gap, ["messages"]), keys, gap
    ).selectExpr(
        *keys,
        "cell",
        f"min(first_ts) {over_session} AS first_ts",
        f"max(last_ts) {over_session} AS last_ts",
        f"sum(messages) {over_session} AS messages",
    )
    # Most phrases occur once. Only the few sessions with enough messages are joined back to count distinct users.
    return (
        messages.select(*keys, sessions.cell_of(gap), "user_key")
        .join(buckets.filter(f"messages >= {min_chatters}"), [*keys, "cell"])
        .groupBy(*keys, "first_ts", "last_ts", "messages")
        .agg(F.expr("count(DISTINCT user_key) AS chatters"))
        .filter(f"chatters >= {min_chatters}")
    )


def emote_usage(silver_chat: DataFrame, top_n: int = 7) -> DataFrame:
    """Return each room's top emotes by total occurrences, with message count, chatter count and share of all uses."""
    usage = (
        silver_chat.filter(f"{IS_MESSAGE} AND room_id > 0 AND emotes <> ''")
        .select("room_id", "user_key", extract_emotes().alias("names"))
        # Append the distinct emotes to the full list, so one explode yields both use and message counts.
        .selectExpr(
            "*", "size(names) AS used", "concat(names, array_distinct(names)) AS listed"
        )
        .selectExpr(
            "room_id AS channel_key",
            "user_key",
            "used",
            "posexplode_outer(listed) AS (position, emote)",
        )
        .filter("emote <> ''")
        .groupBy("channel_key", "emote")
        .agg(
            F.expr("count_if(position < used) AS uses"),
            F.expr("count_if(position >= used) AS messages"),
            F.expr("count(DISTINCT user_key) AS chatters"),
        )
    )
    top_emotes = top_n_with_share(
        usage, "channel_key", "uses", "emote", top_n, "use_share"
    )
    return top_emotes.select(
        "channel_key", "place", "emote", "uses", "messages", "chatters", "use_share"
    )


def trending_emotes(
    silver_chat: DataFrame, top_n: int = 5, lookback_days: int = 7
) -> DataFrame:
    """Return each day's emotes that most exceed the usage expected from their share of the lookback window.

    ``surprise`` scales that excess by the count's standard deviation, so neither a few uses of a rare emote nor a
    small change in a common one ranks first. Days with no emotes in their lookback window are omitted.
    """
    daily_usage = materialize(
        silver_chat.filter(
            f"{IS_MESSAGE} AND room_id > 0 AND dt IS NOT NULL AND emotes <> ''"
        )
        .select("dt", F.explode_outer(extract_emotes()).alias("emote"))
        .filter("emote <> ''")
        .groupBy("dt", "emote")
        .agg(F.expr("count(*) AS uses"))
    )
    daily_totals = (
        daily_usage.selectExpr(
            "dt", "uses", f"explode(sequence(0, {lookback_days})) AS later"
        )
        .groupBy(F.expr("date_add(dt, later) AS dt"))
        .agg(
            F.expr("sum(IF(later = 0, uses, 0)) AS today"),
            F.expr("sum(IF(later > 0, uses, NULL)) AS past"),
        )
    )
    window_spec = f"PARTITION BY emote ORDER BY dt RANGE BETWEEN {lookback_days} PRECEDING AND 1 PRECEDING"
    trending = (
        daily_usage.selectExpr(
            "*", f"coalesce(sum(uses) OVER ({window_spec}), 0) AS earlier"
        )
        .join(daily_totals, "dt")
        .selectExpr("*", "earlier / past * today AS expected_uses")
        .selectExpr("*", "(uses - expected_uses) / sqrt(expected_uses + 1) AS surprise")
        .filter("surprise > 0")
    )
    top_emotes = top_n_per_group(trending, ["dt"], [F.desc("surprise"), "emote"], top_n)
    return top_emotes.select(
        "dt", "place", "emote", "uses", "expected_uses", "surprise"
    )


def moderator_coverage(messages: DataFrame, presence_minutes: int = 10) -> DataFrame:
    """Compute the share of messages sent while a moderator was active, per room and day.

    A moderator counts as active in the minute they post and for the following ``presence_minutes``.
    """
    window_spec = f"PARTITION BY channel_key ORDER BY minute_s RANGE {presence_minutes * MINUTE} PRECEDING"
    return (
        messages.filter("channel_key > 0 AND ts IS NOT NULL")
        .groupBy("channel_key", time_bucket("ts", MINUTE).alias("minute_s"))
        .agg(F.expr("count(*) AS written"), F.expr("count_if(is_mod) AS by_mods"))
        .selectExpr("*", f"sum(by_mods) OVER ({window_spec}) > 0 AS covered")
        .groupBy("channel_key", epoch_to_date("minute_s").alias("date_key"))
        .agg(
            F.expr("sum(written) AS messages"),
            F.expr("sum(by_mods) AS mod_messages"),
            F.expr("sum(IF(covered, written, 0)) AS covered_messages"),
        )
        .selectExpr("*", "covered_messages / messages AS coverage")
    )
