"""Analytics queries for broadcasts, chat behaviour, audiences and network graphs."""

from pyspark.sql import DataFrame, SparkSession

from chatterlake.plans import audience, broadcasts, moments, networks, sketches
from chatterlake.queries.inputs import Inputs
from chatterlake.sources.stored import store


def broadcast_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize viewership and chat activity for each broadcast."""
    inputs = Inputs(spark, data_dir)
    chat = inputs.silver("ts", "channel", "msg_type", "user_key", "bits")
    return broadcasts.broadcast_summary(chat, inputs.heartbeats())


def game_chat_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate chat volume and sentiment by the game being streamed."""
    inputs = Inputs(spark, data_dir)
    chat = inputs.silver("ts", "channel", "msg_type", "user_key", "sentiment_score")
    return broadcasts.game_chat_sentiment(chat, inputs.heartbeats())


def chat_per_viewer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute chat activity relative to viewer count per channel and minute."""
    inputs = Inputs(spark, data_dir)
    return broadcasts.chat_per_viewer(
        inputs.silver("ts", "channel", "msg_type", "user_key"), inputs.heartbeats()
    )


def game_watch_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hours streamed and hours watched per game and day."""
    return broadcasts.game_watch_hours(Inputs(spark, data_dir).heartbeats())


def heartbeat_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heartbeat gaps within broadcasts and report the chat activity during each gap."""
    inputs = Inputs(spark, data_dir)
    return broadcasts.heartbeat_gaps(
        inputs.silver("ts", "channel"), inputs.heartbeats()
    )


def raid_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each raid's impact on chat and viewership, and the retention of its new chatters."""
    inputs = Inputs(spark, data_dir)
    messages = inputs.messages("ts", "channel_key", "user_key")
    channels = inputs.channels()
    events = inputs.events("ts", "channel_key", "event_type")
    return broadcasts.raid_impact(messages, events, channels, inputs.viewers())


def hype_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect 15-second windows where a room's chat volume spikes relative to the previous five minutes."""
    return moments.detect_chat_spikes(
        Inputs(spark, data_dir).messages(
            "ts", "channel_key", "user_key", "sentiment_score"
        )
    )


def copy_paste_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bursts in which three or more users post the same message in a room."""
    return moments.copy_paste_waves(
        Inputs(spark, data_dir).silver("ts", "room_id", "msg_type", "user_key", "text")
    )


def emote_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each room's top seven emotes by all-time usage."""
    return moments.emote_usage(
        Inputs(spark, data_dir).silver(
            "room_id", "msg_type", "user_key", "text", "emotes"
        )
    )


def trending_emotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top five trending emotes, using the previous week as the baseline."""
    return moments.trending_emotes(
        Inputs(spark, data_dir).silver("room_id", "msg_type", "text", "emotes", "dt")
    )


def moderator_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of messages sent while a moderator was active, per room and day."""
    return moments.moderator_coverage(
        Inputs(spark, data_dir).messages("ts", "channel_key", "is_mod")
    )


def roaming_chatters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find possible bots: accounts that posted in five or more rooms on the same day."""
    return audience.multi_room_chatters(
        Inputs(spark, data_dir).messages("channel_key", "user_key", "date_key")
    )


def active_chatters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact counts of daily active, weekly active and new chatters per room."""
    return audience.active_chatters(
        Inputs(spark, data_dir).messages("channel_key", "user_key", "date_key")
    )


def retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention for each daily cohort of new users."""
    return audience.retention_cohorts(Inputs(spark, data_dir).appearances())


def chat_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize messages per user and room, splitting on inactivity gaps longer than 30 minutes."""
    return audience.chat_sessions(
        Inputs(spark, data_dir).messages("ts", "channel_key", "user_key", "bits")
    )


def audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of rooms that share at least three chatters."""
    return audience.audience_overlap(
        Inputs(spark, data_dir).messages("channel_key", "user_key")
    )


def top_supporters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each room's top ten users by bits cheered."""
    return audience.top_supporters(
        Inputs(spark, data_dir).messages("channel_key", "user_key", "bits")
    )


def subscriber_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure chatter-to-subscriber conversion and time to subscribe per room."""
    inputs = Inputs(spark, data_dir)
    keys = ("ts", "channel_key", "user_key")
    return audience.subscriber_conversion(
        inputs.messages(*keys, "is_sub"), inputs.events(*keys, "event_type")
    )


def approx_unique_chatters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a distinct-chatter sketch per room and day, then compute all roll-ups from the stored sketches."""
    inputs = Inputs(spark, data_dir)
    daily_sketches = sketches.chatter_sketches(
        inputs.messages("channel_key", "user_key", "date_key")
    )
    return sketches.roll_up_chatters(
        store(daily_sketches, inputs.folder("chatter_sketches")).read()
    )


def approx_message_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of message length and sentiment, per room and overall."""
    return sketches.message_quantiles(
        Inputs(spark, data_dir).messages("channel_key", "msg_len", "sentiment_score")
    )


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the words and emotes that make up at least 0.5% of a day's chat."""
    return sketches.frequent_words(
        Inputs(spark, data_dir).silver("msg_type", "text", "dt")
    )


def _load_raid_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return networks.raid_links(
        Inputs(spark, data_dir).silver("ts", "channel", "msg_type", "event_info")
    )


def raid_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each channel's PageRank in the raid graph."""
    return networks.raid_influence(_load_raid_edges(spark, data_dir))


def raid_trains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raid's depth in its raid chain, along with the chain's root raid."""
    return networks.raid_trains(_load_raid_edges(spark, data_dir))


def audience_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group rooms into communities based on shared chatters."""
    return networks.audience_communities(
        Inputs(spark, data_dir).messages("channel_key", "user_key")
    )


def gift_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of users linked by gifted subscriptions."""
    inputs = Inputs(spark, data_dir)
    return networks.gift_networks(
        inputs.silver("msg_type", "user_key", "event_info"), inputs.salt
    )
