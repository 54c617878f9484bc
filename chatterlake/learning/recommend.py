"""Recommend channels that a user has not chatted in yet."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatterlake.learning.holdout import first_held_out_day
from chatterlake.operators.ranking import number_rows, top_n_per_group
from chatterlake.plans.audience import daily_visits
from chatterlake.sources.scratch import materialize

_ANY_HOME_CHANNEL = 0
"""Sentinel home channel for the global popularity ranking. No valid channel has this key."""


def recommend_channels(messages: DataFrame, size: int = 5) -> DataFrame:
    """Return the top ``size`` unvisited channels for each user, based on activity before the holdout week.

    A user's home channel is the one they chat in most. Channels favoured by users with the same home rank first,
    followed by the most popular ones. A user who has visited n channels needs only the first n + ``size``
    candidates from each ranking, which avoids scoring every user against every channel.
    """
    visits_df = materialize(daily_visits(messages)).withColumn(
        "day", F.unix_date("date_key")
    )
    interactions_df = materialize(
        visits_df.filter(f"day < {first_held_out_day(visits_df)}")
        .groupBy("user_key", "channel_key")
        .agg(F.expr("sum(messages) AS messages"), F.expr("max(day) AS last_day"))
    )
    home_channels_df = (
        interactions_df.groupBy("user_key")
        .agg(
            F.expr("max(struct(messages, last_day, channel_key)) AS top"),
            F.expr("count(*) AS rooms"),
        )
        .selectExpr("user_key", "rooms", "top.channel_key AS home")
    )
    ranking_keys_df = home_channels_df.selectExpr(
        "user_key", "rooms", f"explode(array(home, {_ANY_HOME_CHANNEL})) AS home"
    )
    positions_df = ranking_keys_df.selectExpr(
        "user_key", "home", f"explode(sequence(1, rooms + {size})) AS position"
    )
    candidates_df = (
        positions_df.join(
            _rank_candidates(interactions_df, home_channels_df), ["home", "position"]
        )
        .groupBy("user_key", "channel_key")
        .agg(
            F.expr(
                f"min(position) FILTER (WHERE home <> {_ANY_HOME_CHANNEL}) AS by_likeness"
            ),
            F.expr(
                f"min(position) FILTER (WHERE home = {_ANY_HOME_CHANNEL}) AS by_popularity"
            ),
        )
        .join(interactions_df, ["user_key", "channel_key"], "left_anti")
    )
    top_n_df = top_n_per_group(
        candidates_df,
        ["user_key"],
        [F.asc_nulls_last("by_likeness"), "by_popularity"],
        size,
    )
    return top_n_df.select("user_key", "place", "channel_key")


def _rank_candidates(
    interactions_df: DataFrame, home_channels_df: DataFrame
) -> DataFrame:
    """Rank co-visited channels by cosine similarity per home channel, and all channels globally by audience size.

    Each interaction joins to a single home channel, so even a user active everywhere adds only one row per channel.
    """
    audiences_df = interactions_df.groupBy("channel_key").agg(
        F.expr("double(count(*)) AS audience")
    )
    similarity_df = (
        interactions_df.join(home_channels_df, "user_key")
        .filter("channel_key <> home")
        .groupBy("home", "channel_key")
        .count()
        .join(audiences_df, "channel_key")
        .selectExpr("home", "channel_key", "count / sqrt(audience) AS merit")
    )
    popularity_df = audiences_df.selectExpr(
        f"{_ANY_HOME_CHANNEL}L AS home", "channel_key", "audience AS merit"
    )
    return number_rows(
        similarity_df.unionByName(popularity_df),
        ["home"],
        [F.desc("merit"), "channel_key"],
        "position",
    )
