"""Dashboard reports over the star schema.

Facts are aggregated by key before they are joined to channel names. A hot channel therefore cannot skew the
join, and nothing relies on the channel dimension being small enough to broadcast.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatterlake.functions.clock import hour_of_day, weekday
from chatterlake.functions.exact import (
    mean_from_total,
    mean_score,
    percentage,
    row_count,
    score_total,
)
from chatterlake.operators.joins import densify_time_series, union_all
from chatterlake.operators.ranking import number_rows, skew_safe_sort
from chatterlake.sources.scratch import materialize


def with_channel_name(facts: DataFrame, channels: DataFrame) -> DataFrame:
    """Add the channel name as ``channel``. Unmatched rows are dropped; a room with two names counts under each."""
    return facts.join(
        channels.selectExpr("channel_key", "channel_name AS channel"), "channel_key"
    )


def filter_channels(df: DataFrame, channels: Iterable[str] | None) -> DataFrame:
    """Filter to the given channels, or return all rows if ``channels`` is None."""
    return df if channels is None else df.filter(F.col("channel").isin(list(channels)))


def kpi_totals(gold: Mapping[str, DataFrame]) -> DataFrame:
    """Return a single row of KPI totals, using one aggregation per table."""
    messages = gold["fact_message"]
    raids = gold["fact_event"].filter("event_type = 'raid'")
    table_totals = union_all(
        [
            messages.select(
                row_count(messages).alias("messages"), F.expr("sum(bits) AS cheer_bits")
            ),
            gold["dim_user"].selectExpr("count(*) AS unique_users"),
            gold["dim_channel"].selectExpr("count(*) AS channels"),
            gold["dim_date"].selectExpr("count(*) AS days"),
            raids.select(row_count(raids).alias("raids")),
        ]
    )
    kpi_names = ("messages", "unique_users", "channels", "days", "raids", "cheer_bits")
    return table_totals.selectExpr(
        *(f"coalesce(sum({name}), 0) AS {name}" for name in kpi_names)
    )


def channel_summary(messages: DataFrame, channels: DataFrame) -> DataFrame:
    """Summarize messages, chatters, subscriber message share and mean sentiment per channel, busiest first.

    ``dau`` counts distinct chatters over the whole period; ``audience.active_chatters`` counts them by day.
    """
    by_user = messages.groupBy("channel_key", "user_key").agg(
        row_count(messages).alias("written"),
        row_count(messages, "is_sub").alias("as_sub"),
        _sum_sentiment(messages),
    )
    return (
        with_channel_name(by_user, channels)
        .groupBy("channel")
        .agg(
            F.expr("sum(written) AS messages"),
            F.expr("count(DISTINCT user_key) AS dau"),
            percentage("sum(as_sub)", "sum(written)").alias("sub_pct"),
            mean_from_total("sum(mood)", "sum(written)").alias("avg_sentiment"),
        )
        .orderBy(F.desc("messages"), F.asc_nulls_last("channel"))
    )


def daily_channel_totals(messages: DataFrame, channels: DataFrame) -> DataFrame:
    """Aggregate ``messages``, total sentiment (``mood``) and ``last_ts`` (null without ``ts``) by day and channel."""
    by_room = messages.groupBy("date_key", "channel_key").agg(
        row_count(messages).alias("written"),
        _sum_sentiment(messages),
        F.expr(
            f"max({'ts' if 'ts' in messages.columns else 'double(NULL)'}) AS last_ts"
        ),
    )
    return (
        with_channel_name(by_room, channels)
        .groupBy(F.expr("string(date_key) AS dt"), "channel")
        .agg(
            F.expr("sum(written) AS messages"),
            F.expr("sum(mood) AS mood"),
            F.expr("max(last_ts) AS last_ts"),
        )
    )


def _sum_sentiment(messages: DataFrame) -> Column:
    return (
        F.sum("mood") if "mood" in messages.columns else score_total("sentiment_score")
    ).alias("mood")


def daily_trend(messages: DataFrame, channels: DataFrame) -> DataFrame:
    """Return the message count and mean sentiment per day and channel, oldest day first."""
    return (
        daily_channel_totals(messages, channels)
        .select(
            "dt",
            "channel",
            "messages",
            mean_from_total("mood", "messages").alias("avg_sentiment"),
        )
        .orderBy(F.asc_nulls_last("dt"), F.asc_nulls_last("channel"))
    )


def daily_channel_grid(messages: DataFrame, channels: DataFrame) -> DataFrame:
    """Return message counts per day and channel, zero-filling missing combinations for stacked charts."""
    by_room = messages.groupBy("date_key", "channel_key").agg(
        row_count(messages).alias("count")
    )
    counts = materialize(
        with_channel_name(by_room, channels)
        .groupBy(F.expr("string(date_key) AS dt"), "channel")
        .agg(F.expr("sum(count) AS messages"))
    )
    grid = densify_time_series(
        counts, counts.select("channel").distinct(), counts.select("dt"), "messages"
    )
    return grid.select("dt", "channel", "messages")


def daily_totals(messages: DataFrame) -> DataFrame:
    """Aggregate messages, chatters, subscriber messages and mean sentiment by day and valid room."""
    return (
        messages.filter("channel_key > 0 AND date_key IS NOT NULL")
        .groupBy(F.expr("date_key AS dt"), "channel_key")
        .agg(
            F.expr("count(*) AS messages"),
            F.expr("count(DISTINCT user_key) AS chatters"),
            F.expr("count_if(is_sub) AS sub_messages"),
            mean_score("sentiment_score").alias("avg_sentiment"),
        )
    )


def revenue_events(events: DataFrame, channels: DataFrame) -> DataFrame:
    """Count new, renewed and gifted subscriptions for each channel with at least one event of any type."""
    metrics = {
        "subs": "'sub'",
        "resubs": "'resub'",
        "gifted": "'subgift', 'submysterygift'",
    }
    return (
        with_channel_name(events.groupBy("channel_key", "event_type").count(), channels)
        .groupBy("channel")
        .agg(
            *(
                F.expr(f"sum(IF(event_type IN ({types}), count, 0)) AS {name}")
                for name, types in metrics.items()
            )
        )
        .orderBy(F.desc("subs"), F.desc("resubs"), F.asc_nulls_last("channel"))
    )


def raid_sizes(events: DataFrame, channels: DataFrame) -> DataFrame:
    """Return every raid with its receiving channel, sorted by viewer count descending, nulls first."""
    return skew_safe_sort(_select_raids(events, channels), _raid_order())


def raid_attribution(events: DataFrame, channels: DataFrame) -> DataFrame:
    """Return the rows of :func:`raid_sizes` with their rank in that order (``place``) and a chart ``label``."""
    ranked = number_rows(_select_raids(events, channels), [], _raid_order(), "place")
    return ranked.selectExpr("*", "concat(channel, ' #', place) AS label")


def _select_raids(events: DataFrame, channels: DataFrame) -> DataFrame:
    raids = with_channel_name(events.filter("event_type = 'raid'"), channels)
    return raids.selectExpr("channel", "raid_viewers AS incoming_viewers")


def _raid_order() -> list[Column]:
    return [F.desc_nulls_first("incoming_viewers"), F.asc_nulls_last("channel")]


def peak_viewers(viewers: DataFrame) -> DataFrame:
    """Return each channel's peak viewer count and the game when it last reached that peak, highest peak first."""
    peaks = viewers.groupBy("channel_name").agg(
        F.expr("max(struct(viewer_count, ts, game_name)) AS peak")
    )
    return peaks.selectExpr(
        "channel_name AS channel",
        "peak.viewer_count AS peak_viewers",
        # Heartbeats with a null channel name can come from any channel, so no game is attributed to them.
        "IF(channel_name IS NULL, NULL, peak.game_name) AS top_game",
    ).orderBy(F.desc("peak_viewers"), F.asc_nulls_last("channel"))


def viewer_profile(
    heartbeats: DataFrame, channels: Iterable[str] | None = None
) -> DataFrame:
    """Return the raw heartbeat count and min/max viewer count per channel, optionally limited to ``channels``."""
    return (
        filter_channels(heartbeats, channels)
        .groupBy("channel")
        .agg(
            F.expr("count(*) AS samples"),
            F.expr("min(viewer_count) AS min_viewers"),
            F.expr("max(viewer_count) AS max_viewers"),
        )
    )


def engagement_cube(messages: DataFrame) -> DataFrame:
    """Compute engagement metrics for every combination of room, weekday and hour; null means "all".

    ``cube`` with a distinct count would shuffle every row eight times. Instead, messages are pre-aggregated to one
    row per user, room and hour of the week, and expanded into grouping sets only after repartitioning by user.
    """
    dimensions = ["channel_key", "dow", "hr"]
    sum_exprs = [
        F.expr(f"sum({name}) AS {name}") for name in ("written", "bits", "mood")
    ]
    partial_aggs = (
        messages.filter("channel_key > 0 AND date_key IS NOT NULL")
        .groupBy(
            "channel_key",
            weekday("date_key").alias("dow"),
            hour_of_day("ts").alias("hr"),
            "user_key",
        )
        .agg(
            F.expr("count(*) AS written"),
            F.expr("sum(bits) AS bits"),
            score_total("sentiment_score").alias("mood"),
        )
        .repartition("user_key")
    )
    for dimension in dimensions:
        partial_aggs = partial_aggs.withColumn(
            dimension, F.expr(f"explode(array({dimension}, NULL))")
        )
    by_user = partial_aggs.groupBy(*dimensions, "user_key").agg(*sum_exprs)
    return by_user.groupBy(*dimensions).agg(
        F.expr("sum(written) AS messages"),
        F.expr("count(user_key) AS chatters"),
        F.expr("coalesce(sum(bits), 0) AS cheer_bits"),
        mean_from_total("sum(mood)", "sum(written)").alias("avg_sentiment"),
    )
