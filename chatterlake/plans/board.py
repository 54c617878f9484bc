"""Live dashboard tiles, rankings and time series over the last few minutes of the metrics store.

The board has one *tab* per channel, plus an all-channels tab where ``tab`` is null. ``now`` is in epoch
seconds: pass the current time for a live store, or :func:`latest_second` for a snapshot.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatterlake.functions.clock import epoch_to_date, time_bucket
from chatterlake.functions.exact import mean_from_total, percent_of_max, score_total
from chatterlake.functions.sentiment import sentiment_label
from chatterlake.operators.joins import densify_time_series, null_safe_join, union_all
from chatterlake.operators.ranking import number_rows, top_n_per_group
from chatterlake.operators.sessions import find_gaps
from chatterlake.plans.deliveries import VIEWER_PREFIX
from chatterlake.schemas import Schema
from chatterlake.sources.stored import empty_dataframe

LOOKBACK_SECONDS = 300
TILE_SECONDS = 15
BUCKET_SECONDS = 15
STALE_SECONDS = 30
LEADERBOARD_SIZE = 7

_IS_VIEWER_ITEM = f"startswith(channel, '{VIEWER_PREFIX}')"


def latest_second(items: DataFrame) -> int:
    """Return the latest epoch second in the store, or 0 if it is empty."""
    return items.selectExpr("coalesce(max(window_s), 0)").first()[0]


def recent_metrics(
    items: DataFrame, now: int, horizon: int = LOOKBACK_SECONDS
) -> DataFrame:
    """Return chat items from the last ``horizon`` seconds, filling nulls with 0 or ''."""
    return items.filter(
        f"window_s >= {now - horizon} AND NOT {_IS_VIEWER_ITEM}"
    ).selectExpr(
        "channel",
        "window_s",
        "coalesce(msg_count, 0) AS msg_count",
        "coalesce(avg_sentiment, 0) AS avg_sentiment",
        "coalesce(top_emote, '') AS top_emote",
    )


def current_viewers(
    items: DataFrame, now: int, horizon: int = LOOKBACK_SECONDS
) -> DataFrame:
    """Return each channel's latest viewer count and game from the last ``horizon`` seconds."""
    name_expr = f"IF(channel_name <> '', channel_name, substring(channel, {len(VIEWER_PREFIX) + 1})) AS name"
    return (
        items.filter(f"window_s >= {now - horizon} AND {_IS_VIEWER_ITEM}")
        .groupBy(F.expr(name_expr))
        .agg(F.expr("max(struct(window_s, channel, viewers, game)) AS item"))
        .selectExpr("name AS channel", "item.viewers", "item.game", "item.window_s")
        .fillna({"viewers": 0, "game": ""})
    )


def viewer_ranking(viewers: DataFrame) -> DataFrame:
    """Rank the output of :func:`current_viewers`, adding each viewer count as a percentage of the maximum."""
    ranked = number_rows(viewers, [], [F.desc("viewers"), "channel"], "place")
    with_max = ranked.withColumn(
        "greatest", viewers.selectExpr("max(viewers)").scalar()
    )
    return with_max.withColumn("pct", percent_of_max("viewers", "greatest")).drop(
        "greatest"
    )


def _explode_tabs(df: DataFrame) -> DataFrame:
    return df.selectExpr("explode(array(channel, NULL)) AS tab", "*")


def select_tab(panel: DataFrame, recent: DataFrame, channel: str) -> DataFrame:
    """Filter a panel to one channel's tab, falling back to the all-channels tab if it has no recent chat."""
    resolved_tab = (
        recent.filter(F.col("channel") == channel).selectExpr("max(channel)").scalar()
    )
    return panel.filter(F.col("tab").eqNullSafe(resolved_tab))


def emote_leaderboard(recent: DataFrame, size: int = LEADERBOARD_SIZE) -> DataFrame:
    """Return each tab's top emotes, weighted by message count in the seconds they ranked first, not by usage."""
    emote_weights = (
        _explode_tabs(recent.filter("top_emote <> ''"))
        .groupBy("tab", F.expr("top_emote AS emote"))
        .agg(F.expr("sum(msg_count) AS weight"), F.expr("min(window_s) AS since"))
    )
    top_emotes = top_n_per_group(
        emote_weights, ["tab"], [F.desc("weight"), "since", "emote"], size
    )
    pct = percent_of_max("weight", "max(weight) OVER (PARTITION BY tab)")
    return top_emotes.select("tab", "place", "emote", "weight", pct.alias("pct"))


def _drop_incomplete_bucket(buckets: DataFrame) -> DataFrame:
    """Drop each tab's latest bucket, which is incomplete and would make every series dip at the end."""
    with_latest = buckets.selectExpr(
        "*", "max(bucket_s) OVER (PARTITION BY tab) AS newest"
    )
    return with_latest.filter("bucket_s < newest").drop("newest")


def rate_series(recent: DataFrame) -> DataFrame:
    """Count messages per bucket and channel. Inactive channels are zero-filled in the all-channels tab."""
    bucket = time_bucket("window_s", BUCKET_SECONDS).alias("bucket_s")
    counts = recent.groupBy("channel", bucket).agg(F.expr("sum(msg_count) AS messages"))
    buckets = recent.select(bucket)
    complete_buckets = buckets.filter(
        F.col("bucket_s") < buckets.selectExpr("max(bucket_s)").scalar()
    )
    all_channels = densify_time_series(
        counts, recent.select("channel").distinct(), complete_buckets, "messages"
    )
    per_channel = _drop_incomplete_bucket(counts.selectExpr("channel AS tab", "*"))
    return union_all([per_channel, all_channels]).select(
        "tab", "bucket_s", "channel", "messages"
    )


def sentiment_series(recent: DataFrame) -> DataFrame:
    """Compute mean sentiment per tab and bucket, weighted by message count."""
    buckets = (
        _explode_tabs(recent)
        .groupBy("tab", time_bucket("window_s", BUCKET_SECONDS).alias("bucket_s"))
        .agg(
            score_total("avg_sentiment", "msg_count").alias("mood"),
            F.expr("sum(msg_count) AS messages"),
        )
    )
    sentiment = F.coalesce(mean_from_total("mood", "messages"), F.lit(0.0))
    return _drop_incomplete_bucket(buckets).select(
        "tab", "bucket_s", sentiment.alias("sentiment")
    )


def feed_staleness(
    recent: DataFrame, now: int, max_age: int = STALE_SECONDS
) -> DataFrame:
    """Return one row with the ``latest`` chat timestamp and whether it is null or over ``max_age`` seconds old."""
    return recent.selectExpr(
        "max(window_s) AS latest",
        f"coalesce(max(window_s) < {now - max_age}, true) AS is_stale",
    )


def stale_periods(
    items: DataFrame, now: int, max_age: int = STALE_SECONDS
) -> DataFrame:
    """Find the intervals, up to ``now``, in which a tab's latest chat was over ``max_age`` seconds old."""
    chat = _explode_tabs(items.filter(f"window_s <= {now} AND NOT {_IS_VIEWER_ITEM}"))
    return (
        find_gaps(chat, ["tab"], max_age, time="window_s")
        .selectExpr(
            "tab",
            f"gap_from + {max_age + 1} AS stale_from",
            f"coalesce(gap_to - 1, {now}) AS stale_to",
        )
        .filter("stale_from <= stale_to")
        .selectExpr(
            "*",
            "stale_to - stale_from + 1 AS stale_seconds",
            f"stale_to = {now} AS ongoing",
        )
    )


def channel_activity(recent: DataFrame, now: int) -> DataFrame:
    """Compute each tab's ``messages``, mean ``sentiment`` and latest top ``emote`` over the last ``TILE_SECONDS``.

    The all-channels tab is always present, even when there is no chat.
    """
    in_window = f"window_s >= {now - TILE_SECONDS}"
    latest_emote = f"max_by(top_emote, struct(window_s, channel)) FILTER (WHERE {in_window} AND top_emote <> '')"
    all_channels_tab = recent.sparkSession.sql("SELECT string(NULL) AS tab")
    return (
        union_all([_explode_tabs(recent), all_channels_tab])
        .selectExpr("*", f"IF({in_window}, msg_count, 0) AS counted")
        .groupBy("tab")
        .agg(
            F.expr("sum(counted) AS messages"),
            score_total("avg_sentiment", "counted").alias("mood"),
            F.expr(f"{latest_emote} AS emote"),
        )
        .selectExpr(
            "tab",
            "messages",
            "coalesce(try_divide(mood, messages * 1e6), 0) AS sentiment",
            "emote",
        )
    )


def live_board(items: DataFrame, now: int, channel: str | None = None) -> DataFrame:
    """Build the summary tiles for every tab, or only for the given ``channel``."""
    recent = recent_metrics(items, now)
    top_emotes = emote_leaderboard(recent, size=1).selectExpr("tab", "emote AS leader")
    viewer_totals = (
        _explode_tabs(current_viewers(items, now))
        .groupBy("tab")
        .agg(
            F.expr("sum(viewers) AS viewers"),
            F.expr("max(game) FILTER (WHERE tab IS NOT NULL) AS game"),
        )
    )
    tiles = channel_activity(recent, now)
    # Force sort-merge joins: both have a row per channel, but Spark would broadcast them based on compressed item size.
    for tab_metrics in (top_emotes, viewer_totals):
        tiles = null_safe_join(tiles, tab_metrics.hint("merge"), ["tab"], "left")
    board = tiles.withColumns(
        {
            "label": sentiment_label("sentiment"),
            "is_stale": feed_staleness(recent, now).select("is_stale").scalar(),
        }
    ).selectExpr(
        "tab",
        "messages",
        f"messages / {TILE_SECONDS} AS rate",
        "sentiment",
        "label",
        "least(greatest(50 + 50 * sentiment, 0), 100) AS gauge",
        "coalesce(emote, leader) AS emote",
        "coalesce(viewers, 0) AS viewers",
        "game",
        "is_stale",
    )
    return board if channel is None else select_tab(board, recent, channel)


_CHART_BUILDERS = {
    "emotes": emote_leaderboard,
    "rate": rate_series,
    "sentiment": sentiment_series,
}

PANEL_COLUMNS = {
    "tiles": (
        "tab",
        "messages",
        "rate",
        "sentiment",
        "label",
        "gauge",
        "emote",
        "viewers",
        "game",
        "is_stale",
    ),
    "emotes": ("tab", "place", "emote", "weight", "pct"),
    "rate": ("tab", "bucket_s", "channel", "messages"),
    "sentiment": ("tab", "bucket_s", "sentiment"),
    "viewers": ("channel", "viewers", "game", "window_s", "place", "pct"),
}
PANELS = tuple(PANEL_COLUMNS)

BOARD_SCHEMA: Schema = {
    "panel": "string",
    "tab": "string",
    "place": "bigint",
    "bucket_s": "bigint",
    "channel": "string",
    "now_s": "bigint",
    "messages": "bigint",
    "rate": "double",
    "sentiment": "double",
    "label": "string",
    "gauge": "double",
    "emote": "string",
    "weight": "bigint",
    "pct": "int",
    "viewers": "bigint",
    "game": "string",
    "window_s": "bigint",
    "is_stale": "boolean",
}


def build_panel(
    items: DataFrame, name: str, now: int, channel: str | None = None
) -> DataFrame:
    """Build one of ``PANELS`` for every tab or a single ``channel``. The viewer ranking always covers all channels."""
    if name == "tiles":
        return live_board(items, now, channel)
    if name == "viewers":
        return viewer_ranking(current_viewers(items, now))
    recent = recent_metrics(items, now)
    chart = _CHART_BUILDERS[name](recent)
    return chart if channel is None else select_tab(chart, recent, channel)


def build_board(
    items: DataFrame, now: int | None, panels: Sequence[str] = PANELS
) -> DataFrame:
    """Union panels into one table, with nulls in the columns a panel lacks. ``now`` is None for an empty store."""
    panel_dfs = (
        build_panel(items, name, now or 0).withColumn("panel", F.lit(name))
        for name in panels
    )
    board = union_all(
        [empty_dataframe(items.sparkSession, BOARD_SCHEMA), *panel_dfs]
    ).withColumn("now_s", F.lit(now))
    return board.selectExpr(
        *(
            f"CAST({name} AS {data_type}) AS {name}"
            for name, data_type in BOARD_SCHEMA.items()
        )
    )


def extract_panel(board: DataFrame, name: str, channel: str | None = None) -> DataFrame:
    """Extract one panel from a :func:`build_board` result, matching the output of :func:`build_panel`."""
    panel = board.filter(F.col("panel") == name).select(*PANEL_COLUMNS[name])
    if channel is None or "tab" not in panel.columns:
        return panel
    return select_tab(panel, board.selectExpr("tab AS channel"), channel)


def extend_daily_trend(daily_totals: DataFrame, items: DataFrame) -> DataFrame:
    """Merge batch totals from ``reports.daily_channel_totals`` with later live metrics, per channel and day.

    Live metrics start after the second of a channel's last batch message, to avoid double counting. ``layer`` is
    'batch', 'live' or 'both'. Live metrics are provisional: they cover only the store's retention period and
    include events and redeliveries.
    """
    live = (
        items.filter(f"NOT {_IS_VIEWER_ITEM} AND msg_count > 0")
        .withColumn("dt", epoch_to_date("window_s").cast("string"))
        .join(
            daily_totals.select("dt", "channel", "last_ts"), ["dt", "channel"], "left"
        )
        .filter("last_ts IS NULL OR window_s > last_ts")
        .groupBy("dt", "channel")
        .agg(
            F.expr("sum(msg_count) AS messages"),
            score_total("coalesce(sent_sum, 0)").alias("mood"),
        )
    )
    layers = union_all(
        [
            daily_totals.selectExpr("*", "'batch' AS layer"),
            live.selectExpr("*", "'live' AS layer"),
        ]
    )
    return layers.groupBy("dt", "channel").agg(
        F.expr("sum(messages) AS messages"),
        mean_from_total("sum(mood)", "sum(messages)").alias("avg_sentiment"),
        F.expr("IF(count(*) > 1, 'both', max(layer)) AS layer"),
    )
