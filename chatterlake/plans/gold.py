"""Gold layer: a star schema of four dimensions and three fact tables, derived from Silver."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatterlake import schemas
from chatterlake.functions.clock import calendar_parts
from chatterlake.functions.exact import score_total
from chatterlake.functions.strict_json import json_uint
from chatterlake.plans.silver import IS_MESSAGE

# Maps chat fact columns to their Silver source columns where the names differ.
_SOURCE_COLUMNS = {
    "channel_key": "room_id",
    "date_key": "dt",
    "event_type": "msg_type",
    "msg_len": "text",
    "has_emote": "emotes",
    "raid_viewers": "event_info",
}

# Expression builders for derived fact columns. All other columns are copied from their source.
_FEATURE_BUILDERS = {
    "msg_len": lambda text_col: F.expr(f"length({text_col})"),
    "has_emote": lambda emotes_col: F.expr(f"{emotes_col} <> ''"),
    "raid_viewers": lambda payload_col: json_uint(payload_col, "viewerCount"),
}


def required_silver_columns(fact_columns: Sequence[str]) -> list[str]:
    """Return the Silver columns needed to build the given columns of either chat fact table."""
    return list(
        dict.fromkeys(
            ["msg_type", *(_SOURCE_COLUMNS.get(name, name) for name in fact_columns)]
        )
    )


def fact_message(
    silver_chat: DataFrame, columns: Sequence[str] = tuple(schemas.FACT_MESSAGE)
) -> DataFrame:
    """Build the message fact: one row per chat message or cheer, with derived features in place of the text."""
    return _select_fact_columns(silver_chat.filter(IS_MESSAGE), columns)


def fact_event(
    silver_chat: DataFrame, columns: Sequence[str] = tuple(schemas.FACT_EVENT)
) -> DataFrame:
    """Build the event fact: one row per non-message event, with raid viewer counts parsed from the payload."""
    return _select_fact_columns(silver_chat.filter(f"NOT {IS_MESSAGE}"), columns)


def _select_fact_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.select(
        [
            _FEATURE_BUILDERS.get(name, F.expr)(_SOURCE_COLUMNS.get(name, name))
            for name in columns
        ]
    ).toDF(*columns)


def preaggregate(silver_chat: DataFrame) -> DataFrame:
    """Pre-aggregate by all non-measure columns, for reports that need only totals.

    ``repeats`` is the row count per group. ``bits`` is summed, ``ts`` is the maximum, and ``sentiment_score`` is
    replaced by its total, ``mood``. Reports and checks accept facts and dimensions derived from the result.
    """
    measures = {
        "bits": F.expr("sum(bits) AS bits"),
        "ts": F.expr("max(ts) AS ts"),
        "sentiment_score": score_total("sentiment_score").alias("mood"),
    }
    agg_exprs = (expr for name, expr in measures.items() if name in silver_chat.columns)
    return silver_chat.groupBy(*silver_chat.drop(*measures).columns).agg(
        F.expr("count(*) AS repeats"), *agg_exprs
    )


def fact_viewer(silver_viewers: DataFrame) -> DataFrame:
    """Build the viewer fact: one row per heartbeat, keyed by channel name because heartbeats have no room id."""
    return silver_viewers.selectExpr(
        "ts",
        "channel AS channel_name",
        "dt AS date_key",
        "game AS game_name",
        "viewer_count",
    )


def dim_channel(silver_chat: DataFrame) -> DataFrame:
    """Build the channel dimension: one row per distinct pair of valid room id and channel name."""
    return (
        silver_chat.filter("room_id > 0")
        .selectExpr("room_id AS channel_key", "channel AS channel_name")
        .distinct()
    )


def dim_user(silver_chat: DataFrame) -> DataFrame:
    """Build the user dimension from messages and events, with an ever-subscribed flag and first-seen date."""
    return silver_chat.groupBy("user_key").agg(
        F.expr("bool_or(is_sub) AS ever_sub"), F.expr("min(dt) AS first_seen")
    )


def dim_date(silver_chat: DataFrame) -> DataFrame:
    """Build the date dimension: one row per date that has chat, with its weekday, year and month."""
    return (
        silver_chat.selectExpr("dt AS date_key")
        .distinct()
        .select("date_key", *calendar_parts("date_key"))
    )


def dim_game(silver_viewers: DataFrame) -> DataFrame:
    """Build the game dimension: one row per observed stream category."""
    return (
        silver_viewers.filter("game <> ''").selectExpr("game AS game_name").distinct()
    )


# Each model's function name is also its table name.
CHAT_FACTS = (fact_message, fact_event)
CHAT_DIMENSIONS = (dim_user, dim_channel, dim_date)
VIEWER_MODELS = (fact_viewer, dim_game)
