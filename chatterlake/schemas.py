"""Explicit schemas. Schema inference is avoided because it needs an extra pass over the input and loses rare fields."""

from collections.abc import Mapping

Schema = Mapping[str, str]
"""Mapping of column names to Spark SQL types, in column order."""

CHAT: Schema = {
    "ts": "double",
    "channel": "string",
    "room_id": "bigint",
    "msg_type": "string",
    "user_id": "string",
    "display_name": "string",
    "text": "string",
    "emotes": "string",
    "is_sub": "boolean",
    "is_mod": "boolean",
    "bits": "int",
    "event_info": "string",
}

HEARTBEAT: Schema = {
    "ts": "double",
    "channel": "string",
    "viewer_count": "int",
    "game": "string",
    "title": "string",
    "started_at": "string",
}

SILVER_CHAT: Schema = {
    "ts": "double",
    "channel": "string",
    "room_id": "bigint",
    "msg_type": "string",
    "user_key": "string",
    "text": "string",
    "emotes": "string",
    "is_sub": "boolean",
    "is_mod": "boolean",
    "bits": "int",
    "event_info": "string",
    "sentiment_score": "double",
    "dt": "date",
}

SILVER_VIEWERS: Schema = {**HEARTBEAT, "dt": "date"}

DIM_CHANNEL: Schema = {"channel_key": "bigint", "channel_name": "string"}

DIM_USER: Schema = {"user_key": "string", "ever_sub": "boolean", "first_seen": "date"}

DIM_DATE: Schema = {"date_key": "date", "dow": "int", "yr": "int", "mon": "int"}

DIM_GAME: Schema = {"game_name": "string"}

FACT_MESSAGE: Schema = {
    "ts": "double",
    "channel_key": "bigint",
    "user_key": "string",
    "date_key": "date",
    "bits": "int",
    "is_sub": "boolean",
    "is_mod": "boolean",
    "msg_len": "int",
    "has_emote": "boolean",
    "sentiment_score": "double",
}

FACT_EVENT: Schema = {
    "ts": "double",
    "channel_key": "bigint",
    "user_key": "string",
    "date_key": "date",
    "event_type": "string",
    "raid_viewers": "int",
}

FACT_VIEWER: Schema = {
    "ts": "double",
    "channel_name": "string",
    "date_key": "date",
    "game_name": "string",
    "viewer_count": "int",
}

SCORED_CHAT: Schema = {"file_path": "string", **CHAT, "sentiment_score": "double"}

ARCHIVED_LINE: Schema = {
    "file_path": "string",
    "line_no": "bigint",
    "line_text": "string",
}

REJECTED_LINE: Schema = {
    "file_path": "string",
    "line_text": "string",
    "reason": "string",
}

STREAM_RECORD: Schema = {
    "seq": "bigint",
    "stream_name": "string",
    "partition_key": "string",
    "batch_id": "bigint",
    "arrived_at": "timestamp",
    "payload": "string",
}

METRICS_ITEM: Schema = {
    "channel": "string",
    "window_s": "bigint",
    "msg_count": "bigint",
    "sent_sum": "double",
    "avg_sentiment": "double",
    "top_emote": "string",
    "channel_name": "string",
    "viewers": "int",
    "game": "string",
    "expire_at": "bigint",
}

EMOTE_WEIGHT: Schema = {"emote": "string", "weight": "double"}

LEXICON_WORD: Schema = {"token": "string", "kind": "string", "weight": "double"}


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string that Spark's readers accept."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())
