"""Parse and serialize wire formats: JSON lines from landing files, and chat and heartbeat stream records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatterlake import schemas
from chatterlake.functions.strict_json import json_value
from chatterlake.functions.text import is_blank
from chatterlake.operators.json_rows import IDENTIFIER, JSON_TEXT, with_json_fields

CHAT_FIELDS = {**schemas.CHAT, "user_id": IDENTIFIER, "event_info": JSON_TEXT}
RECORD_FIELDS = {**CHAT_FIELDS, **schemas.HEARTBEAT}

UNKNOWN_CHANNEL = "unknown"


def parse_lines(lines: DataFrame, schema: schemas.Schema) -> DataFrame:
    """Parse each ``line_text`` into columns and add a ``status``: 'good', 'mistyped', 'blank' or 'malformed'."""
    status = (
        F.when(F.expr("is_object"), F.expr("IF(is_mistyped, 'mistyped', 'good')"))
        .when(is_blank("line_text"), "blank")
        .otherwise("malformed")
    )
    return (
        with_json_fields(lines, "line_text", schema)
        .withColumn("status", status)
        .drop("is_object", "is_mistyped")
    )


def parse_valid_rows(lines: DataFrame, schema: schemas.Schema) -> DataFrame:
    """Parse the lines and return the ``schema`` columns of the valid ones."""
    return parse_lines(lines, schema).filter("status = 'good'").select(*schema)


def decode_records(records: DataFrame) -> DataFrame:
    """Replace each base64 ``payload`` with its parsed fields and a ``kind``: 'chat', 'heartbeat' or 'rejected'.

    The input may mix both streams, since records are classified by content: a heartbeat has a viewer count
    and no message type. Bad records never fail the job. A mistyped field becomes null, and a record that cannot be
    decoded, or a heartbeat without a valid count, is rejected with all fields null.
    """
    with_bytes = records.selectExpr("*", "try_to_binary(payload, 'base64') AS _bytes")
    # Spark's decoder also accepts whitespace and missing padding. Either breaks the 4:3 length ratio checked here.
    padding = "int(endswith(payload, '=')) + int(endswith(payload, '=='))"
    is_strict_base64 = (
        f"3L * octet_length(payload) = 4L * (octet_length(_bytes) + {padding})"
    )
    with_text = with_bytes.selectExpr(
        "*", f"IF({is_strict_base64}, try_validate_utf8(string(_bytes)), NULL) AS _text"
    )
    parsed = with_json_fields(
        with_text, "_text", RECORD_FIELDS, watched=["viewer_count"]
    ).withColumns(
        {
            "channel": F.expr(f"coalesce(nullif(channel, ''), '{UNKNOWN_CHANNEL}')"),
            "kind": F.expr("""CASE WHEN NOT is_object THEN 'rejected'
                    WHEN NOT has_viewer_count OR msg_type <> '' THEN 'chat'
                    WHEN viewer_count IS NULL THEN 'rejected'
                    ELSE 'heartbeat' END"""),
        }
    )
    envelope_cols = [name for name in records.columns if name != "payload"]
    field_exprs = [
        f"IF(kind = 'rejected', NULL, {name}) AS {name}" for name in RECORD_FIELDS
    ]
    return parsed.selectExpr(*envelope_cols, "kind", *field_exprs)


def chat_records(records: DataFrame) -> DataFrame:
    """Return the decoded chat messages and events, including redelivered duplicates."""
    return decode_records(records).filter("kind = 'chat'")


def heartbeat_records(records: DataFrame) -> DataFrame:
    """Return the decoded heartbeats."""
    return decode_records(records).filter("kind = 'heartbeat'")


def payload_to_json(chat: DataFrame) -> DataFrame:
    """Serialize a struct or map ``event_info`` to JSON. No-op if the column is missing or already a string."""
    if dict(chat.dtypes).get("event_info", "string") == "string":
        return chat
    return chat.withColumn("event_info", F.to_json("event_info"))


def record_key(df: DataFrame) -> Column:
    """Return the key for publishing chat or heartbeats: the room id as a string, or '0' if it is missing."""
    return (
        F.expr("string(coalesce(room_id, 0))")
        if "room_id" in df.columns
        else F.lit("0")
    )


def to_keyed_records(df: DataFrame) -> DataFrame:
    """Serialize chat or heartbeats to ``key`` and ``value`` columns, where ``value`` is the row as a JSON object.

    ``event_info`` is embedded as nested JSON, or as null if it is invalid.
    """
    if "event_info" in df.columns:
        df = payload_to_json(df).withColumn("event_info", json_value("event_info"))
    value = F.to_json(F.struct("*"), {"ignoreNullFields": "false"})
    return df.select(record_key(df).alias("key"), value.alias("value"))
