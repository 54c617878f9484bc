"""Data quality audits: row count reconciliation, payload profiling and pseudonym collision checks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatterlake.functions import strict_json
from chatterlake.functions.clock import MINUTE, epoch_to_date, time_bucket
from chatterlake.functions.identity import pseudonymize
from chatterlake.operators.joins import union_all
from chatterlake.plans.silver import IS_MESSAGE, MESSAGE_KEY
from chatterlake.sources.scratch import materialize

KEY_LENGTHS = (4, 6, 8, 10, 12, 16)


def row_count_reconciliation(chat: DataFrame) -> DataFrame:
    """Break down each day's raw row count by drop reason and destination fact table."""
    key_counts = chat.groupBy(*MESSAGE_KEY).count()
    return key_counts.groupBy(epoch_to_date("ts").alias("dt")).agg(
        F.expr("sum(count) AS raw_rows"),
        F.expr("sum(IF(text IS NULL, count, 0)) AS null_text"),
        F.expr("sum(IF(text IS NULL, 0, count - 1)) AS duplicates"),
        F.expr("count_if(text IS NOT NULL AND msg_type IS NULL) AS untyped"),
        F.expr(f"count_if(text IS NOT NULL AND {IS_MESSAGE}) AS messages"),
        F.expr(f"count_if(text IS NOT NULL AND NOT {IS_MESSAGE}) AS events"),
    )


def event_payload_profile(chat: DataFrame) -> DataFrame:
    """Profile top-level event payload keys by message type and JSON type, with row counts and time ranges."""
    return (
        chat.filter("event_info <> '{}'")
        .select("msg_type", "ts", F.inline(strict_json.object_entries("event_info")))
        .groupBy(
            "msg_type",
            F.expr("key AS payload_key"),
            strict_json.type_name("value").alias("json_type"),
        )
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr("min(ts) AS first_ts"),
            F.expr("max(ts) AS last_ts"),
        )
    )


def pseudonym_collisions(
    chat: DataFrame, salt: str, key_lengths: Sequence[int] = KEY_LENGTHS
) -> DataFrame:
    """Count the user ids whose pseudonyms would collide at each key length."""
    key_length_expr = (
        f"explode(array({', '.join(map(str, key_lengths))})) AS key_length"
    )
    key_counts = (
        chat.select("user_id")
        .dropna()
        .distinct()
        .select(pseudonymize("user_id", salt, max(key_lengths)).alias("digest"))
        .selectExpr("digest", key_length_expr)
        .groupBy("key_length", F.expr("left(digest, key_length) AS key"))
        .count()
    )
    zero_counts = chat.sparkSession.sql(f"SELECT {key_length_expr}, 0L AS count")
    return (
        union_all([key_counts, zero_counts])
        .groupBy("key_length")
        .agg(
            F.expr("sum(count) AS user_ids"),
            F.expr("count(key) AS distinct_keys"),
            F.expr("sum(IF(count > 1, count, 0)) AS colliding_ids"),
        )
    )


def live_batch_reconciliation(chat_records: DataFrame) -> DataFrame:
    """Reconcile live and batch counts per channel and minute, itemizing the differences.

    The live path counts every record by arrival time. The batch path drops rows with null text, duplicates,
    non-message events and rows without a timestamp, and counts the rest by event time.
    """
    arrival_minute = time_bucket("unix_seconds(arrived_at)", MINUTE).alias("minute_s")
    record_groups = chat_records.groupBy(*MESSAGE_KEY, "channel", arrival_minute)
    record_groups = materialize(
        record_groups.agg(F.expr("count(*) AS records"), F.expr("min(seq) AS seq"))
    )

    # Count every record with text as a duplicate, then subtract one for each message's first occurrence.
    arrival_counts = record_groups.selectExpr(
        "channel",
        "minute_s",
        "records AS live_count",
        "IF(text IS NULL, records, 0) AS null_text",
        "IF(text IS NULL, 0, records) AS duplicates",
    )
    first_occurrences = (
        record_groups.filter("text IS NOT NULL")
        .groupBy(*MESSAGE_KEY)
        .agg(F.expr("min(struct(seq, channel, minute_s AS arrived)) AS earliest"))
        .withColumn("written", time_bucket("ts", MINUTE))
        .selectExpr(
            "earliest.*", "written", f"coalesce({IS_MESSAGE}, false) AS is_message"
        )
        .selectExpr("*", "is_message AND written <> arrived AS moved")
        .selectExpr(
            "*",
            "explode(IF(moved, array(arrived, written), array(arrived))) AS minute_s",
        )
        .selectExpr(
            "channel",
            "minute_s",
            "-int(minute_s = arrived) AS duplicates",
            "int(NOT is_message) AS non_messages",
            "int(is_message AND written IS NULL) AS undated",
            "int(moved AND minute_s = arrived) AS moved_out",
            "int(moved AND minute_s = written) AS moved_in",
            "int(is_message AND minute_s = written) AS batch_count",
        )
    )
    counts = union_all([arrival_counts, first_occurrences])
    sum_exprs = (
        F.expr(f"coalesce(sum({name}), 0) AS {name}")
        for name in counts.drop("channel", "minute_s").columns
    )
    return counts.groupBy("channel", "minute_s").agg(*sum_exprs)
