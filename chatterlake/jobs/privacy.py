"""Taking people out of the data: a pseudonymized copy of the logs, and erasure on request."""

import logging
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from chatterlake import schemas
from chatterlake.functions.identity import pseudonymize
from chatterlake.functions.strict_json import json_string, drop_json_key
from chatterlake.jobs.warehouse import Warehouse
from chatterlake.operators.joins import union_all
from chatterlake.operators.json_rows import JSON_TEXT
from chatterlake.plans import gold
from chatterlake.plans.parsing import CHAT_FIELDS, parse_valid_rows, parse_lines
from chatterlake.session import run_concurrently
from chatterlake.sources import files
from chatterlake.sources.drop_folder import CHAT_FILES, read_lines
from chatterlake.sources.scratch import materialize
from chatterlake.sources.stored import StoredTable, collect_partition_names

logger = logging.getLogger(__name__)

RECIPIENT_KEY = "recipientId"

MAX_BROADCAST_REQUESTS = 250_000
"""Up to this many users to erase are handed to every task, so that stored rows stay in place. More are joined."""

SHARED_FIELDS = {
    "file_path": "string",
    **{
        name: kind
        for name, kind in schemas.SILVER_CHAT.items()
        if name not in ("sentiment_score", "dt")
    },
    "event_info": JSON_TEXT,
    "recipient_key": "string",
}

# A character that follows an '@', or one that was just matched, and is no white space.
_MENTION_PATTERN = r"(?:(?<=@)|\G(?!\A))\S"


def anonymize_chat_logs(
    spark: SparkSession, input_folder: str, output_folder: str, salt: str
) -> int:
    """Replace ``output_folder`` by the good chat lines without ids and names. Returns how many bad ones were left out.

    Writers and gift recipients get the keys that they have in a warehouse with this salt. Mentions are starred out
    character by character, so emote spans still fit.
    """
    if not salt:
        raise ValueError("pseudonyms need a salt")
    counts = Observation()
    parsed = parse_lines(read_lines(spark, input_folder, CHAT_FILES), CHAT_FIELDS)
    counted = parsed.observe(
        counts, F.expr("count_if(status IN ('malformed', 'mistyped')) AS bad")
    )
    shared = counted.filter("status = 'good'").withColumn(
        "recipient", json_string("event_info", RECIPIENT_KEY)
    )
    masked = shared.withColumns(
        {
            "user_key": pseudonymize("user_id", salt),
            "recipient_key": pseudonymize("nullif(recipient, '')", salt),
            "text": F.regexp_replace("text", _MENTION_PATTERN, "*"),
            "event_info": drop_json_key("event_info", RECIPIENT_KEY),
        }
    )
    plain = F.to_json(
        F.struct(*(name for name in SHARED_FIELDS if name != "event_info"))
    )
    opening = F.expr("""concat('{"event_info":', coalesce(event_info, 'null'), ',')""")
    masked.select(F.concat(opening, F.substr(plain, F.lit(2)))).write.mode(
        "overwrite"
    ).text(output_folder)
    bad = counts.get.get("bad", 0)
    logger.info("Left %d bad lines out of %s.", bad, output_folder)
    return bad


def read_anonymized(spark: SparkSession, folder: str) -> DataFrame:
    """The rows that :func:`anonymize_chat_logs` wrote."""
    return parse_valid_rows(
        spark.read.text(files.escape_glob(folder), lineSep="\n").toDF("line_text"),
        SHARED_FIELDS,
    )


def erase_users(
    bronze_chat: StoredTable, warehouse: Warehouse, requests: DataFrame, salt: str
) -> DataFrame:
    """Delete what the ``user_id`` values of ``requests`` wrote, and take their ids out of gifts to them.

    ``bronze_chat`` is raw chat stored by ``dt``. Only days with something to erase are rewritten. Silver comes last,
    so after a stop the job is simply run again. Returns, per ``table_name`` and ``dt``, the ``rows_before``, the
    ``rows_after`` and how many were ``redacted``.
    """
    ids = materialize(
        requests.select("user_id", pseudonymize("user_id", salt).alias("user_key"))
        .dropna()
        .distinct()
    )
    if in_place := ids.count() <= MAX_BROADCAST_REQUESTS:
        ids = F.broadcast(ids)
    gold_names = [model.__name__ for model in gold.CHAT_FACTS + gold.CHAT_DIMENSIONS]
    tables = {
        "bronze_chat": bronze_chat,
        **{name: warehouse.table(name) for name in ("silver_chat", *gold_names)},
    }
    # Silver is counted by channel too, so the same pass shows which channels and days keep a row.
    detail = {"silver_chat": ("room_id", "channel")}
    counts = (
        _count_affected_rows(
            name, table, _flag_for_erasure(table.read(), ids), *detail.get(name, ())
        )
        for name, table in tables.items()
    )
    before = materialize(union_all(counts))
    due = before.filter("erased + redacted > 0")
    losses = dict(due.groupBy("table_name").sum("erased").collect())

    def erase(name: str) -> None:
        table = tables[name]
        table.recover()
        if name in losses:
            days = (
                collect_partition_names(due.filter(f"table_name = '{name}'"), "dt")
                if table.partition_by
                else None
            )
            table.rewrite(
                _apply_erasure(table.read(days), ids), days, arranged=in_place
            )
        table.clear_staging()

    if losses.get("silver_chat"):
        remaining = before.filter("table_name = 'silver_chat' AND rows > erased")
        for model in (gold.dim_channel, gold.dim_date):
            tables[model.__name__].overwrite(model(remaining))
    run_concurrently(
        warehouse.spark, [partial(erase, name) for name in ("bronze_chat", *gold_names)]
    )
    erase("silver_chat")

    after = union_all(
        _count_affected_rows(name, table, table.read())
        for name, table in tables.items()
    )
    both = union_all(
        [
            before.withColumnRenamed("rows", "rows_before"),
            after.withColumnRenamed("rows", "rows_after"),
        ]
    )
    figures = (
        F.expr(f"coalesce(sum({name}), 0) AS {name}")
        for name in ("rows_before", "rows_after", "redacted")
    )
    return both.groupBy("table_name", "dt").agg(*figures)


def _flag_for_erasure(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """Add whether a row is to be ``erased`` or ``redacted``, as far as its table has writers and payloads."""
    for key in {"user_id", "user_key"}.intersection(rows.columns):
        rows = rows.join(ids.selectExpr(key, "true AS erased").distinct(), key, "left")
    if "event_info" in rows.columns:
        # A key is either written out or holds an escape, so no other payload has to be parsed.
        may_be_gift = F.col("event_info").contains(RECIPIENT_KEY) | F.col(
            "event_info"
        ).contains("\\")
        recipient = F.when(
            F.expr("erased IS NULL") & may_be_gift,
            json_string("event_info", RECIPIENT_KEY),
        )
        gifts = rows.withColumn("recipient", recipient)
        rows = gifts.join(
            ids.selectExpr("user_id AS recipient", "true AS redacted"),
            "recipient",
            "left",
        )
    return rows


def _apply_erasure(rows: DataFrame, ids: DataFrame) -> DataFrame:
    kept = _flag_for_erasure(rows, ids).filter("erased IS NULL")
    if "redacted" in kept.columns:
        payload = F.when(
            F.col("redacted"), drop_json_key("event_info", RECIPIENT_KEY)
        ).otherwise(F.col("event_info"))
        kept = kept.withColumn("event_info", payload)
    return kept.select(*rows.columns)


def _count_affected_rows(
    name: str, table: StoredTable, rows: DataFrame, *detail: str
) -> DataFrame:
    marks = (
        F.expr(f"count({mark if mark in rows.columns else 'NULL'}) AS {mark}")
        for mark in ("erased", "redacted")
    )
    days = rows.groupBy(
        F.lit(name).alias("table_name"),
        F.expr(f"date({table.partition_by or 'NULL'}) AS dt"),
        *detail,
    )
    return days.agg(F.expr("count(*) AS rows"), *marks)
