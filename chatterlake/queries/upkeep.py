"""Warehouse maintenance: incremental loads, change history, data repairs and data quality audits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatterlake import schemas
from chatterlake.jobs import increments
from chatterlake.jobs.warehouse import Warehouse, build_warehouse
from chatterlake.operators.joins import null_safe_join
from chatterlake.plans import audits, gold, history, monitoring, reports, silver
from chatterlake.plans.parsing import chat_records, decode_records
from chatterlake.queries.inputs import Inputs
from chatterlake.sources.stored import StoredTable, store


def _stored(inputs: Inputs, name: str, rows: DataFrame) -> StoredTable:
    table = Warehouse(inputs.spark, inputs.folder("warehouse")).table(name)
    table.overwrite(rows)
    return table


def _silver_increment(inputs: Inputs) -> DataFrame:
    return silver.silver_chat(inputs.scorer.score(inputs.dropped_chat()), inputs.salt)


def _with_outcome(
    stored_rows: DataFrame, changes: DataFrame, key: tuple[str, ...]
) -> DataFrame:
    return null_safe_join(
        stored_rows, changes.select(*key, "outcome"), key, "left"
    ).fillna({"outcome": "kept"})


def merge_silver_increment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write Silver and upsert the landing chat files into it; return the table with each row's merge outcome."""
    inputs = Inputs(spark, data_dir)
    table = _stored(inputs, "silver_chat", inputs.silver(by_day=True))
    changes = increments.merge_silver(table, _silver_increment(inputs))
    unchanged_rows = table.read(table.folders() - changes.days).withColumn(
        "outcome", F.lit("kept")
    )
    return _with_outcome(
        table.read(changes.days), changes.rows, silver.SILVER_KEY
    ).unionByName(unchanged_rows)


def merge_dim_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the user dimension and upsert users from the landing chat files; return it with each user's merge outcome."""
    inputs = Inputs(spark, data_dir)
    columns = ("user_key", "is_sub", "dt")
    table = _stored(inputs, "dim_user", gold.dim_user(inputs.silver(*columns)))
    changes = increments.merge_users(
        table, silver.silver_chat(inputs.dropped_chat(), inputs.salt, columns)
    )
    return _with_outcome(table.read(), changes, ("user_key",))


def refresh_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily totals, merge the landing chat files and refresh only the affected days; return the totals."""
    inputs = Inputs(spark, data_dir)
    table = _stored(inputs, "silver_chat", inputs.silver(by_day=True))
    totals = increments.store_daily_totals(table, inputs.folder("daily_totals"))
    changes = increments.merge_silver(table, _silver_increment(inputs), totals)
    return totals.read().withColumn(
        "refreshed", F.expr("string(dt)").isin(changes.days)
    )


def refresh_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the warehouse and merge the landing chat files into Silver and Gold; return the updated KPI totals."""
    inputs = Inputs(spark, data_dir)
    chat = inputs.scorer.score(inputs.chat())
    heartbeats = inputs.table("viewers_raw")
    warehouse = build_warehouse(
        chat, heartbeats, inputs.folder("warehouse"), inputs.salt, inputs.database
    )
    increments.refresh_warehouse(warehouse, _silver_increment(inputs))
    return reports.kpi_totals(warehouse.read_all())


def channel_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each room's name history, with the validity period of each name."""
    return history.channel_name_history(
        Inputs(spark, data_dir).silver("room_id", "ts", "channel")
    )


def subscriber_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the subscription status history per user and room."""
    return history.subscriber_history(
        Inputs(spark, data_dir).silver("room_id", "user_key", "ts", "is_sub")
    )


def repair_channel_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair missing or invalid room IDs by channel name and quarantine unresolved rows; return all affected rows."""
    inputs = Inputs(spark, data_dir)
    unscored_chat = inputs.silver(
        *(name for name in schemas.SILVER_CHAT if name != "sentiment_score")
    )
    chat = store(
        unscored_chat.hint("rebalance", "dt"),
        inputs.folder("unrepaired"),
        partition_by="dt",
    ).read()
    orphan_rows = increments.repair_channel_keys(
        chat, inputs.folder("silver_chat"), inputs.folder("quarantine")
    )
    return orphan_rows.select(
        "ts", "channel", "room_id", "user_key", "msg_type", "channel_key", "outcome"
    )


def row_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile daily raw chat row counts with their processing outcomes."""
    return audits.row_count_reconciliation(Inputs(spark, data_dir).table("chat_raw"))


def event_payload_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the keys and value types found in event payloads."""
    return audits.event_payload_profile(Inputs(spark, data_dir).table("chat_raw"))


def pseudonym_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the users whose pseudonyms would collide at each key length."""
    inputs = Inputs(spark, data_dir)
    return audits.pseudonym_collisions(inputs.table("chat_raw"), inputs.salt)


def live_batch_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile live and batch counts per channel and minute, breaking down differences by cause."""
    return audits.live_batch_reconciliation(
        chat_records(Inputs(spark, data_dir).records())
    )


def delivery_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report total, rejected and late record counts and the maximum lag per stream and minute."""
    return monitoring.delivery_lag(decode_records(Inputs(spark, data_dir).records()))


def viewer_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect viewer counts below half or above twice the baseline from the surrounding minutes."""
    return monitoring.viewer_anomalies(Inputs(spark, data_dir).heartbeats())
