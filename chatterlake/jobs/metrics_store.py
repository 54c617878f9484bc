"""Storage and retention for the live metrics table."""

from pyspark.sql import DataFrame, SparkSession

from chatterlake import schemas
from chatterlake.functions.clock import time_bucket
from chatterlake.plans import deliveries
from chatterlake.plans.scoring import ChatScorer
from chatterlake.sources.stored import (
    StoredTable,
    empty_dataframe,
    collect_partition_names,
)

SLOT_SECONDS = 300

MAX_EMPTIED_SLOTS = 24
"""Emptied partitions leave their folders behind. Above this count, expiry rewrites the whole table to remove them."""


def open_store(spark: SparkSession, folder: str) -> StoredTable:
    """Return the metrics table in ``folder``.

    It is partitioned by time slot, so writes touch only the newest partitions and expiry only the oldest.
    """
    return StoredTable(
        spark, folder, {**schemas.METRICS_ITEM, "slot": "bigint"}, partition_by="slot"
    )


def with_slot(items_df: DataFrame) -> DataFrame:
    """Add the ``slot`` partition column."""
    return items_df.withColumn("slot", time_bucket("window_s", SLOT_SECONDS))


def overwrite_store(store: StoredTable, items_df: DataFrame) -> None:
    """Overwrite the metrics table with the given items."""
    store.overwrite(store.arrange(with_slot(items_df)))


def backfill_store(
    store: StoredTable, records_df: DataFrame, scorer: ChatScorer
) -> None:
    """Rebuild the metrics table from captured records, for example after an outage or a lexicon change.

    Each second's mean covers all of its records, whereas the live consumer keeps the mean of the last delivery.
    """
    empty_df = empty_dataframe(store.spark, schemas.METRICS_ITEM)
    items_df = deliveries.apply_deliveries(
        empty_df, deliveries.aggregate_deliveries(records_df, scorer)
    )
    overwrite_store(store, deliveries.recompute_avg_sentiment(items_df))


def expire_items(store: StoredTable, now: int) -> None:
    """Delete items that expire at or before ``now``. Items with a null ``expire_at`` never expire."""
    store.recover()
    if slots := collect_partition_names(
        store.read().filter(f"expire_at <= {now}"), "slot"
    ):
        if len(store.folders() - store.partitions()) > MAX_EMPTIED_SLOTS:
            slots = None
        store.rewrite(
            store.read(slots).filter(f"expire_at IS NULL OR expire_at > {now}"), slots
        )
