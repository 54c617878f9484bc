"""Streaming jobs that aggregate both record streams into the metrics store and publish the live board."""

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chatterlake import schemas
from chatterlake.jobs.metrics_store import SLOT_SECONDS, with_slot
from chatterlake.operators.joins import union_all
from chatterlake.plans import board, deliveries
from chatterlake.plans.scoring import ChatScorer
from chatterlake.sources import files
from chatterlake.sources.scratch import materialize
from chatterlake.sources.stored import empty_dataframe
from chatterlake.streaming.job import DeltaLog, SnapshotTable, StreamJob, cached


@dataclass(frozen=True)
class _Extent:
    """Min/max statistics for a set of delivery aggregates, used for data skipping.

    ``ids`` is the range of delivery IDs per slot, and ``seconds`` is the overall ``window_s`` range. ``now`` is the
    latest second for which the aggregates produce a metrics item.
    """

    ids: dict[str, list[int]] = field(default_factory=dict)
    seconds: list[int] = field(default_factory=list)
    now: int | None = None

    @classmethod
    def of(cls, aggregates: DataFrame) -> "_Extent":
        slot_stats = aggregates.groupBy("slot").agg(
            F.expr("array(min(batch_id), max(batch_id)) AS ids"),
            F.expr("array(min(window_s), max(window_s)) AS seconds"),
            F.expr("max(window_s) FILTER (WHERE kind <> 'rejected') AS now"),
        )
        rows = slot_stats.collect()
        seconds = _bounding_range(*(row.seconds for row in rows))
        now = _newest(*(row.now for row in rows))
        return cls({str(row.slot): row.ids for row in rows}, seconds, now)

    def joined(self, other: "_Extent") -> "_Extent":
        ids = {
            slot: _bounding_range(self.ids.get(slot, []), other.ids.get(slot, []))
            for slot in self.ids | other.ids
        }
        return _Extent(
            ids,
            _bounding_range(self.seconds, other.seconds),
            _newest(self.now, other.now),
        )

    def slots_meeting(self, other: "_Extent") -> set[str]:
        """Return the slots whose delivery ID range overlaps any range in ``other``."""
        other_ranges = other.ids.values()
        return {
            slot
            for slot, (low, high) in self.ids.items()
            if any(low <= b and a <= high for a, b in other_ranges)
        }


def _bounding_range(*ranges: list[int]) -> list[int]:
    bounds = list(chain(*ranges))
    return [min(bounds), max(bounds)] if bounds else []


def _newest(*timestamps: int | None) -> int | None:
    return max((ts for ts in timestamps if ts is not None), default=None)


class LiveMetrics(StreamJob):
    """Aggregate the records of both streams into per-channel, per-second items in the metrics store.

    Incrementing the store directly would double-count a retried micro-batch. Instead, each micro-batch logs its
    aggregates, recomputes only the affected seconds from the log and the ``initial`` items, and upserts the results.
    If it contains the rest of an earlier delivery, however late, that delivery is moved to its new second. The store
    is therefore independent of micro-batch boundaries, stops and restarts. The initial items, such as a backfill,
    must be stored outside the job's folder and passed in on every start.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        scorer: ChatScorer,
        initial: DataFrame | None = None,
    ):
        super().__init__(spark, folder)
        self._scorer = scorer
        self._initial = initial
        upsert_schema = {
            **schemas.METRICS_ITEM,
            "version": "bigint",
            "present": "boolean",
        }
        self._items = DeltaLog(
            spark, f"{folder}/store", upsert_schema, _get_latest_versions
        )
        self._tallies = DeltaLog(
            spark,
            f"{folder}/tallies",
            deliveries.DELIVERY_AGGREGATE_SCHEMA,
            _merge_aggregates,
        )

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        if self._initial is not None and self._tallies.is_new():
            initial_items = with_slot(self._initial).selectExpr(
                "*", "-1L AS version", "true AS present"
            )
            self._items.append(initial_items.hint("rebalance", "slot"), -1)
        return super().start(*streams, every=every)

    def prepare(self, *streams: DataFrame) -> DataFrame:
        return union_all(streams).select("seq", "batch_id", "arrived_at", "payload")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        with cached(
            with_slot(deliveries.aggregate_deliveries(batch, self._scorer))
        ) as changes:
            log_stats, change_stats = self._logged(), _Extent.of(changes)
            if overlapping_slots := log_stats.slots_meeting(change_stats):
                # The "batch_id" column holds the delivery ID, not Spark's micro-batch ID.
                in_range = F.col("batch_id").between(
                    *_bounding_range(*change_stats.ids.values())
                )
                previous = self._tallies.read(
                    overlapping_slots, before=batch_id
                ).filter(in_range)
                changes = materialize(
                    with_slot(deliveries.compute_delivery_deltas(previous, changes))
                )
                change_stats = _Extent.of(changes)
            if slots := set(change_stats.ids):
                self._tallies.change(changes, slots, batch_id)
                files.write_text(
                    self.spark,
                    f"{self.folder}/extent.json",
                    json.dumps(asdict(log_stats.joined(change_stats))),
                )
                self._items.change(
                    self._upserts(changes, change_stats).selectExpr(
                        "*", f"{batch_id}L version"
                    ),
                    slots,
                    batch_id,
                )

    def result(self) -> DataFrame:
        return self.items()

    def items(self, since: int | None = None) -> DataFrame:
        """Return the items in the store, optionally limited to those at or after ``since``, in epoch seconds."""
        items = self._items.current(
            None if since is None else since - SLOT_SECONDS
        ).select(*schemas.METRICS_ITEM)
        return items if since is None else items.filter(f"window_s >= {since}")

    def _logged(self) -> _Extent:
        return _Extent(
            **json.loads(
                files.read_text(self.spark, f"{self.folder}/extent.json") or "{}"
            )
        )

    def _upserts(self, changes: DataFrame, change_stats: _Extent) -> DataFrame:
        """Recompute the items for the changed seconds, adding a tombstone for each item a delivery moved out of."""

        def filter_to_changed_seconds(df: DataFrame) -> DataFrame:
            # The range predicate lets Parquet skip the initial items and earlier micro-batches in a slot.
            in_range = df.filter(F.col("window_s").between(*change_stats.seconds))
            return in_range.join(
                changes.select("window_s").distinct(), "window_s", "left_semi"
            )

        initial = (
            empty_dataframe(self.spark, schemas.METRICS_ITEM)
            if self._initial is None
            else self._initial
        )
        aggregates = deliveries.merge_aggregates(
            filter_to_changed_seconds(self._tallies.read(change_stats.ids))
        )
        items = deliveries.apply_deliveries(
            filter_to_changed_seconds(initial), aggregates
        )
        deletes = changes.filter("uses < 0 AND kind <> 'rejected'").selectExpr(
            deliveries.ITEM_KEY_EXPR, "window_s"
        )
        return with_slot(
            union_all(
                [
                    items.selectExpr("*", "true AS present"),
                    deletes.selectExpr("*", "false present"),
                ]
            )
        )


def _merge_aggregates(pieces: DataFrame) -> DataFrame:
    return with_slot(deliveries.merge_aggregates(pieces))


def _get_latest_versions(upserts: DataFrame) -> DataFrame:
    row_number_expr = "row_number() OVER (PARTITION BY channel, window_s ORDER BY version DESC, present DESC)"
    return (
        upserts.selectExpr("*", f"{row_number_expr} AS turn")
        .filter("turn = 1 AND present")
        .drop("turn")
    )


class LiveBoard(LiveMetrics):
    """Maintain the metrics store, enforce its retention period and publish the board after every micro-batch.

    Each snapshot contains all ``panels``, computed from one consistent state of the store as of the latest second
    written. Expired items are filtered out immediately, and their files are deleted once the whole slot has expired.
    Delivery aggregates are retained, because the rest of a delivery may still arrive.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        scorer: ChatScorer,
        panels: Sequence[str] = board.PANELS,
    ):
        super().__init__(spark, folder, scorer)
        self._panels = panels

    def process(self, batch: DataFrame, batch_id: int) -> None:
        super().process(batch, batch_id)
        now = self._logged().now
        if now is not None:
            self._items.clear_until(
                now - deliveries.RETENTION_SECONDS - SLOT_SECONDS + 1
            )
        recent = materialize(self.items(since=(now or 0) - board.LOOKBACK_SECONDS))
        _board_snapshot_table(self.spark, self.folder).publish(
            board.build_board(recent, now, self._panels), batch_id
        )

    def result(self) -> DataFrame:
        return read_published_board(self.spark, self.folder)

    def items(self, since: int | None = None) -> DataFrame:
        return self._unexpired(super().items(since))

    def _upserts(self, changes: DataFrame, change_stats: _Extent) -> DataFrame:
        return self._unexpired(super()._upserts(changes, change_stats))

    def _unexpired(self, items: DataFrame) -> DataFrame:
        return items.filter(
            f"window_s > {(self._logged().now or 0) - deliveries.RETENTION_SECONDS}"
        )


def read_published_board(spark: SparkSession, folder: str) -> DataFrame:
    """Read the latest complete :class:`LiveBoard` snapshot, falling back to the board for an empty store."""
    snapshot = _board_snapshot_table(spark, folder).latest()
    return (
        board.build_board(empty_dataframe(spark, schemas.METRICS_ITEM), None, ["tiles"])
        if snapshot is None
        else snapshot
    )


def _board_snapshot_table(spark: SparkSession, folder: str) -> SnapshotTable:
    return SnapshotTable(spark, f"{folder}/board", board.BOARD_SCHEMA)
