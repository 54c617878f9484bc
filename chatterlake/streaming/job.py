"""Base classes and idempotent sinks shared by the streaming jobs.

The jobs accept arbitrarily late records, so Spark's state store could never evict anything. Instead, they keep
their state in tables partitioned by time slot, to which each micro-batch appends only its changes.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from chatterlake.schemas import Schema
from chatterlake.sources import files
from chatterlake.sources.scratch import scratch_scope
from chatterlake.sources.stored import (
    NULL_PARTITION,
    StoredTable,
    empty_dataframe,
    collect_partition_names,
)

IDLE_SLOT_COMPACTION_THRESHOLD = 8
ACTIVE_SLOT_COMPACTION_THRESHOLD = 512
"""Number of micro-batch folders that triggers compaction of an idle slot, and of one that is still being written."""


class StreamJob(ABC):
    """A streaming query that maintains tables in ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume the job.

        ``every`` is the trigger interval, such as '2 seconds'. Without it, the job stops once it has caught up.
        """
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.prepare(*streams)
            .writeStream.option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
            .foreachBatch(self._process_in_scope)
            .start()
        )

    def _process_in_scope(self, batch: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            self.process(batch, batch_id)

    @abstractmethod
    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming part of the query plan."""

    @abstractmethod
    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. After a failure, Spark retries the same batch with the same ``batch_id``."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output that the job has published so far."""


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a micro-batch for reuse across several actions, and unpersist it on exit."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


class _Pieces(StoredTable):
    """A stored table whose partitions hold one folder per micro-batch."""

    def pieces(self, partition: str) -> int:
        return len(
            files.glob(
                self.spark,
                f"{files.escape_glob(self.path)}/{self.partition_by}={partition}/micro_batch=*",
            )
        )

    def _write(
        self, rows: DataFrame, folder: str, partitions: Collection[str] | None
    ) -> None:
        if partitions is None:
            return super()._write(rows, folder, None)
        for partition in partitions:
            writer = (
                rows.filter(self.in_partitions([partition]))
                .drop(self.partition_by)
                .write.mode("overwrite")
            )
            writer.option("partitionOverwriteMode", "static")
            writer.parquet(
                f"{folder}/{self.partition_by}={partition}", partitionBy="micro_batch"
            )


class BatchLog:
    """An append-only table partitioned by micro-batch, so that a retried batch overwrites only its own rows."""

    def __init__(
        self, spark: SparkSession, path: str, schema: Schema, slot: str | None = None
    ):
        self._columns = list(schema)
        self._layout = [slot, "micro_batch"] if slot else ["micro_batch"]
        self._table = _Pieces(
            spark, path, {**schema, "micro_batch": "bigint"}, self._layout[0]
        )

    def append(self, rows: DataFrame, batch_id: int) -> None:
        """Append the rows of micro-batch ``batch_id``."""
        writer = rows.selectExpr(
            *self._columns, f"{batch_id}L AS micro_batch"
        ).write.partitionBy(*self._layout)
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(
            self._table.path
        )

    def read(
        self, slots: Collection[str] | None = None, before: int | None = None
    ) -> DataFrame:
        """Read the table, optionally limited to the given ``slots`` and to micro-batch IDs less than ``before``."""
        rows = self._table.read(slots)
        return (
            rows if before is None else rows.filter(f"micro_batch < {before}")
        ).drop("micro_batch")

    def is_new(self) -> bool:
        """Return True if nothing has ever been appended."""
        return not self._table.folders()

    def clear_until(self, cutoff: int) -> None:
        """Clear the time slots up to and including ``cutoff``, scanning back only to the last cleared slot."""
        expired_slots = sorted(
            (slot for slot in self._table.folders() if int(slot) <= cutoff),
            key=int,
            reverse=True,
        )
        non_empty_slots = list(
            takewhile(lambda slot: self._table.partitions([slot]), expired_slots)
        )
        self._table.clear(non_empty_slots[::-1])


class DeltaLog(BatchLog):
    """A merge-on-read table that stores each micro-batch's changes and applies ``merge`` to get the current rows.

    Rows are partitioned by time ``slot``. The output of ``merge`` must also be valid input, so that a slot with many
    micro-batches can be compacted. Each micro-batch writes only its own changes, regardless of the size of its slots.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        merge: Callable[[DataFrame], DataFrame],
    ):
        super().__init__(spark, path, {**schema, "slot": "bigint"}, "slot")
        self.merge = merge
        self._last_slots: set[str] = set()

    def change(self, rows: DataFrame, slots: set[str], batch_id: int) -> None:
        """Append a micro-batch's changes, which fall in ``slots``. The plan for ``rows`` must not read this log."""
        self._table.recover()
        thresholds = dict.fromkeys(
            self._last_slots, IDLE_SLOT_COMPACTION_THRESHOLD
        ) | dict.fromkeys(slots, ACTIVE_SLOT_COMPACTION_THRESHOLD)
        if to_compact := {
            slot
            for slot, threshold in thresholds.items()
            if self._table.pieces(slot) >= threshold
        }:
            merged = self.merge(self.read(to_compact, before=batch_id))
            self._table.rewrite(
                merged.selectExpr(*self._columns, f"{batch_id - 1}L AS micro_batch"),
                to_compact,
            )
        self.append(rows, batch_id)
        self._last_slots = slots

    def current(self, since: int | None = None) -> DataFrame:
        """Return the merged rows, optionally limited to slots that start at or after ``since``."""
        return self.merge(self.read(None if since is None else self.slots_from(since)))

    def slots_from(self, since: int) -> set[str]:
        """Return the stored slots that start at or after ``since``, in epoch seconds."""
        return {
            slot
            for slot in self._table.folders() - {NULL_PARTITION}
            if int(slot) >= since
        }


class SnapshotTable:
    """A small table that each micro-batch fully overwrites, such as one with a row per channel.

    Snapshots alternate between two folders, so the previous one stays intact for readers and as the starting
    state if the micro-batch is retried.
    """

    def __init__(self, spark: SparkSession, path: str, schema: Schema):
        self._spark = spark
        self._schema = schema
        self._pointer = f"{path}/latest"
        self._sides = [
            StoredTable(spark, f"{path}/{parity}", schema) for parity in ("even", "odd")
        ]

    def publish(self, rows: DataFrame, batch_id: int) -> None:
        """Write the snapshot for micro-batch ``batch_id`` and mark it as the latest."""
        self._sides[batch_id % 2].overwrite(rows)
        files.write_text(self._spark, self._pointer, str(batch_id))

    def before(self, batch_id: int) -> DataFrame:
        """Return the snapshot that micro-batch ``batch_id`` starts from."""
        return (
            self._sides[(batch_id - 1) % 2].read()
            if batch_id
            else empty_dataframe(self._spark, self._schema)
        )

    def latest(self) -> DataFrame | None:
        """Return the latest complete snapshot, or None if none has been published."""
        batch_id = files.read_text(self._spark, self._pointer)
        return self._sides[int(batch_id) % 2].read() if batch_id else None


class PartialAggregates(StreamJob):
    """An aggregation job that stores partial aggregates for each micro-batch and merges them on read."""

    def __init__(self, spark: SparkSession, folder: str, schema: Schema):
        super().__init__(spark, folder)
        self.parts = DeltaLog(spark, f"{folder}/parts", schema, self.merge)

    @abstractmethod
    def condense(self, batch: DataFrame) -> DataFrame:
        """Compute a micro-batch's partial aggregates, including the ``slot`` partition column."""

    @abstractmethod
    def merge(self, partials: DataFrame) -> DataFrame:
        """Merge partial aggregates into one row per key."""

    def process(self, batch: DataFrame, batch_id: int) -> None:
        with cached(self.condense(batch)) as partials:
            if slots := collect_partition_names(partials, "slot"):
                self.parts.change(partials, slots, batch_id)
