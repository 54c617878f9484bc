"""Split a corpus into balanced shards without splitting groups, using minimax contiguous partitioning.

Groups are ordered by hash, which also randomizes the corpus order. A shard capacity is feasible if greedy packing
fits all groups into the available shards, and a binary search finds the minimum feasible capacity (Pinar and
Aykanat, 2004). A feasibility check only needs the group at each shard boundary, so the layout stays in a DataFrame
and the search collects only a few pages around each boundary.

All row-level processing uses built-in Spark functions.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatterlake.operators.ranking import number_rows
from chatterlake.sources import files
from chatterlake.sources.scratch import materialize, scratch_scope

RECORD_OVERHEAD = 16

_PAGE_GROUPS = 128
_LOOKAHEAD_CUTS = 128
_BUCKET_BITS = 12


def stored_size(text: Column | str = "text") -> Column:
    """Return a document's size in bytes: its UTF-8 text length (0 if null) plus a fixed overhead."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("bigint") + RECORD_OVERHEAD


def shard_documents(docs: DataFrame, num_shards: int) -> DataFrame:
    """Add ``shard`` and ``slot`` columns, balancing shards by stored size and keeping identical texts together."""
    return assign_shards(
        docs, num_shards, stored_size(), F.coalesce("text", F.lit("")), F.col("doc_id")
    )


def write_shards(docs: DataFrame, output_dir: str, num_shards: int) -> DataFrame:
    """Write Parquet partitioned by ``shard`` to a new directory; return each shard's ``documents`` and ``size``.

    Each file holds a contiguous range of slots, so multiple tasks can write a large shard. Empty shards produce no
    partition directory and no summary row.
    """
    with scratch_scope():
        sharded_df = shard_documents(docs, num_shards)
        sharded_df.orderBy("shard", "slot").write.partitionBy("shard").parquet(
            output_dir
        )
    written_df = docs.sparkSession.read.schema(sharded_df.schema).parquet(
        files.escape_glob(output_dir)
    )
    return written_df.groupBy("shard").agg(
        F.expr("count(*) AS documents"), F.sum(stored_size()).alias("size")
    )


def assign_shards(
    df: DataFrame, num_shards: int, size: Column, group_key: Column, order_by: Column
) -> DataFrame:
    """Add a zero-based ``shard`` ID and a consecutive, zero-based ``slot`` within that shard to each row.

    Rows with the same ``group_key`` (including null) get consecutive slots in one shard, sorted by ``order_by`` with
    ties broken arbitrarily. The largest shard is minimized over all contiguous partitions of the layout. Every shard
    gets at least one group if there are enough; otherwise the trailing shards are empty. A null ``size`` counts as
    0, and each group has a minimum size of 1.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    keyed_df = df.select(
        F.struct("*").dropFields("shard", "slot").alias("row"),
        size.alias("size"),
        F.shiftrightunsigned(F.xxhash64(group_key), 1).alias("key"),
        order_by.alias("turn"),
    )
    with scratch_scope():
        sort_key, boundary_keys = _plan_shards(keyed_df, num_shards)
    sharded_df = keyed_df.withColumn("place", sort_key).selectExpr(
        "row", "place", "turn", f"{_shard_id_expr(boundary_keys)} AS shard"
    )
    numbered_df = number_rows(sharded_df, ["shard"], ["place", "turn"], "number")
    return numbered_df.selectExpr("row.*", "shard", "number - 1 AS slot")


class _Group(NamedTuple):
    start: int
    end: int
    place: int


class _ShardLayout:
    """Cumulative group offsets, stored in a DataFrame and cached on the driver in pages fetched on demand."""

    def __init__(self, groups_df: DataFrame, num_groups: int, total_size: int):
        self.total = total_size
        self._page = _PAGE_GROUPS * -(-total_size // num_groups)
        self._known: list[_Group] = []
        bucketed_df = groups_df.selectExpr(
            "*", f"shiftright(place, {63 - _BUCKET_BITS}) AS bucket"
        )
        # The bucket count is fixed, and hashing distributes groups evenly across buckets.
        offsets_df = (
            bucketed_df.groupBy("bucket")
            .agg(F.expr("sum(size) AS size"))
            .selectExpr("bucket", "sum(size) OVER (ORDER BY bucket) - size AS offset")
        )
        end_expr = "offset + sum(size) OVER (PARTITION BY bucket ORDER BY place ROWS UNBOUNDED PRECEDING)"
        cumulative_df = bucketed_df.join(F.broadcast(offsets_df), "bucket").selectExpr(
            "*", f"{end_expr} AS end"
        )
        self._table = materialize(
            cumulative_df.selectExpr("end - size AS start", "end", "place")
        )

    def group_at(self, offset: int, stride: int = 0) -> _Group:
        """Return the group containing ``offset``. On a cache miss, also prefetch pages at ``stride`` intervals."""
        index = bisect_right(self._known, offset, key=lambda group: group.start)
        if index and offset < self._known[index - 1].end:
            return self._known[index - 1]
        prefetch_offsets = [
            pos
            for step in range(_LOOKAHEAD_CUTS)
            if 0 <= (pos := offset + step * stride) < self.total
        ]
        pages = ", ".join(
            f"{page}L"
            for page in {
                pos // self._page + delta
                for pos in prefetch_offsets
                for delta in (-1, 0, 1)
            }
        )
        first_page = f"start DIV {self._page}"
        last_page = f"(end - 1) DIV {self._page}"
        overlap_expr = f"{first_page} < {last_page} AND exists(array({pages}), page -> page BETWEEN {first_page} AND {last_page})"
        rows = self._table.filter(
            f"{first_page} IN ({pages}) OR {overlap_expr}"
        ).collect()
        self._known = sorted({*self._known, *(_Group(*row) for row in rows)})
        return self.group_at(offset)

    def fill(self, start: int, capacity: int) -> int:
        """Return the maximum end offset of a shard that begins at ``start`` and fits within ``capacity``."""
        return (
            self.group_at(start + capacity, capacity).start
            if start + capacity < self.total
            else self.total
        )

    def fill_backwards(self, end: int, capacity: int) -> int:
        """Return the minimum start offset of a shard that ends at ``end`` and fits within ``capacity``."""
        return self.group_at(end - capacity - 1, -capacity).end if end > capacity else 0


def _plan_shards(keyed_df: DataFrame, num_shards: int) -> tuple[Column, list[int]]:
    """Return the group sort key expression and the starting sort key of each shard after the first."""
    groups_df = materialize(
        keyed_df.groupBy("key").agg(F.expr("bigint(greatest(sum(size), 1)) AS size"))
    )
    num_groups, total_size, max_group_size = groups_df.selectExpr(
        "count(*)", "sum(size)", "max(size)"
    ).first()
    if not num_groups:
        return F.col("key"), []
    num_shards = min(num_shards, num_groups)
    # Fewer than num_shards groups can exceed the average shard size. Sort them first so the rest can be balanced.
    oversized_keys = [
        key
        for key, _ in groups_df.filter(f"size > {total_size // num_shards}").collect()
    ]
    sort_key = F.when(
        F.col("key").isin(oversized_keys), F.bitwise_not("key")
    ).otherwise(F.col("key"))
    layout = _ShardLayout(
        groups_df.withColumn("place", sort_key), num_groups, total_size
    )
    boundaries = _find_shard_boundaries(
        layout, num_shards, _find_min_capacity(layout, num_shards, max_group_size)
    )
    return sort_key, [layout.group_at(boundary).place for boundary in boundaries]


def _find_min_capacity(
    layout: _ShardLayout, num_shards: int, max_group_size: int
) -> int:
    def is_feasible(capacity: int) -> bool:
        offset = 0
        for _ in range(num_shards):
            offset = layout.fill(offset, capacity)
        return offset == layout.total

    # The optimum is close to the lower bound, so an exponential search from there keeps reusing the same few pages.
    lower_bound = max(max_group_size, -(-layout.total // num_shards))
    slack = 1
    while not is_feasible(lower_bound + slack):
        slack *= 2
    return lower_bound + bisect_left(
        range(lower_bound, lower_bound + slack), True, key=is_feasible
    )


def _find_shard_boundaries(
    layout: _ShardLayout, num_shards: int, capacity: int
) -> list[int]:
    """Return the shard boundary offsets for a feasible capacity.

    Filling every shard to capacity could leave the last ones empty. Instead, each boundary targets an even split of
    the remaining data, constrained so that the remainder still fits and every shard gets at least one group.
    """
    bounds = []
    min_offset = layout.total
    max_offset = layout.total
    for _ in range(num_shards - 1):
        min_offset = layout.fill_backwards(min_offset, capacity)
        max_offset = layout.group_at(max_offset - 1).start
        bounds.append((min_offset, max_offset))

    boundaries, start = [], 0
    for min_offset, max_offset in reversed(bounds):
        target_size = (layout.total - start) // (num_shards - len(boundaries))
        group = layout.group_at(start + target_size, target_size)
        nearest_boundary = (
            group.start
            if 2 * (start + target_size) < group.start + group.end
            else group.end
        )
        start = min(
            max(nearest_boundary, min_offset, layout.group_at(start).end),
            max_offset,
            layout.fill(start, capacity),
        )
        boundaries.append(start)
    return boundaries


def _shard_id_expr(boundary_keys: Sequence[int], first_shard: int = 0) -> str:
    """Build a SQL expression that finds a row's shard by binary search, avoiding a join that hot keys would skew."""
    if not boundary_keys:
        return str(first_shard)
    mid = len(boundary_keys) // 2
    left = _shard_id_expr(boundary_keys[:mid], first_shard)
    right = _shard_id_expr(boundary_keys[mid + 1 :], first_shard + mid + 1)
    return f"IF(place < {boundary_keys[mid]}L, {left}, {right})"
