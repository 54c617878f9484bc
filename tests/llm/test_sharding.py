import random
from itertools import accumulate, groupby

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from chatterlake.llm.sharding import assign_shards, shard_documents, write_shards
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_prose
from tests.support import assert_same_rows, create_df, collect_tuples


def compute_optimal_max_shard_size(sizes, num_shards):
    prefix_sums = np.array([0, *accumulate(sizes)])
    best = prefix_sums
    for _ in range(num_shards - 1):
        best = np.array(
            [
                np.maximum(best[: i + 1], total - prefix_sums[: i + 1]).min()
                for i, total in enumerate(prefix_sums)
            ]
        )
    return best[-1]


def validate_and_get_shard_sizes(sharded_rows, num_shards, size_fn, key_fn):
    """Assert that slots are contiguous, no group is split and the max shard size is minimal. Return the shard sizes."""
    rows = sorted(sharded_rows, key=lambda row: (row.shard, row.slot))
    rows_by_shard = [
        list(members) for _, members in groupby(rows, lambda row: row.shard)
    ]
    group_sizes = [
        sum(map(size_fn, members))
        for _, members in groupby(rows, lambda row: (row.shard, key_fn(row)))
    ]
    assert len(group_sizes) == len(set(map(key_fn, rows)))
    assert [members[0].shard for members in rows_by_shard] == list(
        range(min(num_shards, len(group_sizes)))
    )
    assert all(
        [row.slot for row in members] == list(range(len(members)))
        for members in rows_by_shard
    )
    shard_sizes = [sum(map(size_fn, members)) for members in rows_by_shard]
    assert max(shard_sizes) == compute_optimal_max_shard_size(group_sizes, num_shards)
    return shard_sizes


@pytest.mark.parametrize(("count", "shards"), [(5, 1), (5, 9), (12, 11), (4000, 7)])
def test_minimizes_max_shard_size_over_contiguous_splits(spark, count, shards):
    rng = random.Random(count)
    df = create_df(
        spark,
        "key bigint, size bigint",
        [(key, int(20 * rng.paretovariate(1.2))) for key in range(count)],
    )
    sharded_rows = assign_shards(
        df, shards, F.col("size"), F.col("key"), F.col("key")
    ).collect()
    validate_and_get_shard_sizes(
        sharded_rows, shards, lambda row: row.size, lambda row: row.key
    )


def test_isolates_skewed_group_and_balances_remaining_shards(spark, many_tasks):
    rows = [
        *EDGE_CASE_ROWS,
        (1000, generate_prose(0, 30_000)),
        *((key, generate_prose(key % 3 and key, 30)) for key in range(900)),
    ]
    sharded_df = shard_documents(
        documents(spark, rows, "shard", "_file", "row", "a.b"), 10
    )
    assert sharded_df.columns == [
        "doc_id",
        "text",
        "_file",
        "row",
        "a.b",
        "shard",
        "slot",
    ]
    actual = sharded_df.collect()
    assert_same_rows([row[:2] for row in actual], rows)
    shard_sizes = validate_and_get_shard_sizes(
        actual,
        10,
        lambda row: len((row.text or "").encode()) + 16,
        lambda row: row.text or "",
    )
    assert max(shard_sizes[2:]) < 1.03 * min(shard_sizes[2:])


def test_writes_all_rows_in_slot_order_and_rejects_existing_path(spark, tmp_path):
    rows = [*EDGE_CASE_ROWS, *((key, generate_prose(key, 30)) for key in range(60))]
    output_dir = tmp_path / "shards"
    written_rows = []
    for shard, count, size in write_shards(
        documents(spark, rows, "shard", "size"), str(output_dir), 3
    ).collect():
        paths = sorted(output_dir.glob(f"shard={shard}/*.parquet"))
        shard_rows = [row for path in paths for row in pq.read_table(path).to_pylist()]
        assert [row["slot"] for row in shard_rows] == list(range(count))
        assert sum(len((row["text"] or "").encode()) + 16 for row in shard_rows) == size
        written_rows += [(row["doc_id"], row["text"]) for row in shard_rows]
    assert_same_rows(written_rows, rows)
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_shards(documents(spark, []), str(output_dir), 3)


def test_empty_input_produces_no_shards(spark, tmp_path):
    assert collect_tuples(shard_documents(documents(spark, []), 4)) == []
    assert (
        collect_tuples(write_shards(documents(spark, []), f"{tmp_path}/shards", 4))
        == []
    )
