"""Test stored tables, TTL expiry and scratch space, including recovery from mid-write crashes."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from chatterlake.jobs import metrics_store
from chatterlake.schemas import METRICS_ITEM
from chatterlake.sources import files, scratch
from chatterlake.sources.stored import NULL_PARTITION, StoredTable, store
from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    create_df,
    stop_while_writing,
    collect_tuples,
)

ROW_SCHEMA = "value int, day int"


@pytest.fixture
def table(spark, tmp_path):
    return store(
        create_df(spark, ROW_SCHEMA, [(1, 1), (2, 2), (3, 3), (4, None)]),
        f"{tmp_path}/a table",
        "day",
    )


def test_rewrite_affects_only_target_partitions_and_can_empty_a_partition(table):
    unaffected_files = list(Path(table.path, "day=1").iterdir())
    partitions = {"2", "3", NULL_PARTITION}
    table.rewrite(
        table.read(partitions)
        .filter("value <> 3")
        .selectExpr("value * 10 AS value", "day"),
        partitions,
    )
    assert_same_rows(
        table.spark.read.parquet(table.path), [(1, 1), (20, 2), (40, None)]
    )
    assert table.partitions() == {"1", "2", NULL_PARTITION}
    assert list(Path(table.path, "day=1").iterdir()) == unaffected_files


@pytest.mark.parametrize("partitions", [None, {"2"}])
def test_interrupted_rewrite_recovers_without_data_loss(table, partitions):
    updated_df = table.read(partitions).selectExpr(
        "IF(day = 2, 20, value) AS value", "day"
    )
    with stop_while_writing(table):
        table.rewrite(updated_df, partitions, version=7)

    expected = [(1, 1), (20, 2), (3, 3), (4, None)]
    assert_same_rows(table.read(), expected)
    assert table.version() == 7
    with pytest.raises(RuntimeError, match="recover"):
        table.rewrite(table.read())
    table.recover()
    assert_same_rows(table.spark.read.parquet(table.path), expected)


def test_rewrite_failure_during_staging_leaves_table_unchanged(table):
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        table.rewrite(
            table.read().selectExpr("int(1 / (value - 3)) AS value", "day"), version=7
        )
    assert table.version() is None
    assert table.read().count() == 4


def test_append_ignores_uncommitted_files_from_killed_job(table):
    df = create_df(table.spark, ROW_SCHEMA, [(5, 1), (6, None)])
    df.write.partitionBy("day").parquet(f"{table.path}/_temporary/0/task_killed")
    table.append(df)
    assert_same_rows(
        table.read(), [(1, 1), (2, 2), (3, 3), (4, None), (5, 1), (6, None)]
    )


def test_missing_table_reads_as_empty(spark, tmp_path):
    missing_table = StoredTable(
        spark, f"{tmp_path}/missing", {"value": "int", "day": "date"}, "day"
    )
    assert missing_table.read().dtypes == [("value", "int"), ("day", "date")]
    assert missing_table.read().isEmpty() and not missing_table.partitions()


def test_register_never_drops_managed_table(spark, table):
    table.register("stored_tests.readings")
    table.register("stored_tests.readings")
    assert spark.table("stored_tests.readings").count() == 4
    spark.range(2).write.saveAsTable("owner_of_its_data")
    with pytest.raises(ValueError, match="owns its data"):
        table.register("owner_of_its_data")
    assert spark.table("owner_of_its_data").count() == 2


def test_file_replacement_is_atomic(spark, tmp_path):
    path = f"{tmp_path}/note"
    files.write_text(spark, path, "first")
    files.write_text(spark, path, "sécond")
    with pytest.raises(SimulatedCrash), files.replacing(spark, path) as file:
        file.write("thi")
        raise SimulatedCrash
    assert files.read_text(spark, path) == "sécond"
    assert not list(tmp_path.glob("*.draft"))


def test_expiry_physically_deletes_items_and_recovers_from_crash(spark, tmp_path):
    expiries = [(0, 1800), (700, 2500), (701, 2501), (702, None), (2500, 4300)]
    items = [
        {"channel": "a", "window_s": ts, "expire_at": expiry} for ts, expiry in expiries
    ]
    table = metrics_store.open_store(spark, f"{tmp_path}/store")
    metrics_store.overwrite_store(table, create_df(spark, METRICS_ITEM, items))
    with stop_while_writing(table):
        metrics_store.expire_items(table, now=2500)

    metrics_store.expire_items(table, now=2500)
    assert sorted(
        collect_tuples(spark.read.parquet(table.path).select("window_s"))
    ) == [(701,), (702,), (2500,)]
    paths_before_rerun = sorted(Path(table.path).rglob("*"))
    metrics_store.expire_items(table, now=2500)
    assert sorted(Path(table.path).rglob("*")) == paths_before_rerun


def test_expiry_cleans_up_empty_partition_directories(spark, tmp_path):
    slot_starts = [
        slot * metrics_store.SLOT_SECONDS
        for slot in range(metrics_store.MAX_EMPTIED_SLOTS + 3)
    ]
    items = [{"channel": "a", "window_s": ts, "expire_at": ts} for ts in slot_starts]
    table = metrics_store.open_store(spark, f"{tmp_path}/store")
    metrics_store.overwrite_store(table, create_df(spark, METRICS_ITEM, items))
    for now in slot_starts[-3:-1]:
        metrics_store.expire_items(table, now)
    assert table.folders() == {str(slot_starts[-1])} and table.read().count() == 1


def test_scratch_space_uses_configured_checkpoint_dir_on_cluster():
    def make_cluster_session(conf):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        scratch.get_shared_folder(
            make_cluster_session({"spark.checkpoint.dir": "hdfs:///shared"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(make_cluster_session({}))


def test_scratch_scope_deletes_only_directories_created_in_scope(spark):
    outer_dir = scratch.create_scratch_folder(spark, "outside")
    with scratch.scratch_scope():
        scoped_dir = scratch.create_scratch_folder(spark, "inside")
        assert files.exists(spark, scoped_dir)
    assert files.exists(spark, outer_dir) and not files.exists(spark, scoped_dir)
    assert outer_dir.startswith(spark.conf.get(scratch.CHECKPOINT_DIR_KEY))


def test_iteration_checkpointer_retains_only_latest_checkpoint(spark):
    checkpoint_dir = Path(spark.conf.get(scratch.CHECKPOINT_DIR_KEY))
    initial_paths = set(checkpoint_dir.iterdir())
    df = spark.range(1)
    with scratch.scratch_scope():
        checkpointer = scratch.IterationCheckpointer()
        for _ in range(3):
            df = checkpointer.materialize(df.selectExpr("id + 1 AS id"))
        assert (
            collect_tuples(df) == [(3,)]
            and len(set(checkpoint_dir.iterdir()) - initial_paths) == 1
        )
    assert set(checkpoint_dir.iterdir()) == initial_paths
