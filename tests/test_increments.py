"""Tests for incremental upserts, including idempotency and failure recovery, using synthetic chat data."""

import json
from collections import Counter
from datetime import date
from pathlib import Path

import pytest

from chatterlake.jobs import increments
from chatterlake.jobs.warehouse import build_warehouse
from chatterlake.plans import gold, reports
from chatterlake.plans.silver import silver_chat
from chatterlake.queries.upkeep import merge_silver_increment
from chatterlake.schemas import CHAT, DIM_USER, HEARTBEAT
from chatterlake.sources.stored import NULL_PARTITION, store
from tests.support import (
    BASE_MIDNIGHT_TS,
    assert_same_rows,
    chat,
    create_df,
    scanned_rows,
    create_session,
    shuffled_rows,
    stop_while_writing,
    write_data_folder,
)


def get_day_start_ts(day_number):
    return float(BASE_MIDNIGHT_TS + 86_400 * (day_number - 1))


HISTORICAL_ROWS = [
    chat(ts=get_day_start_ts(1)),
    chat(ts=get_day_start_ts(2)),
    chat(ts=get_day_start_ts(3), is_sub=None),
    chat(ts=get_day_start_ts(3), text="stays"),
    chat(ts=None),
]
INCREMENTAL_ROWS = [
    chat(ts=get_day_start_ts(2), channel="later"),
    chat(ts=get_day_start_ts(3), is_sub=True),
    chat(ts=get_day_start_ts(4)),
    chat(ts=None, user_id=None),
]


def build_silver_chat(spark, scorer, rows):
    return silver_chat(scorer.score(create_df(spark, CHAT, rows)), "salt")


def list_data_files(table, pattern="*"):
    return sorted(Path(table.path).glob(f"dt={pattern}/part-*"))


def test_merge_rewrites_only_changed_partitions(spark, scorer, tmp_path):
    silver = store(
        build_silver_chat(spark, scorer, HISTORICAL_ROWS), f"{tmp_path}/silver", "dt"
    )
    totals = increments.store_daily_totals(silver, f"{tmp_path}/totals")
    unchanged_files = [
        list_data_files(table, "2026-01-0[12]") for table in (silver, totals)
    ]

    changes = increments.merge_silver(
        silver, build_silver_chat(spark, scorer, INCREMENTAL_ROWS), totals
    )
    assert changes.days == {"2026-01-03", "2026-01-04", NULL_PARTITION}
    assert sorted(row.outcome for row in changes.rows.collect()) == [
        "inserted",
        "inserted",
        "replaced",
    ]
    assert [
        list_data_files(table, "2026-01-0[12]") for table in (silver, totals)
    ] == unchanged_files

    files_after_merge = list_data_files(silver), list_data_files(totals)
    assert not increments.merge_silver(
        silver, build_silver_chat(spark, scorer, INCREMENTAL_ROWS), totals
    ).days
    assert (list_data_files(silver), list_data_files(totals)) == files_after_merge


def test_late_arriving_rows_are_appended_to_existing_partition(spark, scorer, tmp_path):
    silver = store(
        build_silver_chat(spark, scorer, HISTORICAL_ROWS), f"{tmp_path}/silver", "dt"
    )
    existing_files = set(list_data_files(silver))
    late_rows = [chat(ts=get_day_start_ts(1), text="late")]
    increments.merge_silver(silver, build_silver_chat(spark, scorer, late_rows))
    assert set(list_data_files(silver)) > existing_files
    assert_same_rows(
        silver.read(), build_silver_chat(spark, scorer, HISTORICAL_ROWS + late_rows)
    )


def test_warehouse_refresh_matches_full_rebuild_after_interruptions(
    spark, scorer, tmp_path
):
    def build_test_warehouse(subdir, rows):
        scored_df = scorer.score(create_df(spark, CHAT, rows))
        heartbeats_df = create_df(spark, HEARTBEAT, [])
        return build_warehouse(
            scored_df, heartbeats_df, f"{tmp_path}/{subdir}", "salt", "increment_tests"
        )

    # The correction removes the only subscription and the only use of a channel name from the dimension tables.
    history = [*HISTORICAL_ROWS, chat(user_id="8", channel="misspelt", is_sub=True)]
    increment = [
        *INCREMENTAL_ROWS,
        chat(user_id="8"),
        chat(ts=get_day_start_ts(9), msg_type="raid"),
    ]
    warehouse = build_test_warehouse("refreshed", history)
    for failing_table in ("fact_message", "silver_chat"):
        with stop_while_writing(warehouse.table(failing_table)):
            increments.refresh_warehouse(
                warehouse, build_silver_chat(spark, scorer, increment)
            )
    increments.refresh_warehouse(warehouse, build_silver_chat(spark, scorer, increment))

    for name, rebuilt_df in (
        build_test_warehouse("rebuilt", history + increment).read_all().items()
    ):
        assert_same_rows(warehouse.table(name).read(), rebuilt_df)


def test_insert_only_refresh_reads_only_affected_partitions(spark, scorer, tmp_path):
    scored_df = scorer.score(create_df(spark, CHAT, HISTORICAL_ROWS))
    heartbeats_df = create_df(spark, HEARTBEAT, [])
    warehouse = build_warehouse(
        scored_df, heartbeats_df, str(tmp_path), "salt", "increment_tests"
    )
    # Deliberately corrupt these partitions so that reading them fails the test.
    for path in list_data_files(warehouse.table("silver_chat"), "2026-01-0[12]"):
        path.write_bytes(b"not Parquet")
    increments.refresh_warehouse(
        warehouse,
        build_silver_chat(
            spark, scorer, [chat(ts=get_day_start_ts(4), user_id="9", room_id=2)]
        ),
    )
    assert_same_rows(reports.kpi_totals(warehouse.read_all()), [(6, 2, 2, 5, 0, 0)])


def test_merge_matches_full_rebuild_after_interruptions(spark, scorer, tmp_path):
    silver = store(
        build_silver_chat(spark, scorer, HISTORICAL_ROWS), f"{tmp_path}/silver", "dt"
    )
    totals = increments.store_daily_totals(silver, f"{tmp_path}/totals")
    for failing_table in (totals, silver):
        with stop_while_writing(failing_table):
            increments.merge_silver(
                silver, build_silver_chat(spark, scorer, INCREMENTAL_ROWS), totals
            )
    increments.merge_silver(
        silver, build_silver_chat(spark, scorer, INCREMENTAL_ROWS), totals
    )

    rebuilt_df = build_silver_chat(spark, scorer, HISTORICAL_ROWS + INCREMENTAL_ROWS)
    assert_same_rows(spark.read.parquet(silver.path), rebuilt_df)
    assert_same_rows(totals.read(), reports.daily_totals(gold.fact_message(rebuilt_df)))


def test_correction_can_delete_daily_totals(spark, scorer, tmp_path):
    silver = store(
        build_silver_chat(spark, scorer, [chat()]), f"{tmp_path}/silver", "dt"
    )
    totals = increments.store_daily_totals(silver, f"{tmp_path}/totals")
    increments.merge_silver(
        silver, build_silver_chat(spark, scorer, [chat(room_id=0)]), totals
    )
    assert totals.read().isEmpty()


def test_interrupted_user_merge_keeps_one_row_per_user(spark, tmp_path):
    early, late = date(2026, 1, 1), date(2026, 1, 9)
    existing_rows = [("a", None, late), ("b", True, early), (None, False, None)]
    users = store(create_df(spark, DIM_USER, existing_rows), f"{tmp_path}/users")
    incoming_rows = [
        ("a", False, early),
        ("b", False, late),
        ("c", None, None),
        (None, None, late),
    ]
    increment_df = create_df(
        spark, "user_key string, is_sub boolean, dt date", incoming_rows
    )
    with stop_while_writing(users):
        increments.merge_users(users, increment_df)
    assert increments.merge_users(users, increment_df).isEmpty()
    assert_same_rows(
        users.read(),
        [
            ("a", False, early),
            ("b", True, early),
            ("c", None, None),
            (None, False, late),
        ],
    )


def test_channel_key_repair_routes_every_row_to_silver_or_quarantine(
    spark, scorer, tmp_path
):
    channel_rooms = [("a", 1), ("b", 2), ("b", 3), ("a", None), ("b", 0), ("c", -1)]
    rows = [
        chat(channel=channel, room_id=room_id, text=str(i))
        for i, (channel, room_id) in enumerate(channel_rooms)
    ]
    increments.repair_channel_keys(
        build_silver_chat(spark, scorer, rows),
        f"{tmp_path}/silver",
        f"{tmp_path}/quarantine",
    )
    valid_df, quarantined_df = (
        spark.read.parquet(f"{tmp_path}/{name}") for name in ("silver", "quarantine")
    )
    assert_same_rows(
        valid_df.select("text", "room_id"), [("0", 1), ("1", 2), ("2", 3), ("3", 1)]
    )
    assert_same_rows(
        quarantined_df.select("text", "reason"), [("4", "ambiguous"), ("5", "unknown")]
    )


def test_store_and_merge_shuffles_unchanged_partition_once_and_avoids_duplicate_skew(
    spark, tmp_path
):
    history = [chat(text=str(i)) for i in range(3000)]
    duplicates = [chat(ts=get_day_start_ts(2), bits=i + 1) for i in range(3000)]
    lines = [
        ("chat_a.jsonl", i, json.dumps(chat(ts=get_day_start_ts(i)))) for i in (2, 3)
    ]
    data_dir = write_data_folder(
        tmp_path, chat_raw=history + duplicates, landing_lines=lines
    )
    no_broadcast_session = create_session(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
    with shuffled_rows(spark, tmp_path) as shuffle_row_counts:
        merged_rows = merge_silver_increment(no_broadcast_session, data_dir).collect()
    assert sorted(row.outcome for row in merged_rows) == [
        "inserted",
        *["kept"] * len(history),
        "replaced",
    ]
    assert shuffle_row_counts.total() < 1.5 * len(history)


def test_silver_by_day_preserves_rows_and_limits_file_count(
    spark, many_tasks, scorer, tmp_path
):
    rows = (
        [
            chat(ts=get_day_start_ts(i % 20), text=str(i % 700), bits=-i)
            for i in range(2000)
        ]
        + HISTORICAL_ROWS
        + INCREMENTAL_ROWS
    )
    partitioned_df = silver_chat(
        scorer.score(create_df(spark, CHAT, rows)), "salt", by_day=True
    )
    silver = store(partitioned_df, f"{tmp_path}/silver", "dt")
    assert_same_rows(silver.read(), build_silver_chat(spark, scorer, rows))
    assert len(list_data_files(silver)) < len(silver.partitions()) + int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )


def test_unskewed_merge_avoids_extra_scans_for_skew_handling_and_partition_listing(
    spark, tmp_path
):
    history = [chat(text=str(i % 2500)) for i in range(3100)]
    new_rows = [chat(ts=get_day_start_ts(2), text=str(i)) for i in range(70)]
    # The first line is already stored, so the change set has one row fewer than the increment.
    lines = [
        ("chat_a.jsonl", i, json.dumps(row))
        for i, row in enumerate([history[0], *new_rows], start=1)
    ]
    data_dir = write_data_folder(tmp_path, chat_raw=history, landing_lines=lines)
    with scanned_rows(spark, tmp_path) as scan_row_counts:
        merged_df = merge_silver_increment(spark, data_dir)
    scans_by_row_count = Counter(scan_row_counts.values())
    assert (scans_by_row_count[len(history)], scans_by_row_count[len(new_rows)]) == (
        3,
        1,
    )
    assert_same_rows(
        merged_df.groupBy("outcome").count(), [("inserted", 70), ("kept", 2500)]
    )


@pytest.mark.parametrize(
    "drop",
    [[], [chat(text=None)], 2 * [chat(ts=None, user_id=None, msg_type=None, bits=-1)]],
)
@pytest.mark.parametrize(
    "history",
    [[], 2 * [chat(), chat(text=None), chat(ts=None, user_id=None, msg_type=None)]],
)
def test_merge_matches_full_rebuild_for_empty_null_and_duplicate_input(
    spark, scorer, tmp_path, history, drop
):
    silver = store(
        silver_chat(scorer.score(create_df(spark, CHAT, history)), "salt", by_day=True),
        f"{tmp_path}/s",
        "dt",
    )
    changes = increments.merge_silver(silver, build_silver_chat(spark, scorer, drop))
    expected_days = {NULL_PARTITION for row in drop if row["text"]}
    assert (changes.days, changes.corrected_days) == (
        expected_days,
        expected_days if history else set(),
    )
    assert_same_rows(silver.read(), build_silver_chat(spark, scorer, history + drop))
