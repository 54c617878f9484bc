"""Tests that live queries never broadcast data that scales with traffic, using synthetic chat data."""

import pytest

from chatterlake.queries import all_queries
from tests.support import (
    BASE_MIDNIGHT_TS,
    DuckDBReference,
    chat,
    logged_events,
    make_stream_record,
    write_data_folder,
)

QUERIES = [
    "backfill_live_metrics",
    "stream_live_board",
    "stream_board_panels",
    "stream_live_metrics",
]


def get_broadcast_row_counts(events):
    """Return the row count of each broadcast exchange in the Spark event log."""

    def iter_accumulator_ids(node):
        if node["nodeName"] == "BroadcastExchange":
            yield from (
                metric["accumulatorId"]
                for metric in node["metrics"]
                if metric["name"] == "number of output rows"
            )
        for child in node["children"]:
            yield from iter_accumulator_ids(child)

    accumulator_ids = {
        acc_id
        for event in events
        if "sparkPlanInfo" in event
        for acc_id in iter_accumulator_ids(event["sparkPlanInfo"])
    }
    return [
        count
        for event in events
        for acc_id, count in event.get("accumUpdates", [])
        if acc_id in accumulator_ids
    ]


@pytest.mark.parametrize("name", QUERIES)
def test_aggregates_are_never_broadcast(spark, tmp_path, name):
    # Every message has a unique emote, and a micro-batch boundary splits the second of the three deliveries.
    messages = [chat(text=f"E{seq:03}", emotes="1:0-3") for seq in range(900)]
    records = [
        make_stream_record(seq, message, seq // 300, BASE_MIDNIGHT_TS + seq // 300)
        for seq, message in enumerate(messages)
    ]
    data_dir = write_data_folder(tmp_path, stream_records=records)
    with logged_events(spark, tmp_path) as events:
        result = all_queries()[name](spark, data_dir).toPandas()
    assert (
        result.msg_count.sum() if "msg_count" in result else result.messages.max()
    ) == len(messages)
    assert max(get_broadcast_row_counts(events), default=0) < 10


def test_board_panels_never_broadcast_per_channel_rows(spark, tmp_path):
    # Every channel has one message with an emote and one heartbeat in each of two time buckets.
    channels = [f"room{i}" for i in range(40)]
    payloads = [chat(channel=name, text="E1", emotes="1:0-1") for name in channels]
    payloads += [{"channel": name, "viewer_count": 5} for name in channels]
    records = [
        make_stream_record(seq, payload, seq // 80, BASE_MIDNIGHT_TS + seq // 80 * 15)
        for seq, payload in enumerate(payloads * 2)
    ]
    data_dir = write_data_folder(tmp_path, stream_records=records)
    with logged_events(spark, tmp_path) as events:
        board = all_queries()["stream_board_panels"](spark, data_dir).toPandas()
    assert dict(board.panel.value_counts()) == {
        "tiles": 41,
        "emotes": 41,
        "rate": 80,
        "sentiment": 41,
        "viewers": 40,
    }
    assert (board.messages.max(), board.viewers.max()) == (80, 200)
    assert max(get_broadcast_row_counts(events), default=0) < 10


def test_ids_of_deliveries_spanning_micro_batches_are_never_broadcast(spark, tmp_path):
    # Each of 300 deliveries spans three seconds, so all cross the micro-batch boundary and move to a later window.
    records = [
        make_stream_record(seq, chat(), seq % 300 * 2, BASE_MIDNIGHT_TS + seq // 300)
        for seq in range(900)
    ]
    unchanged_record = make_stream_record(-1, chat(), 151, BASE_MIDNIGHT_TS)
    new_record = make_stream_record(900, chat(), 601, BASE_MIDNIGHT_TS + 2)
    data_dir = write_data_folder(
        tmp_path, stream_records=[unchanged_record, *records, new_record]
    )
    with logged_events(spark, tmp_path) as events:
        metrics_df = all_queries()["stream_live_metrics"](spark, data_dir)
        counts = {
            row.window_s - BASE_MIDNIGHT_TS: row.msg_count
            for row in metrics_df.collect()
        }
    assert counts == {0: 1, 2: 901}
    DuckDBReference(data_dir).assert_matches("stream_live_metrics", metrics_df)
    assert max(get_broadcast_row_counts(events), default=0) < 10
