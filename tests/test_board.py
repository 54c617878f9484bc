"""Tests for live board parameters, thresholds and aggregation of deliveries into metrics items. Data is synthetic."""

import pytest

from chatterlake.plans import board, deliveries, reports
from chatterlake.schemas import HEARTBEAT, METRICS_ITEM, STREAM_RECORD
from tests.support import (
    assert_same_rows,
    chat,
    create_df,
    make_stream_record,
    collect_tuples,
)

NOW = 1000


def make_metrics_item(channel, age, **metrics):
    return {"channel": channel, "window_s": NOW - age, "msg_count": 1, **metrics}


def test_time_window_bounds_are_inclusive(spark):
    items_df = create_df(
        spark,
        METRICS_ITEM,
        [
            make_metrics_item("a", 15),
            make_metrics_item("a", 16),
            make_metrics_item("b", 300),
            make_metrics_item("c", 301),
        ],
    )
    assert_same_rows(
        board.live_board(items_df, NOW).select("tab", "messages"),
        [("a", 1), ("b", 0), (None, 1)],
    )
    assert board.recent_metrics(items_df, NOW, horizon=15).count() == 1


@pytest.mark.parametrize(("age", "stale"), [(30, False), (31, True), (301, True)])
def test_feed_freshness_depends_only_on_chat(spark, age, stale):
    items_df = create_df(
        spark,
        METRICS_ITEM,
        [make_metrics_item("a", age), make_metrics_item("#viewers#a", 0)],
    )
    assert {row.is_stale for row in board.live_board(items_df, NOW).collect()} == {
        stale
    }


@pytest.mark.parametrize(
    ("selected", "shown"), [("a", ("a", 1, 7)), ("gone", (None, 2, 12))]
)
def test_selected_channel_without_recent_chat_falls_back_to_all_channels(
    spark, selected, shown
):
    viewer_items = [
        make_metrics_item("#viewers#a", 9, viewers=7),
        make_metrics_item("#viewers#gone", 9, viewers=5),
    ]
    items_df = create_df(
        spark,
        METRICS_ITEM,
        [
            make_metrics_item("a", 0),
            make_metrics_item("b", 0),
            make_metrics_item("gone", 301),
            *viewer_items,
        ],
    )
    assert collect_tuples(
        board.live_board(items_df, NOW, selected).select("tab", "messages", "viewers")
    ) == [shown]


@pytest.mark.parametrize("name", ["emotes", "rate", "sentiment"])
def test_charts_filter_by_selected_channel(spark, name):
    items_df = create_df(
        spark,
        METRICS_ITEM,
        [
            make_metrics_item(channel, age, top_emote="Yay")
            for channel in "ab"
            for age in (0, 60)
        ],
    )
    for selected, expected_tabs in [
        (None, {"a", "b", None}),
        ("a", {"a"}),
        ("gone", {None}),
    ]:
        assert {
            row.tab
            for row in board.build_panel(items_df, name, NOW, selected).collect()
        } == expected_tabs


def test_rate_series_skips_empty_and_incomplete_buckets(spark):
    items_df = create_df(
        spark,
        METRICS_ITEM,
        [
            make_metrics_item("a", 100),
            make_metrics_item("a", 70),
            make_metrics_item("b", 55),
        ],
    )
    all_channels_df = (
        board.rate_series(board.recent_metrics(items_df, NOW))
        .filter("tab IS NULL")
        .drop("tab")
    )
    assert_same_rows(
        all_channels_df, [(900, "a", 1), (930, "a", 1), (900, "b", 0), (930, "b", 0)]
    )


def ingest_records(spark, scorer, existing_items, records):
    """Apply ``(batch_id, content)`` records that all arrive in the same second and return the updated metrics items."""
    rows = [
        make_stream_record(seq, content, batch_id, NOW)
        for seq, (batch_id, content) in enumerate(records)
    ]
    aggregates_df = deliveries.aggregate_deliveries(
        create_df(spark, STREAM_RECORD, rows), scorer
    )
    return deliveries.apply_deliveries(
        create_df(spark, METRICS_ITEM, existing_items), aggregates_df
    )


def test_same_second_deliveries_sum_totals_and_keep_latest_mean_and_emote(
    spark, scorer
):
    pog_message = chat(text="Pog", emotes="1:0-2")
    tied_emotes_message = chat(text="b a a b", emotes="1:0-0,2-2,4-4,6-6")
    items_df = ingest_records(
        spark,
        scorer,
        [make_metrics_item("alpha", 0, sent_sum=0.2)],
        [(2, tied_emotes_message), (1, pog_message), (1, pog_message)],
    )
    assert collect_tuples(
        items_df.select("msg_count", "sent_sum", "avg_sentiment", "top_emote")
    ) == [(4, 0.8, 0, "b")]
    assert deliveries.recompute_avg_sentiment(items_df).first().avg_sentiment == 0.2


def test_chat_channel_colliding_with_viewer_key_produces_one_item(spark, scorer):
    colliding_message, heartbeat = chat(channel="#viewers#a"), {
        "channel": "a",
        "viewer_count": 5,
    }
    items_df = ingest_records(
        spark,
        scorer,
        [],
        [(1, colliding_message), (2, heartbeat), (3, colliding_message)],
    )
    assert collect_tuples(items_df.select("channel", "msg_count", "viewers")) == [
        ("#viewers#a", 1, 5)
    ]


def test_viewer_profile_filters_by_channel_list(spark):
    heartbeats_df = create_df(
        spark,
        HEARTBEAT,
        [{"channel": "a", "viewer_count": 0}, {"channel": "a"}, {"channel": "b"}],
    )
    assert collect_tuples(reports.viewer_profile(heartbeats_df, ["a", "quiet"])) == [
        ("a", 2, 0, 0)
    ]
