"""Boundary tests for the analytics queries, with hand-computed expected values. All rows are synthetic."""

from datetime import date

from chatterlake.plans import (
    audience,
    audits,
    board,
    broadcasts,
    moments,
    monitoring,
    reports,
)
from chatterlake.plans.parsing import chat_records, decode_records
from chatterlake.schemas import (
    DIM_CHANNEL,
    FACT_EVENT,
    FACT_MESSAGE,
    FACT_VIEWER,
    HEARTBEAT,
    METRICS_ITEM,
    SILVER_CHAT,
    STREAM_RECORD,
)
from tests.support import (
    BASE_MIDNIGHT_TS,
    assert_same_rows,
    chat,
    create_df,
    make_stream_record,
)

FIRST_DAY = date(2026, 1, 1)


def make_message_row(ts, user="a", **overrides):
    defaults = {"channel_key": 1, "date_key": FIRST_DAY, "sentiment_score": 0.0}
    return {**defaults, "ts": float(ts), "user_key": user, **overrides}


def make_text_message_row(ts, user, text, **overrides):
    return {
        "ts": float(ts),
        "room_id": 1,
        "msg_type": "chat",
        "user_key": user,
        "text": text,
        **overrides,
    }


def test_daily_trend_adds_same_day_live_metrics_after_batch_cutoff(spark):
    messages_df = create_df(
        spark,
        FACT_MESSAGE,
        [make_message_row(BASE_MIDNIGHT_TS + 60.5, sentiment_score=1.0)],
    )
    daily_totals_df = reports.daily_channel_totals(
        messages_df, create_df(spark, DIM_CHANNEL, [(1, "a")])
    )
    live_metrics = [("a", 60, 9, 9.0), ("a", 18 * 3600, 500, 49.1), ("b", 60, 2, -1.0)]
    items = [
        {
            "channel": name,
            "window_s": BASE_MIDNIGHT_TS + offset,
            "msg_count": count,
            "sent_sum": sent_sum,
        }
        for name, offset, count, sent_sum in live_metrics
    ]
    trend_df = board.extend_daily_trend(
        daily_totals_df, create_df(spark, METRICS_ITEM, items)
    )
    assert_same_rows(
        trend_df,
        [("2026-01-01", "a", 501, 0.1, "both"), ("2026-01-01", "b", 2, -0.5, "live")],
    )


def test_record_is_late_only_when_lag_exceeds_thirty_seconds(spark):
    payloads = [
        chat(ts=BASE_MIDNIGHT_TS - 30),
        chat(ts=BASE_MIDNIGHT_TS - 30.5),
        chat(ts=None),
        "not json",
    ]
    decoded_df = decode_records(
        create_df(
            spark,
            STREAM_RECORD,
            [make_stream_record(*args) for args in enumerate(payloads)],
        )
    )
    assert_same_rows(
        monitoring.delivery_lag(decoded_df), [("chat", BASE_MIDNIGHT_TS, 4, 1, 1, 30.5)]
    )


def test_viewer_count_at_exactly_half_or_double_baseline_is_not_anomalous(spark):
    counts = [100, 50, 100, 49, 100, 100, 200, 100, 201, 100, 100]
    rows = [
        {"channel": "a", "ts": 60.0 * minute, "viewer_count": count}
        for minute, count in enumerate(counts)
    ]
    anomalies_df = monitoring.viewer_anomalies(create_df(spark, HEARTBEAT, rows))
    assert_same_rows(
        anomalies_df, [("a", 180, 49, 100.0, "drop"), ("a", 480, 201, 100.0, "spike")]
    )


def test_trending_emotes_use_previous_seven_days_as_baseline(spark):
    emote_counts = [(1, "B", 50), (2, "A", 3), (2, "B", 3), (9, "A", 1), (9, "B", 5)]
    rows = [
        make_text_message_row(0, "a", name, emotes="1:0-0", dt=date(2026, 1, day))
        for day, name, count in emote_counts
        for _ in range(count)
    ]
    trending_df = moments.trending_emotes(create_df(spark, SILVER_CHAT, rows))
    assert_same_rows(
        trending_df,
        [
            (date(2026, 1, 2), 1, "A", 3, 0.0, 3.0),
            (date(2026, 1, 9), 1, "B", 5, 3.0, 1.0),
        ],
    )


def test_moderator_coverage_spans_message_minute_and_next_ten(spark):
    rows = [
        make_message_row(BASE_MIDNIGHT_TS + offset, is_mod=offset == 119)
        for offset in (59, 60, 119, 719, 720)
    ]
    assert_same_rows(
        moments.moderator_coverage(create_df(spark, FACT_MESSAGE, rows)),
        [(1, FIRST_DAY, 5, 1, 3, 0.6)],
    )


def test_multi_room_chatter_requires_five_valid_rooms_in_one_day(spark):
    rows = [
        make_message_row(0, "five", channel_key=room) for room in (1, 1, 2, 3, 4, 5)
    ]
    rows += [make_message_row(0, "four", channel_key=room) for room in range(5)]
    rows += [
        make_message_row(0, user, channel_key=9, date_key=date(2026, 1, 2))
        for user in ("four", "five")
    ]
    assert_same_rows(
        audience.multi_room_chatters(create_df(spark, FACT_MESSAGE, rows)),
        [("five", 7, 2, 1, 5)],
    )


def test_raid_impact_uses_five_minute_windows_and_one_day_retention_threshold(spark):
    messages = [
        (699, "old"),
        (700, "old"),
        (1000, "back"),
        (1299, "early"),
        (1300, "late"),
    ]
    messages += [(87_400, "back"), (87_399, "early")]
    viewer_samples = [(699.0, 99), (700.0, 5), (1000.0, 8), (1300.0, 99)]
    impact_df = broadcasts.raid_impact(
        create_df(spark, FACT_MESSAGE, [make_message_row(*row) for row in messages]),
        create_df(
            spark, FACT_EVENT, [{"ts": 1000.0, "channel_key": 1, "event_type": "raid"}]
        ),
        create_df(spark, DIM_CHANNEL, [(1, "a")]),
        create_df(
            spark,
            FACT_VIEWER,
            [
                {"ts": ts, "channel_name": "a", "viewer_count": count}
                for ts, count in viewer_samples
            ],
        ),
    )
    assert_same_rows(impact_df, [(1, 1000.0, 1, 2, 2, 1, 5, 8)])


def test_chat_spike_requires_ten_messages_and_triple_the_five_minute_baseline(spark):
    buckets = [
        (1, 0, 80),
        (1, 300, 12),
        (2, 0, 81),
        (2, 300, 12),
        (3, 0, 81),
        (3, 315, 10),
        (4, 300, 9),
    ]
    rows = [
        make_message_row(ts, channel_key=room)
        for room, ts, count in buckets
        for _ in range(count)
    ]
    spikes_df = moments.detect_chat_spikes(create_df(spark, FACT_MESSAGE, rows)).filter(
        "bucket_s > 0"
    )
    assert_same_rows(spikes_df, [(1, 300, 12, 4.0, 1, 0.0), (3, 315, 10, 0.0, 1, 0.0)])


def test_copy_paste_wave_allows_thirty_second_gap_and_requires_three_users(spark):
    messages = [(0, "a", "GG wp"), (30, "b", " gg  wp"), (60, "c", "gg wp")]
    messages += [(90.5, "a", "gg wp"), (91, "b", "gg wp"), (92, "b", "gg wp")]
    waves_df = moments.copy_paste_waves(
        create_df(spark, SILVER_CHAT, [make_text_message_row(*row) for row in messages])
    )
    assert_same_rows(waves_df, [(1, "gg wp", 0.0, 60.0, 3, 3)])


def test_reconciliation_reports_reason_for_each_discrepancy(spark):
    payloads = [
        chat(),
        chat(),
        chat(text=None),
        chat(msg_type="sub"),
        chat(ts=None),
        chat(ts=BASE_MIDNIGHT_TS - 0.5),
    ]
    records_df = chat_records(
        create_df(
            spark,
            STREAM_RECORD,
            [make_stream_record(*args) for args in enumerate(payloads)],
        )
    )
    expected = [
        ("alpha", BASE_MIDNIGHT_TS, 6, 1, 1, 1, 1, 1, 0, 1),
        ("alpha", BASE_MIDNIGHT_TS - 60, 0, 0, 0, 0, 0, 0, 1, 1),
    ]
    assert_same_rows(audits.live_batch_reconciliation(records_df), expected)


def test_feed_becomes_stale_at_thirty_one_seconds_of_inactivity(spark):
    items_df = create_df(
        spark,
        METRICS_ITEM,
        [{"channel": "a", "window_s": second} for second in (0, 31, 63)],
    )
    periods_df = board.stale_periods(items_df, now=95).filter("tab = 'a'")
    assert_same_rows(periods_df, [("a", 62, 62, 1, False), ("a", 94, 95, 2, True)])
