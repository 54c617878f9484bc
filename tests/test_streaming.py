"""Test that streaming results are independent of micro-batch boundaries and idempotent under batch replay."""

import time
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from chatterlake.jobs.feeds import publish_keyed
from chatterlake.plans.board import PANELS, extract_panel
from chatterlake.plans.parsing import chat_records, heartbeat_records
from chatterlake.plans.scoring import ChatScorer
from chatterlake.queries.inputs import SALT, Inputs
from chatterlake.queries.streams import stream_board_panels
from chatterlake.schemas import CHAT, STREAM_RECORD
from chatterlake.sources.lexicons import MAX_EMOTES
from chatterlake.streaming import (
    alerts,
    archive,
    event_time,
    feed,
    ingest,
    live,
    windows,
)
from chatterlake.streaming.job import IDLE_SLOT_COMPACTION_THRESHOLD, DeltaLog
from tests.support import (
    BASE_MIDNIGHT_TS,
    DuckDBReference,
    SimulatedCrash,
    assert_same_rows,
    chat,
    create_df,
    make_stream_record,
    get_selected_names,
    collect_tuples,
    write_files,
)

JOBS = {
    "stream_live_metrics": lambda inputs, folder: live.LiveMetrics(
        inputs.spark, folder, inputs.scorer, inputs.table("metrics_store")
    ),
    "stream_silver_chat": lambda inputs, folder: ingest.SilverFeed(
        inputs.spark, folder, inputs.scorer, SALT
    ),
    "stream_event_time_metrics": lambda inputs, folder: event_time.EventTimeMetrics(
        inputs.spark, folder, inputs.scorer
    ),
    "stream_chat_viewer_join": lambda inputs, folder: event_time.ChatPerHeartbeat(
        inputs.spark, folder
    ),
    "stream_chat_sessions": lambda inputs, folder: event_time.LiveSessions(
        inputs.spark, folder, SALT
    ),
    "stream_late_records": lambda inputs, folder: alerts.LateRecords(
        inputs.spark, folder
    ),
    "stream_raid_alerts": lambda inputs, folder: alerts.RaidAlerts(
        inputs.spark, folder, SALT
    ),
    "stream_sliding_rates": lambda inputs, folder: windows.SlidingRates(
        inputs.spark, folder, inputs.scorer
    ),
}


def run_with_crash_and_restart(job_factory, *streams):
    """Crash a job after it processes a micro-batch but before Spark commits it, then start a new instance."""
    failing_job = job_factory()
    original_process = failing_job.process

    def process_and_crash(batch_df, number):
        original_process(batch_df, number)
        raise SimulatedCrash("killed for the test")

    failing_job.process = process_and_crash
    with pytest.raises(StreamingQueryException, match="killed for the test"):
        failing_job.start(*streams).awaitTermination()
    job_factory().start(*streams).awaitTermination()


def run_job_on_records(job, folder, *records):
    create_df(job.spark, STREAM_RECORD, records).write.mode("append").parquet(
        f"{folder}/feed"
    )
    job.start(feed.read_records(job.spark, f"{folder}/feed")).awaitTermination()
    return job.result()


@pytest.fixture(scope="module")
def after_stops(request, spark, awkward_data, tmp_path_factory):
    """Return a future of each job's result, with the feed split into three chunks that are each processed twice."""
    inputs = Inputs(spark, awkward_data)

    def run_job(name, folder):
        job_factory = partial(JOBS[name], inputs, f"{folder}/job")
        for records in feed.replay(
            inputs.table("stream_records"), f"{folder}/feed", instalments=3
        ):
            streams = (
                (chat_records(records), heartbeat_records(records))
                if name.endswith("join")
                else (records,)
            )
            run_with_crash_and_restart(job_factory, *streams)
        return job_factory().result()

    with ThreadPoolExecutor(max_workers=4) as pool:
        return {
            name: pool.submit(run_job, name, tmp_path_factory.mktemp(name))
            for name in get_selected_names(request)
        }


@pytest.mark.parametrize("name", JOBS)
def test_result_matches_reference_with_split_deliveries_and_replayed_batches(
    awkward_data, after_stops, name
):
    DuckDBReference(awkward_data).assert_matches(name, after_stops[name].result())


@pytest.mark.parametrize("data", ["sample", "awkward"])
def test_streamed_panels_match_batch_queries_over_full_store(
    spark, sample_data, awkward_data, data
):
    folder = str(sample_data / "sf0.01") if data == "sample" else awkward_data
    expected = DuckDBReference(
        folder,
        metrics_store=DuckDBReference(folder)["delivered_items"].to_arrow_table(),
    )
    board_df = stream_board_panels(spark, folder)
    query_names = (
        "live_board",
        "emote_leaderboard",
        "rate_series",
        "sentiment_series",
        "viewer_ranking",
    )
    for panel, name in zip(PANELS, query_names):
        assert_same_rows(
            extract_panel(board_df, panel).select(*expected[name].columns),
            expected[name].fetchall(),
        )


def test_live_board_refreshes_and_evicts_expired_items(spark, scorer, tmp_path):
    job = live.LiveBoard(spark, f"{tmp_path}/job", scorer, ["tiles"])
    first_df = run_job_on_records(
        job,
        tmp_path,
        make_stream_record(1, chat()),
        make_stream_record(2, chat(channel="beta"), arrived=BASE_MIDNIGHT_TS + 1201),
    )
    assert {row.tab for row in first_df.collect()} == {"beta", None}
    second_df = run_job_on_records(
        job,
        tmp_path,
        make_stream_record(3, chat(channel="gamma"), arrived=BASE_MIDNIGHT_TS + 3000),
    )
    assert {(row.tab, row.now_s) for row in second_df.collect()} == {
        ("gamma", BASE_MIDNIGHT_TS + 3000),
        (None, BASE_MIDNIGHT_TS + 3000),
    }
    assert {
        row.channel for row in spark.read.parquet(f"{tmp_path}/job/store").collect()
    } == {"beta", "gamma"}
    third_df = run_job_on_records(
        job,
        tmp_path,
        make_stream_record(4, chat(), batch_id=1, arrived=BASE_MIDNIGHT_TS + 3600),
    )
    assert_same_rows(third_df.select("tab", "messages"), [("alpha", 2), (None, 2)])


def test_split_delivery_uses_latest_arrival_time_regardless_of_delay(
    spark, scorer, tmp_path
):
    job = live.LiveMetrics(spark, f"{tmp_path}/job", scorer)
    channels = ["alpha", "alpha", "beta", "gamma"]
    run_job_on_records(
        job,
        tmp_path,
        *(
            make_stream_record(seq, chat(channel=name), arrived=BASE_MIDNIGHT_TS + 290)
            for seq, name in enumerate(channels)
        ),
    )
    remaining_records = [
        (1, chat(), 365),
        (2, "not json", 3890),
        (3, chat(channel="gamma"), -3600),
    ]
    store_df = run_job_on_records(
        job,
        tmp_path,
        *(
            make_stream_record(
                10 + batch_id, payload, batch_id, BASE_MIDNIGHT_TS + offset_s
            )
            for batch_id, payload, offset_s in remaining_records
        ),
    )
    expected = [
        ("alpha", 290, 1),
        ("alpha", 365, 2),
        ("beta", 3890, 1),
        ("gamma", 290, 2),
    ]
    assert_same_rows(
        store_df.selectExpr("channel", f"window_s - {BASE_MIDNIGHT_TS}", "msg_count"),
        expected,
    )


def test_record_30_minutes_late_is_counted_with_joined_emote_lexicon(spark, tmp_path):
    emotes_df = spark.range(MAX_EMOTES + 1).selectExpr(
        "concat('E', id) AS emote", "0.6D AS weight"
    )
    rates_job = windows.SlidingRates(
        spark, f"{tmp_path}/rates", ChatScorer.create(emotes=emotes_df)
    )
    chatters_job = windows.ApproxChatters(spark, f"{tmp_path}/chatters")
    for seq, arrival_ts in enumerate([BASE_MIDNIGHT_TS + 1800, BASE_MIDNIGHT_TS]):
        run_job_on_records(
            rates_job,
            tmp_path,
            make_stream_record(
                seq, chat(text="E7", emotes="1:0-1"), arrived=arrival_ts
            ),
        )
        chatters_job.start(
            feed.read_records(spark, f"{tmp_path}/feed")
        ).awaitTermination()
    assert collect_tuples(
        rates_job.result().groupBy("messages", "avg_sentiment").count()
    ) == [(1, 0.3, 40)]
    assert rates_job.result(since=BASE_MIDNIGHT_TS).count() == 21
    expected = [
        (window_ts, channel, 1, 1)
        for window_ts in (BASE_MIDNIGHT_TS, BASE_MIDNIGHT_TS + 1800)
        for channel in ("alpha", None)
    ]
    assert_same_rows(chatters_job.result(), expected)


def test_scoring_jobs_apply_weights_from_joined_emote_lexicon(spark, tmp_path):
    scorer = ChatScorer.create(
        emotes=spark.range(MAX_EMOTES + 1).selectExpr(
            "'E' || id AS emote", "0.6D AS weight"
        )
    )
    message = chat(text="E7", emotes="1:0-1")
    create_df(spark, STREAM_RECORD, [make_stream_record(1, message)]).write.parquet(
        f"{tmp_path}/feed"
    )
    drop_folder = write_files(tmp_path / "drop", {"chat_a.jsonl": [message]})
    feed_folder = f"{tmp_path}/feed"
    score_column_by_job = {
        live.LiveBoard(spark, f"{tmp_path}/board", scorer, ["tiles"]): "avg_sentiment",
        event_time.EventTimeMetrics(
            spark, f"{tmp_path}/seconds", scorer
        ): "avg_sentiment",
        ingest.SilverFeed(spark, f"{tmp_path}/silver", scorer, SALT): "sentiment_score",
        ingest.ScoreFiles(
            spark, f"{tmp_path}/files", scorer, drop_folder
        ): "sentiment_score",
    }

    def run_and_collect_scores(job):
        streams = (
            []
            if isinstance(job, ingest.ScoreFiles)
            else [feed.read_records(spark, feed_folder)]
        )
        job.start(*streams).awaitTermination()
        return collect_tuples(
            (job.items() if isinstance(job, live.LiveBoard) else job.result()).select(
                score_column_by_job[job]
            )
        )

    with ThreadPoolExecutor() as pool:
        assert list(pool.map(run_and_collect_scores, score_column_by_job)) == [
            [(0.3,)]
        ] * len(score_column_by_job)


def get_row_counts_by_file(folder):
    return {
        path: pq.read_metadata(path).num_rows
        for path in Path(folder).rglob("micro_batch=*/*.parquet")
    }


def trigger(job, number, *records):
    records_df = create_df(job.spark, STREAM_RECORD, records)
    is_join_job = isinstance(job, event_time.ChatPerHeartbeat)
    job.process(
        (
            job.prepare(chat_records(records_df), heartbeat_records(records_df))
            if is_join_job
            else job.prepare(records_df)
        ),
        number,
    )


def test_triggers_append_constant_row_count_without_rewriting_files(
    spark, awkward_data, tmp_path
):
    inputs = Inputs(spark, awkward_data)

    def count_rows_per_trigger(name):
        job = JOBS[name](inputs, f"{tmp_path}/{name}")
        rows_written = []
        for number in range(3):
            counts_before, ts = get_row_counts_by_file(job.folder), 6000 + 70 * number
            heartbeat = {"ts": ts, "channel": "alpha", "viewer_count": 1}
            payloads = enumerate(
                [chat(ts=ts, user_id=str(number)), heartbeat], start=2 * number
            )
            trigger(
                job,
                number,
                *(
                    make_stream_record(seq, payload, arrived=ts)
                    for seq, payload in payloads
                ),
            )
            assert counts_before.items() <= get_row_counts_by_file(job.folder).items()
            rows_written.append(
                sum(get_row_counts_by_file(job.folder).values())
                - sum(counts_before.values())
            )
        return rows_written

    job_names = [
        "stream_live_metrics",
        "stream_event_time_metrics",
        "stream_chat_viewer_join",
        "stream_chat_sessions",
    ]
    with ThreadPoolExecutor() as pool:
        assert list(pool.map(count_rows_per_trigger, job_names)) == [
            [4] * 3,
            [1] * 3,
            [3] * 3,
            [1] * 3,
        ]


def test_idle_slot_is_compacted_even_after_crash(spark, tmp_path):
    sum_expr = F.expr("sum(n) AS n")
    log = DeltaLog(
        spark,
        f"{tmp_path}/log",
        {"n": "bigint"},
        lambda df: df.groupBy("slot").agg(sum_expr),
    )

    def increment_count(slot, number):
        log.change(spark.sql(f"SELECT {slot}L AS slot, 1L AS n"), {str(slot)}, number)

    for number in range(IDLE_SLOT_COMPACTION_THRESHOLD):
        increment_count(0, number)
    with patch(
        "chatterlake.streaming.job._Pieces.recover", side_effect=[None, SimulatedCrash]
    ), pytest.raises(SimulatedCrash):
        increment_count(900, IDLE_SLOT_COMPACTION_THRESHOLD)
    assert collect_tuples(log.current()) == [(0, IDLE_SLOT_COMPACTION_THRESHOLD)]
    for _ in range(2):
        increment_count(900, IDLE_SLOT_COMPACTION_THRESHOLD)
    assert_same_rows(log.current(), [(0, IDLE_SLOT_COMPACTION_THRESHOLD), (900, 1)])
    assert list(get_row_counts_by_file(tmp_path / "log").values()) == [1, 1]


def test_late_record_does_not_rewrite_unrelated_sessions(spark, tmp_path):
    job = event_time.LiveSessions(spark, f"{tmp_path}/job", SALT)
    trigger(
        job, 0, *(make_stream_record(seq, chat(ts=1000 * seq)) for seq in range(1, 4))
    )
    counts_before = get_row_counts_by_file(job.folder)
    trigger(job, 1, make_stream_record(9, chat(ts=5)))
    assert [
        row_count
        for _, row_count in get_row_counts_by_file(job.folder).items()
        ^ counts_before.items()
    ] == [1]


def test_archive_writes_records_exactly_once_in_drop_folder_format(spark, tmp_path):
    # Synthetic payloads, some deliberately malformed.
    payloads = [
        '{"ts": 5,\n"extra": [1]}',
        chat(ts=7),
        chat(bits="many"),
        {"channel": "b", "viewer_count": 2},
        "[]",
    ]
    records = [
        make_stream_record(seq, payload, arrived=1800 * seq)
        for seq, payload in enumerate(payloads)
    ]
    create_df(spark, STREAM_RECORD, records).write.parquet(f"{tmp_path}/feed")
    job_factory = partial(archive.ArchiveRecords, spark, f"{tmp_path}/job")
    run_with_crash_and_restart(
        job_factory, feed.read_records(spark, f"{tmp_path}/feed")
    )
    assert_same_rows(
        job_factory().result(),
        [
            ("chat", 0, "unknown", 1, 1, 5.0, 5.0),
            ("chat", 0, "alpha", 1, 1, 7.0, 7.0),
            ("chat", 3600, "alpha", 1, 0, None, None),
            ("heartbeat", 3600, "b", 1, 1, None, None),
            ("rejected", 7200, None, 1, 0, None, None),
        ],
    )
    assert any(
        '{"ts": 5, "extra": [1]}\n' in path.read_text()
        for path in tmp_path.glob("job/archive/data/chat_*")
    )


def test_late_record_merges_two_sessions(spark, tmp_path):
    job = event_time.LiveSessions(spark, f"{tmp_path}/job", SALT)
    assert (
        run_job_on_records(
            job,
            tmp_path,
            make_stream_record(1, chat(ts=700)),
            make_stream_record(2, chat(ts=1300)),
        ).count()
        == 2
    )
    merged_df = run_job_on_records(job, tmp_path, make_stream_record(3, chat(ts=1000)))
    assert collect_tuples(merged_df.select("first_ts", "last_ts", "records")) == [
        (700, 1300, 3)
    ]


def test_files_are_scored_exactly_once_regardless_of_path_or_arrival_time(
    spark, scorer, tmp_path
):
    def create_job():
        return ingest.ScoreFiles(spark, f"{tmp_path}/job", scorer, f"{tmp_path}/drop")

    # Synthetic input lines.
    file_batches = [
        {"chat_a.jsonl": [chat(), chat(), '{"cut']},
        {"_new/x/_y/chat_a.jsonl": [chat()], "at 05:00": ["x"]},
    ]
    for files in file_batches:
        write_files(tmp_path / "drop", files)
        run_with_crash_and_restart(create_job)

    nested_path = "a/b/c/d/e/f/g/h/i/_x/T05:00/chat_b.jsonl"
    job = create_job()
    job.start().awaitTermination()
    write_files(tmp_path / "drop", {nested_path: [chat()]})
    job.start().awaitTermination()
    counts_by_file_df = job.result().groupBy("file_path").count()
    assert_same_rows(
        counts_by_file_df,
        [("chat_a.jsonl", 2), ("_new/x/_y/chat_a.jsonl", 1), (nested_path, 1)],
    )
    assert collect_tuples(create_job().rejected()) == [
        ("chat_a.jsonl", '{"cut', "malformed")
    ]


def test_replayed_batch_of_published_records_preserves_arrival_time(
    spark, scorer, tmp_path
):
    publish_keyed(
        {"chat": create_df(spark, CHAT, [chat(text="é" * 200)] * 3)},
        f"{tmp_path}/sinks",
    )
    snapshots = []

    class RecordingLiveMetrics(live.LiveMetrics):
        def process(self, batch_df, number):
            super().process(batch_df, number)
            snapshots.append(
                collect_tuples(self.result().select("channel", "msg_count", "window_s"))
            )

    start_ts = int(time.time())
    records = feed.read_published_records(spark, f"{tmp_path}/sinks", "chat")
    run_with_crash_and_restart(
        lambda: RecordingLiveMetrics(spark, f"{tmp_path}/job", scorer), records
    )
    ((channel, count, window_ts),) = snapshots[0]
    assert (
        snapshots == [snapshots[0]] * 2
        and (channel, count) == ("alpha", 3)
        and start_ts <= window_ts <= time.time()
    )


def test_stream_leaves_no_temp_tables_in_checkpoint_dir(spark, tmp_path):
    job = event_time.ChatPerHeartbeat(spark, f"{tmp_path}/job")
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    heartbeat = {"ts": BASE_MIDNIGHT_TS, "channel": "alpha", "viewer_count": 4}
    create_df(
        spark,
        STREAM_RECORD,
        [make_stream_record(1, chat()), make_stream_record(2, heartbeat)],
    ).write.parquet(f"{tmp_path}/feed")
    records = feed.read_records(spark, f"{tmp_path}/feed")
    paths_before = set(checkpoint_dir.iterdir())
    job.start(chat_records(records), heartbeat_records(records)).awaitTermination()
    assert job.result().first().messages_per_100 == 25
    assert set(checkpoint_dir.iterdir()) == paths_before


def test_running_job_consumes_new_records_from_two_feeds(spark, scorer, tmp_path):
    job = live.LiveMetrics(spark, f"{tmp_path}/job", scorer)
    folders = [Path(tmp_path, name) for name in ("chat", "viewers")]
    query = job.start(
        *(feed.read_records(spark, str(folder)) for folder in folders),
        every="100 milliseconds",
    )
    try:
        for seq, (folder, payload) in enumerate(
            zip(folders, [chat(), {"channel": "alpha", "viewer_count": 3}])
        ):
            create_df(
                spark, STREAM_RECORD, [make_stream_record(seq, payload)]
            ).write.mode("append").parquet(str(folder))
            query.processAllAvailable()
    finally:
        query.stop()
    assert {row.channel for row in job.result().collect()} == {
        "alpha",
        "#viewers#alpha",
    }
