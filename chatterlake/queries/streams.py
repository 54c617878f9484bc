"""Streaming queries that replay captured data in batches, stopping and resuming each job between batches."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatterlake.functions.exact import score_total
from chatterlake.jobs.feeds import STREAM_NAMES, describe_records, publish_keyed
from chatterlake.plans.board import extract_panel
from chatterlake.plans.parsing import chat_records, heartbeat_records
from chatterlake.queries.inputs import Inputs
from chatterlake.sources.archive import restore_files
from chatterlake.sources.scratch import materialize
from chatterlake.streaming import (
    alerts,
    archive,
    event_time,
    feed,
    ingest,
    live,
    windows,
)
from chatterlake.streaming.job import StreamJob


def _replay(inputs: Inputs) -> Iterator[DataFrame]:
    return feed.replay(inputs.table("stream_records"), inputs.folder("feed"))


def _run(job: StreamJob, inputs: Inputs) -> DataFrame:
    for records in _replay(inputs):
        job.start(records).awaitTermination()
    return job.result()


def stream_live_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume both streams into the existing metrics store; return its contents."""
    inputs = Inputs(spark, data_dir)
    job = live.LiveMetrics(
        spark,
        inputs.folder("job"),
        inputs.scorer,
        initial=inputs.table("metrics_store"),
    )
    return _run(job, inputs)


def stream_live_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the live pipeline from an empty store; return the last published dashboard tiles."""
    inputs = Inputs(spark, data_dir)
    return extract_panel(
        _run(
            live.LiveBoard(spark, inputs.folder("job"), inputs.scorer, ["tiles"]),
            inputs,
        ),
        "tiles",
    )


def stream_board_panels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the live pipeline from an empty store; return all five dashboard panels from the last refresh."""
    inputs = Inputs(spark, data_dir)
    return _run(live.LiveBoard(spark, inputs.folder("job"), inputs.scorer), inputs)


def stream_published_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the landing files and consume them using wall-clock time; return the store's totals per channel."""
    inputs = Inputs(spark, data_dir)
    sources = {
        "chat": materialize(inputs.dropped_chat()),
        "viewers": inputs.dropped_heartbeats(),
    }
    publish_keyed(sources, inputs.folder("sinks"))
    job = live.LiveMetrics(spark, inputs.folder("job"), inputs.scorer)
    job.start(
        *(
            feed.read_published_records(spark, inputs.folder("sinks"), name)
            for name in sources
        )
    ).awaitTermination()
    by_channel = job.result().filter("msg_count IS NOT NULL").groupBy("channel")
    return by_channel.agg(
        F.expr("sum(msg_count) AS msg_count"),
        (score_total("sent_sum") / 1e6).alias("sent_sum"),
    )


def append_to_streams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish historical data, then publish and replay the landing files; return all records a resumed consumer read."""
    inputs = Inputs(spark, data_dir)
    sinks_dir = inputs.folder("sinks")
    consumer = archive.ReceiveMessages(spark, inputs.folder("consumer"))

    def consume_backlog() -> None:
        consumer.start(
            *(feed.read_message_stream(spark, sinks_dir, name) for name in STREAM_NAMES)
        ).awaitTermination()

    publish_keyed(
        {"chat": inputs.table("chat_raw"), "viewers": inputs.table("viewers_raw")},
        sinks_dir,
    )
    consume_backlog()
    landing_data = {
        "chat": materialize(inputs.dropped_chat()),
        "viewers": materialize(inputs.dropped_heartbeats()),
    }
    second_publish_no = publish_keyed(landing_data, sinks_dir)
    publish_keyed(landing_data, sinks_dir)
    publish_keyed(landing_data, sinks_dir, second_publish_no)
    consume_backlog()
    publish_no_expr = f"int(shiftright(offset, {feed.PUBLISH_BIT_SHIFT})) AS publish_no"
    return describe_records(
        consumer.result().selectExpr("*", "topic AS stream_name", publish_no_expr)
    )


def stream_archive_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive both streams as files for the daily batch; return a summary per record kind, hour and channel."""
    inputs = Inputs(spark, data_dir)
    return _run(archive.ArchiveRecords(spark, inputs.folder("job")), inputs)


def stream_score_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the archived files as they arrive in a watched folder; return the scored table's totals per file."""
    inputs = Inputs(spark, data_dir)
    job = ingest.ScoreFiles(
        spark, inputs.folder("job"), inputs.scorer, watched=inputs.folder("drop")
    )
    for batch in feed.split_by_range(
        inputs.table("landing_lines"), "hash(file_path)", parts=2
    ):
        restore_files(batch, inputs.folder("drop"))
        job.start().awaitTermination()
    sent_sum = (score_total("sentiment_score") / 1e6).alias("sent_sum")
    by_file = job.result().groupBy("file_path")
    return by_file.agg(
        F.expr("count(*) AS row_count"), sent_sum, F.expr("max(ts) AS last_ts")
    )


def stream_silver_chat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream deduplicated chat into Silver, keeping the first delivery of each message; return the table."""
    inputs = Inputs(spark, data_dir)
    return _run(
        ingest.SilverFeed(spark, inputs.folder("job"), inputs.scorer, inputs.salt),
        inputs,
    )


def stream_event_time_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain per-second channel metrics by event time, updating them as late records arrive."""
    inputs = Inputs(spark, data_dir)
    return _run(
        event_time.EventTimeMetrics(spark, inputs.folder("job"), inputs.scorer), inputs
    )


def stream_late_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect late chat records that are more than 30 seconds behind their channel's latest event time."""
    inputs = Inputs(spark, data_dir)
    return _run(alerts.LateRecords(spark, inputs.folder("job")), inputs)


def stream_sliding_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each channel's message rate and sentiment over five-minute windows that slide every 15 seconds."""
    inputs = Inputs(spark, data_dir)
    return _run(
        windows.SlidingRates(spark, inputs.folder("job"), inputs.scorer), inputs
    )


def stream_raid_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert per raid, with the raid size and the pre-raid viewer count."""
    inputs = Inputs(spark, data_dir)
    return _run(alerts.RaidAlerts(spark, inputs.folder("job"), inputs.salt), inputs)


def stream_chat_viewer_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a stream-stream join matching each heartbeat to the chat messages from the preceding minute."""
    inputs = Inputs(spark, data_dir)
    job = event_time.ChatPerHeartbeat(spark, inputs.folder("job"))
    for records in _replay(inputs):
        job.start(chat_records(records), heartbeat_records(records)).awaitTermination()
    return job.result()


def stream_chat_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each chatter's messages, splitting on inactivity gaps longer than five minutes."""
    inputs = Inputs(spark, data_dir)
    return _run(
        event_time.LiveSessions(spark, inputs.folder("job"), inputs.salt), inputs
    )


def stream_approx_chatters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain approximate distinct chatter counts in five-minute windows, per channel and overall."""
    inputs = Inputs(spark, data_dir)
    return _run(windows.ApproxChatters(spark, inputs.folder("job")), inputs)
