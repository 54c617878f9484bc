"""Tests for publishing and consuming keyed records, and for the interleaved heartbeat feed."""

import json
from collections import Counter
from itertools import groupby

import pyarrow.parquet as pq
import pytest

from chatterlake import schemas
from chatterlake.jobs import feeds
from chatterlake.operators import ranking
from chatterlake.queries.ingest import publish_keyed_records
from chatterlake.queries.streams import append_to_streams
from chatterlake.streaming.archive import ReceiveMessages
from tests.support import DuckDBReference, assert_same_rows, create_df, scanned_rows

MESSAGE_SCHEMA = "topic string, key string, value string, offset bigint"


def try_parse_json(text):
    try:
        return json.loads(text or "null")
    except ValueError:
        return None


def canonicalize_rows(rows):
    return sorted(json.dumps(row, sort_keys=True) for row in rows)


def test_published_records_round_trip_in_timestamp_order(
    spark, awkward_data, many_tasks
):
    records = sorted(
        publish_keyed_records(spark, awkward_data).collect(), key=lambda row: row[:3]
    )
    for (_, key), group in groupby(records, key=lambda row: row[:2]):
        group = list(group)
        assert [row.send_no for row in group] == list(range(1, len(group) + 1))
        assert [row.ts for row in group] == sorted(
            (row.ts for row in group), key=lambda ts: (ts is None, ts)
        )
        assert all(
            key == str(json.loads(row.payload).get("room_id") or 0) for row in group
        )
    assert not any("\\u" in row.payload or "\n" in row.payload for row in records)

    chat, viewers = (
        pq.read_table(f"{awkward_data}/{name}_raw.parquet").to_pylist()
        for name in ("chat", "viewers")
    )
    expected = {
        "chat": [
            {**row, "event_info": try_parse_json(row["event_info"])} for row in chat
        ],
        "viewers": viewers,
    }
    for stream, rows in expected.items():
        assert canonicalize_rows(
            json.loads(row.payload) for row in records if row.stream_name == stream
        ) == canonicalize_rows(rows)


def test_viewer_feed_interleaves_channels_round_robin_in_list_order(
    spark, tmp_path, many_tasks
):
    samples = [
        ("a", 30.0, 3),
        ("a", None, 1),
        ("a", 20.0, 2),
        ("物", 99.0, 9),
        ("unlisted", 1.0, 0),
    ]
    rows = [
        {"channel": channel, "ts": ts, "viewer_count": count}
        for channel, ts, count in samples
    ]
    heartbeats_df = create_df(spark, schemas.HEARTBEAT, rows)
    feeds.write_viewer_feed(
        heartbeats_df,
        ["物", "quiet", "a", "物"],
        f"{tmp_path}/feed",
        start=100,
        gap=0.1,
    )

    lines = [
        line
        for path in sorted(tmp_path.glob("feed/part-*"))
        for line in path.read_text().splitlines()
    ]
    assert '"物"' in lines[0] and '"game":null' in lines[0]
    actual = [(row["ts"], row["viewer_count"]) for row in map(json.loads, lines)]
    assert actual == [(100, 9), (100.1, 1), (100.2, 2), (100.3, 3)]
    with pytest.raises(ValueError, match="none of the listed channels"):
        feeds.write_viewer_feed(heartbeats_df, ["quiet"], f"{tmp_path}/feed", start=100)


def test_consumer_receives_published_records_exactly_once_in_order(spark, awkward_data):
    records = append_to_streams(spark, awkward_data).collect()
    reference = DuckDBReference(awkward_data)
    history_count = sum(
        pq.read_metadata(f"{awkward_data}/{name}_raw.parquet").num_rows
        for name in feeds.STREAM_NAMES
    )
    landing_count = len(reference["score_chat_files"]) + len(
        reference["load_viewer_files"]
    )
    assert Counter(row.publish_no for row in records) == {
        1: history_count,
        2: landing_count,
        3: landing_count,
    }
    for _, group in groupby(
        sorted(records, key=lambda row: row[:3]), key=lambda row: row[:2]
    ):
        seq_numbers, sort_keys = zip(
            *(
                (row.send_no, (row.publish_no, row.ts is None, row.ts or 0))
                for row in group
            )
        )
        assert (seq_numbers, sort_keys) == (
            tuple(range(1, len(sort_keys) + 1)),
            tuple(sorted(sort_keys)),
        )


def test_interrupted_publish_resumes_without_duplicates(spark, tmp_path):
    df = create_df(spark, schemas.HEARTBEAT, [{"ts": 1.0}])
    with pytest.raises(Exception, match="killed for the test"):
        failing_df = df.selectExpr(
            "ts", "string(raise_error('killed for the test')) AS game"
        )
        feeds.publish_keyed({"chat": df, "viewers": failing_df}, str(tmp_path))
    assert feeds.publish_keyed({"chat": df, "viewers": df}, str(tmp_path)) == 1
    published = feeds.read_published(spark, str(tmp_path), 1).collect()
    assert sorted(row.stream_name for row in published) == ["chat", "viewers"]


def messages(key, *offsets):
    return [("chat", key, f"message {offset}", offset) for offset in offsets]


def consume_batches(spark, output_dir, batches):
    """Process each batch (a list of partitions, one per file) and return the consumer and its expected rows."""
    consumer = ReceiveMessages(spark, str(output_dir))
    counts_by_key = Counter()
    expected = []
    for batch_id, partitions in enumerate(batches):
        rdd = spark.sparkContext.parallelize(partitions, len(partitions)).flatMap(list)
        consumer.process(spark.createDataFrame(rdd, MESSAGE_SCHEMA), batch_id)
        for row in sorted(
            sum(partitions, []), key=lambda row: (row[3] is not None, row[3])
        ):
            counts_by_key[row[:2]] += 1
            expected.append((*row, counts_by_key[row[:2]]))
    return consumer, expected


@pytest.mark.parametrize(("most_runs", "passes"), [(4, 2), (3, 5)])
def test_contiguous_offsets_are_numbered_with_fewer_scans_within_run_limit(
    spark, tmp_path, monkeypatch, many_tasks, most_runs, passes
):
    monkeypatch.setattr(ranking, "MAX_RUNS_PER_KEY", most_runs, raising=False)
    mixed_partition = (
        messages("1", *range(400, 600))
        + messages(None, *range(600, 700))
        + messages("1", *range(100))
    )
    batches = [
        [mixed_partition, messages("1", *range(100, 400))],
        [messages("1", *range(50)) + messages("2", 50)],
    ]
    consumer, expected = consume_batches(spark, tmp_path, batches)
    with scanned_rows(spark, tmp_path) as scan_row_counts:
        assert_same_rows(consumer.result(), expected)
    assert list(scan_row_counts.values()).count(len(expected)) == passes


EDGE_CASE_BATCHES = {
    "nothing yet": [],
    "no rows": [[[]]],
    "keys take turns": [
        [messages("1", 0) + messages(None, 1) + messages("1", 2) + messages(None, 3)]
    ],
    "offsets fall and jump": [[messages("1", 9, 5, 3), messages("1", 4, 70)]],
    "offsets repeat": [[messages("1", 0, 1, 2), messages("1", 0, 1, 2)]],
    "offsets are null or extreme": [[messages("1", None, None, -(2**63), 2**63 - 1)]],
}


@pytest.mark.parametrize("case", EDGE_CASE_BATCHES)
def test_messages_in_edge_case_batches_are_numbered_by_offset(spark, tmp_path, case):
    consumer, expected = consume_batches(spark, tmp_path, EDGE_CASE_BATCHES[case])
    assert_same_rows(consumer.result(), expected)
