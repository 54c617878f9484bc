"""Tests that compare approximate and iterative queries with exact results."""

import re
from collections import Counter

import numpy as np
import pytest

from chatterlake.plans import sketches
from tests.support import DuckDBReference, prefetch_query_results

APPROXIMATE_QUERIES = (
    "approx_unique_chatters",
    "stream_approx_chatters",
    "approx_message_quantiles",
    "approx_frequent_words",
    "raid_influence",
    "learn_emote_weights",
)


@pytest.fixture(scope="module", params=["sample", "awkward"])
def folder(request, sample_data, awkward_data):
    return str(sample_data / "sf0.1") if request.param == "sample" else awkward_data


@pytest.fixture(scope="module")
def results(spark, folder):
    yield from prefetch_query_results(spark, folder, APPROXIMATE_QUERIES)


@pytest.fixture(scope="module")
def exact(folder):
    return DuckDBReference(folder)


def assert_distinct_counts_are_close(approx_rows, exact_rows):
    """Compare distinct counts within tolerance. Each row has two keys, an exact row count and a distinct count."""
    estimates, exact_counts = (
        {tuple(row[:3]): row[3] for row in rows} for rows in (approx_rows, exact_rows)
    )
    assert estimates.keys() == exact_counts.keys() and len(approx_rows) == len(
        exact_counts
    )
    assert all(
        abs(estimates[key] - count) <= max(0.05 * count, 2)
        for key, count in exact_counts.items()
    )


def test_approx_unique_chatters_are_within_tolerance(results, exact):
    exact_counts = exact["room_messages"].query(
        "m",
        """SELECT channel_key, date_key, count(*), count(DISTINCT user_key) FROM m
        WHERE user_key IS NOT NULL AND date_key IS NOT NULL GROUP BY CUBE (channel_key, date_key)""",
    )
    assert_distinct_counts_are_close(
        results["approx_unique_chatters"].result().rows, exact_counts.fetchall()
    )


def test_streaming_unique_chatters_are_within_tolerance(results, exact):
    exact_counts = exact["decoded_records"].query(
        "r",
        """SELECT arrived_s // 300 * 300 AS since, channel, count(*), count(DISTINCT user_id) FROM r
        WHERE kind = 'chat' AND user_id IS NOT NULL GROUP BY since, ROLLUP (channel)""",
    )
    assert_distinct_counts_are_close(
        results["stream_approx_chatters"].result().rows, exact_counts.fetchall()
    )


def test_sketch_size_is_bounded_at_high_cardinality(spark):
    date_expr = "DATE'2026-01-01' AS date_key"
    messages_df = spark.range(500_000).selectExpr(
        "1 AS channel_key", "string(id) AS user_key", date_expr
    )
    daily_sketches_df = sketches.chatter_sketches(messages_df)
    assert len(daily_sketches_df.first().sketch) < 10_000
    assert sketches.roll_up_chatters(
        daily_sketches_df
    ).first().chatters == pytest.approx(500_000, rel=0.05)


def test_approx_quantiles_are_within_rank_tolerance(results, exact):
    messages = exact["fact_message"].filter("channel_key > 0").df()
    rows = results["approx_message_quantiles"].result().rows
    assert (
        len({row[:3] for row in rows})
        == len(rows)
        == 12 * (messages.channel_key.nunique() + 1)
    )
    for channel_key, metric, pct, count, estimate in rows:
        values = (
            messages[metric]
            if channel_key is None
            else messages[metric][messages.channel_key == channel_key]
        )
        min_rank = (values < estimate).sum() + 1
        max_rank = (values <= estimate).sum()
        tolerance = 0.01 * count + 1
        assert count == len(values) and min_rank <= max_rank
        assert min_rank - tolerance <= count * pct / 100 <= max_rank + tolerance


def test_frequent_words_are_within_error_bounds(results, exact):
    texts = (
        exact["clean_chat"]
        .filter("msg_type IN ('chat', 'cheer') AND dt IS NOT NULL")
        .select("dt, text")
        .fetchall()
    )
    counts = Counter(
        (dt, token)
        for dt, text in texts
        for token in re.findall(r"\S+", text, re.ASCII)
    )
    daily_totals = Counter(dt for dt, _ in counts.elements())
    actual = {
        (row.dt, row.token): row
        for row in results["approx_frequent_words"].result().rows
    }
    assert actual.keys() >= {
        key for key, count in counts.items() if count >= 0.005 * daily_totals[key[0]]
    }
    for key, row in actual.items():
        assert (
            row.day_tokens == daily_totals[row.dt]
            and counts[key] >= 0.004 * row.day_tokens
        )
        assert abs(row.occurrences - counts[key]) <= 0.001 * row.day_tokens


def test_frequent_words_are_found_when_cardinality_exceeds_sketch_capacity(spark):
    text_expr = "CASE WHEN id % 200 = 0 THEN 'often' WHEN id % 260 = 1 THEN 'almost' ELSE string(id) END AS text"
    chat_df = spark.range(400_000).selectExpr(
        "'chat' AS msg_type", "DATE'2026-01-01' AS dt", text_expr
    )
    (row,) = sketches.frequent_words(chat_df).collect()
    assert row.token == "often" and row.occurrences == pytest.approx(2000, abs=400)


def test_raid_influence_matches_pagerank(results, exact):
    edge_counts = Counter(
        exact["raid_links"].select("source_channel, channel").fetchall()
    )
    channels = sorted({channel for edge in edge_counts for channel in edge})
    adjacency = np.array(
        [[edge_counts[source, target] for target in channels] for source in channels]
    )
    transition = np.where(adjacency.any(axis=1, keepdims=True), adjacency, 1)
    transition = 0.85 * transition / transition.sum(axis=1, keepdims=True) + 0.15 / len(
        channels
    )

    rows = sorted(results["raid_influence"].result().rows)
    assert [row[:3] for row in rows] == list(
        zip(channels, adjacency.sum(axis=0), adjacency.sum(axis=1))
    )
    assert [row.influence for row in rows] == pytest.approx(
        np.linalg.matrix_power(transition, 512)[0], abs=1e-9
    )


def test_learned_emote_weights_match_ridge_regression(results, exact):
    scores = {
        row[:2]: (set(row[2]) - {""}, row[3])
        for row in exact["message_scores"].fetchall()
    }
    messages = (
        exact["clean_chat"]
        .filter("msg_type IN ('chat', 'cheer') AND emotes <> ''")
        .select("text, emotes")
    )
    examples = [scores[message] for message in messages.fetchall()]
    counts = Counter(emote for emotes, _ in examples for emote in emotes)
    emote_index = {
        emote: i
        for i, emote in enumerate(
            sorted(emote for emote in counts if counts[emote] >= 5)
        )
    }
    gram_matrix = 10 * np.eye(len(emote_index))
    moments = np.zeros(len(emote_index))
    for emotes, target in examples:
        feature_indices = [
            emote_index[emote] for emote in emotes if emote in emote_index
        ]
        gram_matrix[np.ix_(feature_indices, feature_indices)] += 1
        moments[feature_indices] += target

    lexicon_weights = dict(
        exact["message_scores"].query("s", "FROM emote_weights").fetchall()
    )
    rows = sorted(results["learn_emote_weights"].result().rows)
    expected = [
        (emote, counts[emote], lexicon_weights.get(emote)) for emote in emote_index
    ]
    assert [(row.emote, row.messages, row.listed_weight) for row in rows] == expected
    assert [row.learned_weight for row in rows] == pytest.approx(
        np.linalg.solve(gram_matrix, moments), abs=0.002
    )
