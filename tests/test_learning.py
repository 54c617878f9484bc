"""Tests for the ML models on held-out days and on small or edge-case inputs. Chat data built here is synthetic."""

import random
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from chatterlake.learning.forecast import forecast_viewers
from chatterlake.learning.recommend import recommend_channels
from chatterlake.learning.returns import predict_chatter_return
from chatterlake.learning.segments import chatter_segments
from chatterlake.learning.topics import chat_topics
from chatterlake.queries import learning
from chatterlake.queries.inputs import Inputs
from chatterlake.schemas import CHAT
from tests.support import (
    BASE_MIDNIGHT_TS,
    DuckDBReference,
    assert_same_rows,
    chat,
    create_df,
    prefetch_query_results,
)


@pytest.fixture(scope="module")
def large(sample_data):
    return str(sample_data / "sf0.1")


@pytest.fixture(scope="module")
def on_large(spark, large):
    yield from prefetch_query_results(
        spark, large, ["predict_chatter_return", "forecast_viewers", "chatter_segments"]
    )


@pytest.fixture(scope="module")
def small(spark, sample_data):
    return Inputs(spark, str(sample_data / "sf0.01"))


def load_train_test_split(data_dir):
    messages = (
        DuckDBReference(data_dir)["room_messages"]
        .filter("user_key IS NOT NULL AND date_key IS NOT NULL")
        .df()
    )
    is_holdout = messages.date_key > messages.date_key.max() - pd.Timedelta(days=7)
    return messages[~is_holdout], messages[is_holdout]


def compute_roc_auc(scores, labels):
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_return_prediction_beats_message_count_baseline(on_large):
    users = on_large["predict_chatter_return"].result().to_pandas()
    baseline_auc = compute_roc_auc(users.past_messages, users.returned)
    assert compute_roc_auc(users.probability, users.returned) >= baseline_auc + 0.02
    assert ((users.probability - users.returned) ** 2).mean() < users.returned.var(
        ddof=0
    )


def test_return_prediction_covers_exactly_the_training_period_users(
    spark, awkward_data
):
    train, holdout = load_train_test_split(awkward_data)
    predictions_df = learning.predict_chatter_return(spark, awkward_data)
    expected = [
        (user, count, user in set(holdout.user_key))
        for user, count in Counter(train.user_key).items()
    ]
    assert_same_rows(
        predictions_df.where("probability BETWEEN 0 AND 1").drop("probability"),
        expected,
    )


def test_return_prediction_handles_less_than_a_week_of_training_data(spark):
    date_expr = "date_add(DATE'2026-01-01', int(id)) AS date_key"
    user = predict_chatter_return(
        spark.range(9).selectExpr("1 AS channel_key", "'a' AS user_key", date_expr)
    ).first()
    assert (user.past_messages, user.returned) == (2, True) and 0 < user.probability < 1


@pytest.mark.parametrize("model", [predict_chatter_return, recommend_channels])
def test_holdout_week_does_not_leak_into_predictions(small, model):
    messages_df = small.messages("channel_key", "user_key", "date_key")
    max_date = messages_df.where("channel_key > 0").agg(F.max("date_key")).first()[0]
    train_df = messages_df.where(F.datediff(F.lit(max_date), "date_key") >= 7)
    dummy_holdout_df = create_df(
        small.spark,
        "channel_key bigint, user_key string, date_key date",
        [(1, "other", max_date)],
    )
    assert_same_rows(
        model(messages_df).drop("returned"),
        model(train_df.union(dummy_holdout_df)).drop("returned"),
    )


def test_forecasts_beat_persistence_baseline(on_large):
    rows = on_large["forecast_viewers"].result().to_pandas()
    log_actual = np.log1p(rows.actual_viewers)
    assert (np.log1p(rows.forecast) - log_actual).abs().mean() <= 0.9 * (
        np.log1p(rows.viewers) - log_actual
    ).abs().mean()


def test_forecasts_cover_minutes_with_known_actuals(spark, awkward_data):
    minutes = (
        DuckDBReference(awkward_data)["chat_per_viewer"]
        .filter("viewers >= 0")
        .select("channel, minute_s, viewers")
    )
    viewers = {
        (channel, minute): count for channel, minute, count in minutes.fetchall()
    }
    holdout_start = (max(minute for _, minute in viewers) // 86_400 - 6) * 86_400
    expected = [
        (channel, minute, count, viewers[channel, minute + 600])
        for (channel, minute), count in viewers.items()
        if minute >= holdout_start and (channel, minute + 600) in viewers
    ]
    forecasts_df = learning.forecast_viewers(spark, awkward_data)
    assert_same_rows(
        forecasts_df.where("forecast BETWEEN 0 AND 1e300").drop("forecast"), expected
    )


def test_forecasts_do_not_use_future_data(small):
    heartbeats_df = small.heartbeats()
    forecasts_df = forecast_viewers(heartbeats_df).drop("actual_viewers")
    (cutoff,) = forecasts_df.approxQuantile("minute_s", [0.5], 0)
    perturbed_df = heartbeats_df.withColumn(
        "viewer_count", F.expr(f"viewer_count * IF(ts >= {cutoff + 60}, 3, 1)")
    )
    cutoff_filter = f"minute_s <= {cutoff}"
    assert_same_rows(
        forecast_viewers(perturbed_df).drop("actual_viewers").where(cutoff_filter),
        forecasts_df.where(cutoff_filter),
    )


def test_segments_form_compact_clusters(on_large):
    users = on_large["chatter_segments"].result().to_pandas()
    features = np.column_stack(
        [
            np.log(users.messages),
            np.log1p(users.avg_len),
            users.emote_share,
            users.sub_share,
        ]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(users.segment) == set(range(5))
    centroids = np.array(
        [features[users.segment == segment].mean(axis=0) for segment in range(5)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == users.segment).mean() >= 0.95
    assert (
        squared_distances[np.arange(len(users)), users.segment].sum()
        <= 0.55 * (features**2).sum()
    )


def test_segmentation_handles_fewer_users_than_segments(spark):
    rows = [("a", 4, True, None), ("a", 0, None, None), (None, 9, True, True)]
    segments_df = chatter_segments(
        create_df(
            spark,
            "user_key string, msg_len int, has_emote boolean, is_sub boolean",
            rows,
        )
    )
    assert_same_rows(segments_df, [("a", 2, 2.0, 0.5, 0.0, 0)])


@pytest.mark.parametrize("data", ["sample", "awkward"])
def test_recommendations_exclude_seen_channels_and_beat_popularity_baseline(
    spark, large, awkward_data, data
):
    data_dir = large if data == "sample" else awkward_data
    train, holdout = load_train_test_split(data_dir)
    train_channels, holdout_channels = (
        split.groupby("user_key").channel_key.agg(set).to_dict()
        for split in (train, holdout)
    )
    user_counts = train.groupby("channel_key").user_key.nunique()
    channels_by_popularity = sorted(
        user_counts.index, key=lambda channel: (-user_counts[channel], channel)
    )
    recommendations = defaultdict(dict)
    for user, rank, channel in learning.recommend_channels(spark, data_dir).collect():
        recommendations[user][rank] = channel

    hits = baseline_hits = 0
    for user, seen_channels in train_channels.items():
        candidates = [
            channel
            for channel in channels_by_popularity
            if channel not in seen_channels
        ]
        recommended_channels = set(recommendations[user].values())
        assert sorted(recommendations[user]) == list(
            range(1, len(recommended_channels) + 1)
        )
        assert recommended_channels <= set(candidates) and len(
            recommended_channels
        ) == len(candidates[:5])
        hits += not recommended_channels.isdisjoint(holdout_channels.get(user, ()))
        baseline_hits += not set(candidates[:5]).isdisjoint(
            holdout_channels.get(user, ())
        )
    assert recommendations.keys() == train_channels.keys()
    assert data == "awkward" or hits >= 1.5 * baseline_hits


def test_topic_model_recovers_synthetic_topics(spark):
    rng = random.Random(2)
    vocabularies = [
        [f"{stem}{letter}" for letter in "abcdefgh"]
        for stem in ("chess", "räce", "cook", "song")
    ]
    noise_tokens = ["the", "and", "lol", "@friend", "!command"]
    rows = [
        chat(
            room_id=i + 1,
            ts=BASE_MIDNIGHT_TS + 60.0 * minute,
            text=" ".join(rng.sample(vocabulary, 2) + rng.sample(noise_tokens, 3)),
        )
        for i, vocabulary in enumerate(vocabularies)
        for minute in range(600)
    ]
    topic_shares = chat_topics(
        create_df(spark, CHAT, rows), topics=8, top_words=5
    ).toPandas()
    assert np.allclose(topic_shares.groupby(["channel_key", "dt"]).share.sum(), 1)
    for channel_key, vocabulary in enumerate(vocabularies, start=1):
        matching_topics = topic_shares[
            (topic_shares.channel_key == channel_key)
            & topic_shares.top_words.map(
                lambda text: set(text.split()) <= set(vocabulary)
            )
        ]
        assert matching_topics.share.sum() > 0.9


def test_topic_shares_sum_to_one_for_every_channel_and_day(spark, sample_data):
    data_dir = str(sample_data / "sf0.01")
    share_totals_df = (
        learning.chat_topics(spark, data_dir)
        .groupBy("channel_key", "dt")
        .agg(F.sum("share"))
    )
    channel_days = (
        DuckDBReference(data_dir)["room_messages"]
        .filter("date_key IS NOT NULL")
        .select("channel_key, date_key")
    )
    assert_same_rows(
        share_totals_df,
        [(*channel_day, 1.0) for channel_day in channel_days.distinct().fetchall()],
    )
