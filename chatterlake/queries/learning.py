"""Machine learning models trained on chat and heartbeats."""

from pyspark.sql import DataFrame, SparkSession

from chatterlake.learning import emotes, forecast, recommend, returns, segments, topics
from chatterlake.plans.scoring import ChatScorer
from chatterlake.queries.inputs import Inputs


def learn_emote_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn a sentiment weight for each common emote and join its manually curated weight, if any."""
    inputs = Inputs(spark, data_dir)
    scorer = ChatScorer.create(inputs.table("word_lexicon"))
    learned_weights = emotes.learn_emote_weights(
        inputs.silver("msg_type", "text", "emotes"), scorer
    )
    return learned_weights.join(
        inputs.table("emote_weights").toDF("emote", "listed_weight"), "emote", "left"
    )


def predict_chatter_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each chatter's probability of posting in the final week from earlier activity."""
    return returns.predict_chatter_return(
        Inputs(spark, data_dir).messages("channel_key", "user_key", "date_key")
    )


def forecast_viewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ten-minute viewer forecasts for the final week alongside the actual values."""
    return forecast.forecast_viewers(Inputs(spark, data_dir).heartbeats())


def chatter_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster chatters into five segments by message volume and style."""
    return segments.chatter_segments(
        Inputs(spark, data_dir).messages("user_key", "msg_len", "has_emote", "is_sub")
    )


def recommend_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five rooms per chatter, excluding rooms they posted in before the final week."""
    return recommend.recommend_channels(
        Inputs(spark, data_dir).messages("channel_key", "user_key", "date_key")
    )


def chat_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract chat topics and return the topic distribution per room and day."""
    return topics.chat_topics(
        Inputs(spark, data_dir).silver("ts", "room_id", "msg_type", "text", "emotes")
    )
