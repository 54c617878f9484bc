"""Cluster users by chat behaviour."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatterlake.sources.scratch import materialize


def chatter_segments(
    messages_df: DataFrame, num_segments: int = 5, seed: int = 7
) -> DataFrame:
    """Return each user's message count, average length, emote and subscriber shares, and k-means ``segment``."""
    user_stats_df = materialize(
        messages_df.filter("user_key IS NOT NULL")
        .groupBy("user_key")
        .agg(
            F.expr("count(*) AS messages"),
            F.expr("sum(msg_len) / count(*) AS avg_len"),
            F.expr("count_if(has_emote) / count(*) AS emote_share"),
            F.expr("count_if(is_sub) / count(*) AS sub_share"),
        )
    )
    raw_features = F.expr("array(ln(messages), log1p(avg_len), emote_share, sub_share)")
    if len(user_stats_df.select(raw_features).distinct().take(2)) < 2:
        return user_stats_df.withColumn("segment", F.lit(0))
    features_df = user_stats_df.withColumn("traits", array_to_vector(raw_features))
    features_df = (
        StandardScaler(withMean=True, inputCol="traits", outputCol="features")
        .fit(features_df)
        .transform(features_df)
    )
    model = KMeans(
        k=num_segments, seed=seed, maxIter=50, tol=0.02, predictionCol="segment"
    ).fit(features_df)
    return model.transform(features_df).select(*user_stats_df.columns, "segment")
