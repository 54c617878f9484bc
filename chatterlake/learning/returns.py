"""Predict which users will chat again within a week."""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatterlake.learning.holdout import first_held_out_day
from chatterlake.plans.audience import WEEK_DAYS, filter_attributed
from chatterlake.sources.scratch import materialize

MEMORY_DAYS = 4
"""Exponential decay time constant: the weight of past activity drops by a factor of e over this many days."""


def predict_chatter_return(messages: DataFrame) -> DataFrame:
    """Return each existing user's ``probability`` of chatting in the holdout week, and whether they ``returned``.

    A logistic regression is trained on the same task shifted back one week. Features are time-decayed rather than
    cumulative, so they are comparable across both weeks even though the later one has more history.
    """
    activity_df = materialize(
        filter_attributed(messages)
        .filter("date_key IS NOT NULL")
        .groupBy("user_key", F.expr("unix_date(date_key) AS day"))
        .agg(F.expr("count(*) AS messages"))
    )
    holdout_start_day = first_held_out_day(activity_df)
    previous_week_df = _build_user_features(activity_df, holdout_start_day - WEEK_DAYS)
    train_df = materialize(
        previous_week_df.selectExpr("features", "double(returned) AS label")
    )
    holdout_df = _build_user_features(activity_df, holdout_start_day)

    if train_df.select("label").distinct().count() == 2:
        estimator = GeneralizedLinearRegression(
            family="binomial", regParam=1e-3, tol=1e-2, predictionCol="probability"
        )
        predictions_df = estimator.fit(train_df).transform(holdout_df)
    else:
        # Training needs both classes. Otherwise, model visits as a Poisson process at the user's recent rate.
        predictions_df = holdout_df.withColumn(
            "probability", F.expr("1 - exp(-recent_days)")
        )
    return predictions_df.select("user_key", "past_messages", "returned", "probability")


def _build_user_features(activity_df: DataFrame, cutoff_day: int) -> DataFrame:
    """Build user features from activity before ``cutoff_day``, and the ``returned`` label from the week it starts."""
    features = F.expr(
        "array(ln(recent_days + 0.01), ln(recent_messages + 0.01), ln(days_away))"
    )
    return (
        activity_df.filter(f"day < {cutoff_day + WEEK_DAYS}")
        .selectExpr("*", f"IF(day < {cutoff_day}, {cutoff_day} - day, NULL) AS age")
        .groupBy("user_key")
        .agg(
            F.expr("sum(messages) FILTER (WHERE age IS NOT NULL) AS past_messages"),
            F.expr("bool_or(age IS NULL) AS returned"),
            F.expr("min(age) AS days_away"),
            F.expr(f"sum(exp(-age / {MEMORY_DAYS})) AS recent_days"),
            F.expr(f"sum(messages * exp(-age / {MEMORY_DAYS})) AS recent_messages"),
        )
        .filter("past_messages > 0")
        .withColumn("features", array_to_vector(features))
    )
