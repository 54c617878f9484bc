"""Forecast each channel's viewer count a few minutes ahead."""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatterlake.functions.clock import DAY, HOUR, MINUTE, time_bucket
from chatterlake.learning.holdout import first_held_out_day
from chatterlake.sources.scratch import materialize

RAMP_MINUTES = (3, 10, 30)
"""Time constants of the exponential features that model viewer ramp-up after a broadcast starts."""

TREND_MINUTES = (2, 30)
MAX_LOG_GROWTH = 3


def forecast_viewers(
    heartbeats_df: DataFrame, horizon_s: int = 10 * MINUTE
) -> DataFrame:
    """Return the ``forecast`` and ``actual_viewers`` ``horizon_s`` seconds after each minute of the holdout week.

    A single linear model for all channels predicts log growth from the broadcast's age and the viewer count
    relative to its moving averages. It is trained only on outcomes observed before the holdout week.
    """
    per_minute_df = materialize(
        heartbeats_df.filter(
            "channel IS NOT NULL AND ts IS NOT NULL AND viewer_count >= 0"
        )
        .groupBy("channel", time_bucket("ts", MINUTE).alias("minute_s"))
        .agg(
            F.expr("max(viewer_count) AS viewers"),
            F.expr("max(try_to_timestamp(started_at)) AS started"),
        )
    )
    holdout_start_s = (
        first_held_out_day(per_minute_df, f"floor(minute_s / {DAY})") * DAY
    )
    examples_df = materialize(_build_examples(per_minute_df, horizon_s)).withColumn(
        "features", array_to_vector("signals")
    )

    # Exclude zero counts: they are usually failed polls rather than empty rooms, and would dominate the squared error.
    train_df = examples_df.filter(
        f"minute_s + {horizon_s} < {holdout_start_s} AND actual_viewers > 0 AND level > 0"
    )
    if train_df.isEmpty():
        predictions_df = examples_df.withColumn("growth", F.lit(0.0))
    else:
        estimator = LinearRegression(
            regParam=1e-3, solver="normal", predictionCol="growth"
        )
        predictions_df = estimator.fit(
            train_df.withColumn("label", F.expr("log1p(actual_viewers) - level"))
        ).transform(examples_df)
    clipped_growth = f"least(greatest(growth, -{MAX_LOG_GROWTH}), {MAX_LOG_GROWTH})"
    forecast_expr = f"greatest(expm1(level + {clipped_growth}), 0) AS forecast"
    holdout_df = predictions_df.filter(f"minute_s >= {holdout_start_s}")
    return holdout_df.selectExpr(
        "channel", "minute_s", "viewers", "actual_viewers", forecast_expr
    )


def _build_examples(per_minute_df: DataFrame, horizon_s: int) -> DataFrame:
    """Build an example for each minute with a known outcome. ``level`` and ``signals`` use no future data."""
    window_spec = "PARTITION BY channel ORDER BY minute_s"

    def over_trailing(seconds: int) -> str:
        return f"OVER ({window_spec} RANGE BETWEEN {seconds} PRECEDING AND CURRENT ROW)"

    ramp_exprs = [
        f"exp(-greatest(minute_s - start_s, 0) / {span * MINUTE})"
        for span in RAMP_MINUTES
    ]
    trend_exprs = [
        f"coalesce(avg(log_viewers) {over_trailing(span * MINUTE)} - level, 0)"
        for span in TREND_MINUTES
    ]
    features_expr = f"array({', '.join(ramp_exprs + trend_exprs)}) AS signals"
    return (
        per_minute_df.selectExpr("*", "log1p(nullif(viewers, 0)) AS log_viewers")
        .selectExpr(
            "*",
            f"max(viewers) OVER ({window_spec} RANGE BETWEEN {horizon_s} FOLLOWING AND {horizon_s} FOLLOWING) AS actual_viewers",
            f"coalesce(last(log_viewers, true) {over_trailing(5 * MINUTE)}, 0) AS level",
            f"coalesce(unix_seconds(max(started) {over_trailing(5 * MINUTE)}), min(minute_s) {over_trailing(HOUR)}) AS start_s",
        )
        .selectExpr(
            "channel", "minute_s", "viewers", "actual_viewers", "level", features_expr
        )
        .filter("actual_viewers IS NOT NULL")
    )
