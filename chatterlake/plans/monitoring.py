"""Health metrics for the chat and heartbeat streams: delivery lag and viewer count anomalies."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatterlake.functions.clock import MINUTE, time_bucket
from chatterlake.plans.broadcasts import viewers_per_minute


def delivery_lag(decoded: DataFrame, late_threshold: int = 30) -> DataFrame:
    """Compute total, rejected and late record counts and the maximum lag per stream and arrival minute.

    A record is late if it arrived more than ``late_threshold`` seconds after its event time.
    """
    lag = "unix_micros(arrived_at) / 1e6 - ts"
    return decoded.groupBy(
        "stream_name", time_bucket("unix_seconds(arrived_at)", MINUTE).alias("minute_s")
    ).agg(
        F.expr("count(*) AS records"),
        F.expr("count_if(kind = 'rejected') AS rejected"),
        F.expr(f"count_if({lag} > {late_threshold}) AS late"),
        F.expr(f"max({lag}) AS max_lag_s"),
    )


def viewer_anomalies(
    heartbeats: DataFrame, radius_minutes: int = 5, factor: float = 2.0
) -> DataFrame:
    """Return the minutes whose viewer count is more than ``factor`` times above or below the rolling median.

    The median covers ``radius_minutes`` on either side. A 'drop' is usually a failed poll; a transient 'spike'
    could be mistaken for a peak. The window runs over one row per channel and minute, so its frame size is bounded.
    """
    radius_s = radius_minutes * MINUTE
    window_spec = f"PARTITION BY channel ORDER BY minute_s RANGE BETWEEN {radius_s} PRECEDING AND {radius_s} FOLLOWING"
    median = (
        "(double(nearby[(size(nearby) - 1) div 2]) + nearby[size(nearby) div 2]) / 2"
    )
    return (
        viewers_per_minute(heartbeats)
        .selectExpr(
            "*", f"sort_array(collect_list(viewers) OVER ({window_spec})) AS nearby"
        )
        .filter("size(nearby) >= 3")
        .selectExpr("channel", "minute_s", "viewers", f"{median} AS usual_viewers")
        .filter(
            f"viewers * {factor}D < usual_viewers OR viewers > {factor}D * usual_viewers"
        )
        .selectExpr("*", "IF(viewers < usual_viewers, 'drop', 'spike') AS anomaly")
    )
