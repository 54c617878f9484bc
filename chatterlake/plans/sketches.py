"""Approximate aggregations using bounded-size sketches, which merge map-side regardless of skew."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatterlake.functions.text import words
from chatterlake.plans.audience import filter_attributed
from chatterlake.plans.silver import IS_MESSAGE

# 2^13 HyperLogLog registers: about 8 KB per sketch, and a standard error near 1.1%.
REGISTER_BITS = 13

PERCENTILES = (5, 25, 50, 75, 95, 99)


def user_sketch(user_col: str) -> Column:
    """Aggregate distinct users into a mergeable HLL sketch. Values are hashed because it skips empty strings."""
    return F.expr(f"hll_sketch_agg(xxhash64({user_col}), {REGISTER_BITS})")


def chatter_sketches(messages: DataFrame) -> DataFrame:
    """Compute the message count and a ``sketch`` of distinct chatters per room and day."""
    return (
        filter_attributed(messages)
        .filter("date_key IS NOT NULL")
        .groupBy("channel_key", "date_key")
        .agg(F.expr("count(*) AS messages"), user_sketch("user_key").alias("sketch"))
    )


def roll_up_chatters(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct chatters per room and day, per room, per day and overall."""
    return sketches.cube("channel_key", "date_key").agg(
        F.expr("sum(messages) AS messages"),
        F.expr("hll_sketch_estimate(hll_union_agg(sketch)) AS chatters"),
    )


def message_quantiles(
    messages: DataFrame,
    percentiles: Sequence[int] = PERCENTILES,
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate percentiles of message length and sentiment, per room and overall (null key)."""
    percentile_array = f"array({', '.join(map(str, percentiles))})"
    fraction_array = f"array({', '.join(f'{pct / 100}D' for pct in percentiles)})"
    estimates = (
        F.expr(
            f"percentile_approx(double({metric}), {fraction_array}, {math.ceil(1 / rank_error)}) AS {metric}"
        )
        for metric in ("msg_len", "sentiment_score")
    )
    return (
        messages.filter("channel_key > 0")
        .rollup("channel_key")
        .agg(F.expr("count(*) AS messages"), *estimates)
        .unpivot(["channel_key", "messages"], None, "metric", "estimates")
        .selectExpr(
            "*", f"inline(arrays_zip({percentile_array}, estimates)) AS (pct, estimate)"
        )
        .select("channel_key", "metric", "pct", "messages", "estimate")
    )


def frequent_words(
    silver_chat: DataFrame, min_share: float = 0.005, tolerance: float = 0.001
) -> DataFrame:
    """Return the tokens that account for at least ``min_share`` of each day's tokens.

    No token below ``min_share - tolerance`` is returned. A frequent-items sketch with m counters has an error of at
    most 3.5 / m of the daily total, which here is less than half the tolerance.
    """
    top_k = math.ceil(1 / (min_share - tolerance))
    num_counters = math.ceil(8 / tolerance)
    return (
        silver_chat.filter(f"{IS_MESSAGE} AND dt IS NOT NULL")
        .select("dt", F.explode(words()).alias("token"))
        .groupBy("dt")
        .agg(
            F.expr(f"approx_top_k(token, {top_k}, {num_counters}) AS top"),
            F.expr("count(*) AS day_tokens"),
        )
        .selectExpr("dt", "inline(top) AS (token, occurrences)", "day_tokens")
        .filter(f"occurrences >= {min_share - tolerance / 2}D * day_tokens")
    )
