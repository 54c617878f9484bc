"""Sessionization and inactivity gap detection.

Two rows in the same time bucket of width ``gap`` are never more than ``gap`` apart. Rows are therefore
pre-aggregated into these buckets map-side, and window functions see only one row per key and bucket. Even for a
hot key, a single task's input is bounded by the time range rather than the data volume.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def cell_of(gap: int, time: str = "ts") -> Column:
    """Return the index of the time bucket containing a timestamp, aliased as ``cell``."""
    return F.expr(f"floor({time} / {gap}) AS cell")


def aggregate_time_buckets(
    df: DataFrame,
    keys: Sequence[str],
    gap: int,
    sum_cols: Sequence[str] = (),
    time: str = "ts",
) -> DataFrame:
    """Aggregate to one span per key and time bucket, with ``first_ts``, ``last_ts`` and the sums of ``sum_cols``."""
    bounds = [F.expr(f"min({time}) AS first_ts"), F.expr(f"max({time}) AS last_ts")]
    return df.groupBy(*keys, cell_of(gap, time)).agg(*bounds, *_sum_exprs(sum_cols))


def number_sessions(spans: DataFrame, keys: Sequence[str], gap: int) -> DataFrame:
    """Assign each span a ``session_no``, starting at 1 for each key. Spans may overlap."""
    window = f"PARTITION BY {', '.join(keys)} ORDER BY first_ts"
    prev_max_ts = (
        f"max(last_ts) OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    flagged = spans.selectExpr(
        "*", f"IF(first_ts - {prev_max_ts} <= {gap}, 0, 1) AS _opens"
    )
    return flagged.selectExpr(
        "* EXCEPT (_opens)", f"sum(_opens) OVER ({window}) AS session_no"
    )


def merge_spans(
    spans: DataFrame, keys: Sequence[str], gap: int, sum_cols: Sequence[str]
) -> DataFrame:
    """Merge spans that are at most ``gap`` seconds apart into sessions, summing ``sum_cols``."""
    bounds = [F.expr("min(first_ts) AS first_ts"), F.expr("max(last_ts) AS last_ts")]
    return (
        number_sessions(spans, keys, gap)
        .groupBy(*keys, "session_no")
        .agg(*bounds, *_sum_exprs(sum_cols))
    )


def sessionize(
    df: DataFrame, keys: Sequence[str], gap: int, sum_cols: Sequence[str]
) -> DataFrame:
    """Aggregate each key's rows into sessions by ``ts``, splitting after more than ``gap`` seconds of inactivity."""
    return merge_spans(
        aggregate_time_buckets(df, keys, gap, sum_cols), keys, gap, sum_cols
    )


def find_gaps(
    df: DataFrame, keys: Sequence[str], gap: int, time: str = "ts"
) -> DataFrame:
    """Return each key's inactivity gaps longer than ``gap`` seconds, as ``gap_from`` and ``gap_to``.

    The open-ended gap after a key's last row is included, with a null ``gap_to``.
    """
    next_start = f"lead(first_ts) OVER (PARTITION BY {', '.join(keys)} ORDER BY cell)"
    gaps = aggregate_time_buckets(df, keys, gap, time=time).selectExpr(
        *keys, "last_ts AS gap_from", f"{next_start} AS gap_to"
    )
    return gaps.filter(f"gap_to IS NULL OR gap_to - gap_from > {gap}")


def _sum_exprs(sum_cols: Sequence[str]) -> list[Column]:
    return [F.expr(f"sum({name}) AS {name}") for name in sum_cols]
